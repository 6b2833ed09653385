"""Exact searches of some vectors among all of them, block by block.

Vectors are dealt into blocks of bounded size, and the searching ones into groups, likewise
bounded.  Every group meets every block in a task of its own, which returns what each search finds
in that block; the best of all blocks are then picked per search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue.llm.tasks import send_package
from custvalue.plans.workspace import materialize

BLOCK = 8_192
GROUP = 16_384


def whole_vectors(vectors: DataFrame, scale: int, *carry: str) -> DataFrame:
    """``vec_id``, ``size`` and ``parts``, the components times ``scale`` rounded down, of all
    vectors with an id that are not empty and hold only finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", bad)
    return materialize(vectors.where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.size("embedding").alias("size"),
        parts.alias("parts"), *carry,
    ), "whole-vectors")


def matrix(table: pa.Table, column: str = "parts") -> np.ndarray:
    """One row of whole numbers per row of a column of equally long lists."""
    flat = table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def one_per_id(table: pa.Table) -> pa.Table:
    """The table ordered by ``vec_id``; of rows that repeat an id, the least by label and ``parts``."""
    ids = table.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        told = [c for c in ("vec_id", "label", "parts") if c in table.column_names]
        rows = table.select(told).to_pylist()
        order = np.array(sorted(order, key=lambda i: tuple(rows[i].values())))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    return table.take(pa.array(order))


def numbers(rows: list[tuple], names: list[str]) -> pa.Table:
    """A table of whole numbers."""
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


class Products:
    """Exact inner products of whole vectors, in double precision where it suffices."""

    def __init__(self, parts: np.ndarray) -> None:
        self.parts, self.doubles = parts, parts.astype(np.float64)
        self.largest = np.abs(self.doubles).max(initial=0)

    def with_vector(self, vector: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.largest * np.abs(vector.astype(np.float64)).sum() < 2**53:
            return (self.doubles[rows] @ vector).astype(np.int64)
        return self.parts[rows] @ vector


def search_blocks(
    searches: DataFrame,
    vectors: DataFrame,
    search: Callable[[pa.Table, pa.Table], list[tuple]],
    names: list[str],
) -> DataFrame:
    """The rows of whole numbers that ``search(group, block)`` returns for every group of ``searches``
    and block of ``vectors``, in columns ``names``.

    Both have ``vec_id``, ``size`` and ``parts``; only vectors of one size meet.  Rows come ordered
    by id, one for each.
    """
    blocks = max(1, -(-vectors.count() // BLOCK))
    groups = max(1, -(-searches.count() // GROUP))
    dealt = lambda number: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int")
    every = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    left = searches.withColumns({"group": dealt(groups), "block": every(blocks)})
    # Renamed to themselves, because searches usually come from the same table.
    right = vectors.toDF(*vectors.columns).withColumns({"block": dealt(blocks), "group": every(groups)})

    def met(group: pa.Table, block: pa.Table) -> pa.Table:
        both = group.num_rows and block.num_rows
        return numbers(search(one_per_id(group), one_per_id(block)) if both else [], names)

    send_package(vectors.sparkSession)
    keys = ["size", "group", "block"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return pairs.applyInArrow(met, ", ".join(f"{n} bigint" for n in names))


def first_ranks(found: DataFrame, per: list[str], count: int, *order: Column) -> DataFrame:
    """The first ``count`` rows of each key with their ``rank``; Spark drops most rows that can't be
    among them before it shuffles."""
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)
