"""Exact search of the vectors with the highest inner products, through an impact-ordered index.

Each block of vectors is indexed by segments: the vectors whose component in one dimension falls into
one range.  For a query, a segment's impact is the most that this range can add to a score beyond the
least that its dimension adds to any.  Segments are added up in order of descending impact.  What the
rest could still add bounds every vector's score from above, so it can be proved which vectors are out;
as soon as few are left, these are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.llm.blocks import Products, first_ranks, matrix, search_blocks, whole_vectors

#: Ranges that the components of one dimension are cut into.
RANGES = 32
#: Times that a query stops to see which vectors are out.
PROOFS = 8
#: Part of a block that is scored exactly without waiting for more to be ruled out.
FEW = 1 / 64


class ImpactIndex:
    """Segments of vectors, which come by ascending id."""

    def __init__(self, parts: np.ndarray) -> None:
        self.products = Products(parts)
        self.size = len(parts)
        least = parts.min(axis=0)
        width = (parts.max(axis=0) - least) // RANGES + 1
        self.postings, dims, lows, highs = [], [], [], []
        for d, column in enumerate((parts - least).T // width[:, None]):
            order = np.argsort(column, kind="stable")
            cuts = np.flatnonzero(np.diff(column[order])) + 1
            for segment in np.split(order, cuts):
                values = parts[segment, d]
                self.postings.append(segment)
                dims.append(d)
                lows.append(values.min())
                highs.append(values.max())
        self.lengths = np.array([len(p) for p in self.postings])
        self.dims = np.array(dims)
        self.ends = np.array([lows, highs], dtype=np.float64)
        self.starts = np.flatnonzero(np.diff(self.dims, prepend=-1))

    def best(self, query: np.ndarray, own: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``count`` vectors that score highest, equal ones in order of their
        places, without those marked as the query's ``own``."""
        both = self.ends * query[self.dims]
        floor = np.minimum.reduceat(both.min(axis=0), self.starts)
        impacts = both.max(axis=0) - floor[self.dims]
        left = impacts.copy()
        bounds = np.full(self.size, floor.sum())
        bounds[own] = -np.inf
        slack = 1e-12 * np.abs(both).sum()  # for sums beyond the whole numbers that doubles hold
        for part in np.array_split(np.argsort(-impacts, kind="stable"), PROOFS):
            met = np.concatenate([self.postings[s] for s in part.tolist()])
            bounds += np.bincount(met, np.repeat(impacts[part], self.lengths[part]), self.size)
            left[part] = 0
            rest = np.maximum.reduceat(left, self.starts).sum() + slack
            possible = np.flatnonzero(bounds + rest >= self._reached(query, bounds, count))
            if len(possible) <= max(count, FEW * self.size):
                break
        scores = self.products.with_vector(query, possible)
        first = np.lexsort((possible, -scores))[:count]
        return possible[first], scores[first]

    def _reached(self, query: np.ndarray, bounds: np.ndarray, count: int) -> float:
        """A score that ``count`` vectors reach for certain: the least of the present leaders."""
        leaders = np.argpartition(-bounds, min(count, self.size) - 1)[:count]
        leaders = leaders[bounds[leaders] > -np.inf]
        if len(leaders) < count:
            return np.finfo(np.float64).min
        return float(self.products.with_vector(query, leaders).min())


def _search(count: int):
    def search(queries: pa.Table, block: pa.Table) -> list[tuple]:
        index, ids = ImpactIndex(matrix(block)), block.column("vec_id").to_numpy()
        rows = []
        for query, parts in zip(queries.column("vec_id").to_pylist(), matrix(queries)):
            places, scores = index.best(parts, ids == query, count)
            rows += [(query, i, s) for i, s in zip(ids[places].tolist(), scores.tolist())]
        return rows

    return search


def search_nearest(
    vectors: DataFrame, queries: Column, scale: int = 1024, count: int = 10
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` rows of ``vec_id`` and
    ``embedding`` that score highest with each row that ``queries`` holds for, itself left out.

    Scores are inner products of components times ``scale`` rounded down; equal ones are ordered by
    id.  Rows without id, and vectors that are null or empty or hold a null or non-finite component,
    take no part.  Rows that repeat an id count once.  Vectors of different lengths don't meet.
    """
    rows = whole_vectors(vectors.withColumn("is_query", queries), scale, "is_query")
    chosen, rows = rows.where("is_query").drop("is_query"), rows.drop("is_query")
    found = search_blocks(chosen, rows, _search(count), ["query_id", "vec_id", "score"])
    ranked = first_ranks(found, ["query_id"], count, F.desc("score"), F.asc("vec_id"))
    return ranked.select("query_id", "rank", "vec_id", "score")
