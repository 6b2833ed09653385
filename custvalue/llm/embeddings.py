"""Near-equal vectors by cosine, found through their subspaces.

Unit vectors with cosine ``c`` are ``2 - 2c`` apart, squared.  Cut into blocks of dimensions, they
can't exceed that distance's proportional share in every block, so it is enough to join each
block's subvectors within their share and to verify what any block finds.  A random rotation
first spreads the length of vectors evenly over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.llm.components import connected_components
from custvalue.llm.tasks import map_batches
from custvalue.plans.workspace import materialize

BLOCKS = 2
#: Vectors kept together in one row, to be compared with every other such tile.
TILE = 8_192
#: Vectors of a tile that are compared with another tile at once, and pairs that are verified at once.
ROWS = 256
PAIRS = 100_000
#: Stands for a missing id within a tile, after all others.
NO_ID = 2**63 - 1

TILE_SCHEMA = "tile bigint, size int, nodes array<bigint>, copies array<bigint>, units binary"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _blocks(size: int) -> list[slice]:
    cuts = [len(p) for p in np.array_split(np.arange(size), min(BLOCKS, size))]
    ends = np.cumsum(cuts).tolist()
    return [slice(e - n, e) for n, e in zip(cuts, ends)]


def _shares(size: int, cosine: float) -> list[float]:
    """Each block's part of the squared distance, by its dimensions, with room for rounding."""
    return [(2 - 2 * cosine) * (b.stop - b.start) / size + 1e-9 for b in _blocks(size)]


def _fill_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rotated unit vectors of one length, up to ``TILE`` of them in a row."""
    rotations: dict[int, np.ndarray] = {}
    waiting: dict[int, list[tuple]] = {}
    tile = TaskContext.get().partitionId() << 33

    def filled(size: int) -> pa.RecordBatch:
        nonlocal tile
        tile += 1
        nodes, copies, vectors = zip(*waiting.pop(size))
        units = np.array(vectors, dtype=np.float64)
        units /= np.abs(units).max(1, keepdims=True)  # no overflow or underflow in the length
        units = units / np.sqrt((units * units).sum(1, keepdims=True)) @ rotations[size]
        row = [tile, size, nodes, copies, units.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TILE_TYPES)], names=_TILE_NAMES)

    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            for row in zip(*(part.column(i).to_pylist() for i in range(3))):
                size = len(row[2])
                if size not in rotations:
                    rotations[size] = _rotation(size)
                waiting.setdefault(size, []).append(row)
                if len(waiting[size]) == TILE:
                    yield filled(size)
    for size in list(waiting):
        yield filled(size)


_TILE_NAMES = ["tile", "size", "nodes", "copies", "units"]
_TILE_TYPES = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def _links(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of linked vectors, each pair once."""
    size = a.shape[1]
    sides = []
    for block, share in zip(_blocks(size), _shares(size, cosine)):
        # One product gives all squared distances, in single precision and so with some room.
        x, y = a[:, block].astype(np.float32), b[:, block].astype(np.float32)
        x = np.column_stack([x, (x * x).sum(1), np.ones(len(x), np.float32)])
        y = np.column_stack([-2 * y, np.ones(len(y), np.float32), (y * y).sum(1)])
        sides.append((x, y.T, np.float32(share + 1e-5)))
    for first in range(0, len(a), ROWS):
        near = False
        for x, y, share in sides:
            near = (x[first : first + ROWS] @ y <= share) | near
        i, j = np.divmod(np.flatnonzero(near), len(b))
        for start in range(0, len(i), PAIRS):
            p, q = first + i[start : start + PAIRS], j[start : start + PAIRS]
            keep = np.einsum("ij,ij->i", a[p], b[q]) >= cosine
            yield p[keep], q[keep]


def _lowest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` places, the lowest that links between places ``a`` and ``b`` reach."""
    low = np.arange(count)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        low = low[low]
        if (low == before).all():
            return low


def _compare(cosine: float):
    """Links between two tiles, or within one that meets itself: each vector's number of them, and
    who they connect it to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield _links_of(*(batch.column(i)[at] for i in range(batch.num_columns)))

    def _links_of(tile, size, nodes, copies, units, other, _, nodes2, copies2, units2) -> pa.RecordBatch:
        matrix = lambda part: np.frombuffer(part.as_buffer(), dtype=np.float64).reshape(-1, size.as_py())
        whole = lambda *lists: np.concatenate([x.values.fill_null(NO_ID).to_numpy() for x in lists])
        a, b = matrix(units), matrix(units2)
        same = tile.as_py() == other.as_py()
        ids, weights = (whole(nodes), whole(copies)) if same else (whole(nodes, nodes2), whole(copies, copies2))
        order = np.argsort(ids, kind="stable")
        ids, weights, place = ids[order], weights[order], np.argsort(order)
        count, low = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        for p, q in _links(a, b, cosine):
            if same:
                p, q = p[p < q], q[p < q]
            if len(p):
                p, q = place[p], place[q if same else q + len(a)]
                np.add.at(count, p, weights[q])
                np.add.at(count, q, weights[p])
                low = _lowest(len(low), low[p], low[q])[low]
        linked = np.flatnonzero(count)
        known = lambda x: pa.array(x, pa.int64(), mask=x == NO_ID)
        return pa.RecordBatch.from_arrays(
            [known(ids[linked]), known(ids[low[linked]]), pa.array(count[linked])], names=["a", "b", "links"]
        )

    return compare


def link_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """``a``, ``b`` and ``links`` for distinct vectors ``node``, ``copies``, ``embedding``.

    A row says that ``a`` has so many more links, counting copies of the other side, and is
    connected to ``b``.  Every two tiles of vectors meet once.  Tasks read the tiles they compare from
    the shared folder, because a shuffle would have to write each vector once for every tile.
    """
    tiles = materialize(
        map_batches(vectors.select("node", "copies", "embedding"), _fill_tiles, TILE_SCHEMA), "tiles"
    )
    others = tiles.toDF(*(f"other_{c}" for c in tiles.columns))
    met = tiles.hint("shuffle_replicate_nl").join(
        others, (F.col("size") == F.col("other_size")) & (F.col("tile") <= F.col("other_tile"))
    )
    return map_batches(met, _compare(cosine), "a bigint, b bigint, links bigint")


def group_near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vec_id`` and
    ``embedding``.

    ``n_links`` counts the other vectors with at least the given cosine, ``component_id`` is the
    smallest ``vec_id`` that such links lead to, and the vector with that id is the one ``kept``.
    Vectors that are null, empty or zero or hold a null or non-finite value link with nothing, nor
    do vectors of different lengths.  Equal vectors are compared once for all their copies.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(
        ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select("vec_id", "embedding").withColumn("usable", usable)
    nodes = materialize(
        rows.where("usable").groupBy("embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        ), "distinct-vectors",
    )
    links = materialize(link_vectors(nodes, cosine), "links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = (
        nodes.join(counts, "node", "left").join(connected_components(links), "node", "left")
        .select(
            "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    found = rows.where("usable").join(groups, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return found.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
