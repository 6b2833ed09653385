"""Hard negatives: vectors of another label that score almost as high as those of the same one.

A threshold algorithm finds them.  Each block of vectors is listed once per dimension, ordered by
that component.  An anchor walks all lists together, each from the end that suits the sign of its own
component, and scores every vector that it meets.  What it hasn't met can't score more than the
products at its present places add up to.  Once that threshold is below all that is still wanted, no
further vector can matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.llm.blocks import Products, first_ranks, matrix, search_blocks, whole_vectors
from custvalue.plans.workspace import materialize

#: Places that an anchor walks in every list before it first compares the threshold.
FIRST_STEP = 32


class SortedLists:
    """Vectors, by ascending id, with an ascending list of them for each dimension."""

    def __init__(self, parts: np.ndarray) -> None:
        self.parts = parts
        self.products = Products(parts)
        self.lists = np.argsort(parts, axis=0, kind="stable").T.copy()

    def best(
        self, anchor: np.ndarray, eligible: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``: places and scores of the ``count`` eligible vectors
        that score highest within it, equal ones in order of their places."""
        signed = np.flatnonzero(anchor)
        down = anchor[signed] > 0
        size, depth, step = len(self.parts), 0, FIRST_STEP
        met = np.zeros(size, dtype=bool)
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            end = min(size, depth + step) if len(signed) else size
            new = np.zeros(size, dtype=bool)
            new[self.lists[signed[down], size - end : size - depth]] = True
            new[self.lists[signed[~down], depth:end]] = True
            if end == size:
                new[:] = True
            fresh = np.flatnonzero(new & ~met & eligible)
            met |= new
            found = self.products.with_vector(anchor, fresh)
            useful = found >= low.min()
            places = np.concatenate([places, fresh[useful]])
            scores = np.concatenate([scores, found[useful]])
            depth, step = end, 2 * step
            within = [(scores >= a) & (scores <= b) for a, b in zip(low, high)]
            if depth == size:
                break
            last = np.where(down, self.lists[signed, size - end], self.lists[signed, end - 1])
            # Whole numbers of any size: the sum must not round down.
            threshold = sum(int(a) * int(x) for a, x in zip(anchor[signed], self.parts[last, signed]))
            if all(
                a > b or threshold < self._wanted(scores[w], int(a), count)
                for w, a, b in zip(within, low, high)
            ):
                break
        best = []
        for w in within:
            first = np.lexsort((places[w], -scores[w]))[:count]
            best.append((places[w][first], scores[w][first]))
        return best

    @staticmethod
    def _wanted(scores: np.ndarray, low: int, count: int) -> int:
        """The least score that could still change a window's first ``count``."""
        if len(scores) < count:
            return low
        return int(np.partition(scores, len(scores) - count)[len(scores) - count])


LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _find_positives(count: int):
    def find(anchors: pa.Table, block: pa.Table) -> list[tuple]:
        lists, ids = SortedLists(matrix(block)), block.column("vec_id").to_numpy()
        labels = block.column("label").to_numpy()
        low, high = np.array([LEAST]), np.array([MOST])
        rows = []
        for anchor, label, parts in zip(
            anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), matrix(anchors)
        ):
            (places, scores), = lists.best(parts, (labels == label) & (ids != anchor), low, high, count)
            rows += [(anchor, i, s) for i, s in zip(ids[places].tolist(), scores.tolist())]
        return rows

    return find


def _find_negatives(count: int, lowest: int, highest: int):
    def find(anchors: pa.Table, block: pa.Table) -> list[tuple]:
        lists, ids = SortedLists(matrix(block)), block.column("vec_id").to_numpy()
        labels = block.column("label").to_numpy()
        rows = []
        for anchor, label, positives, parts in zip(
            anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(),
            anchors.column("positives").to_pylist(), matrix(anchors),
        ):
            given = np.array([p["positive_score"] for p in positives], dtype=np.int64)
            low, high = -((-lowest * given) // 100), highest * given // 100
            for p, (places, scores) in zip(positives, lists.best(parts, labels != label, low, high, count)):
                rows += [
                    (anchor, p["positive_id"], i, p["positive_score"], s)
                    for i, s in zip(ids[places].tolist(), scores.tolist())
                ]
        return rows

    return find


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score`` for ``vectors`` with ``vec_id``, ``embedding`` and ``label``.

    Scores are inner products with the anchor, of components times ``scale`` rounded down.  Each anchor's
    ``positives`` are the highest other vectors of its label.  For each of them the highest
    ``negatives`` of other labels are returned that score from ``lowest`` to ``highest`` percent of it.
    Equal scores are ordered by id.

    Rows without id or label, and vectors that are null or empty or hold a null or non-finite
    component, take no part.  Rows that repeat an id count once.  Vectors of different lengths don't
    meet.  An anchor without positives, and a positive without such negatives, gives no rows.
    """
    rows = whole_vectors(
        vectors.withColumn("is_anchor", anchors).where("label is not null"), scale, "label", "is_anchor"
    )
    chosen, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    near = first_ranks(
        search_blocks(
            chosen, rows, _find_positives(positives),
            ["anchor_id", "positive_id", "positive_score"],
        ),
        ["anchor_id"], positives, F.desc("positive_score"), F.asc("positive_id"),
    )
    # At most ``positives`` entries each; written, as the second search reads them more than once.
    listed = materialize(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    ), "positives")
    found = search_blocks(
        chosen.join(listed, "vec_id"), rows, _find_negatives(negatives, lowest, highest),
        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
    )
    ranked = first_ranks(
        found, ["anchor_id", "positive_id"], negatives, F.desc("negative_score"), F.asc("negative_id")
    )
    return ranked.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
