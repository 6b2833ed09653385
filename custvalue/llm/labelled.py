"""Learning from labelled documents and scoring the others."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custvalue.llm.chunks import slices, texts_of
from custvalue.llm.tasks import map_batches

Scorer = Callable[[list[str]], np.ndarray]


def held_out(doc_id: str, of: int, remainder: int) -> Column:
    """Whether the checksum of a document's id leaves ``remainder`` when divided by ``of``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of == remainder


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``per_label`` documents labelled 0 and as many
    labelled 1, spread by a hash of the id.  Other labels and null ids are left out.

    Only ids are sorted; texts are fetched for the chosen ones.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")
    )
    order = F.xxhash64("doc_id"), "doc_id"
    picked = [known.where(F.col("label") == k).orderBy(*order).limit(per_label) for k in (0, 1)]
    chosen = reduce(DataFrame.unionAll, picked).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_texts(docs: DataFrame, scorer: Callable[[], Scorer]) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from one half on) by a scorer made per task."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for part in slices(batches):
            scores = pa.array(score(texts_of(part)), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), scores], names=["doc_id", "score"])

    found = map_batches(docs.select("doc_id", "text"), scored, "doc_id bigint, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_scored(
    docs: DataFrame, scorer: Callable[[], Scorer], wanted: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """The rows of ``docs`` whose scores are ``wanted``, unchanged."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer()
        for part in slices(batches):
            yield part.filter(pa.array(wanted(score(texts_of(part)))))

    return map_batches(docs, kept, docs.schema)
