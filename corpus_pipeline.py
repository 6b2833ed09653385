"""From raw documents to packed training sequences.

``run(spark, data_dir)`` sends the documents of a data folder through ``STAGES``; every stage is
written before the next one reads it, so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm.chunks import read_tokenizer
from custvalue.llm.packing import pack_documents
from custvalue.llm.quality import keep_good, train_quality
from custvalue.llm.repeats import remove_repeats
from custvalue.llm.simhash import group_near_copies
from custvalue.llm.toxicity import drop_toxic, train_toxicity
from custvalue.plans.workspace import materialize, scratch_path


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the quality labels accepts; null texts count as empty."""
    return keep_good(docs, train_quality(docs, _labels(spark, data_dir), "quality"))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that compress like toxic text; null texts count as empty."""
    return drop_toxic(docs, train_toxicity(docs, _labels(spark, data_dir), "toxic"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row`` (all other columns), where ``doc_id`` is a number of each row's
    own.  Written, so that a row keeps its number when a task is repeated."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    number = F.monotonically_increasing_id().alias("doc_id")
    return materialize(docs.select(number, "text", others.alias("row")), "numbered-documents")


def _columns_of(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, taken from its numbered rows."""
    return [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies.

    Equal rows are copies like others; documents without id or text are grouped by their text, too.
    """
    rows = _numbered(docs)
    groups = group_near_copies(rows, words_per_shingle=4, distance=4)
    first = groups.where("doc_id = component_id").select("doc_id")
    return rows.join(first, "doc_id", "left_semi").select(*_columns_of(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without passages of 250 bytes, some 50 words, that occur elsewhere.

    Characters that a cut has split are dropped; ``n_chars`` counts what is left.  Null texts become
    empty.  Equal rows are cut like any other documents that share their text.
    """
    cut = remove_repeats(_numbered(docs), length=250, carry=["row"]).select(*_columns_of(docs))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, read_tokenizer(path), capacity=2048, end_id=0)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of ``documents.parquet`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
