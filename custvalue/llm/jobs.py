"""Each operator applied to the whole tables of a data folder.

Jobs take ``(spark, data_dir)``; ``data_dir`` holds ``documents.parquet`` and its companions.
Tokenizer files are read from the folder in ``TOKENIZER_DIR`` unless ``tokenizer_dir`` is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custvalue.llm.chunks import read_tokenizer
from custvalue.llm.embeddings import group_near_vectors
from custvalue.llm.fingerprints import match_edited
from custvalue.llm.impacts import search_nearest
from custvalue.llm.labelled import held_out
from custvalue.llm.lexical import rank_documents
from custvalue.llm.packing import pack_documents
from custvalue.llm.pieces import decode_pieces, encode_pieces
from custvalue.llm.quality import score_quality, train_quality
from custvalue.llm.repeats import remove_repeats
from custvalue.llm.simhash import group_near_copies
from custvalue.llm.token_counts import count_tokens
from custvalue.llm.token_files import read_token_files, write_token_files
from custvalue.llm.toxicity import score_toxicity, train_toxicity
from custvalue.plans.workspace import scratch_path


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    tokenizer = read_tokenizer(_tokenizer("byte_bpe_50k.json", tokenizer_dir))
    packed = pack_documents(_documents(spark, data_dir), tokenizer, capacity=2048, end_id=0)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token files, read them back and list what they hold."""
    path = scratch_path(spark, "token-files")
    tokenizer = read_tokenizer(_tokenizer("word_bpe_49k.json", tokenizer_dir))
    write_token_files(_documents(spark, data_dir), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    tokenizer = read_tokenizer(_tokenizer("word_bpe_49k.json", tokenizer_dir))
    return count_tokens(_documents(spark, data_dir), tokenizer, limit=2048)


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document into pieces and decode it again.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers, ``text_sha256`` the
    decoded text in UTF-8.
    """
    with open(_tokenizer("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        model = f.read()
    docs = _documents(spark, data_dir).select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select(
        "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"),
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by fingerprints of four-word shingles at most 4 bits apart."""
    return group_near_copies(_documents(spark, data_dir), words_per_shingle=4, distance=4)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by links of cosine 0.9 or more."""
    return group_near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third by id that no label was learned from.
    """
    docs = _documents(spark, data_dir)
    kept_back = held_out("doc_id", 3, 1)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~kept_back)
    scored = score_quality(docs, train_quality(docs, labels, "quality"))
    return scored.select("doc_id", kept_back.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth by id that no label was learned from.
    """
    docs = _documents(spark, data_dir)
    kept_back = held_out("doc_id", 5, 0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~kept_back)
    scored = score_toxicity(docs, train_toxicity(docs, labels, "toxic"))
    return scored.select("doc_id", kept_back.alias("held_out"), "score", "predicted")


def edited_copy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints recognise each document after half of it was replaced."""
    return match_edited(_documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere.

    ``kept_sha256`` covers the bytes that stay, ``text`` holds them as text.
    """
    cut = remove_repeats(_documents(spark, data_dir), length=400)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def documents_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find copies of it."""
    return rank_documents(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), count=20
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding, to judge approximate searches by."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_nearest(vectors, F.col("vec_id") % 100 == 0, scale=1024, count=10)
