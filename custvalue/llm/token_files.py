"""Token-id files: one compressed frame per document, found through an offset index.

A token table is a folder of two Parquet tables.  ``dictionary`` holds the one shared
compression dictionary and its hash.  ``blocks`` holds runs of documents in ascending ``doc_id``
order: their ids, token counts and frame offsets, the frames end to end, and the hash of the
dictionary they need.  Reading one short document touches its block's index and its own frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custvalue.llm.chunks import chunk_encoder, slices, texts_of
from custvalue.llm.tasks import map_batches

#: The dictionary is trained on the ids of so many documents at most, and so many bytes of each.
DICTIONARY_DOCS = 1_000
DICTIONARY_DOC_BYTES = 16_384
DICTIONARY_BYTES = 65_536
LEVEL = 3
BLOCK_BYTES = 4_000_000

BLOCK_SCHEMA = (
    "shard int, ids_before bigint, first_doc_id bigint, last_doc_id bigint, n_ids bigint, "
    "doc_ids array<bigint>, n_tokens array<bigint>, offsets array<bigint>, "
    "dictionary_hash string, frames binary"
)


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A dictionary for the ids of ``docs``, from a bounded sample spread by a hash of the id.

    Small or uniform samples, which can't train one, serve as the dictionary's content as they
    are; without documents it is empty.
    """

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_json)
        for part in slices(batches):
            cut = [i[:DICTIONARY_DOC_BYTES] for i in encoder.encode(texts_of(part))]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.binary())], names=["ids"])

    chosen = (
        docs.select("doc_id", F.xxhash64("doc_id").alias("h")).distinct()
        .orderBy("h", "doc_id").limit(DICTIONARY_DOCS).select("doc_id")
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    samples = [bytes(r.ids) for r in map_batches(sample, ids, "ids binary").collect() if r.ids]
    samples.sort()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1) -> None:
    """Write the token ids of every document, each followed by ``end_id``, to folder ``path``.

    Null and empty texts are the end id alone; rows with the same ``doc_id`` are kept each, null
    ids come first.  An empty table writes an empty token table.
    """
    spark = docs.sparkSession
    content = train_dictionary(docs, tokenizer_json)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame(
        [(name, bytearray(content))], "dictionary_hash string, content binary"
    ).coalesce(1).write.parquet(f"{path}/dictionary")
    end = np.array([end_id], dtype="<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_json)
        compressor = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=_dictionary(content), write_content_size=True
        )
        shard, before = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames, size = [], [], [], 0
        for part in slices(batches):
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts_of(part))):
                doc_ids.append(doc)
                counts.append(len(ids) // 4 + 1)
                frames.append(compressor.compress(ids + end))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield _block(shard, before, doc_ids, counts, frames, name)
                    before += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
        if doc_ids:
            yield _block(shard, before, doc_ids, counts, frames, name)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = map_batches(ordered, blocks, BLOCK_SCHEMA)
    written.write.option("compression", "none").parquet(f"{path}/blocks")


def _block(shard: int, before: int, doc_ids, counts, frames, name: str) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, frames)]).tolist()
    longs = pa.list_(pa.int64())
    known = [d for d in doc_ids if d is not None]
    columns = [
        (shard, pa.int32()), (before, pa.int64()), (min(known, default=None), pa.int64()),
        (max(known, default=None), pa.int64()), (sum(counts), pa.int64()), (doc_ids, longs),
        (counts, longs), (offsets, longs), (name, pa.string()), (b"".join(frames), pa.binary()),
    ]
    names = [c.split(" ")[0] for c in BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in columns], names=names)


def _frames_reader(spark: SparkSession, path: str):
    """The function that reads documents of a block, with the table's dictionary inside."""
    row = spark.read.parquet(f"{path}/dictionary").first()
    name, content = row.dictionary_hash, bytes(row.content)
    if hashlib.sha256(content).hexdigest() != name:
        raise ValueError(f"the compression dictionary of {path} is damaged")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(content))
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != name:
                    raise ValueError(f"a block of {path} needs another dictionary")
                start, frames, at = row["base"], row["frames"], row["offsets"]
                out: list[tuple] = []
                for i, (doc, n) in enumerate(zip(row["doc_ids"], row["n_tokens"])):
                    if row["wanted"] is None or doc in row["wanted"]:
                        ids = decompressor.decompress(frames[at[i] : at[i + 1]])
                        out.append((doc, start, n, ids))
                    start += n
                    if len(out) == 1024:
                        yield _rows(out)
                        out = []
                if out:
                    yield _rows(out)

    return read


def _rows(out: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*out), types)], names=["doc_id", "start", "n_tokens", "ids"]
    )


_DOC_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    With ``doc_ids``, only the blocks that may hold these are read and only their frames
    decompressed.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    # One row per shard, that is per task that wrote: small enough to send everywhere.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    wanted = F.lit(None)
    if doc_ids is not None:
        ids = sorted(set(doc_ids))
        held = ((F.col("first_doc_id") <= d) & (F.col("last_doc_id") >= d) for d in ids)
        blocks = blocks.where(reduce(or_, held, F.lit(False)))
        wanted = F.array(*map(F.lit, ids))
    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("base") + F.col("ids_before")).alias("base"),
        wanted.cast("array<bigint>").alias("wanted"),
        "doc_ids", "n_tokens", "offsets", "dictionary_hash", "frames",
    )
    return map_batches(placed, _frames_reader(spark, path), _DOC_SCHEMA)
