"""Near copies of documents by SimHash fingerprints, found through multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in few bits differ in even
fewer in at least one segment, so it is enough to look up, segment by segment, all values within
that small distance and to compare the whole fingerprints that are found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custvalue.llm.chunks import slices, texts_of
from custvalue.llm.components import connected_components
from custvalue.llm.tasks import map_batches
from custvalue.plans.workspace import materialize

BITS = 64
SEGMENTS = 3
SEED = 42


def simhash(text: str, words_per_shingle: int) -> int:
    """Each bit is that of most shingle hashes; a bit set in just half of them is 0.

    ASCII letters are lower-cased and ASCII white space parts the words.  A shorter text is one
    shingle, one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words_per_shingle, len(words))
    first, last = starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(first), 65_536):
        part = zip(first[i : i + 65_536], last[i : i + 65_536])
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in part], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprint_documents(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed number) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([simhash(t, words_per_shingle) for t in texts_of(part)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "bits"]
            )

    return map_batches(docs.select("doc_id", "text"), hashed, "doc_id bigint, bits bigint")


def _segments(distance: int) -> list[tuple[int, int, int]]:
    """Shift, width and radius of each segment.  Radii plus one add up to ``distance`` plus one:
    if every segment differed in more bits than its radius, all would in more than ``distance``."""
    widths = [len(p) for p in np.array_split(np.arange(BITS), SEGMENTS)]
    shares = [len(p) for p in np.array_split(np.arange(distance + 1), SEGMENTS)]
    return [
        (sum(widths[:i]), width, share - 1)
        for i, (width, share) in enumerate(zip(widths, shares)) if share
    ]


def _keys(bits: Column, distance: int, within: bool) -> Column:
    """Segment values to store a fingerprint under or, ``within`` their radii, to look up.

    Of two segments that differ in some bits, only the one without the lowest of these looks up
    the other, so no pair is found from both ends.
    """
    segments = enumerate(_segments(distance))
    return F.flatten(F.array(*(_segment_keys(bits, n, *s, within) for n, s in segments)))


def _segment_keys(
    bits: Column, number: int, shift: int, width: int, radius: int, within: bool
) -> Column:
    value = F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1)
    flips = [
        sum(1 << b for b in chosen)
        for r in range(radius + 1 if within else 1) for chosen in combinations(range(width), r)
    ]
    long = lambda n, name: F.lit(n).cast("bigint").alias(name)
    ball = F.array(*(F.struct(long(m, "flip"), long(m & -m, "low")) for m in flips))
    return F.transform(
        F.filter(ball, lambda m: value.bitwiseAND(m["low"]) == 0),
        lambda m: F.struct(
            (value.bitwiseXOR(m["flip"]) + F.lit(number << 56)).alias("key"),
            (m["flip"] == 0).alias("same"),
        ),
    )


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` of distinct fingerprints ``bits`` that connect all
    pairs differing in at most ``distance`` bits.

    First every fingerprint is compared with one other of each segment value it shares.  Pairs
    that this already connects are not sought again, so a large group of near copies adds about as
    many links as it has members.
    """
    stored = prints.select("node", "bits", F.inline(_keys(F.col("bits"), distance, within=False)))
    near = lambda x, y: F.bit_count(x.bitwiseXOR(y)) <= distance
    centre = stored.groupBy("key").agg(F.min_by(F.struct("node", "bits"), "bits").alias("centre"))
    stars = stored.join(centre, "key").where(
        (F.col("node") != F.col("centre.node")) & near(F.col("bits"), F.col("centre.bits"))
    )
    stars = materialize(stars.select(F.col("node").alias("a"), F.col("centre.node").alias("b")), "stars")
    groups = connected_components(stars).withColumnRenamed("component", "found")
    grouped = materialize(
        prints.join(groups, "node", "left").withColumn("found", F.coalesce("found", "node")), "prints"
    )
    left = grouped.select(
        F.col("node").alias("a"), F.col("bits").alias("a_bits"), F.col("found").alias("a_found"),
        F.inline(_keys(F.col("bits"), distance, within=True)),
    )
    right = grouped.select(
        F.col("node").alias("b"), F.col("bits").alias("b_bits"), F.col("found").alias("b_found"),
        F.inline(_keys(F.col("bits"), distance, within=False)),
    ).drop("same")
    fresh = (
        (F.col("a_found") != F.col("b_found"))
        & (~F.col("same") | (F.col("a_bits") < F.col("b_bits")))
        & near(F.col("a_bits"), F.col("b_bits"))
    )
    return stars.unionAll(left.join(right, "key").where(fresh).select("a", "b"))


def group_near_copies(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that links between fingerprints at most ``distance`` bits apart lead to.

    Equal fingerprints are one node however many documents share them.  Null, empty and blank
    texts have fingerprint 0 and link like any other; a null ``doc_id`` is kept and never the
    smallest unless its group has no other.
    """
    prints = materialize(fingerprint_documents(docs, words_per_shingle), "fingerprints")
    # A node is known by the smallest document it stands for.
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    links = link_fingerprints(nodes.where("node is not null"), distance)
    found = connected_components(links)
    groups = nodes.join(found, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
