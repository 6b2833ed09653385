"""Removing every passage of some length that also occurs elsewhere, by suffix arrays.

Every window of ``length`` bytes is filed under an anchor inside it, chosen from its content
alone, so equal windows anywhere share an anchor and the bytes around it.  Windows of one anchor
that overlap entirely with another's are repeats at once.  Where anchors agree in part, at the
edges of a copied passage, a suffix array over the differing surroundings tells which windows
still have a match; what all share in the middle is one symbol there.  Where too many share an
anchor for that, each of their windows is hashed as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest, xxh64_intdigest

from custvalue.llm.chunks import slices, texts_of
from custvalue.llm.suffixes import suffix_array
from custvalue.llm.tasks import map_batches
from custvalue.plans.workspace import materialize

#: Bytes of the hashed strings that anchors are chosen by.
GRAM = 8
#: Window starts looked at together, bytes of text after which copies are merged, and symbols of
#: a suffix array beyond which the next group of surroundings starts a new one.
STARTS = 1 << 20
MERGED_BYTES = 24_000_000
SYMBOLS = 150_000
#: Hashed windows after which equal ones are merged.
MERGED_WINDOWS = 1 << 20
#: In place of the bytes that an edge needs: a window hashed as a whole, and a run known to repeat.
WHOLE, KNOWN = 0, -1


def _spread(length: int) -> int:
    """Places at the beginning of a window where its anchor can stand."""
    return max(2, length // 4)


def _anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """First and last start of the windows that share an anchor, and where it stands.

    The anchor of a window is the first least-hashed string among those near its beginning.
    """
    spread = _spread(length)
    for base in range(0, len(text) - length + 1, STARTS):
        starts = min(STARTS, len(text) - length + 1 - base)
        size = starts + spread - 1
        raw = np.frombuffer(text, np.uint8, size + GRAM - 1, base).astype(np.uint64)
        value = np.zeros(size, dtype=np.uint64)
        for i in range(GRAM):
            value |= raw[i : i + size] << np.uint64(8 * i)
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        # The place breaks ties; it takes the lowest bits.
        least = value >> np.uint64(22) << np.uint64(22) | np.arange(size, dtype=np.uint64)
        covered = 1
        while covered < spread:
            step = min(covered, spread - covered)
            least = np.minimum(least[: len(least) - step], least[step:])
            covered += step
        places = (least & np.uint64((1 << 22) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        last = np.append(first[1:], starts) - 1
        yield from zip((first + base).tolist(), (last + base).tolist(), (places[first] + base).tolist())


_ANCHOR_SCHEMA = (
    "doc_id bigint, first bigint, starts int, at int, core bigint, around bigint, known boolean"
)


def _find_anchors(length: int):
    """Anchors of documents with hashes of what all their windows share and of all they cover.

    Of equal surroundings in one stretch of input a single row goes on under its ``core``; the
    others are known to repeat and get a core of their own, which keeps very common passages from
    crowding one task.
    """
    shared = length + 1 - _spread(length)

    def merged(rows: list[tuple]) -> pa.RecordBatch:
        doc, first, starts, at, core, around = (list(c) for c in zip(*rows))
        cores = np.array(core, dtype=np.uint64).view(np.int64)
        arounds = np.array(around, dtype=np.uint64).view(np.int64)
        _, index, inverse, counts = np.unique(
            cores ^ (arounds * 3), return_index=True, return_inverse=True, return_counts=True
        )
        known = counts[inverse] > 1
        extra = np.ones(len(rows), dtype=bool)
        extra[index] = False
        cores[extra] = arounds[extra] * 31 + np.flatnonzero(extra) * 0x9E3779B97F4A7C1
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
        columns = [doc, first, starts, at, cores, arounds, known]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            names=[c.split(" ")[0] for c in _ANCHOR_SCHEMA.split(", ")],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for part in slices(batches):
            for doc, text in zip(part.column("doc_id").to_pylist(), texts_of(part)):
                data = text.encode()
                view = memoryview(data)
                for first, last, at in _anchors(data, length):
                    rows.append((
                        doc, first, last - first + 1, at - first,
                        xxh64_intdigest(view[at : at + shared]),
                        xxh64_intdigest(view[first : last + length]),
                    ))
                held += len(data)
                if held > MERGED_BYTES and rows:
                    yield merged(rows)
                    rows, held = [], 0
        if rows:
            yield merged(rows)

    return find


_EDGE_SCHEMA = (
    "doc_id bigint, core bigint, first bigint, starts int, need int, before binary, after binary"
)


def _read_edges(length: int):
    """The surroundings of anchors that agree with others in part.

    A window reaches far to the left or far to the right of what all windows of its anchor share.
    Either kind must agree in that much more, which is hashed into its ``core``.

    Windows of crowded anchors are hashed one by one, half of the hash in ``core`` and half in
    ``before``.  Of equal ones in one stretch of input a single row goes on; all are known to repeat.
    """
    spread = _spread(length)
    half = spread // 2

    def edges(text: bytes, first: int, starts: int, at: int) -> Iterator[tuple]:
        last, anchor = first + starts - 1, first + at
        for side, low, high, begin, end, need in (
            (1, first, min(last, anchor - half), anchor - half, anchor + length + 1 - spread, spread - half),
            (2, max(first, anchor - half + 1), last, anchor, anchor + length + 1 - half, half),
        ):
            if low <= high:
                core = np.uint64(xxh64_intdigest(text[begin:end], side)).view(np.int64)
                yield int(core), low, high - low + 1, need, text[low:begin], text[end : high + length]

    def told(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)],
            names=[c.split(" ")[0] for c in _EDGE_SCHEMA.split(", ")],
        )

    def merged(docs: list, starts: list[int], hashes: list[bytes]) -> Iterator[pa.RecordBatch]:
        halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        order = np.lexsort((halves[:, 1], halves[:, 0]))
        new = np.append(True, (np.diff(halves[order], axis=0) != 0).any(axis=1))
        count = np.diff(np.append(np.flatnonzero(new), len(order)))
        known = np.zeros(len(order), dtype=bool)
        known[order] = np.repeat(count > 1, count)
        rows = [(docs[i], int(halves[i, 0]), starts[i], 1, WHOLE, hashes[i][8:], b"") for i in order[new].tolist()]
        run = None
        for i in np.flatnonzero(known).tolist():
            if run and run[0] == docs[i] and run[1] + run[2] == starts[i]:
                run[2] += 1
                continue
            if run:
                rows.append((run[0], run[3], run[1], run[2], KNOWN, b"", b""))
            # Any core will do; that of a hash of the place spreads them.
            run = [docs[i], starts[i], 1, int(np.int64(xxh64_intdigest(f"{docs[i]} {starts[i]}") >> 1))]
        if run:
            rows.append((run[0], run[3], run[1], run[2], KNOWN, b"", b""))
        for at in range(0, len(rows), STARTS >> 4):
            yield told(rows[at : at + (STARTS >> 4)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, starts, hashes = [], [], []
        for part in slices(batches):
            rows = []
            for doc, text, wanted in zip(
                part.column("doc_id").to_pylist(), texts_of(part), part.column("anchors").to_pylist()
            ):
                data = text.encode()
                for a in wanted:
                    if not a["crowded"]:
                        rows += [(doc, *e) for e in edges(data, a["first"], a["starts"], a["at"])]
                        continue
                    windows = range(a["first"], a["first"] + a["starts"])
                    docs += [doc] * len(windows)
                    starts += windows
                    hashes += [xxh3_128_digest(data[w : w + length]) for w in windows]
                    if len(docs) > MERGED_WINDOWS:
                        yield from merged(docs, starts, hashes)
                        docs, starts, hashes = [], [], []
            if rows:
                yield told(rows)
        if docs:
            yield from merged(docs, starts, hashes)

    return read


def repeated_starts(edges: list[list[dict]]) -> list[tuple[int, int, int]]:
    """``doc_id``, first start and number of starts of windows that occur twice, from groups of
    edges with the same core."""
    text: list[int] = []
    begins = []
    for number, group in enumerate(edges):
        for edge in group:
            begins.append(len(text))
            text += edge["before"]
            text.append(256 + number)
            text += edge["after"]
            text.append(-1)
    rows = [edge for group in edges for edge in group]
    needed = np.zeros(len(text), dtype=np.int64)  # by start of a window
    for begin, edge in zip(begins, rows):
        needed[begin : begin + edge["starts"]] = edge["need"]
    order = np.array(suffix_array(text), dtype=np.int64)
    longest = int(needed.max(initial=0))
    symbols = np.append(np.array(text, dtype=np.int32), np.full(longest, -2, dtype=np.int32))
    left, right = order[:-1], order[1:]
    repeated = np.zeros(len(text), dtype=bool)
    for done in range(longest):
        same = symbols[left + done] == symbols[right + done]
        left, right = left[same], right[same]
        repeated[left[needed[left] == done + 1]] = True
        repeated[right[needed[right] == done + 1]] = True
    found = []
    for begin, edge in zip(begins, rows):
        marks = np.concatenate([[0], repeated[begin : begin + edge["starts"]], [0]]).astype(np.int8)
        turns = np.flatnonzero(np.diff(marks)).tolist()
        found += [(edge["doc_id"], edge["first"] + a, b - a) for a, b in zip(turns[::2], turns[1::2])]
    return found


def _match_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows from edges that arrive in order of their core, and whole ones of their hash."""
    def told(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 3, types)],
            names=["doc_id", "first", "starts"],
        )

    groups: list[list[dict]] = []
    group: list[dict] = []
    symbols = 0
    last, lone = None, None  # the latest whole window's hash, and its row while it has no equal
    for part in slices(batches):
        whole = []
        for edge in part.to_pylist():
            if edge["need"] in (WHOLE, KNOWN):
                row = edge["doc_id"], edge["first"], edge["starts"]
                if edge["need"] == KNOWN:
                    whole.append(row)
                elif last == (edge["core"], edge["before"]):
                    whole += [row] if lone is None else [lone, row]
                    lone = None
                else:
                    last, lone = (edge["core"], edge["before"]), row
                continue
            if group and group[0]["core"] != edge["core"]:
                if len(group) > 1:
                    groups.append(group)
                    symbols += sum(len(e["before"]) + len(e["after"]) + 2 for e in group)
                group = []
                if symbols > SYMBOLS:
                    yield told(repeated_starts(groups))
                    groups, symbols = [], 0
            group.append(edge)
        if whole:
            yield told(whole)
    if len(group) > 1:
        groups.append(group)
    if groups:
        yield told(repeated_starts(groups))


def find_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``first`` and ``starts``: runs of window starts whose ``length`` bytes start
    somewhere else, too."""
    anchors = map_batches(docs.select("doc_id", "text"), _find_anchors(length), _ANCHOR_SCHEMA)
    same_core, same = Window.partitionBy("core"), Window.partitionBy("core", "around")
    shared = anchors.withColumns({
        "mixed": F.min("around").over(same_core) != F.max("around").over(same_core),
        "copies": F.count("*").over(same),
        "crowded": F.count("*").over(same_core) * (_spread(length) + 2) > SYMBOLS,
        "speaks": F.row_number().over(same.orderBy("doc_id", "first")) == 1,
    }).where("known or mixed or copies > 1")
    shared = materialize(shared.drop("around"), "anchors")
    # One of each surroundings speaks for all that are equal.
    wanted = shared.where("mixed and speaks").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "starts", "at", "crowded")).alias("anchors")
    )
    texts = docs.select("doc_id", "text").join(
        wanted.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of"))
    )
    edges = map_batches(texts.select("doc_id", "text", "anchors"), _read_edges(length), _EDGE_SCHEMA)
    matched = map_batches(
        edges.repartition("core").sortWithinPartitions("core", "need", "before"), _match_edges,
        "doc_id bigint, first bigint, starts int",
    )
    return shared.where("known or copies > 1").select("doc_id", "first", "starts").unionAll(matched)


def remove_repeats(docs: DataFrame, length: int = 400, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text``, ``n_bytes``, ``spans`` and ``kept`` of every document, and the columns
    named in ``carry``.

    Each byte covered by ``length`` bytes that also start anywhere else, in the same document
    included, is removed; matches never reach from one document into the next.  ``spans`` are the
    maximal removed runs (``start``, ``end``) of its UTF-8, ``kept`` the other bytes, and ``text``
    these without characters that a cut has split.  Null texts are empty, texts shorter than ``length`` stay whole.  Repeated
    rows are copies of each other; different texts must have different ids.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, found in zip(texts_of(part), part.column("found").to_pylist()):
                data, spans = text.encode(), []
                for run in sorted(found or [], key=lambda r: r["first"]):
                    start, end = run["first"], run["first"] + run["starts"] - 1 + length
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": start, "end": end})
                edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((kept.decode("utf-8", "ignore"), len(data), spans, kept))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            types = [pa.string(), pa.int64(), pa.list_(span), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types)),
                 *map(part.column, carry)],
                names=["doc_id", "text", "n_bytes", "spans", "kept", *carry],
            )

    found = find_repeats(docs, length).groupBy(F.col("doc_id").alias("of")).agg(
        F.collect_list(F.struct("first", "starts")).alias("found")
    )
    rows = docs.select("doc_id", "text", *carry)
    marked = rows.join(found, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    schema = StructType.fromDDL(
        "doc_id bigint, text string, n_bytes bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    for name in carry:
        schema.add(docs.schema[name])
    return map_batches(marked, cut, schema)
