"""Best-fit packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from custvalue.llm.chunks import chunk_encoder, slices, texts_of
from custvalue.llm.tasks import map_batches

#: Sequences that a task keeps open at once.
OPEN_SEQUENCES = 16_384
#: Documents that a task looks at together, longest first, and the ids these may hold.
WINDOW_DOCS = 8_192
WINDOW_IDS = 8_000_000

PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)


class BestFit:
    """Open sequences by free space; bit ``f`` of ``spaces`` says that one with ``f`` free
    places is open."""

    def __init__(self, capacity: int, most_open: int, first_id: int = 0) -> None:
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.spaces, self.open = 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        sequence = sequences.pop()
        self.open -= 1
        if not sequences:
            self.spaces ^= 1 << space
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the fullest open sequence that has room for it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open >= self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, placed in sequences of at most
    ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut; their first piece takes the remainder, so all
    others fill a sequence each.  A null or empty text is the end id alone; repeated rows are
    packed each; an empty table gives no rows.

    Each task packs its own input without a shuffle.  It leaves a few sequences partly filled,
    so input partitions should hold many sequences, as file splits of usual size do.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        fit = BestFit(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        for window in _windows(batches, encoder, end):
            yield from _placed(window, fit)

    return map_batches(docs.select("doc_id", "text"), pack, PIECE_SCHEMA)


def _windows(batches, encoder, end: bytes) -> Iterator[list[tuple[int, bytes]]]:
    window: list[tuple[int, bytes]] = []
    held = 0
    for part in slices(batches):
        for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts_of(part))):
            window.append((doc, ids + end))
            held += len(ids) // 4
            if len(window) >= WINDOW_DOCS or held >= WINDOW_IDS:
                yield window
                window, held = [], 0
    if window:
        yield window


def _placed(window: list[tuple[int, bytes]], fit: BestFit) -> Iterator[pa.RecordBatch]:
    pieces = []
    for doc, ids in window:
        total = len(ids) // 4
        start, length = 0, (total - 1) % fit.capacity + 1
        piece = 0
        while start < total:
            pieces.append((length, doc, piece, start, ids))
            start, length, piece = start + length, fit.capacity, piece + 1
    pieces.sort(key=lambda p: -p[0])
    for first in range(0, len(pieces), 1024):
        rows = [
            (doc, piece, start, length, ids[4 * start : 4 * (start + length)], *fit.place(length))
            for length, doc, piece, start, ids in pieces[first : first + 1024]
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES
        )


_NAMES = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
