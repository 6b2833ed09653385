"""Encoding and decoding with a SentencePiece vocabulary of merged pieces.

The best segmentation of a prefix ends in exactly one piece.  Reading left to right, the piece
that ends at a position is the one which the pieces before it can stand next to, so each position
needs a single back pointer, and only those of the last few characters (the longest piece) can
still take part.  Once the paths from all of them meet, what lies before is final.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from custvalue.llm.chunks import Remembering, slices, texts_of
from custvalue.llm.tasks import map_batches

SPACE = "▁"  # stands for a blank inside pieces


class PieceCodec:
    """Ids of texts under one model, equal to those of the ``sentencepiece`` library.

    The model must leave texts as they are but for a leading blank, merge pieces by score and
    spell unknown characters in bytes.
    """

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.pieces = [sp.id_to_piece(i) for i in ids]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary can't spell unknown characters in bytes")
        byte_of = {i: b for b, i in self.byte_ids.items()}
        self.spelled = [
            bytes([byte_of[i]]) if i in byte_of
            else b"" if sp.is_control(i) else self.pieces[i].replace(SPACE, " ").encode()
            for i in ids
        ]
        special = lambda i: sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i)
        self.ids = {self.pieces[i]: i for i in ids if not special(i)}
        self.score = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: Lengths of the pieces that end in three given characters, or else in two, longest first.
        self.lengths: dict[str, list[int]] = {}
        for size, end in sorted({(len(p), p[-3:]) for p in self.ids if len(p) > 1}, reverse=True):
            self.lengths.setdefault(end, []).append(size)
        for end, sizes in self.lengths.items():
            sizes += [2, 1] if len(end) == 3 and end[1:] in self.ids else [1]
        # Blanks only begin pieces or fill them, so no piece reaches from a word into the next.
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that span words")
        self.fits: dict[tuple[str, str], bool] = {}
        self.known = Remembering()

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging, best score first."""
        parts = list(text)
        while True:
            scores = [self.score.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                return parts
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stand_together(self, left: str, right: str) -> bool:
        if len(self.fits) > 1_000_000:
            self.fits.clear()
        fits = self.fits[left, right] = self._merged(left + right) == [left, right]
        return fits

    def segment(self, text: str) -> Iterator[str]:
        """The pieces of ``text`` in order, each given out as soon as it is certain."""
        ids, known, lengths, single = self.ids, self.fits.get, self.lengths.get, [1]
        ending = [""]  # ending[i]: the piece that ends before position base + i
        base, full = 0, min(4 * self.longest, len(text))
        for end in range(1, len(text) + 1):
            for size in lengths(text[end - 3 : end]) or lengths(text[end - 2 : end], single):
                start = end - size
                if start < base:
                    continue
                piece = text[start:end]
                if size == 1 or piece in ids:
                    left = ending[start - base]
                    fits = known((left, piece)) if left else True
                    if fits or fits is None and self._stand_together(left, piece):
                        ending.append(piece)
                        break
            if end == full:
                alive = {end} if end == len(text) else set(range(end - self.longest + 1, end + 1))
                while len(alive) > 1:  # follow the paths back until they meet
                    last = max(alive)
                    alive.remove(last)
                    alive.add(last - len(ending[last - base]))
                meet, certain = alive.pop(), []
                at = meet
                while at > base:
                    certain.append(ending[at - base])
                    at -= len(certain[-1])
                yield from reversed(certain)
                # The piece before the meeting point stays as the left neighbour of the next.
                ending = [certain[0] if certain else ending[0], *ending[meet - base + 1 :]]
                base, full = meet, min(max(meet, end - self.longest) + 4 * self.longest, len(text))

    def _ids_of(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in self.segment(chunk):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        self.known.trim()
        chunked = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = self.known.unknown(set().union(*chunked))
        self.known.learn(new, [self._ids_of(c) for c in new])
        return [b"".join(map(self.known.__getitem__, c)) for c in chunked]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; byte pieces that form no character become U+FFFD."""
        parts = map(self.spelled.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(parts).decode("utf-8", "replace").removeprefix(" ")


#: Blanks and the word after them: no piece reaches over the cut before a blank.
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    A null or empty text has no ids; repeated rows are encoded each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for part in slices(batches):
            ids = codec.encode(texts_of(part))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), encode, schema)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to ``doc_id``, ``n_tokens`` and ``ids``; null ids give
    an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for part in slices(batches):
            texts = [codec.decode(i or b"") for i in part.column("ids").to_pylist()]
            yield part.append_column("text", pa.array(texts, pa.string()))

    schema = "doc_id bigint, n_tokens bigint, ids binary, text string"
    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), decode, schema)
