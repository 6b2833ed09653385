"""Cutting texts where no tokenizer joins across, so that repeated chunks are encoded once.

Both supported pre-tokenizer families start a new pre-token at the first white space after a
word, and between a letter or digit and a following ``.`` or ``,``.  Encoding the chunks one by
one therefore gives the ids of the whole text, and most chunks of a corpus repeat.  Still more do for
tokenizers that ignore case and white space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase
from struct import pack

import pyarrow as pa

CHUNK = re.compile(r"\s?[^\W_]++(?:(?=[.,])|\S*+)|\s*+\S++|\s++")
#: Characters after which the cuts may be wrong: separators that only Python calls white space,
#: and the letter whose lower case ends in a combining mark.  Texts with them stay whole.
UNCUT = ("\x1c", "\x1d", "\x1e", "\x1f", "\u0130")
#: Characters of chunks that a worker remembers (a few times as many bytes).
REMEMBERED = 8_000_000
SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small row ranges, which bounds what is decoded at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, an empty one for null."""
    return [t or "" for t in batch.column(column).to_pylist()]


class Remembering(dict):
    """Values per chunk.  Once the chunks grow past a bound, those not seen since the last time
    are forgotten."""

    def __init__(self) -> None:
        super().__init__()
        self.earlier: dict = {}
        self.characters = 0

    def unknown(self, chunks: set[str]) -> list[str]:
        """The chunks that have no value yet."""
        # Not by set operations with keys(), which go through everything that is remembered.
        new = [c for c in chunks if c not in self]
        again = [c for c in new if c in self.earlier]
        self.learn(again, [self.earlier[c] for c in again])
        return [c for c in new if c not in self.earlier]

    def learn(self, chunks: list[str], values: list) -> None:
        self.update(zip(chunks, values))
        self.characters += sum(map(len, chunks)) + 8 * len(chunks)

    def trim(self) -> None:
        if self.characters > REMEMBERED:
            self.earlier = dict(self)
            self.clear()
            self.characters = 0


class ChunkEncoder:
    """Token ids by the ``tokenizers`` library, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task owns one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [*UNCUT, *(t.content for t in added)]
        self.known = Remembering()
        # Whether all white space counts as one blank between words, and capitals as small letters.
        blanks = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in UNCUT)
        plain, odd = f"x {ascii_lowercase} x", f" x{blanks}{ascii_uppercase}{blanks}x{blanks}"
        self.bare = self._ids([plain]) == self._ids([odd])

    def _chunks(self, text: str) -> list[str]:
        # Bytes lower A to Z only, which every tokenizer does alike.
        return text.encode().lower().decode().split() if self.bare else CHUNK.findall(text)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def encode(self, texts: list[str]) -> list[bytes]:
        self.known.trim()
        chunked = [
            None if any(s in t for s in self.whole) else self._chunks(t)
            for t in texts
        ]
        new = self.known.unknown(set().union(*(c for c in chunked if c is not None)))
        self.known.learn(new, self._ids(new))
        get = self.known.__getitem__
        return [
            self._ids([t])[0] if c is None else b"".join(map(get, c))
            for t, c in zip(texts, chunked)
        ]


@lru_cache(maxsize=2)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per tokenizer and Python worker."""
    return ChunkEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read where the job starts and sent along with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
