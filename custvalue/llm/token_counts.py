"""Token counts by byte-pair merging of many words at once in numpy arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.llm.chunks import CHUNK, UNCUT, Remembering, slices, texts_of
from custvalue.llm.tasks import map_batches

NO_RANK = np.iinfo(np.int64).max


class MergeCounter:
    """Counts the symbols that a byte-pair vocabulary leaves of each word.

    Words lie end to end in one array.  Every pass finds each word's lowest-ranked pair and
    merges all its occurrences in that word, until no word has a pair left.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        splits = spec["pre_tokenizer"]["pretokenizers"]
        model = spec["model"]
        if model["type"] != "BPE" or splits[0]["type"] != "Split" or not splits[0]["invert"]:
            raise ValueError("the tokenizer must match words by a pattern and merge byte pairs")
        self.word = regex.compile(splits[0]["pattern"]["Regex"])
        self.normalize = Tokenizer.from_str(tokenizer_json).normalizer.normalize_str
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + suffix] for c in letters])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs])
        merged = np.array([vocab[a + b] for a, b in pairs])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]
        self.known = Remembering()

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word."""
        counts = np.zeros(len(words), dtype=np.int64)
        if not words:
            return counts
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum(sizes) - 1
        symbol = self.inner[data]
        symbol[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(symbol):
            joined = np.append(owner[:-1] == owner[1:], False)
            key = symbol * self.width
            key[:-1] += symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(joined & (self.keys[at] == key), self.ranks[at], NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = lowest == NO_RANK
            done = starts[over[starts]]
            counts[owner[done]] = lengths[over[starts]]
            merge = (rank == lowest) & ~over
            # In a run such as "aaaa" neighbouring pairs overlap: take every other from the left.
            place = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge, -1, place))
            merge &= (place - run) % 2 == 1
            symbol = np.where(merge, self.merged[at], symbol)
            keep = ~over & ~np.append(False, merge[:-1])
            symbol, owner = symbol[keep], owner[keep]
        return counts

    def _learn(self, chunks: list[str]) -> None:
        words = [self.word.findall(self.normalize(c)) for c in chunks]
        left = iter(self.symbols([w.encode() for ws in words for w in ws]).tolist())
        self.known.learn(chunks, [sum(next(left) for _ in ws) for ws in words])

    def count(self, texts: list[str]) -> list[int]:
        """Tokens per text; a special token written in a text counts as that one token."""
        self.known.trim()
        special, chunked = [0] * len(texts), []
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):
                parts = self.special.split(text)
                special[i] = len(parts) - 1
            chunked.append([
                c for p in parts
                for c in ([p] if any(u in p for u in UNCUT) else CHUNK.findall(p))
            ])
        self._learn(self.known.unknown(set().union(*chunked)))
        get = self.known.__getitem__
        return [n + sum(map(get, c)) for n, c in zip(special, chunked)]


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte: itself if Latin-1
    prints it, else the next code point from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


@lru_cache(maxsize=2)
def merge_counter(tokenizer_json: str) -> MergeCounter:
    return MergeCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` per document.

    A null text counts as empty: no bytes, no tokens.  Repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merge_counter(tokenizer_json)
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"),
                 pa.array(counter.count(texts_of(part)), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    sized = docs.select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    counted = map_batches(sized, count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
