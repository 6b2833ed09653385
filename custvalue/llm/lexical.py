"""Ranked lexical search that reads the texts themselves instead of an index of them.

One Aho-Corasick automaton holds the terms of all items, each with a blank on either side, so that it
meets whole terms only.  Two scans of the documents run through it: the first counts how many of them
hold each term, the second scores every document for every item and keeps the highest per task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custvalue.llm.blocks import first_ranks, numbers
from custvalue.llm.chunks import slices
from custvalue.llm.tasks import map_batches

#: Bytes of item texts that one automaton is made for; further ones need scans of their own.
ITEM_BYTES = 1_000_000
#: Counters (documents times terms or items) that a task holds at once.
COUNTERS = 4_000_000

#: Terms consist of ASCII letters and digits and all other characters beyond ASCII.
BLANKED = bytes(
    ord(c.lower()) if (c := chr(b)).isascii() and c.isalnum() or b > 127 else 32 for b in range(256)
)


def blanked(text: bytes | None) -> bytes:
    """A UTF-8 text with its terms in lower case (A to Z only) and blanks around them."""
    return b" %s " % (text or b"").translate(BLANKED)


class Terms:
    """The terms of some items and how often each item holds them."""

    def __init__(self, items: list[tuple[int, bytes | None]]) -> None:
        self.items = [i for i, _ in items]
        held = [Counter(blanked(text).split()) for _, text in items]
        self.terms = sorted(set().union(*held))
        place = {t: n for n, t in enumerate(self.terms)}
        uses = sorted((place[t], i, n) for i, h in enumerate(held) for t, n in h.items())
        self.term, self.item, self.times = np.array(uses, dtype=np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(self.term, np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        automaton.add_word("\n", len(self.terms))  # never met, but an automaton can't be empty
        for n, term in enumerate(self.terms):
            automaton.add_word(f" {term.decode('latin-1')} ", n)
        automaton.make_automaton()
        return automaton


def _occurrences(
    batches: Iterator[pa.RecordBatch], terms: Terms
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Documents with their numbers of terms, and of each term of ``terms``."""
    automaton, second, size = terms.automaton(), itemgetter(1), len(terms.terms)
    rows = max(1, COUNTERS // max(size, len(terms.items), 1))
    for batch in slices(batches):
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            texts = [blanked(t) for t in part.column("text").to_pylist()]
            found = np.zeros((len(texts), size), dtype=np.int64)
            lengths = np.zeros(len(texts), dtype=np.int64)
            for row, text in enumerate(texts):
                letters = np.frombuffer(text, np.uint8) != 32
                lengths[row] = np.count_nonzero(letters[1:] & ~letters[:-1])
                met = np.fromiter(map(second, automaton.iter(text.decode("latin-1"))), np.int64)
                found[row] = np.bincount(met, minlength=size)
            yield part, lengths, found


def _count(terms: Terms):
    """How many documents hold each term; under -1 how many hold any, under -2 all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, total = np.zeros(len(terms.terms), dtype=np.int64), 0, 0
        for _, lengths, found in _occurrences(batches, terms):
            held += (found > 0).sum(axis=0)
            filled += np.count_nonzero(lengths)
            total += int(lengths.sum())
        rows = [(-1, filled), (-2, total), *((n, int(held[n])) for n in np.flatnonzero(held).tolist())]
        yield from numbers(rows, ["term", "number"]).to_batches()

    return count


class Leaders:
    """The ``count`` highest scores of each item so far, equal ones by ascending document."""

    def __init__(self, items: int, count: int) -> None:
        self.count = count
        self.least = np.ones(items, dtype=np.int64)
        self.rows = np.empty((3, 0), dtype=np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Scores by document and item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        rows = np.hstack([self.rows, [item, docs[row], scores[row, item]]])
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.count]
        full = rows[:, place == self.count - 1]
        self.least[full[0]] = full[2]


def _score(terms: Terms, held: dict[int, int], count: int):
    filled, total = held.get(-1, 0), held.get(-2, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * filled + 2) / (2 * held.get(n, 0) + 1)))
         for n in range(len(terms.terms))], dtype=np.int64,
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(len(terms.items), count)
        for part, lengths, found in _occurrences(batches, terms):
            row, term = np.nonzero(found)
            times = found[row, term]
            length = 100 - 25 + 25 * lengths[row] * filled // max(total, 1)
            worth = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length))
            # Each term's worth goes to all items that hold it, as often as they do.
            uses = terms.starts[term + 1] - terms.starts[term]
            first = np.repeat(terms.starts[term] - np.cumsum(uses) + uses, uses)
            use = first + np.arange(len(first))
            scores = np.zeros((len(lengths), len(terms.items)), dtype=np.int64)
            np.add.at(scores, (np.repeat(row, uses), terms.item[use]), np.repeat(worth, uses) * terms.times[use])
            ids = part.column("doc_id")
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            leaders.add(ids.drop_null().to_numpy(), scores[known])
        items = np.array(terms.items, dtype=np.int64)
        rows = list(zip(items[leaders.rows[0]].tolist(), *leaders.rows[1:].tolist()))
        yield from numbers(rows, ["item_id", "doc_id", "score"]).to_batches()

    return score


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``count`` rows of ``docs`` (``doc_id``,
    ``text``) that score highest for each row of ``items`` (``item_id``, ``text``).

    Terms are runs of letters and digits, where all characters beyond ASCII count as letters and only A to Z
    are lower-cased.  A term weighs more the fewer documents hold it; what it adds to a score grows with
    its occurrences, ever more slowly, and less in long documents.  Equal scores are ordered by
    ``doc_id``; documents that share no term with an item are not returned for it.

    Null texts have no terms.  Documents without id count towards the weights but are not returned,
    and items without id are left out.  Repeated documents are all ranked.  Rows that repeat an
    ``item_id`` are one item with the terms of all their different texts.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").cast("binary").alias("text")
    )
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // ITEM_BYTES + 1
    scored = []
    for part in range(parts):
        terms = Terms(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect())
        counted = map_batches(texts, _count(terms), "term bigint, number bigint")
        held = dict(counted.groupBy("term").agg(F.sum("number")).collect())
        scored.append(map_batches(
            texts, _score(terms, held, count), "item_id bigint, doc_id bigint, score bigint"
        ))
    ranked = first_ranks(
        reduce(DataFrame.unionAll, scored), ["item_id"], count, F.desc("score"), F.asc("doc_id")
    )
    return ranked.select("item_id", "rank", "doc_id", "score")
