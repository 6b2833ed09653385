"""Toxic passages by how well two dictionaries compress them.

Both dictionaries hold the same ordinary text.  The one for ordinary text adds more of it, the
one for toxic text adds passages of toxic documents that are rare elsewhere: words, beginnings of
words and phrases.  A window of a text that compresses better with the second is toxic to the
degree of the bytes it saves, and what all windows of a document save is compared with thresholds
calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from custvalue.llm.chunks import slices, texts_of
from custvalue.llm.labelled import keep_scored, score_texts, training_sample
from custvalue.llm.tasks import map_batches
from custvalue.plans.workspace import materialize, temporary_tables

#: Labelled documents to learn from at most, half of them of each label where there are enough.
TRAINING_DOCS = 5_000
DICTIONARY_BYTES = 2_048
#: Text of the dictionaries put before each window, so that a short one is compressed at all.
LEAD_BYTES = 64
WINDOW_WORDS = 4
#: Only matches of whole words with their blanks count, and savings above what chance gives.
SHORTEST_MATCH = 6
CHANCE_BYTES = 2
LEVELS = 32
CALIBRATION_TASKS = 16
#: Slots that short strings are counted in, how many times as frequent a string must be in toxic
#: documents, and how many strings may be expected to pass for such by chance.
SLOT_BITS = 24
TIMES = 2
MISTAKEN = 0.05
#: Bytes of a word, its blank included, that belong to the word beside it.
TOUCHED = 4
#: Bytes kept of a word after the string that tells: the rest is an ending that others share.
TAIL = 1

WORD = re.compile(r"\w+")


def windows(text: str) -> list[bytes]:
    words = WORD.findall(text.lower())
    return [
        " ".join(words[i : i + WINDOW_WORDS]).encode() + b" "
        for i in range(0, len(words), WINDOW_WORDS)
    ]


@dataclass
class ToxicityModel:
    """``chances[s]``: how likely a document that saves ``s`` bytes is toxic."""

    ordinary: bytes
    toxic: bytes
    lead: bytes
    chances: np.ndarray


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, strategy=zstandard.STRATEGY_LAZY2, min_match=SHORTEST_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)


class Savings:
    """Bytes that the windows of a text save with the toxic dictionary, beyond chance."""

    def __init__(self, ordinary: bytes, toxic: bytes, lead: bytes) -> None:
        self.plain = _compressor(ordinary).compress
        self.toxic = _compressor(toxic).compress
        self.lead = lead

    def __call__(self, text: str) -> int:
        total, plain, toxic, lead = 0, self.plain, self.toxic, self.lead
        for window in windows(text):
            window = lead + window
            saved = len(plain(window)) - len(toxic(window))
            if saved > CHANCE_BYTES:
                total += saved - CHANCE_BYTES
        return min(total, LEVELS - 1)


def _grams(text: bytes) -> np.ndarray:
    """Hashes of all strings of ``SHORTEST_MATCH`` bytes."""
    places = max(0, len(text) - SHORTEST_MATCH + 1)
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    value = np.zeros(places, dtype=np.uint64)
    for i in range(SHORTEST_MATCH):
        value = value << np.uint64(8) | raw[i : i + places]
    value *= np.uint64(0x9E3779B97F4A7C15)
    return (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _slots(grams: np.ndarray) -> np.ndarray:
    return grams >> np.uint64(64 - SLOT_BITS)


class Evidence:
    """In how many toxic and ordinary documents each short string occurs.

    Copies add nothing: a document is one if most of its sampled places were seen before.
    """

    def __init__(self) -> None:
        self.documents = np.zeros((2, 1 << SLOT_BITS), dtype=np.uint16)
        self.seen = np.zeros((2, 1 << SLOT_BITS), dtype=bool)

    def add(self, text: bytes, label: int) -> None:
        grams = _grams(text)
        # A place is a string with the one after it; those to look at are chosen by content.
        places = _slots(grams[:-SHORTEST_MATCH] * np.uint64(31) + grams[SHORTEST_MATCH:])
        places = np.unique(places[grams[:-SHORTEST_MATCH] % np.uint64(8) == 0])
        known = self.seen[label, places]
        if len(places) and 2 * known.sum() > len(places):
            return
        self.seen[label, places] = True
        self.documents[label, np.unique(_slots(grams))] += 1

    def telling(self) -> np.ndarray:
        """By slot, which strings are more than ``TIMES`` as frequent in toxic documents.

        Each has to be so by a bound (Chernoff's) on the chance of its own counts, under which
        ``MISTAKEN`` strings in all are expected to pass wrongly; how clear others are plays no part.
        """
        zeros, ones = self.documents
        fair = TIMES * ones.sum(dtype=np.int64) / max(1, TIMES * ones.sum(dtype=np.int64) + zeros.sum(dtype=np.int64))
        found = np.zeros(len(ones), dtype=bool)
        at = np.flatnonzero(ones)
        if not len(at) or fair == 1:
            return found
        a, b = ones[at].astype(np.float64), zeros[at].astype(np.float64)
        share = a / (a + b)
        distance = a * np.log(share / fair) + b * np.log(np.maximum(1 - share, 1e-300) / (1 - fair))
        found[at] = (share > fair) & (distance > np.log(len(at) / MISTAKEN))
        return found


def telling_strings(texts: Iterable[bytes], telling: np.ndarray) -> np.ndarray:
    """Hashes of the strings that telling slots stand for: the most frequent one of each."""
    found: Counter[int] = Counter()
    for text in texts:
        grams = np.unique(_grams(text))
        found.update(grams[telling[_slots(grams)]].tolist())
    best = {g >> (64 - SLOT_BITS): g for g, _ in reversed(found.most_common())}
    return np.array(sorted(best.values()), dtype=np.uint64)


def toxic_passages(texts: Iterable[bytes], telling: np.ndarray) -> list[bytes]:
    """The passages of toxic texts that hold telling strings, the most frequent ones first, without
    those that hold another or add no such string to the others.

    A word that telling strings only touch at its edge is left out, unless that edge is what sets
    the passage apart.
    """
    found: Counter[bytes] = Counter()
    strings: dict[bytes, set[int]] = {}  # with those that reach into the words around
    for text in texts:
        grams = _grams(text)
        at = np.flatnonzero(np.isin(grams, telling))
        # Strings that touch belong to one passage.
        turns = np.flatnonzero(np.diff(at) > SHORTEST_MATCH)
        begins, ends = at[np.append(0, turns + 1)[: len(at)]], at[np.append(turns, -1)[: len(at)]]
        for begin, end in zip(begins.tolist(), (ends + SHORTEST_MATCH).tolist()):
            first, last = text.rfind(b" ", 0, begin + 1) + 1, text.find(b" ", end - 1) + 1
            last = min(last, end + TAIL)
            edges = first, last
            second, before = text.find(b" ", begin, end) + 1, text.rfind(b" ", begin, end) + 1
            if first < begin and 0 < second < end and second - begin <= TOUCHED:
                first, edges = second, (begin, edges[1])
            if last > end and first < before and end - before < TOUCHED:
                last, edges = before, (edges[0], end)
            inner = text[first:last]
            apart = np.isin(_grams(b" " + inner), telling).any()
            passage = inner if apart else text[slice(*edges)]
            found[passage] += 1
            own = at[(at >= begin) & (at < end)]
            strings.setdefault(passage, set()).update(grams[own].tolist())
    passages: list[bytes] = []
    held: set[int] = set()
    for passage in sorted(found, key=lambda p: (-found[p], p)):
        if not strings[passage] <= held:
            if not any(b" " + p in b" " + passage for p in passages):
                passages.append(passage)
            held |= strings[passage]
    return passages


def fit_dictionaries(rows: list[tuple[str, int]], seed: int = 7) -> tuple[bytes, bytes, bytes]:
    """The ordinary and the toxic dictionary and the lead, from texts with their labels."""
    evidence = Evidence()
    for text, label in rows:
        evidence.add(b"".join(windows(text)), label)
    toxic = [b"".join(windows(t)) for t, label in rows if label == 1]
    passages = toxic_passages(toxic, telling_strings(toxic, evidence.telling()))
    ordinary = sorted(t for t, label in rows if label == 0)
    rng = np.random.default_rng(seed)
    pool = [w for t in ordinary[:: max(1, len(ordinary) // 500)] for w in windows(t)]
    # The most frequent passages stand last, where they cost least to refer to.
    marked = b"".join(reversed(passages)) * 2
    size = DICTIONARY_BYTES + len(marked)
    text = b"".join(pool[i] for i in rng.permutation(len(pool))[:size]) or b" "
    base, more = text[:DICTIONARY_BYTES] + b" ", text[DICTIONARY_BYTES:size]
    return more + base, marked + base, base[-LEAD_BYTES:]


def _rising(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Share of ones per level, pooled with neighbours until it never falls, each pool as if it
    had seen one more document of either label."""
    pools: list[list[float]] = []
    for one, zero in zip(ones, zeros):
        pools.append([one, zero, 1])
        while len(pools) > 1:
            (a, b, n), (c, d, m) = pools[-2:]
            if a + b and c + d and a / (a + b) < c / (c + d):
                break
            pools[-2:] = [[a + c, b + d, n + m]]
    return np.repeat([(a + 1) / (a + b + 2) for a, b, _ in pools], [int(n) for _, _, n in pools])


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str) -> ToxicityModel:
    """Learn the 0 or 1 in column ``label`` of ``labels`` (by ``doc_id``) from texts of ``docs``.

    At most ``TRAINING_DOCS`` documents are used, with their whole texts.  Without any of one label,
    every document gets the share of label 1 that was seen (one half for none).
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            row for part in batches
            for row in zip(part.column("doc_id").to_pylist(), texts_of(part), part.column("label").to_pylist())
        )
        found = fit_dictionaries([(text, label) for _, text, label in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([d], pa.binary()) for d in found], names=["ordinary", "toxic", "lead"]
        )

    def saved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(*dictionaries)
        for part in slices(batches):
            found = pa.array([savings(t) for t in texts_of(part)], pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("label"), found], names=["label", "saved"])

    seen = np.zeros((2, LEVELS))
    with temporary_tables(docs.sparkSession):
        sample = materialize(training_sample(docs, labels, label, TRAINING_DOCS // 2), "toxicity-sample")
        # The sample is bounded, so one task can learn from all of it.
        fitted = map_batches(
            sample.repartition(1), fit, "ordinary binary, toxic binary, lead binary"
        ).first()
        dictionaries = [bytes(d) for d in fitted or fit_dictionaries([])]
        spread = sample.repartition(CALIBRATION_TASKS, "doc_id")
        for row in map_batches(spread, saved, "label int, saved int").groupBy("label", "saved").count().collect():
            seen[row.label, row.saved] = row["count"]
    return ToxicityModel(*dictionaries, _rising(seen[1], seen[0]))


def _scorer(model: ToxicityModel) -> Callable[[list[str]], np.ndarray]:
    savings = Savings(model.ordinary, model.toxic, model.lead)
    return lambda texts: np.array([model.chances[savings(t)] for t in texts], dtype=np.float64)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``predicted`` of every document.

    All windows of a text are read.  Null and empty texts have none and get the chance of a
    document that saves nothing; repeated rows are scored each.
    """
    return score_texts(docs, lambda: _scorer(model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents, with all their columns, that label 0 is likelier for."""
    return keep_scored(docs, lambda: _scorer(model), lambda scores: scores < 0.5)
