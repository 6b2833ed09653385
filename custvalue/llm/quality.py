"""Text quality by learned subword vectors.

A word is the mean of the vectors of its hashed parts: the whole word and its character n-grams.
A document is the mean of its words, and a softmax over that mean gives the label.  Words that
repeat the one before count as a mark of their own, so that stuck text is seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from custvalue.llm.chunks import Remembering, slices, texts_of
from custvalue.llm.labelled import keep_scored, score_texts, training_sample
from custvalue.llm.tasks import map_batches

#: Labelled documents that a model learns from at most, half of them of each label where there
#: are enough, and the distinct subwords taken of each.
TRAINING_DOCS = 4_000
TRAINING_FEATURES = 4_096
BUCKETS = 1 << 17
DIMENSIONS = 8
STEPS = 16_000
RATE = 2.0

WORD = re.compile(r"\w+|[^\w\s]+")
REPEATED = "\n"  # stands for a word that repeats the one before; no word holds it


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of their n-grams of 3 and 4 characters, with marked ends, and for each
    bucket the place of its word."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, marked), np.int64, len(words)))
    hashes = [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))]
    owners = [np.arange(len(words))]
    for n in (3, 4):
        places = max(0, len(codes) - n + 1)
        value = np.full(places, n, dtype=np.uint64)
        for k in range(n):
            value = (value ^ codes[k : k + places]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        inside = owner[:places] == owner[n - 1 : n - 1 + places]
        hashes.append(value[inside])
        owners.append(owner[:places][inside])
    return (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def words_of(text: str) -> list[str]:
    """Words and runs of signs; a repeated word is followed by a mark."""
    words = WORD.findall(text)
    return words + [REPEATED] * sum(map(eq, words, words[1:]))


@dataclass
class SubwordModel:
    """``vectors`` of all buckets, and ``weights`` and ``bias`` of the two labels."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def raw(self) -> list[bytes]:
        return [a.astype(np.float32).tobytes() for a in (self.vectors, self.weights, self.bias)]

    def parts(self) -> tuple[np.ndarray, float]:
        """What each bucket adds to the log odds of label 1, and what every document has."""
        return self.vectors @ (self.weights[1] - self.weights[0]), float(self.bias[1] - self.bias[0])


def features_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A document's buckets with their weights in its mean, the heaviest ones."""
    counts = Counter(words)
    buckets, owner = subwords(list(counts))
    share = np.fromiter(counts.values(), np.float64, len(counts)) / max(1, len(words))
    share /= np.bincount(owner, minlength=len(counts))
    distinct, place = np.unique(buckets, return_inverse=True)
    weights = np.bincount(place, share[owner], len(distinct))
    heaviest = np.argsort(-weights, kind="stable")[:TRAINING_FEATURES]
    return distinct[heaviest], weights[heaviest]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document as weighted buckets."""
    for part in slices(batches):
        rows = []
        for text in texts_of(part):
            rows.append(features_of(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("label"),
             pa.array([b.astype("<i4").tobytes() for b, _ in rows], pa.binary()),
             pa.array([w.astype("<f4").tobytes() for _, w in rows], pa.binary())],
            names=["doc_id", "label", "buckets", "weights"],
        )


def train_quality(docs: DataFrame, labels: DataFrame, label: str, seed: int = 7) -> SubwordModel:
    """Learn the 0 or 1 in column ``label`` of ``labels`` (by ``doc_id``) from texts of ``docs``.

    At most ``TRAINING_DOCS`` documents are used.  With a single label or none, the model answers
    with the share of label 1 that it saw (one half for none).
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [tuple(r.values()) for batch in batches for r in batch.to_pylist()]
        model = fit_subwords([
            (np.frombuffer(buckets, "<i4"), np.frombuffer(weights, "<f4"), label)
            for _, label, buckets, weights in sorted(rows) if buckets
        ], seed)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p], pa.binary()) for p in model.raw()], names=["vectors", "weights", "bias"]
        )

    sample = training_sample(docs, labels, label, TRAINING_DOCS // 2)
    features = map_batches(
        sample, _features, "doc_id bigint, label int, buckets binary, weights binary"
    )
    # The sample is bounded, so one task can learn from all of it.
    fitted = map_batches(
        features.repartition(1), fit, "vectors binary, weights binary, bias binary"
    ).first()
    vectors, weights, bias = (
        np.frombuffer(bytes(v), np.float32) for v in (fitted or fit_subwords([], seed).raw())
    )
    return SubwordModel(vectors.reshape(-1, DIMENSIONS), weights.reshape(2, -1), bias)


def fit_subwords(docs: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> SubwordModel:
    """Stochastic gradient descent over documents given as buckets, weights and label."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((2, DIMENSIONS), dtype=np.float32)
    bias = np.zeros(2, dtype=np.float32)
    ones = sum(label for _, _, label in docs)
    if ones in (0, len(docs)):
        bias[1] = np.log((ones + 1) / (len(docs) - ones + 1))
        return SubwordModel(vectors, weights, bias)
    # Documents count so that both labels weigh the same.
    share = np.array([len(docs) / 2 / (len(docs) - ones), len(docs) / 2 / ones])
    epochs = -(-STEPS // len(docs))
    steps, step = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            buckets, weight, label = docs[i]
            mean = weight @ vectors[buckets]
            logits = weights @ mean + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            error *= np.float32(RATE * share[label] * (1 - step / steps))
            back = error @ weights
            weights -= np.outer(error, mean)
            bias -= error * np.float32(0.1)
            vectors[buckets] -= np.outer(weight, back)
            step += 1
    return SubwordModel(vectors, weights, bias)


def _scorer(model: SubwordModel) -> Callable[[list[str]], np.ndarray]:
    """Scores of texts; what a word adds is worked out once per task."""
    part_of, base = model.parts()
    known = Remembering()

    def score(texts: list[str]) -> np.ndarray:
        known.trim()
        split = [words_of(t) for t in texts]
        new = known.unknown(set().union(*split))
        buckets, owner = subwords(new)
        sums = np.bincount(owner, part_of[buckets], len(new))
        known.learn(new, (sums / np.bincount(owner, minlength=len(new))).tolist())
        odds = np.array([sum(map(known.__getitem__, w)) / max(1, len(w)) for w in split])
        return 1 / (1 + np.exp(-np.clip(odds + base, -500, 500)))

    return score


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``predicted`` of every document.

    Whole texts are read.  Null, empty and blank texts have no words and get what the model gives
    a document without any; repeated rows are scored each.
    """
    return score_texts(docs, lambda: _scorer(model))


def keep_good(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """The documents, with all their columns, that label 1 is likelier for."""
    return keep_scored(docs, lambda: _scorer(model), lambda scores: scores >= 0.5)
