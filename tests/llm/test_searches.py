"""Exact searches against plain versions of them, on small rows made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from custvalue.llm import blocks, lexical
from custvalue.llm.impacts import ImpactIndex, search_nearest
from custvalue.llm.lexical import rank_documents
from custvalue.llm.negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, size string, parts int, is_query string"


def vectors(seed=3, count=300, size=5):
    """Random vectors with ties, equal ones, and odd ones that take no part."""
    rnd = random.Random(seed)
    made = [[rnd.randrange(-3, 4) / 4 for _ in range(size)] for _ in range(count)]
    made[count // 3 : count // 2] = [made[0]] * (count // 2 - count // 3)
    rows = [(i, v, rnd.randrange(3)) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * size, [math.nan] * size, [math.inf] + [1.0] * (size - 1),
           [None] + [1.0] * (size - 1), [1.0], [-2.0]]
    rows += [(count + i, v, 1) for i, v in enumerate(odd)]
    rows += [(count + 50, made[0], None), (None, made[1], 1), rows[10], rows[20]]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)


def whole(rows, scale, labelled=False):
    """Usable rows by id, with components as whole numbers."""
    return {
        i: (np.array([math.floor(x * scale) for x in v], dtype=object), label)
        for i, v, label in rows
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
        and not (labelled and label is None)
    }


def ordered(known, query):
    """Scores of all vectors of the query's length, best first."""
    v = known[query][0]
    scored = [(-int(w @ v), i) for i, (w, _) in known.items() if len(w) == len(v)]
    return [(i, -s) for s, i in sorted(scored)]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", 100)
    monkeypatch.setattr(blocks, "GROUP", 20)


def test_nearest_vectors_equal_a_full_comparison(spark, small_blocks):
    rows = vectors()
    known = whole(rows, 16)
    expected = [
        (q, rank, i, s)
        for q in known if q % 7 == 0
        for rank, (i, s) in enumerate([x for x in ordered(known, q) if x[0] != q][:4], 1)
    ]
    found = search_nearest(table(spark, rows), F.col("vec_id") % 7 == 0, scale=16, count=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert search_nearest(table(spark, []), F.lit(True)).count() == 0


def test_hard_negatives_equal_a_full_comparison(spark, small_blocks):
    rows = vectors(seed=4)
    known = whole(rows, 16, labelled=True)
    expected = []
    for a in (a for a in known if a % 5 == 0):
        others = [(i, s, known[i][1] == known[a][1]) for i, s in ordered(known, a) if i != a]
        for p, top in [(i, s) for i, s, same in others if same][:3]:
            hard = [(i, s) for i, s, same in others if not same and 50 * top <= 100 * s <= 95 * top]
            expected += [(a, p, rank, i, top, s) for rank, (i, s) in enumerate(hard[:2], 1)]
    found = mine_hard_negatives(
        table(spark, rows), F.col("vec_id") % 5 == 0, scale=16, positives=3, negatives=2
    )
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert mine_hard_negatives(table(spark, []), F.lit(True)).count() == 0


def test_searches_stop_early_and_stay_exact_with_large_numbers():
    rnd = np.random.default_rng(1)
    for top in (100, 2**29):
        parts = rnd.integers(-top, top, size=(3000, 3))
        lists, index = SortedLists(parts), ImpactIndex(parts)
        scored = []
        product = lists.products.with_vector
        lists.products.with_vector = lambda v, r: scored.append(len(r)) or product(v, r)
        nobody = np.zeros(3000, dtype=bool)
        for vector in parts[:20]:
            scores = parts @ vector
            best = np.lexsort((np.arange(3000), -scores))[:7]
            low = np.array([scores[best[-1]]])
            assert (lists.best(vector, ~nobody, low, low * 0 + 2**62, 7)[0][0] == best).all()
            assert (index.best(vector, nobody, 7)[0] == best).all()
        assert sum(scored) < 0.7 * 20 * 3000


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs, items, count):
    held = [(i, terms(t)) for i, t in docs]
    filled = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    number = Counter(t for _, c in held for t in c)
    for item, text in items:
        scores = []
        for doc, c in held:
            length = 75 + 25 * sum(c.values()) * filled // max(total, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * filled + 2) / (2 * number[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 12 * length))
                for t, n in terms(text).items() if t in c
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:count], 1))


def test_ranked_documents_equal_a_full_scoring(spark, monkeypatch):
    rnd = random.Random(5)
    words = ["a", "ab", "abc", "B", "Éa", "éa", "x1", "über", "中文", "a_b", "it's", "İ"]
    texts = [" ".join(rnd.choices(words, k=rnd.randrange(1, 30))) for _ in range(150)]
    texts += [None, "", "  ", ".,;", "abc" * 2000, "ab " * 5000, "a b\x00c", texts[0], texts[0]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "abc x1"), (3, texts[3])]
    items = [(1, "ab AB abc, x1!"), (2, None), (3, "nowhere"), (4, "über 中文 Éa éa"), (5, "a a_b it's")]
    monkeypatch.setattr(lexical, "ITEM_BYTES", 20)  # several automata
    monkeypatch.setattr(lexical, "COUNTERS", 100)
    make = lambda rows, name: spark.createDataFrame(
        [(*r, 1, "x") for r in rows], f"{name} bigint, text string, score int, rank string"
    ).repartition(4)
    found = rank_documents(make(docs, "doc_id"), make(items + items[:1], "item_id"), count=6)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 6))
    assert rank_documents(make([], "doc_id"), make(items, "item_id")).count() == 0
    assert rank_documents(make(docs, "doc_id"), make([], "item_id")).count() == 0
