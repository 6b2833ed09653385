"""Stages of the corpus pipeline on odd rows made up here."""

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id bigint, text string, n_chars int, kept string, found int, spans string, row int"


def words(seed, count):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randrange(3, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def make(spark):
    def documents(*rows):
        filled = [(i, t, len(t or ""), "k", 1, None, 7) for i, t in rows]
        return spark.createDataFrame(filled, SCHEMA).repartition(3)

    return documents


def test_one_document_of_every_group_stays(spark, make):
    a, b, c, d = (words(n, 120) for n in range(4))
    docs = make((1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (4, d), (4, d + " more"), (5, None))
    kept = cp.drop_near_copies(spark, docs, "")
    assert kept.schema == docs.schema
    rows = [(r.text or "").replace(" more", "") for r in kept.collect()]
    assert sorted(rows) == sorted([a, b, c, d, ""])
    assert cp.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_shared_passages_are_cut_whatever_the_ids(spark, make):
    shared = words(9, 60)
    own = [words(n, 80) for n in range(20, 24)]
    docs = make((1, f"{own[0]} {shared}"), (1, own[1]), (None, f"{shared} {own[2]}"), (None, own[3]), (3, None))
    cut = cp.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns and [f.dataType for f in cut.schema] == [f.dataType for f in docs.schema]
    rows = cut.collect()
    assert sorted(r.text.strip() for r in rows) == sorted([*own, ""])
    assert all(r.n_chars == len(r.text) and (r.kept, r.found, r.row) == ("k", 1, 7) for r in rows)
    assert cp.cut_repeated_passages(spark, docs.limit(0), "").count() == 0
