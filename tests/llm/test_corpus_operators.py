"""Corpus operators against plain versions of what they compute, on small texts made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from custvalue.llm.chunks import read_tokenizer
from custvalue.llm.components import connected_components
from custvalue.llm.embeddings import group_near_vectors, link_vectors
from custvalue.llm.fingerprints import RUN_WORDS, anchors, firsts, likeness, match_edited, shared_passages
from custvalue.llm.packing import BestFit, pack_documents
from custvalue.llm.pieces import decode_pieces, encode_pieces
from custvalue.llm.quality import BUCKETS, keep_good, score_quality, subwords, train_quality, words_of
from custvalue.llm.repeats import remove_repeats
from custvalue.llm.simhash import group_near_copies, simhash
from custvalue.llm.suffixes import suffix_array
from custvalue.llm.token_counts import count_tokens
from custvalue.llm.token_files import read_token_files, write_token_files
from custvalue.llm.toxicity import Savings, drop_toxic, score_toxicity, train_toxicity
from custvalue.plans.workspace import materialize

ODD = [
    None, "", " ", "\n\n", "a", "a" * 3000, "Same text, twice.", "Same text, twice.", "İ. x\x1cy",
    "é̀ ñandú 中文字 😀", "before <|endoftext|> after", "a  b   c\td ", "word " * 2500, "it's 12,5 %!!",
]


def texts(seed=1, count=60):
    """Odd texts and random ones, some of them copies with a few words changed."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randrange(1, 9))) for _ in range(300)]
    made = [" ".join(rnd.choices(words, k=rnd.randrange(5, 400))) for _ in range(count)]
    for text in made[: count // 3]:
        copied = text.split(" ")
        copied[rnd.randrange(len(copied))] = "changed"
        made.append(" ".join(copied))
    return ODD + made


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names operators use themselves."""
    rows = [(i * 3, t, "x", i) for i, t in enumerate(texts())]
    schema = "doc_id bigint, text string, ids string, label int"
    return spark.createDataFrame(rows, schema).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, values):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    return [e.ids for e in t.encode_batch([v or "" for v in values], add_special_tokens=False)]


def test_packing_places_all_ids_without_gaps(docs, no_docs):
    spec = read_tokenizer(tokenizer("byte_bpe_50k.json"))
    rows = pack_documents(docs, spec, capacity=256).collect()
    pieces, places = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, bytes(r.ids)))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in enumerate(library_ids("byte_bpe_50k.json", texts())):
        found = sorted(pieces[i * 3])
        assert b"".join(p[3] for p in found) == np.array([*ids, 0], dtype="<u4").tobytes()
        assert [p[1] for p in found] == list(np.cumsum([0, *(p[2] for p in found)])[:-1])
        assert len(found) == -(-(len(ids) + 1) // 256)
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert pack_documents(no_docs, spec).count() == 0


def test_best_fit_takes_the_fullest_that_has_room_and_closes_the_fullest():
    fit = BestFit(10, most_open=2)
    assert [fit.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [fit.place(n) for n in (5, 8, 6, 2)] == [(2, 0), (3, 0), (4, 0), (4, 6)]


def test_token_files_return_what_was_written(spark, docs, no_docs, scratch):
    spec = read_tokenizer(tokenizer("word_bpe_49k.json"))
    write_token_files(docs, f"{scratch}/all", spec, end_id=1)
    rows, start = by_id(read_token_files(spark, f"{scratch}/all")), 0
    for i, ids in enumerate(library_ids("word_bpe_49k.json", texts())):
        r = rows[i * 3]
        assert (r.start, r.n_tokens) == (start, len(ids) + 1)
        assert bytes(r.ids) == np.array([*ids, 1], dtype="<u4").tobytes()
        start += len(ids) + 1
    some = by_id(read_token_files(spark, f"{scratch}/all", doc_ids=[12, 18, 999]))
    assert some == {i: rows[i] for i in (12, 18)}
    write_token_files(no_docs, f"{scratch}/none", spec)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_token_counts_equal_the_library(docs, no_docs):
    spec = read_tokenizer(tokenizer("word_bpe_49k.json"))
    rows = by_id(count_tokens(docs, spec, limit=300))
    for i, (text, ids) in enumerate(zip(texts(), library_ids("word_bpe_49k.json", texts()))):
        expected = (len((text or "").encode()), len(ids), len(ids) > 300)
        assert tuple(rows[i * 3])[1:] == expected, text
    assert count_tokens(no_docs, spec).count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(docs, no_docs):
    import sentencepiece

    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = by_id(decode_pieces(encode_pieces(docs, model), model))
    for i, text in enumerate(texts()):
        ids = np.frombuffer(bytes(rows[i * 3].ids), "<u4").tolist()
        assert ids == library.encode(text or "")
        assert rows[i * 3].text == (text or "")
    assert decode_pieces(encode_pieces(no_docs, model), model).count() == 0


def components_of(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    expected = components_of({n for p in links for n in p} - {5}, links[:-1])
    assert dict(map(tuple, found.collect())) == expected


def test_near_copies_link_within_the_distance(docs, no_docs):
    rows = by_id(group_near_copies(docs, words_per_shingle=4, distance=4))
    prints = {i * 3: simhash(t or "", 4) for i, t in enumerate(texts())}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in rows.items()} == components_of(prints, near)
    assert len({r.component_id for r in rows.values()}) < len(rows)
    assert group_near_copies(no_docs).count() == 0


def test_simhash_counts_bits_of_all_shingles():
    words = ["b", "c", "d", "b", "c", "d", "b", "É"]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash("B  c\td b\nC d b É", 4) == expected
    assert simhash("B c", 4) == xxh64_intdigest(b"b c", 42)


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    near = centres[rng.integers(0, 12, 150)] + rng.normal(scale=0.3, size=(150, 24))
    values = [v.tolist() for v in near] + [near[0].tolist()] * 3 + [(near[1] * 5).tolist()]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [float("inf")] * 24, [None] + [1.0] * 23, [1.0]]
    rows = [(i, v, "x") for i, v in enumerate(values + odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node string")
    found = {r.vec_id: r for r in group_near_vectors(df, cosine=0.9).collect()}
    units = np.array(values) / np.linalg.norm(values, axis=1, keepdims=True)
    linked = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.9).tolist() if a != b]
    degree, groups = Counter(a for a, _ in linked), components_of(range(len(rows)), linked)
    assert max(degree.values()) > 3
    for i in range(len(rows)):
        assert tuple(found[i]) == (i, degree[i], groups[i], groups[i] == i)
    assert group_near_vectors(df.where("false")).count() == 0


def test_vectors_of_several_tiles_meet_without_a_shuffle(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(10, 6))[rng.integers(0, 10, 90)] + rng.normal(scale=0.3, size=(90, 6))
    rows = [(i, 1 + i % 2, v.tolist()) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(rows, "node bigint, copies bigint, embedding array<double>").repartition(3)
    found = link_vectors(materialize(nodes), cosine=0.9)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = [(a, b) for a, b in np.argwhere(units @ units.T >= 0.9).tolist() if a != b]
    expected, counted = Counter(), Counter()
    for a, b in linked:
        expected[a] += 1 + b % 2
    edges = found.collect()
    for a, _, links in edges:
        counted[a] += links
    assert counted == expected and len(edges) > len(expected)
    nodes = range(len(rows))
    assert components_of(nodes, [(a, b) for a, b, _ in edges]) == components_of(nodes, linked)


def test_fingerprints_recognise_edited_copies(docs, no_docs):
    rows, all_texts = by_id(match_edited(docs)), [t or "" for t in texts()]
    for i, text in enumerate(all_texts):
        half, following = len(text) // 2, all_texts[i - 1]
        edited = text[: len(text) - half] + following[:half]
        r = rows[i * 3]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.edited_fingerprint != "" and 0 <= r.near_next <= 1
    assert rows[18].fingerprint == rows[21].fingerprint and rows[21].near_next == 1
    long = [r for r in rows.values() if r.n_chars > 400 and r.near_next < 0.5]
    assert np.mean([r.near_edited > r.near_next + 0.2 for r in long]) > 0.9
    assert match_edited(no_docs).count() == 0


def anchors_of(text):
    """Hash and place of every run of words whose smallest word hash stands first or last."""
    signed = lambda h: h - (1 << 64) if h >> 63 else h

    def together(hashes):
        value = 42
        for h in hashes:
            value = xxh64_intdigest((h % (1 << 64)).to_bytes(8, "little"), value)
        return value >> 33

    words = [signed(xxh64_intdigest(w, 42)) for w in re.findall(r"[^ \t-\r]{1,16}", text)]
    runs = [(words[i : i + RUN_WORDS], i) for i in range(len(words) - RUN_WORDS + 1)]
    found = [(together(run), i) for run, i in runs if min(run) in (run[0], run[-1])]
    return found or [(together(words), 0)]


def test_anchors_are_those_runs_whose_smallest_word_is_at_an_edge(docs):
    packed = by_id(docs.select("doc_id", anchors(F.col("text")).alias("found")))
    for i, text in enumerate(texts()):
        expected = anchors_of(text or "")
        assert packed[i * 3].found == [h << 32 | place for h, place in expected], text
        places = [place for _, place in expected]
        assert all(b - a < RUN_WORDS for a, b in zip([0, *places], places))


def test_shared_passages_are_found_by_the_places_of_their_anchors(spark):
    rnd = random.Random(3)
    made = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    shared, other = made(60), made(30)
    a = made(4000) + shared + made(700) + other
    b = other + made(50) + shared + made(5000)
    rows = [(" ".join(a), " ".join(b)), (" ".join(a), " ".join(a)), ("x " * 900, "x " * 900), (None, "")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        *(firsts(anchors(F.col(c))).alias(c) for c in "ab")
    )
    found = df.select(shared_passages(F.col("a"), F.col("b")).alias("p"), likeness(F.col("a"), F.col("b")).alias("l"))
    apart, *equal = found.collect()
    assert len(apart.p) == 2 and apart.l < 0.05
    for p, (at, other_at, words) in zip(apart.p, [(4000, 80, 60), (4760, 0, 30)]):
        assert p.place - p.other_place == at - other_at
        assert at <= p.place < at + RUN_WORDS and words - 2 * RUN_WORDS < p.words <= words
    assert [r.l for r in equal] == [1, 1, 1]


def test_suffix_array_orders_all_suffixes():
    rnd = random.Random(2)
    for _ in range(500):
        text = [rnd.randrange(rnd.choice([1, 2, 4])) for _ in range(rnd.randrange(40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("length", [16, 41])
def test_repeated_passages_are_cut(spark, docs, no_docs, length):
    rows = by_id(remove_repeats(docs, length, carry=["label"]))
    data = [(t or "").encode() for t in texts()]
    seen = Counter(d[p : p + length] for d in data for p in range(len(d) - length + 1))
    for i, d in enumerate(data):
        gone = set()
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone.update(range(p, p + length))
        assert bytes(rows[i * 3].kept) == bytes(b for p, b in enumerate(d) if p not in gone)
        assert sum(s.end - s.start for s in rows[i * 3].spans) == len(gone) and rows[i * 3].label == i
    assert remove_repeats(no_docs, length).count() == 0


def test_no_suffix_array_grows_with_the_documents_that_share_a_passage(spark, monkeypatch):
    from custvalue.llm import repeats

    rnd = random.Random(8)
    letters = lambda n: "".join(rnd.choices("abcdefgh", k=n))
    shared, begun = letters(90), [letters(5) for _ in range(40)]
    made = [letters(50) + rnd.choice(begun) + shared + rnd.choice(begun) + letters(50) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string").repartition(3).cache()
    given, run = [], repeats.map_batches

    def watched(df, function, schema):
        if function is repeats._match_edges:
            given.append(df)
        return run(df, function, schema)

    monkeypatch.setattr(repeats, "SYMBOLS", 300)
    monkeypatch.setattr(repeats, "map_batches", watched)
    found = repeats.find_repeats(docs, 64)
    seen = Counter(t[p : p + 64] for t in made for p in range(len(t) - 63))
    places = {(r.doc_id, p) for r in found.collect() for p in range(r.first, r.first + r.starts)}
    assert places == {(i, p) for i, t in enumerate(made) for p in range(len(t) - 63) if seen[t[p : p + 64]] > 1}
    sizes = Counter()
    for edge in given[0].where("need > 0").collect():  # others are compared without an array
        sizes[edge.core] += len(edge.before) + len(edge.after) + 2
    assert places and max(sizes.values(), default=0) <= 300


def test_classifiers_learn_from_labels_and_keep_the_right_documents(spark, no_docs):
    rnd = random.Random(4)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    rows, labels = [], []
    for i in range(400):
        text = rnd.choices(words, k=80)
        if i % 2:  # made-up marks of bad documents
            text[10], text[50] = "nastyword", "||| ###"
        rows.append((i, " ".join(text), "x"))
        labels.append((i, 1 - i % 2, i % 2))
    made = spark.createDataFrame(rows + [(1000, None, "x"), (1001, "", "x")], "doc_id bigint, text string, score string")
    known = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    train = known.where("doc_id < 200")
    good, toxic = train_quality(made, train, "quality"), train_toxicity(made, train, "toxic")
    quality = {r.doc_id: r for r in score_quality(made, good).collect()}
    toxicity = {r.doc_id: r for r in score_toxicity(made, toxic).collect()}
    assert np.mean([quality[i].predicted == 1 - i % 2 for i in range(200, 400)]) > 0.95
    assert np.mean([toxicity[i].predicted == i % 2 for i in range(200, 400)]) > 0.95
    assert all(0 <= quality[i].score <= 1 and toxicity[i].predicted == 0 for i in (1000, 1001))
    assert {r.doc_id for r in keep_good(made, good).collect()} == {i for i, r in quality.items() if r.predicted}
    left = drop_toxic(made, toxic)
    assert left.columns == made.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in toxicity.items() if not r.predicted}
    nothing = known.where("false")
    assert score_quality(no_docs, train_quality(no_docs, nothing, "quality")).count() == 0
    assert score_toxicity(no_docs, train_toxicity(no_docs, nothing, "toxic")).count() == 0


def test_toxic_words_late_in_long_texts_are_learned(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    # A made-up insult after more than 20,000 characters.
    text = lambda i: " ".join(rnd.choices(words, k=3000) + ["nastyword"] * (i % 2) * 3)
    made = spark.createDataFrame([(i, text(i), i % 2) for i in range(160)], "doc_id bigint, text string, toxic int")
    found = score_toxicity(made, train_toxicity(made, made.where("doc_id < 100"), "toxic")).collect()
    assert np.mean([r.predicted == r.doc_id % 2 for r in found if r.doc_id >= 100]) > 0.95


def test_subwords_cover_whole_words():
    def ngrams(words):
        mask, found = (1 << 64) - 1, Counter()
        for i, word in enumerate(words):
            found[i, xxh64_intdigest(word) % BUCKETS] += 1
            marked = f"<{word}>"
            for n in (3, 4):
                for at in range(len(marked) - n + 1):
                    value = n
                    for c in marked[at : at + n]:
                        value = (value ^ ord(c)) * 0x9E3779B97F4A7C15 & mask
                        value ^= value >> 32
                    found[i, value % BUCKETS] += 1
        return found

    long = "abcdefgh" * 200
    words = words_of(f"a é 中文字 !? {long} x x {long[:-1]}z")
    buckets, owner = subwords(words)
    assert Counter(zip(owner.tolist(), buckets.tolist())) == ngrams(words)


def test_rare_toxic_words_and_phrases_of_ordinary_words_are_learned(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    # Made-up insults: one in most toxic documents, the others in a twelfth of them each.
    marks = ["nastyword"] * 10 + ["vilestword", f"{words[0]} {words[1]} {words[2]}"]

    def document(mark):
        text = rnd.choices(words, k=60)
        return " ".join(text[:20] + [mark] * 2 + text[20:40] + [mark] + text[40:])

    rows = [(document(marks[i % 12]), 1) for i in range(600)]
    rows += [(" ".join(rnd.choices(words, k=63)), 0) for _ in range(600)]
    made = [(i, text, label) for i, (text, label) in enumerate(rows)]
    made = spark.createDataFrame(made, "doc_id bigint, text string, toxic int")
    model = train_toxicity(made, made, "toxic")
    savings = Savings(model.ordinary, model.toxic, model.lead)
    for mark in marks[-3:]:
        assert np.mean([model.chances[savings(document(mark))] >= 0.5 for _ in range(50)]) > 0.9, mark
    clean = [" ".join(rnd.choices(words, k=63)) for _ in range(200)]
    assert np.mean([model.chances[savings(t)] >= 0.5 for t in clean]) < 0.05
