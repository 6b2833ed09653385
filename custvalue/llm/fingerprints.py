"""Fingerprints that edited copies of a text still share, in built-in functions only.

Words are the letters of a text here.  Of all runs of ``RUN_WORDS`` words, those whose smallest
word hash stands first or last are kept as anchors (closed syncmers).  Whether a run is kept
depends on nothing outside it, so a passage has the same anchors wherever it stands, and no word
lies between two of them.  A fingerprint holds all anchors with their places; two texts share a
passage where equal anchors stand at equal distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 5
#: Up to this many anchors a text is short, and a single one that it shares is a passage.
FEW_ANCHORS = 8
#: Longer words are read in parts, so that texts without blanks have anchors, too.
WORD = r"\S{1,16}"
#: An anchor is one number: its hash above this many bits, the place of its first word below.
PLACE_BITS = 32
#: Documents that are lined up in one task, as long as that takes no more than ``MOST_RANGES``.
RANGE_DOCS = 4_000
MOST_RANGES = 4_096


def _named(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS)


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND((1 << PLACE_BITS - 1) - 1)


def anchors(text: Column) -> Column:
    """All anchors of a text in order, each a hash of 31 bits and the place of its first word.

    A text of few words may hold none and gets a single one for all of them; null counts as empty.
    """

    def kept(words: Column) -> Column:
        shifted = [words if i == 0 else F.slice(words, i + 1, F.size(words)) for i in range(RUN_WORDS)]
        runs = F.arrays_zip(*(s.alias(f"w{i}") for i, s in enumerate(shifted)))
        parts = lambda run: [run[f"w{i}"] for i in range(RUN_WORDS)]
        packed = lambda h, at: F.shiftleft(F.shiftrightunsigned(h, 33), PLACE_BITS).bitwiseOR(at)
        at_edge = lambda run: F.least(*parts(run)).isin(parts(run)[0], parts(run)[-1])
        found = F.transform(
            F.slice(runs, 1, F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(0))),
            lambda run, i: F.when(at_edge(run), packed(F.xxhash64(*parts(run)), i.cast("bigint"))),
        )
        short = F.array(packed(F.xxhash64(words), F.lit(0).cast("bigint")))
        return _named(F.array_compact(found), lambda a: F.when(F.size(a) == 0, short).otherwise(a))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"), F.lit(1))
    return _named(F.transform(words, lambda w: F.xxhash64(w)), kept)


def fingerprint(anchored: Column) -> Column:
    """Anchors as text, nine digits each: the words since the one before, which are fewer than
    ``RUN_WORDS``, and the hash."""

    def digits(anchor: Column, i: Column) -> Column:
        before = F.coalesce(_place(F.get(anchored, i - 1)), F.lit(0))
        return F.lpad(F.lower(F.hex(F.shiftleft(_place(anchor) - before, 32).bitwiseOR(_hash(anchor)))), 9, "0")

    return F.array_join(F.transform(anchored, digits), "")


def firsts(anchored: Column) -> Column:
    """The first anchor of each hash, in order of the hashes."""
    new = lambda ordered: F.filter(
        ordered, lambda a, i: (i == 0) | (_hash(a) != _hash(F.get(ordered, i - 1)))
    )
    return _named(F.sort_array(anchored), new)


def shared_passages(a: Column, b: Column) -> Column:
    """Passages that two texts share, given the ``firsts`` of their anchors.

    Each has ``place`` and ``other_place`` (its first word in either text), ``words`` and ``anchors``.
    Equal anchors belong to one passage as long as they stand equally far apart in both texts.
    Time grows with the anchors of both, not with their product.
    """
    second = 1 << PLACE_BITS - 1  # marks the anchors of the other text, which sort after equal ones

    def pairs(both: Column) -> Column:
        following = lambda i: F.get(both, i + 1)
        found = F.transform(both, lambda x, i: F.when(
            _hash(x) == _hash(following(i)),
            F.struct(_place(x).alias("place"), (_place(following(i)) - _place(x)).alias("shift")),
        ))
        return F.sort_array(F.array_compact(found))

    def passages(matched: Column) -> Column:
        apart = lambda i, j: F.coalesce(F.get(matched, i)["shift"] != F.get(matched, j)["shift"], F.lit(True))
        numbered = F.transform(matched, lambda m, i: F.struct(m["place"], m["shift"], i.alias("i")))
        begins = F.filter(numbered, lambda m, i: apart(i, i - 1))
        ends = F.filter(numbered, lambda m, i: apart(i, i + 1))
        return F.zip_with(begins, ends, lambda begin, end: F.struct(
            begin["place"].alias("place"), (begin["place"] + begin["shift"]).alias("other_place"),
            (end["place"] - begin["place"] + RUN_WORDS).alias("words"),
            (end["i"] - begin["i"] + 1).alias("anchors"),
        ))

    both = F.sort_array(F.concat(a, F.transform(b, lambda x: x.bitwiseOR(F.lit(second)))))
    return _named(_named(both, pairs), passages)


def likeness(a: Column, b: Column) -> Column:
    """The share of anchors that lie in shared passages, from 0 to 1, given the ``firsts`` of two
    texts; 1 for equal ones.  Single anchors are common phrases and count only in short texts."""
    short = F.least(F.size(a), F.size(b)) <= FEW_ANCHORS
    counted = F.filter(shared_passages(a, b), lambda p: short | (p["anchors"] > 1))
    total = F.aggregate(counted, F.lit(0), lambda n, p: n + p["anchors"])
    return 2 * total / (F.size(a) + F.size(b))


def _range_of(doc_id: Column, bounds: list[int]) -> Column:
    """The place of an id among ascending bounds, by halving them."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(doc_id <= bounds[middle], search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def line_up(docs: DataFrame) -> DataFrame:
    """The documents, partitioned into ranges of ``doc_id``; ``with_next`` lines them up there.

    The first document of a range also comes, as a guest, to the end of the range before it.
    """
    count = docs.count()
    ranges = max(1, min(MOST_RANGES, count // RANGE_DOCS))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares or [0.5], 100 * ranges)).first()[0]
    bounds = sorted(set(found or [])) if shares else []
    placed = docs.withColumn("range", _range_of(F.coalesce("doc_id", F.lit(-(1 << 63))), bounds))
    # At most one row per range.
    heads = placed.groupBy("range").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy(F.desc("range"))
    ends = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(order), F.first("range").over(ends))
    guests = heads.select("head", before.alias("visits"))
    at = lambda place, guest: F.struct(F.col(place).alias("range"), F.lit(guest).alias("guest"))
    own = F.array(at("range", False))
    both = F.array(at("range", False), at("visits", True))
    lined = placed.join(F.broadcast(guests), F.col("doc_id") == F.col("head"), "left").select(
        *docs.columns, F.inline(F.when(F.col("visits").isNull(), own).otherwise(both))
    )
    return lined.repartition("range")


def with_next(lined: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the document that follows in descending ``doc_id``; the first
    follows the last.  Rows of equal ids follow each other in the order of ``columns``."""
    following = Window.partitionBy("range").orderBy("guest", F.desc("doc_id"), *columns)
    return (
        lined.withColumns({f"next_{c}": F.lead(c).over(following) for c in columns})
        .where(~F.col("guest")).drop("range", "guest")
    )


def match_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, and how alike they are.

    The edit replaces the last half of a text by the beginning of the next document's.  Columns:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited copy and to the next document).
    Null texts are empty; an only document follows itself.  Repeated rows stay and follow each
    other; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    lined = line_up(docs.select("doc_id", text.alias("text")))
    # Anchors are found after the shuffle, as they take about as much room as the text.
    anchored = lined.withColumn("anchors", anchors(F.col("text"))).withColumn("firsts", firsts(F.col("anchors")))
    half = (F.char_length("text") / 2).cast("int")
    kept = F.substring(F.col("text"), F.lit(1), F.char_length("text") - half)
    edited = with_next(anchored, ["text", "firsts"]).withColumn(
        "edited", F.concat(kept, F.substring(F.col("next_text"), F.lit(1), half))
    )
    return edited.withColumn("edited_anchors", anchors(F.col("edited"))).select(
        "doc_id",
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("anchors")).alias("fingerprint"),
        fingerprint(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("firsts"), firsts(F.col("edited_anchors"))).alias("near_edited"),
        likeness(F.col("firsts"), F.col("next_firsts")).alias("near_next"),
    )
