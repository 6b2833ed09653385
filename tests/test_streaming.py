"""Streams equal batch results regardless of file splits, restarts and replays."""

import glob
import os
import shutil

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custvalue import jobs
from custvalue.operators.profile import customer_profile
from custvalue.sources import feed as fd
from custvalue.sources.purchases import read_purchase_lines, table_path
from custvalue.streaming import feed as sfeed
from custvalue.streaming import purchases as sp
from custvalue.streaming.profile_store import STREAM_PROFILE_COLUMNS, ProfileStore


def split_into_files(df, order_col, parts, staging, target):
    """Write ``df`` as ``parts`` Parquet files in ``target``, in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    names = []
    for i in range(1, parts + 1):
        out = os.path.join(staging, f"p{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        src = glob.glob(os.path.join(out, "*.parquet"))[0]
        names.append((src, os.path.join(target, f"part-{i:03d}.parquet")))
    return names


def batch_profiles(spark, lines):
    return customer_profile(lines).select(*STREAM_PROFILE_COLUMNS)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_profiles_survive_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    lines = read_purchase_lines(spark, table_path(data_dir, "purchase_lines"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    files = split_into_files(lines, "ingested_at", 5, os.path.join(scratch, "staging"), source)
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for src, dst in files[:3]:
        shutil.copy(src, dst)
    stream = sp.read_line_stream(spark, source, files_per_trigger=1)
    sp.stream_customer_profiles(stream, store, checkpoint)
    first_three = spark.read.parquet(*[d for _, d in files[:3]])
    assert same_rows(sp.stream_profiles_table(store), batch_profiles(spark, first_three))
    for src, dst in files[3:]:
        shutil.copy(src, dst)
    stream = sp.read_line_stream(spark, source, files_per_trigger=2)
    sp.stream_customer_profiles(stream, store, checkpoint)
    assert same_rows(sp.stream_profiles_table(store), batch_profiles(spark, lines))
    version = store.profiles.current_version()
    # Replaying a merged micro-batch changes nothing.
    assert store.apply(spark.read.parquet(files[0][1]), "micro-batch-0") is None
    assert store.profiles.current_version() == version


def test_daily_upsert_in_chunks_equals_one_pass(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    lines = read_purchase_lines(spark, table_path(data_dir, "purchase_lines"))
    one = ProfileStore(spark, os.path.join(scratch, "one"))
    sp.upsert_daily_batches(one, lines)
    chunked = ProfileStore(spark, os.path.join(scratch, "chunked"), compact_every=2)
    day = F.to_date("ingested_at")
    for lo, hi in (("1900-01-01", "2011-04-01"), ("2011-04-01", "2011-09-01"), ("2011-09-01", "2100-01-01")):
        sp.upsert_daily_batches(chunked, lines.where((day >= lo) & (day < hi)))
        if lo == "2011-04-01":
            # Folding the deltas into a base version changes no profile.
            before = chunked.profiles_now()
            chunked.compact()
            assert same_rows(before, chunked.profiles_now())
    # Overlapping re-delivery of earlier days is ignored.
    assert sp.upsert_daily_batches(chunked, lines.where(day < "2011-06-01")) is None
    expected = batch_profiles(spark, lines)
    assert same_rows(one.profiles_now().select(*STREAM_PROFILE_COLUMNS), expected)
    assert same_rows(chunked.profiles_now().select(*STREAM_PROFILE_COLUMNS), expected)
    assert chunked.applied_batches().count() == lines.select(day).distinct().count()
    notes = [r.note for r in chunked.profiles.log().orderBy("version").collect()]
    assert notes.count("compact") >= 2


def test_feed_stream_with_restart(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    feed = fd.read_feed(spark, table_path(data_dir, "purchase_feed"))
    source = os.path.join(scratch, "feed")
    os.makedirs(source)
    files = split_into_files(feed, "arrived_at", 4, os.path.join(scratch, "staging"), source)
    store = sfeed.FeedStore(spark, os.path.join(scratch, "feedstore"))
    checkpoint = os.path.join(scratch, "checkpoint")
    for src, dst in files[:2]:
        shutil.copy(src, dst)
    sfeed.ingest_feed(sfeed.read_feed_stream(spark, source, files_per_trigger=1), store, checkpoint)
    for src, dst in files[2:]:
        shutil.copy(src, dst)
    sfeed.ingest_feed(sfeed.read_feed_stream(spark, source, files_per_trigger=1), store, checkpoint)
    expected_lines = fd.feed_lines(feed)
    got = store.lines().select(*expected_lines.columns)
    assert same_rows(got, expected_lines)
    bad = store.quarantine()
    assert bad.count() == fd.quarantine_feed_messages(feed).count()
    assert got.count() + bad.count() == feed.select("event_id").distinct().count()
    expected_profiles = batch_profiles(spark, expected_lines.select(
        "CustomerID", "InvoiceDate", "Quantity", "UnitPrice"))
    assert same_rows(sfeed.feed_profiles(store), expected_profiles)


def test_snapshot_scoring_equals_batch_job(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = jobs.stream_snapshot_scoring(spark, data_dir)
    expected = jobs.scored(spark, data_dir).select(*got.columns)
    assert same_rows(got, expected)


def test_streams_read_a_folder_of_files_like_a_single_file(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    for name in ("purchase_lines", "purchase_feed"):
        spark.read.parquet(table_path(data_dir, name)).repartition(3).write.parquet(table_path(scratch, name))
    for job in (jobs.stream_customer_profiles, jobs.stream_valid_line_counts, jobs.stream_data_freshness,
                jobs.ingest_purchase_feed, jobs.stream_feed_profiles):
        whole = job(spark, data_dir)
        assert whole.count() > 0 and same_rows(job(spark, scratch), whole), job.__name__


def test_a_first_batch_of_returns_leaves_an_empty_store(spark, data_root, scratch):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "odd"), "purchase_lines"))
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    store.apply(lines.where("Quantity < 0"), "returns")
    assert store.profiles_now().count() == 0
    store.apply(lines, "all")
    assert same_rows(sp.stream_profiles_table(store), batch_profiles(spark, lines))


def test_a_stopped_merge_counts_for_nothing(spark, data_root, scratch):
    lines = read_purchase_lines(spark, table_path(os.path.join(data_root, "odd"), "purchase_lines"))
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    # Purchase times left by a merge that never committed, made by a store that does.
    other = ProfileStore(spark, os.path.join(scratch, "other"))
    other.apply(lines, "stopped")
    shutil.copytree(other.times_path, store.times_path)
    store.apply(lines, "next")
    assert same_rows(sp.stream_profiles_table(store), batch_profiles(spark, lines))


def test_the_smallest_copy_of_an_event_wins_whenever_it_arrives(spark, scratch):
    # Made-up messages: the earlier copy of an event comes in a later batch, with another price.
    line = ('{"InvoiceNo": "1", "StockCode": "2", "Quantity": 1, "UnitPrice": %s, '
            '"InvoiceDate": "2011-01-01T10:00:00", "CustomerID": 7}')
    message = "SELECT '{}' AS event_id, {} AS shard, {}L AS seq, TIMESTAMP_NTZ'2011-01-0{} 00:00:00' AS arrived_at, '{}' AS payload"
    store = sfeed.FeedStore(spark, os.path.join(scratch, "feed"))
    assert store.lines().count() == 0
    store.ingest(spark.sql(message.format("bad", 1, 1, 1, "no line")), "first")
    assert store.lines().count() == 0 and store.quarantine().count() == 1
    store.ingest(spark.sql(message.format("a", 1, 9, 3, line % 2.0)), "second")
    store.ingest(spark.sql(message.format("a", 1, 5, 2, line % 3.0)), "third")
    assert [r.UnitPrice for r in store.lines().collect()] == [3.0]
    # Both tables keep what arrived: two copies of the line, one bad message.
    assert sorted(r.UnitPrice for r in spark.read.parquet(store.lines_path).collect()) == [2.0, 3.0]
    assert [r.reason for r in spark.read.parquet(store.quarantine_path).collect()] == ["unparseable"]
    assert [r.monetary_value for r in sfeed.feed_profiles(store).collect()] == [3.0]
    # An even earlier copy is broken, so the event is no purchase after all.
    store.ingest(spark.sql(message.format("a", 1, 2, 1, "{")), "fourth")
    assert store.lines().count() == 0
    assert sorted(r.event_id for r in store.quarantine().collect()) == ["a", "bad"]
