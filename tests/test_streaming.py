"""Stream jobs equal their batch meaning and survive stops and restarts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.functions import utc_date
from larder.operators import quality as q
from larder.plans import feed
from larder.streaming import feed as stream
from larder.streaming.sinks import latest_rows, write_batch


def _split_feed(source_dir: str, target: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in arrival order, the way a landing folder fills."""
    table = pq.read_table(os.path.join(source_dir, "order_feed.parquet"))
    table = table.sort_by("arrival_time")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(target, f"order_feed_{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    pq.write_table(pq.read_table(os.path.join(source_dir, "quality_rules.parquet")), os.path.join(target, "quality_rules.parquet"))
    assert sum(pq.read_metadata(p).num_rows for p in paths) == table.num_rows
    return paths


def _hidden(path: str) -> str:
    return os.path.join(os.path.dirname(path), "_" + os.path.basename(path))


def test_ingest_resumes_after_restart(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = _split_feed(sf0001, landing, 6)
    # First run sees only the first half of the files; the rest land later.
    for p in paths[3:]:
        os.rename(p, _hidden(p))
    table, ck = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ck")
    stream.ingest_events(stream.read_feed_stream(spark, landing, max_files_per_trigger=1), table, ck)
    first = spark.read.parquet(table).count()
    for p in paths[3:]:
        os.rename(_hidden(p), p)
    stream.ingest_events(stream.read_feed_stream(spark, landing, max_files_per_trigger=1), table, ck)
    stream.ingest_events(stream.read_feed_stream(spark, landing, max_files_per_trigger=1), table, ck)
    stored = spark.read.parquet(table)
    expected = feed.feed_events(spark, sf0001)
    assert 0 < first < stored.count()
    assert stored.count() == expected.count() == stored.select("event_id").distinct().count()
    assert stored.exceptAll(expected.select(*stored.columns)).count() == 0


def test_latest_state_resumes_and_equals_batch(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    paths = _split_feed(sf0001, landing, 5)
    for p in paths[2:]:
        os.rename(p, _hidden(p))
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    stream.run_latest_order_state(stream.read_feed_stream(spark, landing, max_files_per_trigger=1), state, ck)
    for p in paths[2:]:
        os.rename(_hidden(p), p)
    stream.run_latest_order_state(stream.read_feed_stream(spark, landing, max_files_per_trigger=1), state, ck)
    got = stream.read_order_state(spark, state)
    events = feed.typed_feed(feed.feed_events(spark, sf0001))
    best = events.groupBy("order_id").agg(
        F.max(F.struct("arrival_time", "event_id")).alias("w"), F.count(F.lit(1)).alias("versions")
    )
    assert got.count() == best.count()
    joined = got.join(best, "order_id")
    assert joined.where((F.col("event_id") != F.col("w.event_id")) | (got["versions"] != best["versions"])).count() == 0


def test_stream_rule_metrics_equal_batch(spark, sf0001):
    got = stream.stream_rule_metrics(spark, sf0001)
    events = feed.typed_feed(feed.feed_events(spark, sf0001))
    rules = q.load_rules(feed.read_raw(spark, sf0001, "quality_rules"), "order_validity_check", events)
    batch = feed.rule_counts_by(events, rules, F.window("event_time", "1 hour").start.alias("window_start"))
    a = sorted((r["window_start"], r["rule"], r["passed"], r["failed"]) for r in got.collect())
    b = sorted((r["window_start"], r["rule"], r["passed"], r["failed"]) for r in batch.collect())
    assert a == b


def test_stream_quarantine_splits_distinct_events(spark, sf0001):
    bad = stream.stream_quarantine(spark, sf0001)
    events = feed.typed_feed(feed.feed_events(spark, sf0001))
    rules = q.load_rules(feed.read_raw(spark, sf0001, "quality_rules"), "order_validity_check", events)
    expected = q.quarantine(events, rules)[1].select("event_id", "failed_rules")
    assert sorted(map(tuple, bad.select("event_id", "failed_rules").collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_batch_is_not_stored_twice(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING")
    write_batch(df, log, 0)
    write_batch(df, log, 0)
    write_batch(spark.createDataFrame([(1, "c")], "k INT, v STRING"), log, 1)
    assert sorted(map(tuple, latest_rows(spark, log, ["k"]).collect())) == [(1, "c"), (2, "b")]


def test_daily_dates_are_utc(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t TIMESTAMP"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(utc_date("t")).first()[0] == dt.date(2026, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_compacted_log_reads_the_same(spark, scratch_dir):
    from larder.streaming.sinks import compact

    log = os.path.join(scratch_dir, "log")
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k INT, v STRING"), log, 0)
    write_batch(spark.createDataFrame([(1, "c")], "k INT, v STRING"), log, 1)
    before = sorted(map(tuple, latest_rows(spark, log, ["k"]).collect()))
    assert compact(spark, log, ["k"]) == 1
    assert sorted(map(tuple, latest_rows(spark, log, ["k"]).collect())) == before
    write_batch(spark.createDataFrame([(2, "d"), (3, "e")], "k INT, v STRING"), log, 2)
    assert sorted(map(tuple, latest_rows(spark, log, ["k"]).collect())) == [(1, "c"), (2, "d"), (3, "e")]
    assert compact(spark, log, ["k"]) == 2
    assert sorted(map(tuple, latest_rows(spark, log, ["k"]).collect())) == [(1, "c"), (2, "d"), (3, "e")]


def test_compaction_runs_when_due(spark, scratch_dir):
    from larder.streaming.sinks import batch_ids, compact_if_due

    log = os.path.join(scratch_dir, "log")
    for i in range(4):
        write_batch(spark.createDataFrame([(i % 2, f"v{i}")], "k INT, v STRING"), log, i)
    assert batch_ids(spark, log) == [0, 1, 2, 3]
    assert compact_if_due(spark, log, ["k"], every=5) is None
    assert compact_if_due(spark, log, ["k"], every=4) == 3
    assert sorted(map(tuple, latest_rows(spark, log, ["k"]).collect())) == [(0, "v2"), (1, "v3")]


def test_files_that_land_late_or_as_folders_lose_nothing(spark, sf0001, scratch_dir):
    """The later half of the feed arrives first, and the earlier half as a folder of part files."""
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    early, late = _split_feed(sf0001, landing, 2)
    os.rename(early, _hidden(early))
    table, ck = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ck")
    state, state_ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "state_ck")
    for _ in range(2):
        stream.ingest_events(stream.read_feed_stream(spark, landing), table, ck)
        stream.run_latest_order_state(stream.read_feed_stream(spark, landing), state, state_ck)
        folder = os.path.join(landing, "order_feed_parts.parquet")
        if not os.path.exists(folder):
            os.makedirs(folder)
            os.rename(_hidden(early), os.path.join(folder, "part-0.parquet"))
    expected = feed.feed_events(spark, sf0001)
    stored = spark.read.parquet(table)
    assert stored.count() == expected.count()
    assert expected.select("event_id").exceptAll(stored.select("event_id")).count() == 0
    versions = latest_rows(spark, state, ["order_id"]).agg(F.sum("versions")).first()[0]
    assert versions == expected.count()
