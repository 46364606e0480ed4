"""The order feed as a stream.

Events arrive in arrival order; some are delivered twice (same ``event_id``,
identical values), some arrive hours late, and corrections are re-sent as new
events. Every job here

* reads the feed with its declared schema,
* drops repeated deliveries by ``event_id`` without a watermark: a watermark would
  also discard every event of a file that lands late. The ids seen so far stay in
  the state store, which RocksDB (see ``larder.session``) holds on disk,
* keeps its progress in a checkpoint in the shared folder, so a stopped job
  restarts where it stopped, and
* writes with an exactly-once sink: the file sink for append-only tables, or
  per-batch folders (``larder.streaming.sinks``) for update-mode state.

Jobs that apply rules keep their state per rule set (``rules_key``), so a
changed rule table starts fresh state instead of resuming incompatible counts.
Aggregates keyed by event-time window or by order keep no event-time
watermark, so events are counted however late they arrive; their state grows
with the number of windows or orders, which a RocksDB state store holds on
disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lenient_int, register_rule_functions
from larder.operators import quality as q
from larder.plans import sql_text
from larder.plans.feed import FEED_INT_COLUMNS, is_late
from larder.sources.raw import RAW_SCHEMAS, read_raw
from larder.storage import input_key, job_dir
from larder.streaming.sinks import latest_rows, read_log, run_available, write_batch

FEED_SCHEMA = RAW_SCHEMAS["order_feed"]
ORDER_FIELDS = ["user_id", "eval_set", *FEED_INT_COLUMNS]


def read_feed_stream(
    spark: SparkSession, folder: str, pattern: str = "order_feed*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed of ``folder`` as a stream, with the declared schema.

    ``pattern`` names files, or folders of part files.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def distinct_events(stream: DataFrame) -> DataFrame:
    """Each event once, however late it or a repeated delivery arrives."""
    return stream.dropDuplicates(["event_id"])


def typed_events(stream: DataFrame) -> DataFrame:
    return stream.withColumns({c: lenient_int(c) for c in FEED_INT_COLUMNS})


def _state_dir(spark: SparkSession, data_dir: str, *job: str) -> str:
    return job_dir(spark, "stream", input_key(data_dir), *job)


# Append-only event table -----------------------------------------------------------------------


def ingest_events(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each distinct event once to a Parquet table (file sink, exactly once)."""
    writer = (
        distinct_events(stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    run_available(writer)


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an append-only table, each event stored once; returns the table."""
    root = _state_dir(spark, data_dir, "events")
    ingest_events(read_feed_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{root}/table")


# Latest version of every order -----------------------------------------------------------------


def latest_state_stream(events: DataFrame) -> DataFrame:
    """Per order the newest event (arrival, then event id) and the number of distinct events."""
    typed = typed_events(events)
    return typed.groupBy("order_id").agg(
        F.max(F.struct("arrival_time", "event_id", "event_time", *ORDER_FIELDS)).alias("v"),
        F.count(F.lit(1)).alias("versions"),
    )


def run_latest_order_state(stream: DataFrame, state_path: str, checkpoint: str) -> None:
    writer = (
        latest_state_stream(distinct_events(stream))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch(df, state_path, batch_id))
    )
    run_available(writer)


def read_order_state(spark: SparkSession, state_path: str) -> DataFrame:
    state = latest_rows(spark, state_path, ["order_id"])
    return state.select(
        "order_id",
        *[F.col(f"v.{c}").alias(c) for c in ORDER_FIELDS],
        F.col("v.event_time").alias("event_time"),
        F.col("v.arrival_time").alias("arrival_time"),
        F.col("v.event_id").alias("event_id"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every order from the feed stream, upserted into keyed state."""
    root = _state_dir(spark, data_dir, "order_state")
    run_latest_order_state(read_feed_stream(spark, data_dir), f"{root}/state", f"{root}/checkpoint")
    return read_order_state(spark, f"{root}/state")


# Rules on the stream ---------------------------------------------------------------------------


def _order_rules(spark: SparkSession, data_dir: str, typed: DataFrame) -> list[q.Rule]:
    register_rule_functions(spark)
    return q.load_rules(read_raw(spark, data_dir, "quality_rules"), "order_validity_check", typed)


def rules_key(rules: list[q.Rule]) -> str:
    """A short name for a rule set: stream state built under other rules is kept apart."""
    text = "\n".join(f"{r.name}\t{r.constraint}" for r in rules)
    return "rules-" + hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def window_rule_stream(events: DataFrame, rules: list[q.Rule]) -> DataFrame:
    """Per one-hour event-time window: events and passing events per rule."""
    return typed_events(events).groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(r.passes()).alias(f"p{i}") for i, r in enumerate(rules)],
    )


def stream_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing events per rule and hourly event-time window, from the stream."""
    stream = read_feed_stream(spark, data_dir)
    rules = _order_rules(spark, data_dir, typed_events(stream))
    root = _state_dir(spark, data_dir, "rule_windows", rules_key(rules))
    counts = window_rule_stream(distinct_events(stream), rules).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", *[f"p{i}" for i in range(len(rules))]
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/state", batch_id))
    )
    run_available(writer)
    state = latest_rows(spark, f"{root}/state", ["window_start"])
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col(f"p{i}").cast("bigint").alias("passed"),
                (F.col("events") - F.col(f"p{i}")).cast("bigint").alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return state.select("window_start", "window_end", F.inline(rows))


def orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct orders and late events per hourly event-time window, from the stream.

    The stream keeps one state row per (window, order); the per-window counts
    are summed from that state, so distinct orders are exact.
    """
    root = _state_dir(spark, data_dir, "hourly_orders")
    per_order = (
        distinct_events(read_feed_stream(spark, data_dir))
        .groupBy(F.window("event_time", "1 hour").alias("w"), "order_id")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_late()).alias("late"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_id", "events", "late")
    )
    writer = (
        per_order.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: write_batch(df, f"{root}/state", batch_id))
    )
    run_available(writer)
    state = latest_rows(spark, f"{root}/state", ["window_start", "order_id"])
    return state.groupBy("window_start", "window_end").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("late").cast("bigint").alias("late"),
    )


def _split_batch(df: DataFrame, rules: list[q.Rule], clean_path: str, quarantine_path: str, batch_id: int) -> None:
    flagged = df.withColumn("failed_rules", q.failed_rules(rules)).persist()
    try:
        write_batch(flagged.where(F.size("failed_rules") == 0).drop("failed_rules"), clean_path, batch_id)
        write_batch(flagged.where(F.size("failed_rules") > 0), quarantine_path, batch_id)
    finally:
        flagged.unpersist()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed event against the order rules as it arrives.

    Clean events go to one table and failing events, with the rules they
    broke, to a quarantine table; returns the quarantined events.
    """
    stream = read_feed_stream(spark, data_dir)
    typed = typed_events(distinct_events(stream))
    rules = _order_rules(spark, data_dir, typed_events(stream))
    root = _state_dir(spark, data_dir, "quarantine", rules_key(rules))
    writer = (
        typed.writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, batch_id: _split_batch(df, rules, f"{root}/clean", f"{root}/quarantine", batch_id))
    )
    run_available(writer)
    bad = read_log(spark, f"{root}/quarantine")
    return bad.select("event_id", "order_id", "event_time", "arrival_time", "failed_rules")


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

_FEED = sql_text.distinct_feed_sql()
ORDERS_PER_HOUR_SQL = f"""
SELECT (date_trunc('hour', event_time AT TIME ZONE 'UTC')) AT TIME ZONE 'UTC' AS window_start,
       (date_trunc('hour', event_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       COUNT(*) AS events, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) FILTER (WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000) AS late
FROM ({_FEED}) f GROUP BY 1, 2
"""
LATEST_ORDER_STATE_SQL = f"""
SELECT order_id, user_id, eval_set,
       {sql_text.lenient_int_sql('order_number')} AS order_number,
       {sql_text.lenient_int_sql('order_dow')} AS order_dow,
       {sql_text.lenient_int_sql('order_hour_of_day')} AS order_hour_of_day,
       {sql_text.lenient_int_sql('days_since_prior_order')} AS days_since_prior_order,
       event_time, arrival_time, event_id, versions
FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS versions,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY arrival_time DESC, event_id DESC) AS rn
      FROM ({_FEED}) f) x
WHERE rn = 1
"""
FEED_INGEST_STREAM_SQL = f"""
SELECT event_id, order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order, event_time, arrival_time FROM ({_FEED}) f
"""
