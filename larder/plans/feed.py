"""Analytics over the real-time order feed, read as a table.

The feed repeats some events (same ``event_id``, identical values); every job
here counts each event once. Days and hours are UTC.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lenient_int, utc_date
from larder.operators import profile as prof
from larder.operators import quality as q
from larder.plans import sql_text
from larder.sources.raw import read_raw
from larder.storage import input_key, job_dir

FEED_INT_COLUMNS = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
DRIFT_COLUMNS = ["order_hour_of_day", "days_since_prior_order"]
LATE_SECONDS = 3600
BASELINE = (dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc))
CURRENT = (dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc))
MEAN_SHIFT_THRESHOLD = 0.1
PSI_THRESHOLD = 0.2


def feed_events(spark: SparkSession, data_dir: str, *columns: str, periods: Sequence[tuple] = ()) -> DataFrame:
    """Each event once, of the given ``periods`` of event time or of all: its id and ``columns``, by default all.

    Repeated deliveries of an event are identical copies, so a ``distinct`` over the
    columns that are needed keeps exactly one. It plans as a hash aggregate with
    map-side reduction, where ``dropDuplicates(["event_id"])`` would sort every row
    on both sides of the shuffle. The scan reads only these columns and periods.
    """
    feed = read_raw(spark, data_dir, "order_feed")
    if periods:
        feed = feed.where(reduce(Column.__or__, map(in_period, periods)))
    return (feed.select("event_id", *columns) if columns else feed).distinct()


def watched_events(spark: SparkSession, data_dir: str, periods: Sequence[tuple] = ()) -> DataFrame:
    """Each event with its time and the fields that are watched for drift, typed."""
    events = feed_events(spark, data_dir, "event_time", *DRIFT_COLUMNS, periods=periods)
    return events.withColumns({c: lenient_int(c) for c in DRIFT_COLUMNS})


def typed_feed(feed: DataFrame) -> DataFrame:
    return feed.withColumns({c: lenient_int(c) for c in FEED_INT_COLUMNS})


def delay_seconds(arrival: Column | str = "arrival_time", event: Column | str = "event_time") -> Column:
    """Whole seconds from event to arrival, rounded down."""
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    e = F.col(event) if isinstance(event, str) else event
    return F.floor((F.unix_micros(a) - F.unix_micros(e)) / F.lit(1_000_000)).cast("bigint")


def is_late(limit_seconds: int = LATE_SECONDS) -> Column:
    return (F.unix_micros("arrival_time") - F.unix_micros("event_time")) > F.lit(limit_seconds * 1_000_000)


def in_period(period: tuple[dt.datetime, dt.datetime], ts: str = "event_time") -> Column:
    lo, hi = period
    return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived more than an hour after they happened, with the delay."""
    return (
        feed_events(spark, data_dir, "order_id", "event_time", "arrival_time")
        .where(is_late())
        .select(
            "event_id",
            "order_id",
            "event_time",
            "arrival_time",
            delay_seconds().alias("delay_seconds"),
            utc_date("arrival_time").alias("arrival_day"),
        )
    )


def daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering users, distinct orders and events per UTC day."""
    return (
        feed_events(spark, data_dir, "event_time", "user_id", "order_id")
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def approx_daily_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per UTC day (HyperLogLog++), exact event counts.

    The sketch has a fixed size per day, so the estimate costs the same memory
    whatever the number of users.
    """
    return (
        feed_events(spark, data_dir, "event_time", "user_id")
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"),
            F.count(F.lit(1)).alias("events"),
        )
    )


def hourly_orders(events: DataFrame) -> DataFrame:
    """Events, distinct orders and late events per one-hour event-time window."""
    return (
        events.groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("order_id").alias("orders"),
            F.count_if(is_late()).alias("late"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "events",
            "orders",
            "late",
        )
    )


def stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean shift of the feed's hour and gap fields, second half of March against the first."""
    events = watched_events(spark, data_dir, [BASELINE, CURRENT])
    return prof.mean_shift(events, DRIFT_COLUMNS, in_period(BASELINE), in_period(CURRENT), MEAN_SHIFT_THRESHOLD)


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of the feed's hour and gap fields between the two halves."""
    events = watched_events(spark, data_dir, [BASELINE, CURRENT])
    psi = prof.population_stability(events, DRIFT_COLUMNS, in_period(BASELINE), in_period(CURRENT))
    return prof.psi_flags(psi, PSI_THRESHOLD)


def drift_report(events: DataFrame) -> DataFrame:
    """Mean-shift and PSI alerts in one frame: ``column_name, metric, value, threshold, flagged``."""
    shift = prof.mean_shift(events, DRIFT_COLUMNS, in_period(BASELINE), in_period(CURRENT), MEAN_SHIFT_THRESHOLD)
    psi = prof.population_stability(events, DRIFT_COLUMNS, in_period(BASELINE), in_period(CURRENT))
    a = shift.select(
        "column_name",
        F.lit("mean_shift").alias("metric"),
        F.col("shift").alias("value"),
        F.lit(MEAN_SHIFT_THRESHOLD).alias("threshold"),
    )
    b = psi.select("column_name", F.lit("psi").alias("metric"), F.col("psi").alias("value"), F.lit(PSI_THRESHOLD).alias("threshold"))
    return a.unionByName(b).withColumn("flagged", F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)))


def feed_daily_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pass and fail counts of the order rules over the feed, with the fail rate."""
    events = typed_feed(feed_events(spark, data_dir))
    rules = q.load_rules(read_raw(spark, data_dir, "quality_rules"), "order_validity_check", events)
    return rule_counts_by(events, rules, utc_date("event_time").alias("day")).select(
        "day", "rule", "passed", "failed", F.try_divide(F.col("failed"), F.col("passed") + F.col("failed")).cast("double").alias("fail_rate")
    )


def rule_counts_by(events: DataFrame, rules: list[q.Rule], key: Column) -> DataFrame:
    """Passed and failed counts per group and rule, from one grouped aggregate."""
    grouped = events.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                F.col(f"_p{i}").cast("bigint").alias("passed"),
                (F.col("_rows") - F.col(f"_p{i}")).cast("bigint").alias("failed"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return grouped.select(grouped.columns[0], F.inline(rows))


def append_history(profile: DataFrame, path: str, run_time: dt.datetime) -> None:
    """Append one run's rows, stamped with the run time, to a history table."""
    profile.withColumn("run_time", F.lit(run_time).cast("timestamp")).write.mode("append").parquet(path)


def daily_profile(events: DataFrame) -> DataFrame:
    profile = prof.column_profile(events, DRIFT_COLUMNS, by=[utc_date("event_time").alias("day")])
    return profile.select(
        "day",
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        "mean",
        "stddev",
        F.col("min").cast("int").alias("min"),
        F.col("max").cast("int").alias("max"),
    )


def feed_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per UTC day and column of the feed's hour and gap fields.

    Each run appends its profiles, stamped with the run time, to the history
    table; the rows of this run are returned.
    """
    run_time = dt.datetime.now(dt.timezone.utc)
    events = watched_events(spark, data_dir)
    profile = daily_profile(events)
    append_history(profile, job_dir(spark, "feed_stats", input_key(data_dir), "history"), run_time)
    return profile


def drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-shift and PSI alerts, second half of March against the first; never fails.

    Appends the feed's daily profile to the statistics history and the alerts
    to an alert table, then returns the alerts.
    """
    run_time = dt.datetime.now(dt.timezone.utc)
    root = job_dir(spark, "feed_stats", input_key(data_dir))
    # The deduplicated feed feeds four aggregates; keep it for their duration.
    events = watched_events(spark, data_dir).persist()
    try:
        append_history(daily_profile(events), f"{root}/history", run_time)
        append_history(drift_report(events), f"{root}/alerts", run_time)
    finally:
        events.unpersist()
    alerts = spark.read.parquet(f"{root}/alerts")
    return alerts.where(F.col("run_time") == F.lit(run_time).cast("timestamp")).drop("run_time")


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

_FEED = sql_text.distinct_feed_sql()
_TYPED_FEED = (
    "SELECT event_id, order_id, user_id, event_time, arrival_time, "
    f"{sql_text.lenient_int_sql('order_hour_of_day')} AS order_hour_of_day, "
    f"{sql_text.lenient_int_sql('days_since_prior_order')} AS days_since_prior_order FROM ({_FEED}) f"
)
LATE_ARRIVALS_SQL = f"""
SELECT event_id, order_id, event_time, arrival_time,
       CAST(FLOOR((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_seconds,
       {sql_text.utc_date_sql('arrival_time')} AS arrival_day
FROM ({_FEED}) f WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000
"""
DAILY_USERS_SQL = f"""
SELECT {sql_text.utc_date_sql('event_time')} AS day, COUNT(DISTINCT user_id) AS users,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS events
FROM ({_FEED}) f GROUP BY 1
"""
FEED_STATS_HISTORY_SQL = f"""
WITH t AS ({_TYPED_FEED})
SELECT {sql_text.utc_date_sql('event_time')} AS day, 'order_hour_of_day' AS column_name, COUNT(*) AS rows,
       COUNT(*) - COUNT(order_hour_of_day) AS nulls, AVG(order_hour_of_day) AS mean,
       STDDEV_SAMP(order_hour_of_day) AS stddev, MIN(order_hour_of_day) AS min, MAX(order_hour_of_day) AS max
FROM t GROUP BY 1
UNION ALL
SELECT {sql_text.utc_date_sql('event_time')}, 'days_since_prior_order', COUNT(*),
       COUNT(*) - COUNT(days_since_prior_order), AVG(days_since_prior_order),
       STDDEV_SAMP(days_since_prior_order), MIN(days_since_prior_order), MAX(days_since_prior_order)
FROM t GROUP BY 1
"""


def _stats_drift_sql(col: str) -> str:
    base = "event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-15 00:00:00+00'"
    cur = "event_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'"
    return f"""
SELECT '{col}' AS column_name, bm AS base_mean, bs AS base_stddev, cm AS current_mean,
       CASE WHEN bs <> 0 THEN ABS(cm - bm) / bs END AS shift,
       COALESCE(CASE WHEN bs <> 0 THEN ABS(cm - bm) / bs END > 0.1, FALSE) AS flagged
FROM (SELECT AVG({col}) FILTER (WHERE {base}) AS bm, STDDEV_SAMP({col}) FILTER (WHERE {base}) AS bs,
             AVG({col}) FILTER (WHERE {cur}) AS cm FROM t) x"""


STATS_DRIFT_SQL = (
    f"WITH t AS ({_TYPED_FEED}) "
    + _stats_drift_sql("order_hour_of_day")
    + " UNION ALL "
    + _stats_drift_sql("days_since_prior_order")
)


def _psi_sql(col: str) -> str:
    base = "event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-15 00:00:00+00'"
    cur = "event_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-31 00:00:00+00'"
    return f"""
SELECT '{col}' AS column_name, SUM((c.share - b.share) * LN(c.share / b.share)) AS psi
FROM (
  SELECT l.bin, CASE WHEN COUNT(x.bin) = 0 THEN 0.0001 ELSE COUNT(x.bin)::DOUBLE / (SELECT COUNT(*) FROM t WHERE {base}) END AS share
  FROM labels_{col} l LEFT JOIN (SELECT bin FROM binned_{col} WHERE {base}) x ON l.bin = x.bin GROUP BY l.bin) b
JOIN (
  SELECT l.bin, CASE WHEN COUNT(x.bin) = 0 THEN 0.0001 ELSE COUNT(x.bin)::DOUBLE / (SELECT COUNT(*) FROM t WHERE {cur}) END AS share
  FROM labels_{col} l LEFT JOIN (SELECT bin FROM binned_{col} WHERE {cur}) x ON l.bin = x.bin GROUP BY l.bin) c
ON b.bin = c.bin"""


def _psi_ctes(col: str) -> str:
    base = "event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-03-15 00:00:00+00'"
    return f"""
bounds_{col} AS (SELECT MIN({col})::DOUBLE AS lo, MAX({col})::DOUBLE AS hi FROM t WHERE {base}),
labels_{col} AS (
  SELECT 'b' || lpad(i::VARCHAR, 2, '0') AS bin FROM range(10) r(i), bounds_{col} WHERE lo < hi
  UNION ALL SELECT unnest(['under', 'over']) FROM bounds_{col} WHERE lo < hi
  UNION ALL SELECT unnest(['below', 'equal', 'above']) FROM bounds_{col} WHERE lo = hi
  UNION ALL SELECT 'null'),
binned_{col} AS (
  SELECT event_time, CASE
    WHEN {col} IS NULL THEN 'null'
    WHEN lo < hi AND {col} < lo THEN 'under'
    WHEN lo < hi AND {col} > hi THEN 'over'
    WHEN lo < hi THEN 'b' || lpad(LEAST(FLOOR(({col}::DOUBLE - lo) / ((hi - lo) / 10)), 9)::INTEGER::VARCHAR, 2, '0')
    WHEN {col} < lo THEN 'below' WHEN {col} > lo THEN 'above' ELSE 'equal' END AS bin
  FROM t, bounds_{col})"""


_PSI_WITH = f"WITH t AS ({_TYPED_FEED}), " + ", ".join(_psi_ctes(c) for c in DRIFT_COLUMNS)
DISTRIBUTION_DRIFT_SQL = f"""
{_PSI_WITH}
SELECT column_name, psi, COALESCE(psi > 0.2, FALSE) AS flagged FROM (
{" UNION ALL ".join(_psi_sql(c) for c in DRIFT_COLUMNS)}) p
"""
DRIFT_MONITOR_SQL = f"""
{_PSI_WITH}
SELECT column_name, 'psi' AS metric, psi AS value, 0.2::DOUBLE AS threshold, COALESCE(psi > 0.2, FALSE) AS flagged FROM (
{" UNION ALL ".join(_psi_sql(c) for c in DRIFT_COLUMNS)}) p
UNION ALL
SELECT column_name, 'mean_shift', shift, 0.1::DOUBLE, flagged FROM ({" UNION ALL ".join(_stats_drift_sql(c) for c in DRIFT_COLUMNS)}) m
"""
