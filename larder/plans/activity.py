"""Weekly activity of the order feed from stored daily summaries.

A day is summed up in sketches of bounded size: one of its users (HyperLogLog) and one
of each watched field's values (KLL). Sketches merge, so any week follows from its days
without reading an event again, and a late event changes the summary of its own day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import read_ints, utc_date
from larder.plans.feed import feed_events
from larder.storage import input_key, job_dir, replace_dates

USER_PRECISION = 14  # bits of the user sketch, for a standard error of 0.8 %
FIELDS = {"gap": "days_since_prior_order", "hour": "order_hour_of_day"}
WEEK = 7


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row of sketches per UTC date of ``event_time``."""
    typed = read_ints(events, FIELDS.values())
    return typed.groupBy(utc_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("user_id", USER_PRECISION).alias("users"),
        *[F.kll_sketch_agg_bigint(F.col(c).cast("bigint")).alias(name) for name, c in FIELDS.items()],
    )


def _median(sketch: Column) -> Column:
    return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5))).cast("int")


def weekly_activity(days: DataFrame) -> DataFrame:
    """Users and median values of the seven days up to each day, and of the seven before those.

    ``days`` are stored summaries; a date without one has no row.
    """
    # A day takes part in its own week and the six after it, and then in seven as the week before.
    weeks = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEK - 1))).alias("age")).withColumn("as_of", F.expr("date_add(day, age)"))
    now = F.col("age") < WEEK
    merged = weeks.groupBy("as_of").agg(
        F.max(F.col("age") == 0).alias("has_events"),
        *[
            merge(F.when(now == current, F.col(name))).alias(name + suffix)
            for current, suffix in ((F.lit(True), ""), (F.lit(False), "_before"))
            for name, merge in (("users", F.hll_union_agg), *((f, F.kll_merge_agg_bigint) for f in FIELDS))
        ],
    )
    users = [F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("bigint").alias(c) for c in ("users", "users_before")]
    medians = [_median(F.col(name + suffix)).alias(f"{name}_median{suffix}") for name in FIELDS for suffix in ("", "_before")]
    return merged.where("has_events").select("as_of", *users, *medians)


def rolling_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of every day of the feed, and compare each day's week with the one before."""
    events = feed_events(spark, data_dir, "event_time", "user_id", *FIELDS.values())
    return weekly_activity(replace_dates(daily_summaries(events), job_dir(spark, "feed_days", input_key(data_dir)), "day"))
