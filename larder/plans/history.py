"""User features at earlier times: before each order, and on each day that the feed changed.

Features of a past day follow from the orders as they were known then. Each version
of an order holds from the day it arrived until the next one arrives, so a user's features
change only on the days on which one of the user's orders does, and only those are computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import utc_date
from larder.operators import features as feat
from larder.operators.corrections import latest_by
from larder.operators.profile import column_profile
from larder.plans import basket
from larder.plans.basket import typed_lines_of, typed_orders_of
from larder.plans.corrections import fold_orders, order_candidates
from larder.sources.raw import read_raw
from larder.storage import input_key, job_dir, keep, replace_dates

ALWAYS, FOREVER = dt.date(1900, 1, 1), dt.date(9999, 12, 31)


def user_features_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user features as they stood before each order of the user, for models of past orders."""
    summary = basket.order_lines_summary(
        typed_orders_of(spark, data_dir), typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products"), how="left"
    )
    return feat.features_before_order(summary)


def order_versions(batch_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Every order as it stood on each day, with the dates ``since`` and ``until`` between which it held.

    The batch row holds until the order's first event arrives. Of the events of one day, the last counts.
    """
    candidates = order_candidates(batch_orders, feed)
    first = fold_orders(candidates.where("source = 'batch'")).withColumn("since", F.lit(ALWAYS))
    events = candidates.where("source = 'feed'").withColumn("since", utc_date("updated_at"))
    daily = latest_by(events, ["order_id", "since"], ["updated_at", "event_id"])
    following = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    return first.unionByName(daily).withColumn("until", F.coalesce(following, F.lit(FOREVER)))


def feature_versions(versions: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's features between two changes, with the dates ``since`` and ``until``."""
    rows = keep(
        basket.order_lines_summary(versions.where("user_id is not null"), lines, products)
        .select("user_id", "order_number", "days_since_prior_order", "lines", "reorders", "since", "until")
    )
    changes = rows.select("user_id", F.explode(F.array("since", "until")).alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = changes.withColumn("next", following).where("next is not null")
    # An order counts in each span of its user that it held in. Joined by shuffled users, these rows stay where they arise.
    held = rows.join(spans.hint("shuffle_hash"), "user_id").where("since <= day and day < until")
    held = held.select("user_id", F.col("day").alias("since"), F.col("next").alias("until"), "order_number", "days_since_prior_order", "lines", "reorders")
    return feat.user_features_from_orders(held, ["user_id", "since", "until"]).select("user_id", "since", "until", *feat.FEATURE_COLUMNS)


def daily_profiles(features: DataFrame, days: DataFrame) -> DataFrame:
    """A profile of the features that held on each of the ``days`` (column ``as_of``).

    Features are first summed up per span of dates. There are few of those, whatever the
    number of users, and a day's profile is merged from the spans that hold it.
    """
    spans = column_profile(features, feat.FEATURE_COLUMNS, by=["since", "until"])
    held = days.join(spans, (F.col("since") <= F.col("as_of")) & (F.col("as_of") < F.col("until")))
    day = Window.partitionBy("as_of", "column_name")
    mean = F.sum(F.col("mean") * F.col("count")).over(day) / F.sum("count").over(day)
    held = held.withColumn("middle", mean)
    squares = F.coalesce(F.pow("stddev", F.lit(2)) * (F.col("count") - 1), F.lit(0.0)) + F.col("count") * F.pow(F.col("mean") - F.col("middle"), F.lit(2))
    merged = held.groupBy("as_of", "column_name").agg(
        F.sum("count").alias("count"), F.sum("nulls").alias("nulls"), F.first("middle").alias("mean"),
        F.sqrt(F.try_divide(F.sum(squares), F.sum("count") - 1)).alias("stddev"), F.min("min").alias("min"), F.max("max").alias("max"),
    )
    return merged


def feature_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile of the user features for every day on which feed events arrived.

    Each day's profile is a partition of the stored history, which a repeated run replaces.
    """
    feed = read_raw(spark, data_dir, "order_feed")
    versions = order_versions(read_raw(spark, data_dir, "shop_orders"), feed)
    features = feature_versions(versions, typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products"))
    days = feed.select(utc_date("arrival_time").alias("as_of")).distinct()
    return replace_dates(daily_profiles(features, days), job_dir(spark, "feature_stats", input_key(data_dir)), "as_of")


# The same result restated as DuckDB SQL, for tests ------------------------------------------------

USER_FEATURES_BEFORE_ORDER_SQL = f"""
WITH s AS (SELECT * FROM ({basket.SILVER_LINES_SQL}) s WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
p AS (SELECT user_id, order_number, COUNT(*) AS size, SUM(reordered) AS reorders,
             COALESCE(MIN(days_since_prior_order), 0) AS gap FROM s GROUP BY ALL),
o AS (SELECT DISTINCT user_id, order_number FROM ({basket.TYPED_ORDERS_SQL}) t WHERE user_id IS NOT NULL AND order_number IS NOT NULL)
SELECT o.user_id, o.order_number, COUNT(p.size) AS prior_orders,
       CASE WHEN COUNT(p.size) > 0 THEN 100.0 * COALESCE(SUM(reorders), 0) / SUM(size) END AS pct_reorders,
       AVG(gap) AS avg_days_btw_orders, AVG(size) AS avg_order_size
FROM o LEFT JOIN p ON o.user_id = p.user_id AND p.order_number < o.order_number GROUP BY ALL
"""
