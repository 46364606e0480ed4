"""The daily update: the feed's new events are checked, folded into the orders, and the features follow.

Orders are stored as versions, in one folder per run date that holds what changed on it; the
first folder holds the batch orders. A run therefore writes no order that did not change, and
the orders of any date can be read back. Dates that are due are run together in date order:
each version holds until the next one arrives, so one pass gives the features of every date.

The log is written last. A date that it holds is never run again, and one whose run was cut off
is run again from the same orders, replacing what the first attempt left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import utc_date
from larder.operators import features as feat
from larder.operators import quality as q
from larder.operators.corrections import latest_by
from larder.plans import pipeline
from larder.plans.basket import type_orders, typed_lines_of, typed_orders_of
from larder.plans.corrections import ORDER_FIELDS
from larder.plans.feed import feed_events
from larder.plans.history import ALWAYS, FOREVER, daily_profiles, feature_versions
from larder.plans.quality import order_rules
from larder.sources import versioned
from larder.sources.raw import read_raw
from larder.sources.tables import publish_keyed_table, table_path
from larder.storage import input_key, job_dir, keep, write_dates

FEATURE_TABLE = "daily_user_features"
LOG = (
    "run_date DATE, events BIGINT, quarantined BIGINT, inserted BIGINT, updated BIGINT, users BIGINT, "
    + ", ".join(f"mean_{c} DOUBLE" for c in feat.FEATURE_COLUMNS)
)


def read_dates(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows that ``write_dates`` stored; none before the first write."""
    fs, folder, _ = versioned.filesystem(spark, path)
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*none.columns) if fs.exists(folder) else none


def order_changes(events: DataFrame) -> DataFrame:
    """What each run date leaves of every order it touches: the event that arrived last."""
    daily = latest_by(events, ["order_id", "run_date"], ["arrival_time", "event_id"])
    return daily.select("order_id", *ORDER_FIELDS, F.col("arrival_time").alias("updated_at"), "event_id", F.col("run_date").alias("since"))


def features_from(
    first: dt.date, versions: DataFrame, changed: DataFrame, published: DataFrame | None, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """User features on the date ``first`` and later, with the dates ``since`` and ``until`` between which they hold.

    Only users of ``changed`` orders, before or after the change, are computed; the
    others keep their published row. Without a published table all are computed.
    """
    held = versions.where(F.col("until") > F.lit(first)).withColumn("since", F.when(F.col("since") > F.lit(first), F.col("since")).otherwise(F.lit(ALWAYS)))
    if published is None:
        return feature_versions(held, lines, products)
    touched = keep(versions.join(changed.select("order_id").distinct(), "order_id", "left_semi").select("user_id").dropna().distinct())
    orders = keep(held.join(touched, "user_id", "left_semi"))
    fresh = feature_versions(orders, lines.join(orders, "order_id", "left_semi"), products)
    same = published.join(touched, "user_id", "left_anti").withColumns({"since": F.lit(ALWAYS), "until": F.lit(FOREVER)})
    return fresh.unionByName(same)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The stored orders as they stand after the last run."""
    return latest_by(spark.read.parquet(f"{root}/orders"), ["order_id"], ["since"])


def refresh(orders: DataFrame, events: DataFrame, rules: Sequence[q.Rule], lines: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Run every UTC date of arrival that the log under ``root`` does not hold yet; return the log.

    ``orders`` (typed) are read by the first run only. ``events`` hold each feed event once.
    Events that break a rule go to ``quarantine`` with the rules' names and change nothing else.
    """
    spark = events.sparkSession
    log = keep(read_dates(spark, f"{root}/log", LOG))
    typed = type_orders(events).withColumn("run_date", utc_date("arrival_time"))
    due = keep(q.flag_rules(typed.join(F.broadcast(log.select("run_date")), "run_date", "left_anti"), rules))
    days = keep(due.groupBy("run_date").agg(F.count("*").alias("events"), F.count_if(F.size("failed_rules") > 0).alias("quarantined")))
    if days.isEmpty():
        return log
    write_dates(due.where(F.size("failed_rules") > 0), f"{root}/quarantine", "run_date")
    changed = keep(order_changes(due.where(F.size("failed_rules") == 0)))
    if log.isEmpty():
        batch = orders.select("order_id", *ORDER_FIELDS).withColumns(
            {"updated_at": F.lit(None).cast("timestamp"), "event_id": F.lit(None).cast("long"), "since": F.lit(ALWAYS)}
        )
        write_dates(latest_by(batch, ["order_id"], ["since"]), f"{root}/orders", "since")
    write_dates(changed, f"{root}/orders", "since")

    # Versions that a run left without reaching its log are those of dates that are due.
    stored = spark.read.schema(changed.schema).parquet(f"{root}/orders").join(F.broadcast(days.select(F.col("run_date").alias("since"))), "since", "left_anti")
    order = Window.partitionBy("order_id")
    versions = keep(
        stored.unionByName(changed)
        .withColumn("until", F.coalesce(F.lead("since").over(order.orderBy("since")), F.lit(FOREVER)))
        .withColumn("is_new", F.col("since") == F.min("since").over(order))
    )
    counts = versions.groupBy(F.col("since").alias("run_date")).agg(
        F.count_if("is_new").alias("inserted"), F.count_if(~F.col("is_new")).alias("updated")
    )

    published = None if log.isEmpty() else versioned.read_current(spark, table_path(root, pipeline.FEATURE_STORE, FEATURE_TABLE))
    features = keep(features_from(days.agg(F.min("run_date")).first()[0], versions, changed, published, lines, products))
    publish_keyed_table(
        features.where(F.col("until") == F.lit(FOREVER)).select("user_id", *feat.FEATURE_COLUMNS),
        root, pipeline.FEATURE_STORE, FEATURE_TABLE, ["user_id"], "user features after the last daily update", replace=True,
    )
    profiles = daily_profiles(features, days.select(F.col("run_date").alias("as_of")))
    means = profiles.groupBy(F.col("as_of").alias("run_date")).agg(
        F.max(F.col("count") + F.col("nulls")).alias("users"),
        *[F.max(F.when(F.col("column_name") == c, F.col("mean"))).alias(f"mean_{c}") for c in feat.FEATURE_COLUMNS],
    )
    rows = days.join(counts, "run_date", "left").join(means, "run_date", "left").na.fill(0, ["inserted", "updated", "users"])
    write_dates(rows.select(*log.columns), f"{root}/log", "run_date")
    return keep(read_dates(spark, f"{root}/log", LOG))


def daily_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring orders and features up to date with every arrival date of the feed; one log row per date."""
    orders = typed_orders_of(spark, data_dir)
    return refresh(
        orders, feed_events(spark, data_dir), order_rules(spark, data_dir, orders),
        typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products"), job_dir(spark, "daily_refresh", input_key(data_dir)),
    )
