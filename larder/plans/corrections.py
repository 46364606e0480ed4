"""Late rows and corrections from the order feed, folded into orders and features.

The feed re-sends some orders with a corrected field and delivers others late.
The newest version of each order wins: any feed event beats the batch row, and
among events the latest arrival wins, ties going to the greater event id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.operators import profile as prof
from larder.operators.corrections import latest_by
from larder.plans import basket
from larder.plans import pipeline, sql_text
from larder.plans.basket import features_of, typed_lines_of, type_orders
from larder.plans.feed import MEAN_SHIFT_THRESHOLD
from larder.sources import versioned
from larder.sources.raw import read_raw
from larder.sources.tables import table_path
from larder.storage import input_key, job_dir, keep

ORDER_FIELDS = [
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
UPSERT_COLUMNS = ["order_id", *ORDER_FIELDS, "source", "updated_at"]


def order_candidates(batch_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Batch rows and feed events as candidates with their rank fields, fields typed."""
    batch = type_orders(batch_orders).select(
        "order_id",
        *ORDER_FIELDS,
        F.lit("batch").alias("source"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("bigint").alias("event_id"),
    )
    events = type_orders(feed.select("order_id", *ORDER_FIELDS, "arrival_time", "event_id")).select(
        "order_id",
        *ORDER_FIELDS,
        F.lit("feed").alias("source"),
        F.col("arrival_time").alias("updated_at"),
        "event_id",
    )
    return batch.unionByName(events)


def fold_orders(candidates: DataFrame) -> DataFrame:
    """The winning version of each order: feed over batch, then arrival, then event id."""
    is_feed = (F.col("source") == F.lit("feed")).cast("int")
    return latest_by(candidates, ["order_id"], [is_feed, F.col("updated_at"), F.col("event_id")])


def corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_orders(order_candidates(read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "order_feed")))


def corrected_features_of(orders: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(
        orders.select("order_id", *ORDER_FIELDS), typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products")
    )


def corrected_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User features recomputed on orders with the feed's late rows and corrections folded in."""
    return corrected_features_of(corrected_orders(spark, data_dir), spark, data_dir)


def feature_shift_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far corrections move each feature's mean, in baseline standard deviations."""
    base = basket.user_features(spark, data_dir)
    current = corrected_user_features(spark, data_dir)
    return prof.compare_means(base, current, feat.FEATURE_COLUMNS, MEAN_SHIFT_THRESHOLD)


def touched_users(spark: SparkSession, data_dir: str, orders: DataFrame) -> DataFrame:
    """Users whose features the corrections can change.

    The users of every order whose winning version came from the feed (the
    batch row's user and the user of each of its feed events), and the users
    of orders the batch delivered more than once, whose copies the fold
    collapses into one row.
    """
    batch = read_raw(spark, data_dir, "shop_orders")
    won_by_feed = orders.where(F.col("source") == F.lit("feed")).select("order_id")
    repeated = batch.groupBy("order_id").count().where(F.col("count") > 1).select("order_id")
    changed = won_by_feed.unionByName(repeated)
    batch_users = batch.select("order_id", "user_id")
    feed_users = read_raw(spark, data_dir, "order_feed").select("order_id", "user_id")
    return (
        batch_users.unionByName(feed_users)
        .join(changed, "order_id", "left_semi")
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )


def merge_features(stored: DataFrame, recomputed: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the rows of touched users by their recomputed rows; others stay.

    A touched user that no longer qualifies has no recomputed row and leaves.
    """
    kept = stored.join(touched, "user_id", "left_anti")
    fresh = recomputed.join(touched, "user_id", "left_semi")
    return kept.unionByName(fresh.select(*stored.columns))


def _rank(source: str, updated_at: str, event_id: str):
    return F.struct((F.col(source) == F.lit("feed")).cast("int"), F.col(updated_at), F.col(event_id))


def merge_feed_into_orders(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Merge the batch orders and the feed into the stored orders table (as its next version).

    The newest version of each order among both takes the stored row's place unless the
    stored one ranks higher, as a feed event does that the feed no longer holds. When
    no row would change nothing is written, so applying the same input again is a no-op.
    """
    latest = fold_orders(order_candidates(read_raw(spark, data_dir, "shop_orders"), read_raw(spark, data_dir, "order_feed")))
    stored = versioned.read_current(spark, path)
    if stored is None:
        return versioned.write_next(latest, path).select(*UPSERT_COLUMNS)
    row, rank = F.struct(*latest.columns), _rank("source", "updated_at", "event_id")
    new = latest.select(row.alias("new"), rank.alias("new_rank"))
    old = stored.select(row.alias("old"), rank.alias("old_rank"))
    both = new.join(old, F.col("new.order_id").eqNullSafe(F.col("old.order_id")), "full_outer")
    outranked = F.col("new").isNull() | F.coalesce(F.col("old_rank") > F.col("new_rank"), F.lit(False))
    merged = both.select("old", F.when(outranked, F.col("old")).otherwise(F.col("new")).alias("row"))
    if merged.where(~F.col("row").eqNullSafe(F.col("old"))).isEmpty():
        return stored.select(*UPSERT_COLUMNS)
    return versioned.write_next(merged.select("row.*"), path).select(*UPSERT_COLUMNS)


def merge_into_published(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bring the feature table published under ``root`` up to date with the corrections.

    Lines are cut to the orders of touched users before they are joined and grouped, so
    that work follows the size of the correction. The published table notes which
    batch files it was made from; when those have changed, or it does not exist yet, all
    users are recomputed. When no row would change nothing is written. Keys are
    checked before every write.
    """
    inputs = pipeline.batch_inputs(spark, data_dir)
    stored = versioned.read_current(spark, table_path(root, pipeline.FEATURE_STORE, "user_features"))
    if stored is None or stored.schema["user_id"].metadata.get("inputs") != inputs:
        merged = keep(corrected_user_features(spark, data_dir))
        return pipeline.publish(pipeline.with_inputs(merged, inputs), root, replace=True)
    orders = keep(corrected_orders(spark, data_dir))
    touched = keep(touched_users(spark, data_dir, orders))
    orders = orders.join(touched, "user_id", "left_semi").select("order_id", *ORDER_FIELDS)
    lines = typed_lines_of(spark, data_dir).join(orders, "order_id", "left_semi")
    recomputed = keep(features_of(orders, lines, read_raw(spark, data_dir, "products")).select(*stored.columns))
    before = stored.join(touched, "user_id", "left_semi").select(*stored.columns)
    if before.exceptAll(recomputed).isEmpty() and recomputed.exceptAll(before).isEmpty():
        return stored
    merged = merge_features(stored, recomputed, touched)
    return pipeline.publish(pipeline.with_inputs(merged, inputs), root, replace=True)


def feed_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed into the stored orders table; one row per order_id with its source."""
    return merge_feed_into_orders(spark, data_dir, job_dir(spark, "orders", input_key(data_dir)))


def feature_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed features of users touched by corrections into the published table."""
    return merge_into_published(spark, data_dir, pipeline.pipeline_root(spark, data_dir))


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

_FEED_TYPED = (
    "SELECT order_id, user_id, eval_set, "
    f"{sql_text.lenient_int_sql('order_number')} AS order_number, "
    f"{sql_text.lenient_int_sql('order_dow')} AS order_dow, "
    f"{sql_text.lenient_int_sql('order_hour_of_day')} AS order_hour_of_day, "
    f"{sql_text.lenient_int_sql('days_since_prior_order')} AS days_since_prior_order, "
    "'feed' AS source, arrival_time AS updated_at, event_id, 1 AS from_feed FROM order_feed"
)
_BATCH_TYPED = (
    "SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order, "
    "'batch' AS source, NULL::TIMESTAMPTZ AS updated_at, NULL::BIGINT AS event_id, 0 AS from_feed "
    f"FROM ({sql_text.typed_orders_select()}) b"
)
FEED_CORRECTIONS_UPSERT_SQL = f"""
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order,
       source, updated_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                 ORDER BY from_feed DESC, updated_at DESC NULLS LAST, event_id DESC NULLS LAST) AS rn
      FROM ({_BATCH_TYPED} UNION ALL {_FEED_TYPED}) c) w
WHERE rn = 1
"""
CORRECTED_USER_FEATURES_SQL = sql_text.features_from(sql_text.silver_from(FEED_CORRECTIONS_UPSERT_SQL))
FEATURE_SHIFT_AFTER_CORRECTIONS_SQL = f"""
WITH b AS ({basket.USER_FEATURES_SQL}), c AS ({CORRECTED_USER_FEATURES_SQL}),
s AS (
  SELECT 'pct_reorders' AS column_name, (SELECT AVG(pct_reorders) FROM b) AS base_mean,
         (SELECT STDDEV_SAMP(pct_reorders) FROM b) AS base_stddev, (SELECT AVG(pct_reorders) FROM c) AS current_mean
  UNION ALL SELECT 'avg_days_btw_orders', (SELECT AVG(avg_days_btw_orders) FROM b),
         (SELECT STDDEV_SAMP(avg_days_btw_orders) FROM b), (SELECT AVG(avg_days_btw_orders) FROM c)
  UNION ALL SELECT 'avg_order_size', (SELECT AVG(avg_order_size) FROM b),
         (SELECT STDDEV_SAMP(avg_order_size) FROM b), (SELECT AVG(avg_order_size) FROM c))
SELECT column_name, base_mean, base_stddev, current_mean,
       CASE WHEN base_stddev <> 0 THEN ABS(current_mean - base_mean) / base_stddev END AS shift,
       COALESCE(CASE WHEN base_stddev <> 0 THEN ABS(current_mean - base_mean) / base_stddev END > 0.1, FALSE) AS flagged
FROM s
"""
