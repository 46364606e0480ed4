"""Audits of the raw tables and of the feature table.

Each audit reports rows the pipeline would otherwise lose or merge silently:
missing values, unreadable numbers, repeated deliveries, lines without an order
or product, order numbers shared by several orders, and feature statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lenient_int
from larder.operators import features as feat
from larder.operators import profile as prof
from larder.plans import basket, pipeline, sql_text
from larder.plans.basket import LINE_INT_COLUMNS, ORDER_INT_COLUMNS, typed_orders_of
from larder.sources.raw import read_raw

RAW_TABLES = ["aisles", "departments", "products", "shop_orders", "lines_prior", "lines_train", "order_feed"]
LINE_SOURCES = {"prior": "lines_prior", "train": "lines_train"}
QUANTILES = [0.25, 0.5, 0.75]


def null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and blank counts for every column of every raw table, one scan per table."""
    return reduce(
        DataFrame.unionByName, [prof.null_profile(read_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw numeric texts the lenient reading turns into NULL, with how often each occurs.

    The columns of a table are stacked in one narrow projection, failures
    filtered, and counted with partial aggregation, so a frequent bad value is
    collapsed before the shuffle.
    """
    tables = {"shop_orders": ORDER_INT_COLUMNS, "lines_prior": LINE_INT_COLUMNS, "lines_train": LINE_INT_COLUMNS}
    parts = []
    for table, columns in tables.items():
        raw = read_raw(spark, data_dir, table)
        stacked = raw.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.col(c).alias("raw_value"),
                            (F.col(c).isNotNull() & lenient_int(c).isNull()).alias("_failed"),
                        )
                        for c in columns
                    ]
                )
            )
        )
        parts.append(
            stacked.where("_failed")
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def _lines_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [read_raw(spark, data_dir, t).withColumn("source", F.lit(s)) for s, t in LINE_SOURCES.items()],
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rows delivered more than once within their file, with the number of copies."""
    keys = ["source", "order_id", "product_id", "add_to_cart_order", "reordered"]
    return (
        _lines_with_source(spark, data_dir)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose order or product does not exist, which the silver join drops.

    Order ids are reduced to distinct keys before the lookup, and each lookup is
    a left join that only marks presence, so no line is multiplied. The product
    lookup comes first, straight on the shuffled scans, so adaptive execution
    can split the hot product.
    """
    lines = _lines_with_source(spark, data_dir).select("source", "order_id", "product_id")
    order_ids = read_raw(spark, data_dir, "shop_orders").select("order_id").distinct().withColumn("_order", F.lit(True))
    product_ids = read_raw(spark, data_dir, "products").select("product_id").withColumn("_product", F.lit(True))
    marked = lines.join(product_ids, "product_id", "left").join(order_ids, "order_id", "left")
    return (
        marked.where(F.col("_order").isNull() | F.col("_product").isNull())
        .groupBy("source", "order_id", "product_id")
        .agg(
            F.bool_or(F.col("_order").isNull()).alias("missing_order"),
            F.bool_or(F.col("_product").isNull()).alias("missing_product"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def order_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, order number) pairs held by several order ids, with the sorted ids.

    Copies are removed first (distinct triples, partially aggregated), so only
    distinct ids reach the list.
    """
    orders = typed_orders_of(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("order_number").isNotNull()
    )
    return (
        orders.select("user_id", "order_number", "order_id")
        .distinct()
        .groupBy("user_id", "order_number")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
        )
        .where(F.col("n_orders") >= 2)
    )


def user_features_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of every feature-table column, stamped with one run time.

    The snapshot is stored beside the feature table and read back.
    """
    return pipeline.store_summary(basket.user_features(spark, data_dir), pipeline.pipeline_root(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile of the three feature columns."""
    profile = prof.column_profile(basket.user_features(spark, data_dir), feat.FEATURE_COLUMNS)
    return profile.select(
        "column_name",
        F.col("count").cast("bigint").alias("count"),
        F.col("nulls").cast("bigint").alias("nulls"),
        "mean",
        "stddev",
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each user feature from a bounded-size sketch."""
    return prof.approx_quantiles(basket.user_features(spark, data_dir), feat.FEATURE_COLUMNS, QUANTILES)


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

FEATURE_PROFILE_SQL = f"""
WITH f AS ({basket.USER_FEATURES_SQL})
SELECT 'pct_reorders' AS column_name, COUNT(pct_reorders) AS count, COUNT(*) - COUNT(pct_reorders) AS nulls,
       AVG(pct_reorders) AS mean, STDDEV_SAMP(pct_reorders) AS stddev, MIN(pct_reorders) AS min, MAX(pct_reorders) AS max FROM f
UNION ALL
SELECT 'avg_days_btw_orders', COUNT(avg_days_btw_orders), COUNT(*) - COUNT(avg_days_btw_orders),
       AVG(avg_days_btw_orders), STDDEV_SAMP(avg_days_btw_orders), MIN(avg_days_btw_orders), MAX(avg_days_btw_orders) FROM f
UNION ALL
SELECT 'avg_order_size', COUNT(avg_order_size), COUNT(*) - COUNT(avg_order_size),
       AVG(avg_order_size), STDDEV_SAMP(avg_order_size), MIN(avg_order_size), MAX(avg_order_size) FROM f
"""


def _null_rate_sql(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for col, is_text in columns.items():
        blanks = f"COUNT(*) FILTER (WHERE regexp_full_match({col}, '\\s*'))" if is_text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS rows, "
            f"COUNT(*) - COUNT({col}) AS nulls, {blanks} AS blanks, "
            f"((COUNT(*) - COUNT({col})) + {blanks})::DOUBLE / COUNT(*) AS null_rate FROM {table}"
        )
    return " UNION ALL ".join(parts)


NULL_RATE_PROFILE_SQL = " UNION ALL ".join(
    _null_rate_sql(t, cols)
    for t, cols in {
        "aisles": {"aisle_id": False, "aisle": True},
        "departments": {"department_id": False, "department": True},
        "products": {"product_id": False, "product_name": True, "aisle_id": False, "department_id": False},
        "shop_orders": {
            "order_id": False, "user_id": False, "eval_set": True, "order_number": True,
            "order_dow": True, "order_hour_of_day": True, "days_since_prior_order": True,
        },
        "lines_prior": {"order_id": False, "product_id": False, "add_to_cart_order": True, "reordered": True},
        "lines_train": {"order_id": False, "product_id": False, "add_to_cart_order": True, "reordered": True},
        "order_feed": {
            "event_id": False, "order_id": False, "user_id": False, "eval_set": True, "order_number": True,
            "order_dow": True, "order_hour_of_day": True, "days_since_prior_order": True,
            "event_time": False, "arrival_time": False,
        },
    }.items()
)


def _cast_failure_sql(table: str, col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS raw_value, COUNT(*) AS rows "
        f"FROM {table} WHERE {col} IS NOT NULL AND ({sql_text.lenient_int_sql(col)}) IS NULL GROUP BY {col}"
    )


CAST_FAILURES_SQL = " UNION ALL ".join(
    [_cast_failure_sql("shop_orders", c) for c in ORDER_INT_COLUMNS]
    + [_cast_failure_sql(t, c) for t in ("lines_prior", "lines_train") for c in LINE_INT_COLUMNS]
)
DUPLICATE_LINES_SQL = """
SELECT source, order_id, product_id, add_to_cart_order, reordered, COUNT(*) AS copies FROM (
  SELECT 'prior' AS source, * FROM lines_prior UNION ALL SELECT 'train' AS source, * FROM lines_train) l
GROUP BY source, order_id, product_id, add_to_cart_order, reordered HAVING COUNT(*) > 1
"""
ORPHAN_LINES_SQL = """
SELECT source, order_id, product_id,
       BOOL_OR(NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)) AS missing_order,
       BOOL_OR(NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)) AS missing_product,
       COUNT(*) AS lines
FROM (SELECT 'prior' AS source, order_id, product_id FROM lines_prior
      UNION ALL SELECT 'train', order_id, product_id FROM lines_train) l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
GROUP BY source, order_id, product_id
"""
ORDER_IDENTITY_CONFLICTS_SQL = f"""
SELECT user_id, order_number, COUNT(*) AS n_orders, LIST(order_id ORDER BY order_id) AS order_ids
FROM (SELECT DISTINCT user_id, order_number, order_id FROM ({sql_text.typed_orders_select()}) o
      WHERE user_id IS NOT NULL AND order_number IS NOT NULL) d
GROUP BY user_id, order_number HAVING COUNT(*) >= 2
"""
