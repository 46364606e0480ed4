"""Typed raw tables, the silver order-line join and the user features.

Typed views read numeric text leniently (``larder.functions.lenient_int``).
Silver joins lines to orders on ``order_id`` and to products on ``product_id`` after moving each
line once (``join_silver``). The features look products up first: those whose measured size is under the
broadcast threshold are broadcast, a larger catalogue takes a sort-merge join. One product sits in about a
tenth of all lines; adaptive execution splits its partition there, and silver deals its lines out by order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import read_ints
from larder.operators import features as feat
from larder.plans import sql_text
from larder.sources.raw import read_raw

ORDER_INT_COLUMNS = ["order_number", "order_dow", "order_hour_of_day", "days_since_prior_order"]
LINE_INT_COLUMNS = ["add_to_cart_order", "reordered"]
SILVER_COLUMNS = [
    "product_id",
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "add_to_cart_order",
    "reordered",
    "product_name",
    "aisle_id",
    "department_id",
]
COHORT = [3, 17, 42]


def type_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with their four numeric text fields read as INT; no range check."""
    return read_ints(raw_orders, ORDER_INT_COLUMNS)


def type_lines(raw_lines: DataFrame) -> DataFrame:
    """Order lines with cart position and reorder flag read as INT."""
    return read_ints(raw_lines, LINE_INT_COLUMNS)


def append_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Append the two line files by column position, keeping repeats."""
    return prior.union(train)


def join_silver(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join lines to orders on order_id and to products on product_id.

    Unmatched or NULL keys leave; repeated rows on either side multiply. The
    result starts with ``product_id, order_id``. Partitions form a grid with a row per group of orders
    and a column per group of products. A line moves once, to the cell of its order and its product; an order
    is sent to each cell of its row and a product to each of its column, which is far less than
    moving all lines again for the second join. Both are hashed, so lines are never sorted or spilled.
    """
    partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Few columns, as the orders weigh much more than the catalogue (about 64 times: both then send the same amount).
    width = max(2, math.isqrt(partitions) // 8)
    height = max(1, partitions // width)
    first = _group("order_id", height) * width
    column = _group("product_id", width)

    def dealt(rows: DataFrame, cell: Column) -> DataFrame:
        return rows.withColumn("cell", cell).repartitionById(width * height, "cell")

    placed_orders = dealt(orders, F.explode(F.sequence(first, first + (width - 1))))
    placed_products = dealt(products, F.explode(F.sequence(column, F.lit(width * height - 1), F.lit(width))))
    return (
        dealt(lines, first + column)
        .join(placed_orders.hint("shuffle_hash"), ["order_id", "cell"])
        .join(placed_products.hint("shuffle_hash"), ["product_id", "cell"])
        .select(*SILVER_COLUMNS)
    )


def _group(key: str, groups: int) -> Column:
    """Which of so many groups a key falls in; the cast makes equal keys of different types agree."""
    return F.pmod(F.hash(F.col(key).cast("bigint")), F.lit(groups))


def order_lines_summary(orders: DataFrame, lines: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Silver reduced to one row per order row: its line count, reorder sum and
    number of lines with a NULL reorder flag.

    The same totals as silver: a line counts once per product row with its
    product_id (the inner join repeats it) and once per copy of its order row.
    Lines are reduced per order right after the product join, with partial
    aggregation before the shuffle, so the order join and everything after it
    move one row per order instead of one per line. The product join keeps both
    sides shuffled straight from their scans, so adaptive execution can still
    split the hot product. Orders without lines leave, or have NULL counts if ``how`` is ``left``.
    """
    per_order = (
        lines.join(products.select("product_id"), "product_id", "inner")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("reordered").cast("bigint")).alias("reorders"),
            F.count_if(F.col("reordered").isNull()).alias("unflagged_lines"),
        )
    )
    return orders.join(per_order, "order_id", how)


def order_rows(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """``order_lines_summary`` in the per-order row form the feature operators take."""
    summary = order_lines_summary(orders, lines, products)
    return summary.select(*feat.ORDER_KEYS, "days_since_prior_order", "lines", "reorders")


def features_of(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """User features of the silver join of these tables, without building silver."""
    return feat.user_features_from_orders(order_rows(orders, lines, products))


def order_rows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_rows(typed_orders_of(spark, data_dir), typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products"))


def typed_orders_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_orders(read_raw(spark, data_dir, "shop_orders"))


def typed_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_lines(append_lines(read_raw(spark, data_dir, "lines_prior"), read_raw(spark, data_dir, "lines_train")))


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_silver(
        typed_orders_of(spark, data_dir),
        typed_lines_of(spark, data_dir),
        read_raw(spark, data_dir, "products"),
    )


# Jobs -------------------------------------------------------------------------------------------


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with order_number, order_dow, order_hour_of_day and the gap as INT."""
    return typed_orders_of(spark, data_dir)


def typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both line files appended, cart position and reorder flag as INT."""
    return typed_lines_of(spark, data_dir)


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per joined order line; every raw row kept, no rule removes rows."""
    return silver_of(spark, data_dir)


def pct_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the percentage of silver lines that are reorders (NULL flags count as lines)."""
    return feat.pct_reorders_from_orders(order_rows_of(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, order number), the smallest gap among the order's silver lines."""
    return feat.order_gaps_from_orders(order_rows_of(spark, data_dir))


def avg_days_btw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the mean gap over orders, a missing gap counting as 0."""
    return feat.avg_days_btw_orders(feat.order_gaps_from_orders(order_rows_of(spark, data_dir)))


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines per (user, order number)."""
    return feat.order_sizes_from_orders(order_rows_of(spark, data_dir))


def avg_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the mean number of lines per order."""
    return feat.avg_order_size(feat.order_sizes_from_orders(order_rows_of(spark, data_dir)))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder percentage, average days between orders and average order size per user."""
    return features_of(
        typed_orders_of(spark, data_dir), typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products")
    )


def cohort_user_features(spark: SparkSession, data_dir: str, cohort=COHORT) -> DataFrame:
    """User features for a listed cohort only.

    The cohort filter reaches the orders scan, and lines are cut to the cohort's
    orders by a semi join before they meet products, so the work follows the
    cohort, not the whole line table.
    """
    orders = feat.cohort_filter(typed_orders_of(spark, data_dir), cohort)
    lines = typed_lines_of(spark, data_dir).join(orders.select("order_id"), "order_id", "left_semi")
    return features_of(orders, lines, read_raw(spark, data_dir, "products"))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its aisle and department names; unknown ids give NULL names.

    Left joins keep every product; Spark broadcasts the two lookup tables when
    their measured size is under the broadcast threshold.
    """
    aisles = read_raw(spark, data_dir, "aisles").withColumn("aisle_known", F.lit(True))
    departments = read_raw(spark, data_dir, "departments").withColumn("department_known", F.lit(True))
    return (
        read_raw(spark, data_dir, "products")
        .join(aisles, "aisle_id", "left")
        .join(departments, "department_id", "left")
        .select(
            "product_id",
            "product_name",
            "aisle_id",
            "aisle",
            F.coalesce("aisle_known", F.lit(False)).alias("aisle_known"),
            "department_id",
            "department",
            F.coalesce("department_known", F.lit(False)).alias("department_known"),
        )
    )


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

TYPED_ORDERS_SQL = sql_text.typed_orders_select()
TYPED_ORDER_LINES_SQL = sql_text.TYPED_LINES_UNION
SILVER_LINES_SQL = sql_text.silver_from(sql_text.typed_orders_select())
USER_FEATURES_SQL = sql_text.features_from(SILVER_LINES_SQL)
PCT_REORDERS_SQL = f"""
SELECT user_id, 100.0 * COALESCE(SUM(reordered), 0) / COUNT(*) AS pct_reorders
FROM ({SILVER_LINES_SQL}) s WHERE user_id IS NOT NULL GROUP BY user_id
"""
ORDER_GAPS_SQL = f"""
SELECT user_id, order_number, MIN(days_since_prior_order) AS days_since_prior_order
FROM ({SILVER_LINES_SQL}) s WHERE user_id IS NOT NULL AND order_number IS NOT NULL
GROUP BY user_id, order_number
"""
AVG_DAYS_BTW_ORDERS_SQL = f"""
SELECT user_id, AVG(COALESCE(days_since_prior_order, 0)::DOUBLE) AS avg_days_btw_orders
FROM ({ORDER_GAPS_SQL}) g GROUP BY user_id
"""
ORDER_SIZES_SQL = f"""
SELECT user_id, order_number, COUNT(*) AS order_size
FROM ({SILVER_LINES_SQL}) s WHERE user_id IS NOT NULL AND order_number IS NOT NULL
GROUP BY user_id, order_number
"""
AVG_ORDER_SIZE_SQL = f"""
SELECT user_id, AVG(order_size::DOUBLE) AS avg_order_size FROM ({ORDER_SIZES_SQL}) z GROUP BY user_id
"""
COHORT_USER_FEATURES_SQL = sql_text.features_from(
    f"SELECT * FROM ({SILVER_LINES_SQL}) s WHERE user_id IN (3, 17, 42)"
)
PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, a.aisle_id IS NOT NULL AS aisle_known,
       p.department_id, d.department, d.department_id IS NOT NULL AS department_known
FROM products p
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""
