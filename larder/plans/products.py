"""What users buy: product pairs, departments, and the history of each user and product.

Lines meet products first, in a join that adaptive execution can split at the most
common product, and are reduced as early as the result allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.pairs import frequent_pairs
from larder.plans import basket, pipeline
from larder.plans.basket import typed_lines_of, typed_orders_of
from larder.sources.raw import read_raw
from larder.sources.tables import publish_keyed_table
from larder.storage import keep

PAIR_IN = 1000  # a pair is frequent if it shares one in so many baskets


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs in at least 0.1 % of all baskets, with their support and lift.

    A lift above 1 says that the two share a basket more often than by chance.
    """
    lines = typed_lines_of(spark, data_dir).select("order_id", "product_id")
    sold = lines.join(read_raw(spark, data_dir, "products").select("product_id"), "product_id", "left_semi")
    sold = sold.join(read_raw(spark, data_dir, "shop_orders").select("order_id"), "order_id", "left_semi")
    both, groups = F.col("both").cast("double"), F.col("groups")
    return frequent_pairs(sold, "order_id", "product_id", PAIR_IN).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("held_a").alias("baskets_a"),
        F.col("held_b").alias("baskets_b"),
        F.col("both").alias("baskets_both"),
        (both / groups).alias("support"),
        (both * groups / (F.col("held_a").cast("double") * F.col("held_b"))).alias("lift"),
    )


def user_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, how many of the order lines fall in each department, and their share.

    Products without a department form a group of their own; every row counts.
    """
    catalog = read_raw(spark, data_dir, "products").select("product_id", "department_id")
    lines = typed_lines_of(spark, data_dir).select("order_id", "product_id").join(catalog, "product_id").drop("product_id")
    orders = read_raw(spark, data_dir, "shop_orders").select("order_id", "user_id").where("user_id is not null")
    # An order has few lines per department, so counting them per order first would not make them much fewer.
    mix = lines.join(orders.hint("shuffle_hash"), "order_id").groupBy("user_id", "department_id").agg(F.count("*").alias("lines"))
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("user_id"))
    return (
        mix.withColumn("share", share)
        .join(read_raw(spark, data_dir, "departments"), "department_id", "left")
        .select("user_id", "department_id", "department", "lines", "share")
    )


def purchase_history(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """How often, since when and how recently each user bought each product in ``prior`` orders.

    ``orders`` also sets what counts as later: the orders since the last purchase, and their
    days, are those it holds. Repeated rows change nothing.
    """
    known = orders.where("user_id is not null and order_number is not null").distinct()
    per_number = known.groupBy("user_id", "order_number").agg(
        F.coalesce(F.min("days_since_prior_order"), F.lit(0)).cast("long").alias("gap"),
        F.max((F.col("eval_set") == "prior").cast("long")).alias("prior"),
    )
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("order_number"))
    later = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    placed = per_number.select(
        "user_id", "order_number",
        F.count("*").over(later).alias("later_orders"),
        F.coalesce(F.sum("gap").over(later), F.lit(0)).alias("later_days"),
        F.sum("prior").over(newest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("prior_from_here"),
    )
    facts = F.struct("later_orders", "later_days", "prior_from_here")
    by_number = placed.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("order_number", facts))).alias("placed"))
    prior = known.where("eval_set = 'prior'").select("order_id", "user_id", "order_number").distinct()
    # Lines go to their users with their order's number only; what it says is looked up once per product.
    bought = (
        lines.join(products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id", "add_to_cart_order")
        .join(prior.hint("shuffle_hash"), "order_id").drop("order_id").repartition("user_id")
    )
    per_order = bought.groupBy("user_id", "product_id", "order_number").agg(F.min("add_to_cart_order").alias("position"))
    per_product = per_order.groupBy("user_id", "product_id").agg(
        F.count("*").alias("orders_with"),
        F.min("order_number").alias("first_order"),
        F.max("order_number").alias("last_order"),
        F.avg("position").alias("mean_cart_position"),
    )
    first, last = F.col("placed")[F.col("first_order")], F.col("placed")[F.col("last_order")]
    return per_product.join(by_number, "user_id").select(
        *per_product.columns,
        last["later_orders"].alias("orders_since"),
        last["later_days"].alias("days_since"),
        (F.col("orders_with") / first["prior_from_here"]).alias("order_share"),
    )


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each user and product, published as a table keyed on both."""
    history = purchase_history(
        typed_orders_of(spark, data_dir), typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products")
    )
    return publish_keyed_table(
        keep(history), pipeline.pipeline_root(spark, data_dir), pipeline.FEATURE_STORE, "user_product_features",
        ["user_id", "product_id"], "how often and how recently each user bought each product", replace=True,
    )


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose reorder flag contradicts the user's earlier orders."""
    rows = basket.silver_of(spark, data_dir).where("user_id is not null and order_number is not null")
    keys = ["order_id", "product_id", "reordered", "user_id", "order_number"]
    # One shuffle serves the count and the user's first order of the product.
    counted = rows.select(*keys).repartition("user_id", "product_id").groupBy(*keys).agg(F.count("*").alias("lines"))
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    judged = counted.withColumn("first_order", first).withColumn("expected", F.expr("int(first_order < order_number)"))
    return judged.where("not reordered <=> expected").select(*keys, "expected", "first_order", "lines")


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, product_id FROM ({basket.SILVER_LINES_SQL}) s),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM i),
c AS (SELECT product_id, COUNT(*) AS c FROM i GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS both_
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, x.c AS baskets_a, y.c AS baskets_b, both_ AS baskets_both,
       both_::DOUBLE / n AS support, both_::DOUBLE * n / (x.c::DOUBLE * y.c) AS lift
FROM p, n, c x, c y WHERE x.product_id = product_a AND y.product_id = product_b AND 1000 * both_ >= n
"""
USER_DEPARTMENT_MIX_SQL = f"""
WITH m AS (SELECT user_id, department_id, COUNT(*) AS lines
           FROM ({basket.SILVER_LINES_SQL}) s WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT m.user_id, m.department_id, d.department, m.lines, m.lines / SUM(m.lines) OVER (PARTITION BY m.user_id) AS share
FROM m LEFT JOIN departments d ON m.department_id = d.department_id
"""
USER_PRODUCT_FEATURES_SQL = f"""
WITH s AS (SELECT * FROM ({basket.SILVER_LINES_SQL}) s WHERE eval_set = 'prior' AND user_id IS NOT NULL AND order_number IS NOT NULL),
p AS (SELECT user_id, product_id, order_number, MIN(add_to_cart_order) AS position FROM s GROUP BY ALL),
f AS (SELECT user_id, product_id, COUNT(*) AS orders_with, MIN(order_number) AS first_order, MAX(order_number) AS last_order,
             AVG(position) AS mean_cart_position FROM p GROUP BY ALL),
o AS (SELECT user_id, order_number, COALESCE(MIN(days_since_prior_order), 0) AS gap, BOOL_OR(eval_set = 'prior') AS prior
      FROM ({basket.TYPED_ORDERS_SQL}) t WHERE user_id IS NOT NULL AND order_number IS NOT NULL GROUP BY ALL)
SELECT f.*, COUNT(*) FILTER (WHERE o.order_number > last_order) AS orders_since,
       COALESCE(SUM(gap) FILTER (WHERE o.order_number > last_order), 0)::BIGINT AS days_since,
       ANY_VALUE(orders_with) / COUNT(*) FILTER (WHERE prior AND o.order_number >= first_order) AS order_share
FROM f JOIN o ON f.user_id = o.user_id GROUP BY ALL
"""
REORDER_FLAG_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM ({basket.SILVER_LINES_SQL}) s WHERE user_id IS NOT NULL AND order_number IS NOT NULL),
e AS (SELECT *, MIN(order_number) OVER (PARTITION BY user_id, product_id) AS first_order FROM s)
SELECT order_id, product_id, reordered, user_id, order_number, (first_order < order_number)::INTEGER AS expected, first_order,
       COUNT(*) AS lines
FROM e WHERE reordered IS DISTINCT FROM (first_order < order_number)::INTEGER GROUP BY ALL
"""
