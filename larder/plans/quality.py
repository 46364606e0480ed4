"""Rule jobs over the raw grocery tables.

Rule tags name the table they check. Orders are checked in their typed form,
so a rule compares numbers, not text. Each table is scanned once however many
rules it has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import register_check, weekday_code
from larder.operators import quality as q
from larder.plans import basket
from larder.plans import sql_text
from larder.plans.basket import join_silver, type_orders, typed_lines_of, typed_orders_of
from larder.sources.raw import read_raw
from larder.sources.tables import read_table, save_table
from larder.storage import input_key, job_dir

# Rule tag -> the raw table it checks.
TAG_TABLES = {
    "aisle_validity_check": "aisles",
    "dept_validity_check": "departments",
    "product_validity_check": "products",
    "order_validity_check": "shop_orders",
}
ORDER_TAG = "order_validity_check"
QUALITY_DB = "grocery_quality"
PRODUCT_TAG = "product_validity_check"
ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]


def quality_root(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "quality", input_key(data_dir))


def rules_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "quality_rules")


def all_rules(spark: SparkSession, data_dir: str, more_rules: DataFrame | None) -> DataFrame:
    stored = rules_of(spark, data_dir)
    return stored if more_rules is None else stored.unionByName(more_rules)


def checked_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A checked table as its rules see it: orders typed, the others as stored."""
    if table == "shop_orders":
        return typed_orders_of(spark, data_dir)
    return read_raw(spark, data_dir, table)


def checked_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, DataFrame]]:
    return {tag: (table, checked_table(spark, data_dir, table)) for tag, table in TAG_TABLES.items()}


def order_rules(spark: SparkSession, data_dir: str, orders: DataFrame) -> list[q.Rule]:
    return q.load_rules(rules_of(spark, data_dir), ORDER_TAG, orders)


def rules_for_tag(spark: SparkSession, data_dir: str, tag: str = ORDER_TAG) -> DataFrame:
    """The rules of one dataset by exact tag match; a repeated name fails the job."""
    return q.rules_for_tag(rules_of(spark, data_dir), tag)


def rule_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule row with its target table and a status; only ``ok`` rules are applied."""
    return q.rule_status(rules_of(spark, data_dir), checked_tables(spark, data_dir)).select(
        "tag", "name", "constraint", "target_table", "status"
    )


def order_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed order row with the sorted names of the rules it breaks."""
    orders = typed_orders_of(spark, data_dir)
    return q.flag_rules(orders, order_rules(spark, data_dir, orders))


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed counts per (tag, rule) on the four checked tables."""
    collected = q.collect_rules(rules_of(spark, data_dir))
    parts = []
    for tag, (_, df) in checked_tables(spark, data_dir).items():
        parts.append(q.rule_metrics(df, q.rules_from(collected, tag, df), tag))
    return reduce(DataFrame.unionByName, parts)


def orders_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows passing every order rule; repeats stay repeated."""
    orders = typed_orders_of(spark, data_dir)
    return q.drop_invalid(orders, order_rules(spark, data_dir, orders))


def split_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = typed_orders_of(spark, data_dir)
    return q.quarantine(orders, order_rules(spark, data_dir, orders))


def write_orders_split(spark: SparkSession, data_dir: str, root: str, database: str = QUALITY_DB) -> tuple[str, str]:
    """Write good order rows and quarantined order rows to two tables."""
    good, bad = split_orders(spark, data_dir)
    return (
        save_table(good, root, database, "orders_good", comment="order rows passing every order rule"),
        save_table(bad, root, database, "orders_quarantine", comment="order rows breaking a rule, with the rules"),
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write good and quarantined order rows to separate tables; return the quarantine table."""
    root = quality_root(spark, data_dir)
    write_orders_split(spark, data_dir, root)
    return read_table(spark, root, QUALITY_DB, "orders_quarantine")


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failing rows of all four checked tables to one quarantine table; return it.

    The source tables are only read.
    """
    root = quality_root(spark, data_dir)
    save_table(
        quarantined_rows(spark, data_dir),
        root,
        QUALITY_DB,
        "bronze_quarantine",
        comment="rows of checked raw tables breaking a rule, with table, record id and rules",
    )
    return read_table(spark, root, QUALITY_DB, "bronze_quarantine")


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows of all four checked tables in one frame: table, record id, broken rules."""
    collected = q.collect_rules(rules_of(spark, data_dir))
    parts = []
    for tag, (table, df) in checked_tables(spark, data_dir).items():
        checks = q.rules_from(collected, tag, df)
        _, bad = q.quarantine(df, checks)
        parts.append(
            bad.select(
                F.lit(table).alias("table_name"),
                F.col(df.columns[0]).cast("bigint").alias("record_id"),
                "failed_rules",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and failing rows per checked table; ``ok`` when nothing fails."""
    collected = q.collect_rules(rules_of(spark, data_dir))
    parts = []
    for tag, (table, df) in checked_tables(spark, data_dir).items():
        counts = q.failing_row_count(df, q.rules_from(collected, tag, df))
        parts.append(counts.select(F.lit(table).alias("table_name"), "rows", "failing_rows"))
    return reduce(DataFrame.unionByName, parts).withColumn("ok", F.col("failing_rows") == 0)


def gated_write(spark: SparkSession, data_dir: str, root: str, database: str = "gated_bronze") -> DataFrame:
    """Write the checked tables only when every one passes all its rules.

    The gate report is computed first; when any table has failing rows the job
    raises ``QualityGateError`` carrying the report, and writes nothing.
    """
    report = quality_gate(spark, data_dir)
    rows = [r.asDict() for r in report.collect()]
    failing = [r for r in rows if not r["ok"]]
    if failing:
        raise q.QualityGateError(f"tables with rows breaking their rules: {failing}", rows)
    for _, (table, df) in checked_tables(spark, data_dir).items():
        save_table(df, root, database, table)
    return report


def rule_report(spark: SparkSession, data_dir: str, more_rules: DataFrame | None = None) -> DataFrame:
    """Check the rules on rows and those on whole columns of the four tables, each table in one aggregate.

    ``more_rules`` are rows in the form of the rule table that apply beside it.
    """
    collected = q.collect_rules(all_rules(spark, data_dir, more_rules))
    parts = []
    for tag, (_, df) in checked_tables(spark, data_dir).items():
        parts.append(q.rule_report(df, q.rules_from(collected, tag, df, levels=("row", "column")), tag))
    return reduce(DataFrame.unionByName, parts)


def product_rule_flags(
    spark: SparkSession,
    data_dir: str,
    more_rules: DataFrame | None = None,
    checks: Mapping[str, Callable[..., pd.Series]] | None = None,
) -> DataFrame:
    """Every product with the sorted names of the rules it breaks.

    ``checks`` are functions of the caller's own, by the name under which rule text calls them.
    """
    for name, check in (checks or {}).items():
        register_check(spark, name, check)
    products = read_raw(spark, data_dir, "products")
    rules = q.load_rules(all_rules(spark, data_dir, more_rules), PRODUCT_TAG, products)
    return q.flag_rules(products, rules).select("product_id", "product_name", "failed_rules")


def normalized_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday names and numbers reconciled into one 0..6 code, Sunday being 0."""
    return read_raw(spark, data_dir, "shop_orders").select(
        "order_id", F.col("order_dow").alias("raw_dow"), weekday_code("order_dow").alias("dow")
    )


def reconciled_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rule counts after weekday names are reconciled, with the counts before.

    One scan: each row is paired with its reconciled twin in a narrow projection
    (no shuffle), and one aggregate counts failures of both readings.
    """
    raw = read_raw(spark, data_dir, "shop_orders")
    before = type_orders(raw.withColumn("_raw_dow", F.col("order_dow")))
    rules = order_rules(spark, data_dir, before.drop("_raw_dow"))
    both = before.withColumn("_reconciled", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "order_dow", F.when(F.col("_reconciled"), weekday_code("_raw_dow")).otherwise(F.col("order_dow"))
    )
    fixed = F.col("_reconciled")
    aggs = [F.count_if(~fixed).alias("_rows")]
    for i, r in enumerate(rules):
        aggs.append(F.count_if(fixed & ~r.passes()).alias(f"_a{i}"))
        aggs.append(F.count_if(~fixed & ~r.passes()).alias(f"_b{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(r.name).alias("rule"),
                (F.col("_rows") - F.col(f"_a{i}")).cast("bigint").alias("passed"),
                F.col(f"_a{i}").cast("bigint").alias("failed"),
                F.col(f"_b{i}").cast("bigint").alias("failed_before"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return both.agg(*aggs).select(F.inline(rows))


def silver_lines_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built only from orders and products that pass all their rules."""
    collected = q.collect_rules(rules_of(spark, data_dir))
    orders = typed_orders_of(spark, data_dir)
    products = read_raw(spark, data_dir, "products")
    good_orders = q.drop_invalid(orders, q.rules_from(collected, ORDER_TAG, orders))
    good_products = q.drop_invalid(products, q.rules_from(collected, PRODUCT_TAG, products))
    return join_silver(good_orders, typed_lines_of(spark, data_dir), good_products)


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-column assertions on typed orders and typed lines, in one aggregate each."""
    orders = typed_orders_of(spark, data_dir)
    lines = typed_lines_of(spark, data_dir)
    value = F.col("value")
    order_checks = [
        q.ColumnCheck(
            "user_null_rate",
            F.try_divide(F.count_if(F.col("user_id").isNull()), F.count(F.lit(1))),
            value <= 0.005,
        ),
        q.ColumnCheck("gap_mean", F.avg("days_since_prior_order"), value.between(0, 30)),
        q.ColumnCheck(
            "dow_bad_rate",
            F.try_divide(F.count_if(~F.coalesce(F.col("order_dow").between(0, 6), F.lit(False))), F.count(F.lit(1))),
            value <= 0.01,
        ),
    ]
    line_checks = [
        q.ColumnCheck(
            "reordered_bad_rate",
            F.try_divide(F.count_if(~F.coalesce(F.col("reordered").isin(0, 1), F.lit(False))), F.count(F.lit(1))),
            value <= 0.01,
        ),
    ]
    return q.check_columns(orders, order_checks).unionByName(q.check_columns(lines, line_checks))


def silver_column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row loss through the silver join and missing keys in silver.

    Silver's counts come from its per-order reduction (``order_lines_summary``),
    so lines are shuffled once; the typed lines are counted in their own
    aggregate, and the two one-row results are stacked and summed, so no join
    is needed to combine them.
    """
    lines = typed_lines_of(spark, data_dir)
    summary = basket.order_lines_summary(typed_orders_of(spark, data_dir), lines, read_raw(spark, data_dir, "products"))
    zero = F.lit(0).cast("bigint")

    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("lines"))), zero)

    silver_counts = summary.agg(
        zero.alias("all_lines"),
        F.coalesce(F.sum("lines"), zero).alias("silver"),
        lines_where(F.col("user_id").isNull()).alias("no_user"),
        lines_where(F.col("order_number").isNull()).alias("no_order_number"),
        F.coalesce(F.sum("unflagged_lines"), zero).alias("no_reordered"),
    )
    line_counts = lines.agg(
        F.count(F.lit(1)).alias("all_lines"),
        zero.alias("silver"),
        zero.alias("no_user"),
        zero.alias("no_order_number"),
        zero.alias("no_reordered"),
    )
    totals = silver_counts.unionByName(line_counts).agg(*[F.sum(c).alias(c) for c in silver_counts.columns])
    silver_rows = F.col("silver").cast("double")
    checks = [
        ("line_loss_rate", F.lit(1.0) - F.try_divide(silver_rows, F.col("all_lines")), 0.01),
        ("user_null_rate", F.try_divide(F.col("no_user"), silver_rows), 0.005),
        ("order_number_null_rate", F.try_divide(F.col("no_order_number"), silver_rows), 0.005),
        ("reordered_null_rate", F.try_divide(F.col("no_reordered"), silver_rows), 0.01),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check_name"),
                value.cast("double").alias("value"),
                F.coalesce(value <= F.lit(limit), F.lit(False)).alias("passed"),
            )
            for name, value, limit in checks
        ]
    )
    return totals.select(F.inline(rows))


# The same results restated as DuckDB SQL, for tests ------------------------------------------------

NORMALIZED_WEEKDAY_SQL = f"""
SELECT order_id, order_dow AS raw_dow,
  COALESCE(
    CASE lower(trim(order_dow, ' \t\n\r'))
      WHEN 'sunday' THEN 0 WHEN 'monday' THEN 1 WHEN 'tuesday' THEN 2 WHEN 'wednesday' THEN 3
      WHEN 'thursday' THEN 4 WHEN 'friday' THEN 5 WHEN 'saturday' THEN 6 END,
    CASE WHEN ({sql_text.lenient_int_sql('order_dow')}) BETWEEN 0 AND 6 THEN ({sql_text.lenient_int_sql('order_dow')}) END
  ) AS dow
FROM shop_orders
"""
COLUMN_CHECKS_SQL = f"""
WITH o AS ({sql_text.typed_orders_select()}), l AS ({sql_text.TYPED_LINES_UNION}),
v AS (
  SELECT 'user_null_rate' AS check_name, (COUNT(*) FILTER (WHERE user_id IS NULL))::DOUBLE / COUNT(*) AS value FROM o
  UNION ALL SELECT 'gap_mean', AVG(days_since_prior_order)::DOUBLE FROM o
  UNION ALL SELECT 'dow_bad_rate', (COUNT(*) FILTER (WHERE order_dow IS NULL OR order_dow NOT BETWEEN 0 AND 6))::DOUBLE / COUNT(*) FROM o
  UNION ALL SELECT 'reordered_bad_rate', (COUNT(*) FILTER (WHERE reordered IS NULL OR reordered NOT IN (0, 1)))::DOUBLE / COUNT(*) FROM l)
SELECT check_name, value, COALESCE(CASE check_name
  WHEN 'user_null_rate' THEN value <= 0.005 WHEN 'gap_mean' THEN value BETWEEN 0 AND 30
  WHEN 'dow_bad_rate' THEN value <= 0.01 ELSE value <= 0.01 END, FALSE) AS passed FROM v
"""
SILVER_COLUMN_CHECKS_SQL = f"""
WITH s AS ({basket.SILVER_LINES_SQL}),
n AS (SELECT (SELECT COUNT(*) FROM ({sql_text.TYPED_LINES_UNION}) l) AS lines, COUNT(*) AS silver,
        COUNT(*) FILTER (WHERE user_id IS NULL) AS no_user,
        COUNT(*) FILTER (WHERE order_number IS NULL) AS no_number,
        COUNT(*) FILTER (WHERE reordered IS NULL) AS no_flag FROM s),
v AS (
  SELECT 'line_loss_rate' AS check_name, 1.0 - silver::DOUBLE / lines AS value, 0.01 AS lim FROM n
  UNION ALL SELECT 'user_null_rate', no_user::DOUBLE / silver, 0.005 FROM n
  UNION ALL SELECT 'order_number_null_rate', no_number::DOUBLE / silver, 0.005 FROM n
  UNION ALL SELECT 'reordered_null_rate', no_flag::DOUBLE / silver, 0.01 FROM n)
SELECT check_name, value, COALESCE(value <= lim, FALSE) AS passed FROM v
"""
RULES_FOR_TAG_SQL = "SELECT name, \"constraint\" FROM quality_rules WHERE tag = 'order_validity_check'"
