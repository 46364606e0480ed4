"""Building blocks of the SQL restatements that tests run in DuckDB.

The jobs themselves never run this SQL; it restates, in a second engine, what
each job returns, over the raw tables registered as views by name.
"""

from __future__ import annotations


def lenient_int_sql(col: str) -> str:
    """DuckDB form of the lenient integer reading (sign and whole part, fraction dropped)."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d*)\\s*') "
        f"THEN TRY_CAST(regexp_extract({col}, '^\\s*([+-]?)', 1) || '0' || "
        f"regexp_extract({col}, '^\\s*[+-]?(\\d*)', 1) AS INTEGER) END"
    )


def typed_orders_select(table: str = "shop_orders") -> str:
    return (
        "SELECT order_id, user_id, eval_set, "
        f"{lenient_int_sql('order_number')} AS order_number, "
        f"{lenient_int_sql('order_dow')} AS order_dow, "
        f"{lenient_int_sql('order_hour_of_day')} AS order_hour_of_day, "
        f"{lenient_int_sql('days_since_prior_order')} AS days_since_prior_order "
        f"FROM {table}"
    )


def typed_lines_select(table: str) -> str:
    return (
        "SELECT order_id, product_id, "
        f"{lenient_int_sql('add_to_cart_order')} AS add_to_cart_order, "
        f"{lenient_int_sql('reordered')} AS reordered FROM {table}"
    )


TYPED_LINES_UNION = f"{typed_lines_select('lines_prior')} UNION ALL {typed_lines_select('lines_train')}"


def silver_from(orders: str) -> str:
    """Silver over an orders relation with typed fields."""
    return (
        "SELECT l.product_id, o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, "
        "o.order_hour_of_day, o.days_since_prior_order, l.add_to_cart_order, l.reordered, "
        "p.product_name, p.aisle_id, p.department_id "
        f"FROM ({orders}) o JOIN ({TYPED_LINES_UNION}) l ON o.order_id = l.order_id "
        "JOIN products p ON l.product_id = p.product_id"
    )


def features_from(silver: str) -> str:
    """The three user features over a silver relation, joined as three parts."""
    return f"""
WITH silver AS ({silver}),
pct AS (
  SELECT user_id, 100.0 * COALESCE(SUM(reordered), 0) / COUNT(*) AS pct_reorders
  FROM silver WHERE user_id IS NOT NULL GROUP BY user_id),
orders AS (
  SELECT user_id, order_number, MIN(days_since_prior_order) AS gap, COUNT(*) AS order_size
  FROM silver WHERE user_id IS NOT NULL AND order_number IS NOT NULL GROUP BY user_id, order_number),
days AS (SELECT user_id, AVG(COALESCE(gap, 0)::DOUBLE) AS avg_days_btw_orders FROM orders GROUP BY user_id),
sizes AS (SELECT user_id, AVG(order_size::DOUBLE) AS avg_order_size FROM orders GROUP BY user_id)
SELECT pct.user_id, pct.pct_reorders, days.avg_days_btw_orders, sizes.avg_order_size
FROM pct JOIN days ON pct.user_id = days.user_id JOIN sizes ON pct.user_id = sizes.user_id
"""


def utc_date_sql(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def distinct_feed_sql() -> str:
    return "SELECT * FROM order_feed QUALIFY ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY arrival_time) = 1"
