"""Physical plans: native code paths, one scan per checked table, pushed filters."""

import contextlib
import io

from larder.operators import quality as q
from larder.plans import basket, feed, quality


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_features_have_no_python_nodes(spark, sf001):
    text = plan_text(basket.user_features(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


def test_rules_run_natively_in_one_scan(spark, sf001):
    orders = basket.typed_orders(spark, sf001)
    rules = quality.order_rules(spark, sf001, orders)
    text = plan_text(q.rule_metrics(orders, rules, "order_validity_check"))
    tree = text.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert not any(n in text for n in PYTHON_NODES)
    assert "order_hour_check" not in text or "coalesce" in text


def test_cohort_filter_reaches_scan(spark, sf001):
    text = plan_text(basket.cohort_user_features(spark, sf001))
    assert "PushedFilters: [IsNotNull(user_id), In(user_id" in text or "In(user_id, [17,3,42])" in text


def test_silver_prunes_columns_for_features(spark, sf001):
    text = plan_text(basket.user_features(spark, sf001))
    assert "ReadSchema: struct<product_id:bigint>" in text
    assert "add_to_cart_order" not in text


def test_feed_jobs_read_only_their_columns_and_periods(spark, sf001):
    users = plan_text(feed.daily_users(spark, sf001))
    assert "ReadSchema: struct<event_id:bigint,order_id:bigint,user_id:bigint,event_time:timestamp>" in users
    drift = plan_text(feed.stats_drift(spark, sf001))
    pushed = next(line for line in drift.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(event_time" in pushed and "LessThan(event_time" in pushed
    assert "eval_set" not in drift
