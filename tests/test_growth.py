"""Jobs over all order lines move each line once, without the columns that it gains from joins."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.plans import basket, history, model, products, quality
from larder.sources.raw import read_raw
from tests import fixtures


@pytest.mark.parametrize("job", [basket.silver_lines, quality.silver_lines_clean])
def test_lines_reach_their_orders_without_product_names(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join\w*) \[(\w+)#", plan)
    # The plan prints the outermost join first.
    assert [key for _, key in joins] == ["product_id", "order_id"]
    assert joins[-1][0] == "ShuffledHashJoin"


@pytest.fixture()
def settings(spark):
    """Sets session settings for one test."""
    saved = {}

    def put(name, value):
        saved.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield put
    for name, value in saved.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("job", [basket.silver_lines, quality.silver_lines_clean])
def test_lines_are_shuffled_once_with_a_catalogue_too_large_to_broadcast(spark, sf0001, settings, job):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # One each for the lines, the orders and the products.
    assert len(re.findall(r"Exchange ", plan)) == 3


@pytest.mark.parametrize("partitions", [1, 7, 600])
def test_silver_is_whole_with_any_number_of_partitions(spark, settings, partitions):
    orders, lines, products = (fixtures.frame(spark, name) for name in ("shop_orders", "lines_prior", "products"))
    # Copies on every side multiply; rows without a key leave.
    orders = orders.union(orders.where("order_id = 7")).union(orders.where("order_id = 1").withColumn("order_id", F.lit(None).cast("long")))
    lines = lines.union(lines.where("order_id = 1").withColumn("product_id", F.lit(None).cast("long")))
    products = products.union(products.where("product_id = 2"))
    expected = lines.join(orders, "order_id").join(products, "product_id").select(*basket.SILVER_COLUMNS).collect()
    settings("spark.sql.shuffle.partitions", str(partitions))
    assert Counter(basket.join_silver(orders, lines, products).collect()) == Counter(expected) != Counter()


@pytest.mark.parametrize("history", [model.bought_before, products.purchase_history])
def test_purchases_are_partitioned_by_user_alone(spark, sf0001, history):
    found = history(basket.typed_orders_of(spark, sf0001), basket.typed_lines_of(spark, sf0001), read_raw(spark, sf0001, "products"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Joins on the user then leave the many purchases where they are.
    assert re.findall(r"hashpartitioning\((.*), \d+\), REPARTITION_BY_COL", plan) == re.findall(r"hashpartitioning\((user_id#\d+L), \d+\), REPARTITION_BY_COL", plan) != []


def test_lines_are_counted_once_per_user_and_department(spark, sf0001):
    plan = products.user_department_mix(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # One aggregate before and one after the shuffle; counting per order first would take two more.
    assert len(re.findall(r"HashAggregate\(keys=", plan)) == 2


def test_orders_are_not_shuffled_once_per_span_of_dates(spark, sf0001):
    versions = history.order_versions(read_raw(spark, sf0001, "shop_orders"), read_raw(spark, sf0001, "order_feed"))
    found = history.feature_versions(versions, basket.typed_lines_of(spark, sf0001), read_raw(spark, sf0001, "products"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    # Orders and the days on which something changed are shuffled; what each order adds to each span is not.
    assert len(keys) == 3 and all(k.startswith("user_id#") for k in keys)
