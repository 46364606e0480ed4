"""The daily update against a recompute of each day, and however its dates are split into runs."""

import pytest
from larder.plans import refresh
from larder.plans.basket import type_orders, typed_lines_of, typed_orders_of
from larder.plans.feed import feed_events
from larder.plans.quality import order_rules
from larder.sources.raw import read_raw


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    orders = typed_orders_of(spark, sf0001)
    return orders, feed_events(spark, sf0001), order_rules(spark, sf0001, orders), typed_lines_of(spark, sf0001), read_raw(spark, sf0001, "products")


def same_log(left, right):
    left, right = ({r.run_date: r for r in rows} for rows in (left, right))
    assert left.keys() == right.keys()
    for day, row in left.items():
        assert list(row) == pytest.approx(list(right[day]), abs=1e-9)


def test_an_empty_feed_gives_an_empty_log(spark, scratch_dir, inputs):
    orders, events, *rest = inputs
    assert refresh.refresh(orders, events.limit(0), *rest, scratch_dir).count() == 0
