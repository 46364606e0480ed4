"""Jobs that SQL cannot restate, against slow, obvious versions of themselves."""

from pyspark.sql import functions as F

from larder.functions import utc_date, weekday_code
from larder.operators import quality as q
from larder.plans import basket, feed, model, quality


def _rules(spark, data_dir, tag, target):
    return q.load_rules(quality.rules_of(spark, data_dir), tag, target)


def test_reconciled_rule_metrics_by_separate_passes(spark, sf0001):
    orders = basket.typed_orders(spark, sf0001)
    raw = basket.read_raw(spark, sf0001, "shop_orders")
    fixed = basket.type_orders(raw.withColumn("order_dow", weekday_code("order_dow").cast("string")))
    rules = _rules(spark, sf0001, quality.ORDER_TAG, orders)
    got = {r["rule"]: (r["passed"], r["failed"], r["failed_before"]) for r in quality.reconciled_rule_metrics(spark, sf0001).collect()}
    total = orders.count()
    for r in rules:
        failed = fixed.where(~r.passes()).count()
        failed_before = orders.where(~r.passes()).count()
        assert got[r.name] == (total - failed, failed, failed_before)


def test_clean_silver_by_filtering_each_side(spark, sf0001):
    orders = basket.typed_orders(spark, sf0001)
    products = basket.read_raw(spark, sf0001, "products")
    for r in _rules(spark, sf0001, quality.ORDER_TAG, orders):
        orders = orders.where(r.passes())
    for r in _rules(spark, sf0001, quality.PRODUCT_TAG, products):
        products = products.where(r.passes())
    lines = basket.typed_order_lines(spark, sf0001)
    expected = lines.join(orders, "order_id").join(products, "product_id").select(*basket.SILVER_COLUMNS)
    got = quality.silver_lines_clean(spark, sf0001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_daily_feed_rule_metrics_by_pandas(spark, sf0001):
    events = feed.typed_feed(feed.feed_events(spark, sf0001))
    rules = _rules(spark, sf0001, quality.ORDER_TAG, events)
    flags = events.select(
        utc_date("event_time").alias("day"), *[r.passes().alias(r.name) for r in rules]
    ).toPandas()
    got = {(r["day"], r["rule"]): (r["passed"], r["failed"]) for r in feed.feed_daily_rule_metrics(spark, sf0001).collect()}
    expected = {}
    for day, group in flags.groupby("day"):
        for r in rules:
            passed = int(group[r.name].sum())
            expected[(day, r.name)] = (passed, len(group) - passed)
    assert got == expected


def test_reorder_model_on_held_out_users(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = model.labelled_lines(spark, sf001).join(model.prior_features(spark, sf001), "user_id")
    rows = rows.withColumn("label", F.col("label").cast("double"))
    train, test = rows.where(F.col("user_id") % 2 == 0), rows.where(F.col("user_id") % 2 == 1)
    scored = model.score(model.fit_reorder_model(train), test)
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label")
    auc = ev.evaluate(scored.select(F.col("p_reorder").alias("s"), "label"))
    base = ev.evaluate(test.select(F.col("pct_reorders").alias("s"), "label"))
    assert auc >= base - 0.02
