"""Buying patterns against brute force: frequent pairs, rhythm phases and the models' ranking."""

import random
from itertools import combinations, product

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from larder.operators.pairs import frequent_pairs
from larder.plans import custom, model
from larder.plans.basket import typed_lines_of
from larder.sources.raw import read_raw


def test_frequent_pairs_equal_all_pairs_counted(spark):
    rng = random.Random(8)
    # Made-up baskets, one item in nearly all of them, with repeated and incomplete rows.
    baskets = {b: {1} | {int(rng.expovariate(0.1)) for _ in range(rng.randrange(9))} for b in range(400)}
    rows = [(b, i) for b, items in baskets.items() for i in items for _ in range(rng.choice([1, 1, 2]))]
    got = frequent_pairs(spark.createDataFrame([*rows, (None, 1), (5000, None)], "b BIGINT, i BIGINT"), "b", "i", 50).collect()
    held = {i: sum(i in items for items in baskets.values()) for i in set().union(*baskets.values())}
    want = {}
    for pair in combinations(sorted(held), 2):
        both = sum(set(pair) <= items for items in baskets.values())
        if both * 50 >= len(baskets):
            want[pair] = (held[pair[0]], held[pair[1]], both, len(baskets))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_an_item_in_every_group_pairs_with_all_others(spark):
    rows = spark.range(20_000).selectExpr("id as b", "explode(array(0L, 1 + id % 7, 8 + id % 5)) as i")
    assert frequent_pairs(rows, "b", "i", 1000).where("item_a = 0").agg(F.sum("both")).first()[0] == 40_000


def test_phases_are_the_best_of_all_splits():
    rng = random.Random(9)

    def split_cost(gaps, starts):
        cost = 0
        for a, b in zip(starts, [*starts[1:], len(gaps)]):
            mean = sum(gaps[a:b]) / (b - a)
            cost += sum((g - mean) ** 2 for g in gaps[a:b]) + 300
        return round(cost, 6)

    for size in range(1, 10):
        for _ in range(25):
            gaps = [rng.choice([0, 5, 10, 30, -3, 45]) for _ in range(size)]
            splits = [[0, *(i + 1 for i, cut in enumerate(cuts) if cut)] for cuts in product([0, 1], repeat=size - 1)]
            assert custom.best_phases(gaps) == min(splits, key=lambda s: (split_cost(gaps, s), len(s), s))


def area(rows, column):
    rows = rows.select(F.col("label").cast("double").alias("label"), F.coalesce(F.col(column), F.lit(0)).cast("double").alias("x"))
    return BinaryClassificationEvaluator(rawPredictionCol="x").evaluate(rows)


def test_basket_scores_rank_unseen_users_like_repeat_shares_or_better(spark, sf001):
    scores = model.next_basket_scores(spark, sf001)
    assert scores.where("p_in_basket is null or not p_in_basket between 0 and 1").isEmpty()
    orders = model.prior_orders(spark, sf001).where("user_id is not null").select("order_id", "user_id", "order_number").distinct()
    bought = model.bought_before(orders, typed_lines_of(spark, sf001), read_raw(spark, sf001, "products"))
    unseen = scores.where("label is not null and user_id % 5 = 0").join(
        bought.selectExpr("user_id", "product_id", "orders_with / user_orders as share"), ["user_id", "product_id"]
    ).cache()
    assert area(unseen, "p_in_basket") >= area(unseen, "share") - 0.02


def test_product_rates_improve_the_reorder_model(spark, sf001):
    scores = model.reorder_model_by_product(spark, sf001)
    unseen = scores.where("user_id % 5 = 0").join(model.prior_features(spark, sf001), "user_id").cache()
    assert area(unseen, "p_reorder") >= max(area(unseen, "pct_reorders"), area(unseen, "product_reorder_rate"))
