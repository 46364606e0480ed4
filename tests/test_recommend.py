"""Recommendations against scoring every product for every user, and against popularity alone."""

import random
import re

from pyspark.sql import functions as F

from larder.plans import recommend
from larder.sources.raw import read_raw


def test_the_best_of_all_products_is_found_without_scoring_all(spark):
    rng = random.Random(4)
    # Made-up purchases: some products go together, one user has all of them and one a single one.
    owned = {u: {int(rng.expovariate(0.15)) % 40 for _ in range(rng.randrange(1, 30))} for u in range(60)}
    owned[60], owned[61] = set(range(40)), {39}
    pairs = {(a, b): rng.random() / 5 for a in range(40) for b in range(40) if a != b and rng.random() < 0.1}
    bought = spark.createDataFrame([(u, p) for u, items in owned.items() for p in items], "user_id BIGINT, product_id BIGINT")
    neighbours = spark.createDataFrame([(a, b, g) for (a, b), g in pairs.items()], "product_id BIGINT, other BIGINT, gain DOUBLE")
    got = recommend.recommend(bought, recommend.popularity(bought), neighbours).collect()

    want = {}
    for user, items in owned.items():
        scores = {
            p: sum(p in other for other in owned.values()) / len(owned) + sum(pairs.get((b, p), 0) for b in items) / len(items)
            for p in range(40) if p not in items
        }
        best = sorted(scores, key=lambda p: (-round(scores[p], 12), p))[:10]
        want |= {(user, n): (p, round(scores[p], 9)) for n, p in enumerate(best, 1)}
    assert {(r.user_id, r.rank): (r.product_id, round(r.score, 9)) for r in got} == want and len(got) == len(want)


def test_recommendations_are_new_to_the_user_and_hit_as_often_as_popular_products(spark, sf001):
    got = recommend.new_product_recommendations(spark, sf001).cache()
    bought = recommend.purchases(spark, sf001).select("user_id", "product_id").distinct().cache()
    assert got.join(bought, ["user_id", "product_id"], "left_semi").isEmpty()
    assert got.groupBy("user_id").count().where("count <> 10").isEmpty()
    assert got.select("user_id").distinct().count() == bought.select("user_id").distinct().count()
    assert got.groupBy("product_id").agg(F.countDistinct("score").alias("n")).agg(F.max("n")).first()[0] > 1

    orders = read_raw(spark, sf001, "shop_orders").where("eval_set = 'train'").select("order_id", "user_id")
    later = read_raw(spark, sf001, "lines_train").join(orders, "order_id").select("user_id", "product_id").distinct().cache()
    popular = recommend.popular_and_new(bought, recommend.popularity(bought), 10)
    hits, usual = (rows.join(later, ["user_id", "product_id"], "left_semi").count() for rows in (got, popular))
    assert hits >= 0.9 * usual


def test_no_purchases_give_no_rows(spark):
    none = spark.createDataFrame([], "order_id BIGINT, user_id BIGINT, product_id BIGINT")
    bought = none.select("user_id", "product_id")
    assert recommend.recommend(bought, recommend.popularity(bought), recommend.product_neighbours(none)).count() == 0


def test_candidates_are_summed_up_where_they_arise(spark):
    bought = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (3, 3)], "user_id BIGINT, product_id BIGINT")
    neighbours = spark.createDataFrame([(1, 3, 0.1), (2, 3, 0.2)], "product_id BIGINT, other BIGINT, gain DOUBLE")
    plan = recommend.recommend(bought, recommend.popularity(bought), neighbours)._jdf.queryExecution().executedPlan().toString()
    # Each purchase brings many candidates; shuffling them by user and product would move them all.
    assert "Generate" in plan and not re.findall(r"hashpartitioning\(user_id#\d+L, \w+#", plan)
