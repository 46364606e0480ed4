"""Products that users never bought but may want, learned from what all users buy.

A product's score for a user is the share of all users who buy it, plus how much more often
than that it is in the baskets that hold what the user bought. The second part comes from
frequent pairs of products, and is never negative. So a product that pairs with none of the
user's cannot beat the most popular ones the user lacks, and only these and the paired ones
are scored, without trying every product for every user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.pairs import frequent_pairs
from larder.plans.basket import typed_lines_of
from larder.plans.model import prior_orders
from larder.sources import versioned
from larder.sources.raw import read_raw
from larder.storage import input_key, job_dir, keep

WANTED = 10
PAIR_IN = 2000  # a pair is learned from if it shares one in so many baskets
NEIGHBOURS = 50  # products kept for each one that raise its buyers' interest the most
DOUBT = 100  # baskets of average buyers added to those of each product, so that rare ones say little


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known products in ``prior`` orders of known users, each once per order: ``order_id, user_id, product_id``."""
    lines = typed_lines_of(spark, data_dir).select("order_id", "product_id")
    sold = lines.join(read_raw(spark, data_dir, "products").select("product_id"), "product_id", "left_semi")
    orders = prior_orders(spark, data_dir).where("user_id is not null").select("order_id", "user_id").distinct()
    # Joined by shuffled orders, the lines of an order are in one place, where repeats are dropped.
    return sold.join(orders.hint("shuffle_hash"), "order_id").select("order_id", "user_id", "product_id").distinct()


def popularity(bought: DataFrame) -> DataFrame:
    """Every product of distinct (user, product) rows with its ``buyers``, their ``share`` and its ``place`` by both.

    Places are counted over the catalogue, one row per product.
    """
    users = bought.select("user_id").distinct().count()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    place = F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id"))
    return buyers.select("product_id", "buyers", (F.col("buyers") / F.lit(max(users, 1))).alias("share"), place.alias("place"))


def product_neighbours(baskets: DataFrame) -> DataFrame:
    """For each product, those that its baskets hold more often than others do, and by how much (``gain``).

    ``baskets`` hold a product once per order.
    """
    pairs = frequent_pairs(baskets, "order_id", "product_id", PAIR_IN, repeated=False)
    both_ways = pairs.selectExpr("item_a product_id", "item_b other", "held_a held", "held_b / groups usual", "both").unionAll(
        pairs.selectExpr("item_b", "item_a", "held_b", "held_a / groups", "both")
    )
    gain = F.expr(f"(both + {DOUBT} * usual) / (held + {DOUBT}) - usual")
    best = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("gain"), "other"))
    return both_ways.withColumn("gain", gain).where("gain > 0").withColumn("n", best).where(F.col("n") <= NEIGHBOURS).select("product_id", "other", "gain")


def popular_and_new(bought: DataFrame, popular: DataFrame, wanted: int) -> DataFrame:
    """The ``wanted`` most popular products that each user did not buy: ``user_id, product_id, share``.

    With a user's products in order of their place, the n-th one at place p has p - n others
    before it. The k-th missing place is therefore k plus the number of products with fewer than k others before.
    No such place lies further down than the user's products are many, plus ``wanted``, so only the
    top of the catalogue is looked at.
    """
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("products"))
    most = sizes.agg(F.max("products")).first()[0] or 0
    top = F.broadcast(popular.where(F.col("place") <= most + wanted).select("product_id", "place", "share"))
    in_order = Window.partitionBy("user_id").orderBy("place")
    before = bought.join(top, "product_id").select("user_id", (F.col("place") - F.row_number().over(in_order)).alias("others"))
    missing = [(F.count_if(F.col("others") < k) + k).cast("int") for k in range(1, wanted + 1)]
    found = before.groupBy("user_id").agg(F.array(*missing).alias("places"))
    first = F.array(*[F.lit(k) for k in range(1, wanted + 1)])  # for users who bought none of the top
    places = sizes.join(found, "user_id", "left").select("user_id", F.explode(F.coalesce("places", first)).alias("place"))
    return places.join(top, "place").select("user_id", "product_id", "share")


def best(scored: DataFrame, wanted: int) -> DataFrame:
    """Each user's ``wanted`` products with the highest scores, ranked; equal scores by product id."""
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= wanted).select("user_id", "rank", "product_id", "score")


def paired_and_new(bought: DataFrame, popular: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Scores of the products that pair with what each user bought, without those that the user did buy.

    Frequent pairs are few however many users there are, so they are sent to the purchases. With these
    partitioned by user, the many candidates are summed up where they arise and never shuffled.
    """
    gains = neighbours.join(popular.select(F.col("product_id").alias("other"), "share"), "other")
    brought = gains.groupBy("product_id").agg(F.collect_list(F.struct("other", "gain", "share")).alias("near"))
    itself = F.expr("array(struct(product_id as other, double(null) as gain, double(null) as share))")
    candidates = bought.repartition("user_id").join(F.broadcast(brought), "product_id", "left").select(
        "user_id", F.inline(F.when(F.col("near").isNull(), itself).otherwise(F.concat(itself, "near")))
    )
    # A user's own products are the ones that come without a gain.
    summed = candidates.groupBy("user_id", "other").agg(
        F.sum("gain").alias("gain"), F.max("share").alias("share"), F.count_if(F.col("gain").isNull()).alias("owned")
    )
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("products"))
    return summed.where("owned = 0").join(sizes.hint("shuffle_hash"), "user_id").select(
        "user_id", F.col("other").alias("product_id"), (F.col("share") + F.col("gain") / F.col("products")).alias("score")
    )


def recommend(bought: DataFrame, popular: DataFrame, neighbours: DataFrame, wanted: int = WANTED) -> DataFrame:
    """The ``wanted`` products with the highest scores that each user did not buy, or all if there are fewer.

    ``bought`` holds distinct (user, product) rows. Equal scores are ranked by product id.
    """
    # A popular product may be among the paired ones too, where it has its whole score.
    paired = best(paired_and_new(bought, popular, neighbours), wanted).select("user_id", "product_id", "score")
    usual = popular_and_new(bought, popular, wanted).withColumnRenamed("share", "score")
    return best(paired.unionAll(usual).groupBy("user_id", "product_id").agg(F.max("score").alias("score")), wanted)


def new_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each user who bought anything, none of which the user bought before.

    The model, which is the products' popularity and neighbours, is stored as a new version.
    """
    rows = keep(purchases(spark, data_dir))
    bought = keep(rows.select("user_id", "product_id").distinct())
    root = job_dir(spark, "recommendations", input_key(data_dir))
    popular = versioned.write_next(popularity(bought), f"{root}/popularity")
    neighbours = versioned.write_next(product_neighbours(rows), f"{root}/neighbours")
    return recommend(bought, popular, neighbours)
