"""The downstream use of the features: predicting what users buy again.

Inputs are computed from the ``prior`` orders only, so the label of a user's last order
never leaks into them. Spark ML fits a logistic regression with distributed gradient
steps over the partitions. Users whose id is a multiple of ``HELD_OUT`` may be kept from it,
to judge it by. Each fit is stored as a new version: the fitted pipeline with the
feature names it uses (its assembler's input columns), and the scores beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import lenient_int
from larder.operators import features as feat
from larder.plans.basket import features_of, order_lines_summary, typed_lines_of, typed_orders_of
from larder.sources import versioned
from larder.sources.raw import read_raw
from larder.storage import input_key, job_dir

MODEL_FEATURES = list(feat.FEATURE_COLUMNS)
HELD_OUT = 5
# How often, how steadily and how recently a user bought a product, on scales that suit a linear model.
BASKET_INPUTS = {
    "share": "orders_with / user_orders",
    "share_since_first": "coalesce(orders_with / (newest - first_order + 1), 0D)",
    "times": "log1p(orders_with)",
    "recency": "coalesce(1 / (1 + newest - last_order), 0D)",
    "basket_size": "log1p(mean_lines)",
}


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the last orders whose reorder flag reads as 0 or 1, with their user."""
    labels = (
        read_raw(spark, data_dir, "lines_train")
        .select("order_id", "product_id", lenient_int("reordered").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    # Repeated deliveries of an order are identical copies: look its user up once,
    # so a line is not multiplied by the copies of its order.
    users = (
        typed_orders_of(spark, data_dir)
        .select("order_id", "user_id")
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return labels.join(users, "order_id", "inner")


def prior_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of eval set ``prior``, the only ones that models may learn from."""
    return typed_orders_of(spark, data_dir).where("eval_set = 'prior'")


def prior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """User features from silver rows of prior orders only."""
    return features_of(prior_orders(spark, data_dir), typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products"))


def fit_reorder_model(training: DataFrame, features: list[str] = MODEL_FEATURES) -> PipelineModel:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", standardization=True, maxIter=25)
    return Pipeline(stages=[assembler, lr]).fit(training)


def score(model: PipelineModel, rows: DataFrame, name: str = "p_reorder") -> DataFrame:
    """Rows with the probability that the fitted model gives them.

    The model's formula is written out in columns. Its own ``transform`` sends tasks the
    training summary, and with it the session, which Spark cannot serialize once it observed any metrics.
    """
    assembler, lr = model.stages
    terms = [F.col(c).cast("double") * F.lit(float(w)) for c, w in zip(assembler.getInputCols(), lr.coefficients, strict=True)]
    return rows.withColumn(name, 1 / (1 + F.exp(-sum(terms, F.lit(float(lr.intercept))))))


def fit_and_score(rows: DataFrame, features: list[str], root: str, scores: str, learns_from: str = "true") -> DataFrame:
    """Fit on the labelled ``rows`` that a condition picks, store the model, and store all rows with their ``scores``.

    Without any such row there is no model and no row.
    """
    labelled = rows.withColumn("label", F.col("label").cast("double")).persist()
    try:
        training = labelled.where("label is not null").where(learns_from)
        if training.isEmpty():
            return rows.limit(0).withColumn(scores, F.lit(0.0))
        model = fit_reorder_model(training, features)
        scored = score(model, labelled, scores).select(*[F.col(c).cast(t).alias(c) for c, t in rows.dtypes], scores)
        # The model lies beside the scores under the same version number.
        stored = versioned.write_next(scored, f"{root}/scores")
        version = versioned.complete_versions(rows.sparkSession, f"{root}/scores")[-1]
        model.save(versioned.version_path(f"{root}/reorder", version))
    finally:
        labelled.unpersist()
    return stored


def reorder_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the reorder model on the users' features and score every labelled line."""
    rows = labelled_lines(spark, data_dir).join(prior_features(spark, data_dir), "user_id", "inner")
    scored = fit_and_score(rows, MODEL_FEATURES, job_dir(spark, "models", input_key(data_dir)), "p_reorder")
    return scored.select("order_id", "product_id", "user_id", "label", "p_reorder")


def reorder_model_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reorder model with one more feature: how often the product's prior lines are reorders."""
    products = read_raw(spark, data_dir, "products").select("product_id")
    per_order = prior_orders(spark, data_dir).groupBy("order_id").agg(F.count("*").alias("copies"))
    rates = (
        typed_lines_of(spark, data_dir).join(products, "product_id").join(per_order, "order_id")
        .groupBy("product_id")
        .agg((F.coalesce(F.sum(F.col("reordered") * F.col("copies")), F.lit(0)) / F.sum("copies")).alias("product_reorder_rate"))
    )
    rows = (
        labelled_lines(spark, data_dir).join(rates, "product_id", "left").join(prior_features(spark, data_dir), "user_id")
        .withColumn("known_rate", F.coalesce("product_reorder_rate", F.lit(0.0)))
    )
    root = job_dir(spark, "product_models", input_key(data_dir))
    scored = fit_and_score(rows, [*MODEL_FEATURES, "known_rate"], root, "p_reorder", f"user_id % {HELD_OUT} <> 0")
    return scored.select("order_id", "product_id", "user_id", "label", "product_reorder_rate", "p_reorder")


def bought_before(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every product that each user bought in the given orders, how often and when.

    Lines move twice: to their orders, where repeated ones go, and then, without order ids, to
    their users. The result stays partitioned by user.
    """
    users = order_lines_summary(orders, lines, products).groupBy("user_id").agg(
        F.count("*").alias("user_orders"), F.max("order_number").alias("newest"), F.avg("lines").alias("mean_lines")
    )
    known = lines.join(products.select("product_id"), "product_id", "left_semi").select("order_id", "product_id")
    bought = known.join(orders.hint("shuffle_hash"), "order_id").groupBy("order_id", "user_id", "product_id").agg(F.max("order_number").alias("order_number"))
    per_product = bought.drop("order_id").repartition("user_id").groupBy("user_id", "product_id").agg(
        F.count("*").alias("orders_with"), F.min("order_number").alias("first_order"), F.max("order_number").alias("last_order")
    )
    return per_product.join(users, "user_id")


def next_basket_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each user's last order holds each product that the user bought before.

    Candidates come from the ``prior`` orders; the last one is a ``train`` order with known
    lines, which the model learns from, or a ``test`` order, which has none yet.
    """
    orders = prior_orders(spark, data_dir).where("user_id is not null").select("order_id", "user_id", "order_number").distinct()
    candidates = bought_before(orders, typed_lines_of(spark, data_dir), read_raw(spark, data_dir, "products"))
    targets = (
        typed_orders_of(spark, data_dir).where("eval_set in ('train', 'test') and user_id is not null")
        .select("order_id", "user_id", "eval_set").distinct()
    )
    # An order brings its whole basket to its user, so the many candidates stay where they are.
    baskets = read_raw(spark, data_dir, "lines_train").groupBy("order_id").agg(F.collect_set("product_id").alias("basket"))
    label = F.when(F.col("eval_set") == "train", F.coalesce(F.array_contains("basket", F.col("product_id")), F.lit(False)).cast("int"))
    rows = candidates.join(targets.join(baskets, "order_id", "left"), "user_id").select(
        "order_id", "product_id", "user_id", label.alias("label"), *[F.expr(text).alias(name) for name, text in BASKET_INPUTS.items()]
    )
    root = job_dir(spark, "basket_models", input_key(data_dir))
    scored = fit_and_score(rows, list(BASKET_INPUTS), root, "p_in_basket", f"user_id % {HELD_OUT} <> 0")
    return scored.select("order_id", "product_id", "user_id", "label", "p_in_basket")
