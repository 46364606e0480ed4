"""A product holding a third of all lines: the silver join splits it, results stay whole."""

import contextlib
import io

from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.plans import basket

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def made_up_tables(spark, n_lines=30_000):
    """Made-up orders, lines and products; product 1 is in a third of all lines."""
    orders = spark.range(1, 3001).select(
        F.col("id").alias("order_id"),
        (F.col("id") % 300).alias("user_id"),
        F.lit("prior").alias("eval_set"),
        (F.floor(F.col("id") / 300) + 1).cast("string").alias("order_number"),
        (F.col("id") % 7).cast("string").alias("order_dow"),
        (F.col("id") % 24).cast("string").alias("order_hour_of_day"),
        F.lit("7.0").alias("days_since_prior_order"),
    )
    lines = spark.range(n_lines).select(
        (F.col("id") % 3000 + 1).alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("bigint").alias("product_id"),
        F.lit("1").alias("add_to_cart_order"),
        (F.col("id") % 2).cast("string").alias("reordered"),
    )
    products = spark.range(1, 1000).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_name"),
        F.lit(1).cast("bigint").alias("aisle_id"),
        F.lit(1).cast("bigint").alias("department_id"),
    )
    return orders, lines, products


def test_hot_product_is_split_and_counted_whole(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        orders, lines, products = made_up_tables(spark)
        silver = basket.join_silver(basket.type_orders(orders), basket.type_lines(lines), products)
        assert silver.count() == 30_000
        assert silver.where(F.col("product_id") == 1).count() == 10_000
        # Lines of one product are dealt out by their orders, so no task joins more than a part of them.
        placed = silver.select("product_id", F.spark_partition_id().alias("task")).where(F.col("product_id") == 1)
        per_task = [r["count"] for r in placed.groupBy("task").count().collect()]
        assert sum(per_task) == 10_000 and max(per_task) < 10_000 / 3
        users = feat.user_features(silver)
        assert users.count() == 300
        fused = basket.features_of(basket.type_orders(orders), basket.type_lines(lines), products)
        # Run the plan itself, so its adaptive plan becomes final and shows the split.
        fused.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            fused.explain()
        assert "SortMergeJoin(skew=true)" in buf.getvalue()
        assert sorted(map(tuple, fused.collect())) == sorted(map(tuple, users.collect()))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_product_split_in_orphan_report(spark, tmp_path):
    from larder.plans import audit

    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        orders, lines, products = made_up_tables(spark)
        folder = str(tmp_path)
        orders.write.parquet(f"{folder}/shop_orders.parquet")
        # Lines naming a product the catalog lacks (id 0) become orphans.
        lines.union(lines.limit(5).withColumn("product_id", F.lit(0).cast("bigint"))).write.parquet(
            f"{folder}/lines_prior.parquet"
        )
        lines.limit(0).write.parquet(f"{folder}/lines_train.parquet")
        products.write.parquet(f"{folder}/products.parquet")
        report = audit.orphan_lines(spark, folder)
        rows = report.collect()
        assert sum(r["lines"] for r in rows) == 5
        assert all(r["missing_product"] and not r["missing_order"] for r in rows)
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            report.explain()
        assert "SortMergeJoin(skew=true)" in buf.getvalue()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
