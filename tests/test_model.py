"""Fitted models score rows in any session."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from larder.plans import model


def test_scores_in_a_session_that_observed_metrics(spark, scratch_dir):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    rows = spark.range(60).selectExpr("id % 7 / 7D AS share", "id % 5 AS times", "int(id % 7 + id % 3 > 4) AS label")
    scored = model.fit_and_score(rows, ["share", "times"], scratch_dir, "p")
    assert scored.count() == 60
    stored = PipelineModel.load(f"{scratch_dir}/reorder/v000001").transform(scored)
    for row in stored.select("p", vector_to_array("probability")[1].alias("expected")).collect():
        assert row["p"] == pytest.approx(row["expected"], abs=1e-12)


def test_product_model_scores_after_observed_metrics(spark, sf0001):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    scored = model.reorder_model_by_product(spark, sf0001)
    assert scored.count() > 0
    assert scored.where("p_reorder is null or p_reorder not between 0 and 1").isEmpty()
