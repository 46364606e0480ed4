"""The command-line runner resolves jobs and writes their result."""

import os

import pytest

from larder.__main__ import main, resolve
from larder.plans import basket
from larder.streaming import feed as stream


def test_resolve_names():
    assert resolve("basket.user_features") is basket.user_features
    assert resolve("streaming.feed.orders_per_hour") is stream.orders_per_hour
    with pytest.raises(ValueError):
        resolve("user_features")


def test_main_writes_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "features")
    assert main(["basket.user_features", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == basket.user_features(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["basket.user_features", sf0001, "--out", out])
