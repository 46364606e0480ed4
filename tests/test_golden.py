"""Golden results on the hand-written fixture tables."""

import math

import pytest
from pyspark.sql import functions as F

from larder.functions import lenient_int, weekday_code
from larder.operators import features as feat
from larder.operators import profile as prof
from larder.operators import quality as q
from larder.plans import basket, quality
from tests import fixtures


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("fixture")))


CAST_CASES = [
    ("15", 15), ("007", 7), ("+3", 3), (" 7 ", 7), ("\t7\n", 7),
    ("15.0", 15), ("4.9", 4), ("-4.9", -4), ("5.", 5), (".5", 0), (".", 0),
    ("0.99999999999999999999", 0), ("1e2", None), ("1d", None), ("Monday", None), ("NaN", None),
    ("1.2.3", None), ("-", None), ("", None), ("   ", None), ("2147483648", None),
    ("-2147483648", -2147483648), ("2147483647", 2147483647), ("+-1", None), ("0012", 12), (None, None),
]


def test_lenient_int_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in CAST_CASES], "s STRING")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [v for _, v in CAST_CASES]


WEEKDAY_CASES = [
    ("Monday", 1), ("monday", 1), ("MONDAY", 1), (" sunday ", 0), ("Saturday", 6), ("0", 0), ("6", 6),
    (" 3 ", 3), ("3.0", 3), ("7", None), ("-1", None), ("Mon", None), ("", None), (None, None),
]


def test_weekday_codes(spark):
    df = spark.createDataFrame([(s,) for s, _ in WEEKDAY_CASES], "s STRING")
    got = [r[0] for r in df.select(weekday_code("s")).collect()]
    assert got == [v for _, v in WEEKDAY_CASES]


def test_lines_append_and_silver(spark, fixture_dir):
    assert basket.typed_order_lines(spark, fixture_dir).count() == 18
    silver = basket.silver_lines(spark, fixture_dir)
    assert silver.columns[:2] == ["product_id", "order_id"]
    assert len(silver.columns) == 13
    assert silver.count() == 16


def test_user_features_golden(spark, fixture_dir):
    got = {r["user_id"]: r for r in basket.user_features(spark, fixture_dir).collect()}
    expected = {9: (50.0, 15.0, 2.0), 10: (0.0, 0.0, 1.0), 30: (40.0, 2.0, 2.5), 51: (0.0, 6.0, 2.0)}
    assert set(got) == set(expected)
    for user, values in expected.items():
        row = got[user]
        assert (row["pct_reorders"], row["avg_days_btw_orders"], row["avg_order_size"]) == pytest.approx(values)


def test_fused_features_equal_three_part_join(spark, fixture_dir):
    silver = basket.silver_lines(spark, fixture_dir)
    fused = sorted(tuple(r) for r in feat.user_features(silver).collect())
    joined = feat.join_features(
        [
            feat.pct_reorders(silver),
            feat.avg_days_btw_orders(feat.order_gaps(silver)),
            feat.avg_order_size(feat.order_sizes(silver)),
        ]
    ).select("user_id", *feat.FEATURE_COLUMNS)
    assert fused == sorted(tuple(r) for r in joined.collect())


def test_summary_snapshot_golden(spark, fixture_dir):
    features = basket.user_features(spark, fixture_dir)
    rows = {r["summary"]: r for r in prof.summary_snapshot(features).collect()}
    assert rows["count"]["user_id"] == "4"
    assert float(rows["mean"]["user_id"]) == 25.0
    assert float(rows["mean"]["avg_order_size"]) == pytest.approx(1.875)
    assert float(rows["stddev"]["pct_reorders"]) == pytest.approx(26.2996, abs=1e-4)
    assert rows["max"]["user_id"] == "51"
    assert len({r["timestamp"] for r in rows.values()}) == 1


def test_rule_metrics_golden(spark, fixture_dir):
    got = {(r["tag"], r["rule"]): (r["passed"], r["failed"]) for r in quality.rule_metrics(spark, fixture_dir).collect()}
    assert got == {
        ("aisle_validity_check", "aisle_has_id"): (2, 0),
        ("aisle_validity_check", "aisle_has_name"): (1, 1),
        ("dept_validity_check", "department_has_id"): (2, 0),
        ("product_validity_check", "product_has_name"): (2, 1),
        ("order_validity_check", "order_has_user"): (10, 1),
        ("order_validity_check", "weekday_in_range"): (9, 2),
        ("order_validity_check", "hour_in_range"): (8, 3),
    }


def test_warn_drop_quarantine_golden(spark, fixture_dir):
    flags = quality.order_rule_flags(spark, fixture_dir)
    assert flags.count() == 11
    kept = sorted(r["order_id"] for r in quality.orders_drop_invalid(spark, fixture_dir).collect())
    assert kept == [1, 2, 3, 4, 8, 10]
    bad = {r["order_id"]: r["failed_rules"] for r in quality.orders_quarantine(spark, fixture_dir).collect()}
    assert sorted(bad) == [5, 6, 7, 9, 11]
    assert bad[5] == ["hour_in_range", "weekday_in_range"]


def test_quality_gate_raises_and_writes_nothing(spark, fixture_dir, scratch_dir):
    with pytest.raises(q.QualityGateError) as err:
        quality.gated_write(spark, fixture_dir, scratch_dir, database="gate_golden")
    assert any(r["table_name"] == "shop_orders" and r["failing_rows"] == 5 for r in err.value.report)
    assert not spark.catalog.databaseExists("gate_golden")


def test_require_valid_passes_clean_table(spark, fixture_dir):
    departments = fixtures.frame(spark, "departments")
    rules = q.load_rules(fixtures.frame(spark, "quality_rules"), "dept_validity_check", departments)
    q.require_valid(departments, rules, "departments")


def test_null_rule_result_fails(spark):
    df = spark.createDataFrame([(None,), (1,), (-1,)], "x INT")
    rules = [q.Rule("positive", "x > 0")]
    got = q.rule_metrics(df, rules, "t").collect()[0]
    assert (got["passed"], got["failed"]) == (1, 2)


def test_order_hour_check_function(spark):
    from larder.functions import register_rule_functions

    register_rule_functions(spark)
    df = spark.createDataFrame([(h,) for h in [None, -1, 0, 23, 24]], "h INT")
    assert [r[0] for r in df.select(F.expr("order_hour_check(h)")).collect()] == [False, False, True, True, False]


def test_pct_reorders_not_average(spark, fixture_dir):
    got = {r["user_id"]: r["pct_reorders"] for r in basket.pct_reorders(spark, fixture_dir).collect()}
    assert got[30] == pytest.approx(40.0)
    assert got[51] == 0.0
    assert not math.isnan(got[10])
