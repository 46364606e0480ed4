"""Identities the jobs must keep on the real tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import corrections as corr
from larder.operators import features as feat
from larder.operators import profile as prof
from larder.operators import quality as q
from larder.plans import audit, basket, corrections, feed, quality
from larder.sources import versioned


def test_good_plus_quarantined_is_input(spark, sf001):
    total = basket.typed_orders(spark, sf001).count()
    good = quality.orders_drop_invalid(spark, sf001).count()
    bad = quality.orders_quarantine(spark, sf001)
    assert good + bad.count() == total
    assert bad.where(F.size("failed_rules") == 0).count() == 0


def test_passed_plus_failed_is_row_count(spark, sf001):
    rows = {
        "aisle_validity_check": basket.read_raw(spark, sf001, "aisles").count(),
        "dept_validity_check": basket.read_raw(spark, sf001, "departments").count(),
        "product_validity_check": basket.read_raw(spark, sf001, "products").count(),
        "order_validity_check": basket.read_raw(spark, sf001, "shop_orders").count(),
    }
    metrics = quality.rule_metrics(spark, sf001).collect()
    assert {r["tag"] for r in metrics} == set(rows)
    for r in metrics:
        assert r["passed"] + r["failed"] == rows[r["tag"]]


def test_gate_counts_match_quarantine(spark, sf001):
    gate = {r["table_name"]: r["failing_rows"] for r in quality.quality_gate(spark, sf001).collect()}
    quarantined = {
        r["table_name"]: r["count"] for r in quality.quarantined_rows(spark, sf001).groupBy("table_name").count().collect()
    }
    assert {k: v for k, v in gate.items() if v} == quarantined


def test_features_ignore_partitioning(spark, sf001):
    silver = basket.silver_lines(spark, sf001)
    a = sorted(tuple(r) for r in feat.user_features(silver).collect())
    b = sorted(tuple(r) for r in feat.user_features(silver.repartition(3, "order_id")).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[1:] == pytest.approx(y[1:])


def test_cohort_equals_filtered_features(spark, sf001):
    cohort = sorted(tuple(r) for r in basket.cohort_user_features(spark, sf001).collect())
    full = sorted(tuple(r) for r in basket.user_features(spark, sf001).where(F.col("user_id").isin(3, 17, 42)).collect())
    assert cohort == full
    assert basket.cohort_user_features(spark, sf001, cohort=[]).count() == 0


def test_approx_quantiles_within_rank_error(spark, sf001):
    features = basket.user_features(spark, sf001)
    values = {c: sorted(r[0] for r in features.select(c).collect() if r[0] is not None) for c in feat.FEATURE_COLUMNS}
    for r in audit.approx_feature_quantiles(spark, sf001).collect():
        vals = values[r["column_name"]]
        n = len(vals)
        assert r["value"] in vals
        below = sum(v < r["value"] for v in vals) / n
        at_or_below = sum(v <= r["value"] for v in vals) / n
        assert below <= r["q"] + 0.01 and at_or_below >= r["q"] - 0.01


def test_approx_daily_users_within_five_percent(spark, sf001):
    exact = {r["day"]: (r["users"], r["events"]) for r in feed.daily_users(spark, sf001).collect()}
    approx = {r["day"]: (r["users"], r["events"]) for r in feed.approx_daily_users(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for day, (users, events) in exact.items():
        assert abs(approx[day][0] - users) <= 0.05 * users
        assert approx[day][1] == events


def _periods(spark, shift_hours: int):
    """Made-up events: the same hour mix in both halves of March, the second half shifted."""
    rows = []
    for day in range(1, 31):
        for i in range(40):
            hour = (i % 20) + (shift_hours if day >= 15 else 0)
            rows.append((dt.datetime(2026, 3, day, 0, 0, tzinfo=dt.timezone.utc), float(hour)))
    return spark.createDataFrame(rows, "event_time TIMESTAMP, h DOUBLE")


def test_drift_flags_injected_shift_only(spark):
    for shift, expect in [(0, False), (6, True)]:
        events = _periods(spark, shift)
        base, cur = feed.in_period(feed.BASELINE), feed.in_period(feed.CURRENT)
        ms = prof.mean_shift(events, ["h"], base, cur, 0.1).collect()[0]
        psi = prof.psi_flags(prof.population_stability(events, ["h"], base, cur)).collect()[0]
        assert ms["flagged"] is expect
        assert psi["flagged"] is expect
        if shift == 0:
            assert psi["psi"] == pytest.approx(0.0, abs=1e-12)


def test_psi_constant_baseline_uses_three_bins(spark):
    rows = [(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), 5.0)] * 10 + [
        (dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc), v) for v in [4.0, 5.0, 6.0, None, 5.0]
    ]
    events = spark.createDataFrame(rows, "event_time TIMESTAMP, h DOUBLE")
    psi = prof.population_stability(events, ["h"], feed.in_period(feed.BASELINE), feed.in_period(feed.CURRENT)).collect()[0]
    base = [1.0, 0.0001, 0.0001, 0.0001]
    cur = [0.4, 0.2, 0.2, 0.2]
    import math

    expected = sum((c - b) * math.log(c / b) for b, c in zip(base, cur))
    assert psi["psi"] == pytest.approx(expected)


def test_late_row_wins_ties(spark):
    current = spark.createDataFrame([(1, 5, "old"), (2, 5, "keep")], "k INT, t INT, v STRING")
    late = spark.createDataFrame([(1, 5, "late"), (3, 1, "new")], "k INT, t INT, v STRING")
    got = {r["k"]: r["v"] for r in corr.apply_corrections(current, late, ["k"], ["t"]).collect()}
    assert got == {1: "late", 2: "keep", 3: "new"}


def test_rule_table_statuses(spark):
    # Made-up rule rows covering every status.
    rules = q.rules_table(
        spark,
        [
            ("ok_rule", "x > 0", "t"),
            ("dup", "x > 1", "t"),
            ("dup", "x > 2", "t"),
            (None, "x > 0", "t"),
            ("blank", "  ", "t"),
            ("not_bool", "x + 1", "t"),
            ("aggregate", "max(x) > 0", "t"),
            ("bad_column", "nope > 1", "t"),
            ("other", "x > 0", "T"),
        ],
    )
    target = spark.createDataFrame([(1,)], "x INT")
    got = {(r["name"], r["constraint"]): r["status"] for r in q.rule_status(rules, {"t": ("tab", target)}).collect()}
    assert got[("ok_rule", "x > 0")] == "ok"
    assert got[("dup", "x > 1")] == got[("dup", "x > 2")] == "duplicate_name"
    assert got[(None, "x > 0")] == "missing_field"
    assert got[("blank", "  ")] == "missing_field"
    assert got[("not_bool", "x + 1")] == "invalid"
    assert got[("aggregate", "max(x) > 0")] == "invalid"
    assert got[("bad_column", "nope > 1")] == "invalid"
    assert got[("other", "x > 0")] == "unknown_tag"
    with pytest.raises(q.RuleError):
        q.rules_for_tag(rules, "t")
    assert q.rules_for_tag(rules, "missing").count() == 0
    with pytest.raises(q.RuleError):
        q.load_rules(rules, "t", target)
    # Invalid rules are left out, also where another one has the same name.
    usable = rules.where("name <> 'dup'").union(q.rules_table(spark, [("ok_rule", "nope > 2", "t")]))
    assert [r.name for r in q.load_rules(usable, "t", target)] == ["ok_rule"]


def _copy_input(spark, source, target, orders):
    """The tables of ``source`` with other batch orders."""
    for name in ("lines_prior", "lines_train", "products", "order_feed"):
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{target}/{name}.parquet")
    orders.write.mode("overwrite").parquet(f"{target}/shop_orders.parquet")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_orders_merge_is_idempotent(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/orders"
    merged = corrections.merge_feed_into_orders(spark, sf001, path)
    assert merged.count() == merged.select("order_id").distinct().count()
    versions = versioned.complete_versions(spark, path)
    again = corrections.merge_feed_into_orders(spark, sf001, path)
    assert versioned.complete_versions(spark, path) == versions
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_reorder_model_beats_bar_and_keeps_lines(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from larder.plans import model

    scored = model.reorder_model(spark, sf001)
    rows = model.labelled_lines(spark, sf001).join(model.prior_features(spark, sf001), "user_id")
    assert scored.count() == rows.count()
    assert scored.where((F.col("p_reorder") < 0) | (F.col("p_reorder") > 1)).count() == 0
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y")
    auc_model = ev.evaluate(scored.select(F.col("p_reorder").alias("score"), F.col("label").cast("double").alias("y")))
    auc_base = ev.evaluate(rows.select(F.col("pct_reorders").alias("score"), F.col("label").cast("double").alias("y")))
    assert auc_model >= auc_base - 0.02


def test_empty_tables_give_null_rates_not_errors(spark):
    empty = spark.createDataFrame([], "a STRING, b BIGINT")
    rows = prof.null_profile(empty, "t").collect()
    assert [(r["rows"], r["null_rate"]) for r in rows] == [(0, None), (0, None)]


def test_cohort_kept_as_table_uses_semi_join(spark, sf001):
    silver = basket.silver_lines(spark, sf001)
    cohort = spark.createDataFrame([(3,), (17,), (42,), (3,)], "id BIGINT")
    by_table = feat.user_features(feat.cohort_filter(silver, cohort))
    by_list = basket.cohort_user_features(spark, sf001)
    assert sorted(map(tuple, by_table.collect())) == sorted(map(tuple, by_list.collect()))


def test_hour_windows_align_to_utc_in_any_session_zone(spark):
    from larder.plans.feed import hourly_orders

    # Made-up events a few minutes either side of a UTC hour.
    events = spark.createDataFrame(
        [
            (1, 10, dt.datetime(2026, 3, 2, 9, 59, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)),
            (2, 11, dt.datetime(2026, 3, 2, 10, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)),
        ],
        "event_id BIGINT, order_id BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP",
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = hourly_orders(events).select(F.unix_seconds("window_start").alias("s"), "events", "late").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    starts = sorted((r["s"], r["events"], r["late"]) for r in rows)
    nine = int(dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc).timestamp())
    assert starts == [(nine, 1, 0), (nine + 3600, 1, 1)]


def test_reorder_model_stores_versions_with_feature_names(spark, sf0001):
    from pyspark.ml import PipelineModel

    from larder.plans import model
    from larder.storage import input_key, job_dir

    model.reorder_model(spark, sf0001)
    root = job_dir(spark, "models", input_key(sf0001))
    version = versioned.complete_versions(spark, f"{root}/scores")[-1]
    fitted = PipelineModel.load(versioned.version_path(f"{root}/reorder", version))
    assert fitted.stages[0].getInputCols() == model.MODEL_FEATURES


def test_rules_call_functions_that_the_caller_registered(spark):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION is_even(x INT) RETURNS BOOLEAN RETURN x % 2 = 0")
    target = spark.createDataFrame([(1,), (2,), (4,)], "x INT")
    rules = q.load_rules(q.rules_table(spark, [("even", "is_even(x)", "t")]), "t", target)
    assert [(r["passed"], r["failed"]) for r in q.rule_metrics(target, rules, "t").collect()] == [(2, 1)]
