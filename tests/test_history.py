"""Features at earlier times never see later events, and rebuild what was known then."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import utc_date
from larder.operators import features as feat
from larder.operators.profile import column_profile
from larder.plans import activity, corrections, history
from larder.sources.raw import read_raw
from larder.storage import replace_dates

ORDERS = "user_id BIGINT, order_number INT, days_since_prior_order INT, lines BIGINT, reorders BIGINT"


def test_features_before_an_order_ignore_it_and_all_later_ones(spark):
    # Made-up orders of one user; the third has no lines, and two rows share a number.
    rows = [(1, 1, None, 4, 0), (1, 2, 6, 2, 1), (1, 2, 8, 1, 1), (1, 3, 5, None, None), (1, 4, 9, 3, None), (1, 5, 1, 7, 7)]
    changed = [*rows[:4], (1, 4, 99, 50, 50), (1, 6, 2, 1, 0)]
    before, after = (
        {r.order_number: tuple(r)[2:] for r in feat.features_before_order(spark.createDataFrame(x, ORDERS)).collect()} for x in (rows, changed)
    )
    assert before[1] == (0, None, None, None) and before[2] == (1, 0.0, 0.0, 4.0)
    assert before[3] == before[4] == (2, 100.0 * 2 / 7, 3.0, 3.5)
    assert {n: after[n] for n in (1, 2, 3, 4)} == {n: before[n] for n in (1, 2, 3, 4)}
    assert before[5] == (3, 20.0, 5.0, 10 / 3)


def test_each_date_equals_a_recompute_on_the_feed_cut_there(spark, sf0001):
    got = {(r.as_of, r.column_name): r for r in history.feature_stats_history(spark, sf0001).collect()}
    orders, feed = read_raw(spark, sf0001, "shop_orders"), read_raw(spark, sf0001, "order_feed")
    days = sorted({day for day, _ in got})
    assert days == sorted(r[0] for r in feed.select(utc_date("arrival_time")).distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1]):
        cut = feed.where(utc_date("arrival_time") <= F.lit(day))
        features = corrections.corrected_features_of(corrections.fold_orders(corrections.order_candidates(orders, cut)), spark, sf0001)
        for want in column_profile(features, feat.FEATURE_COLUMNS).collect():
            row = got[day, want["column_name"]]
            assert [row[c] for c in ("count", "nulls", "min", "max")] == [want[c] for c in ("count", "nulls", "min", "max")]
            assert all(abs(row[c] - want[c]) < 1e-9 for c in ("mean", "stddev"))


def test_history_keeps_other_dates_and_one_profile_for_a_repeated_one(spark, scratch_dir):
    def profile(day, mean):
        return spark.createDataFrame([(dt.date(2026, 3, day), "x", mean)], "as_of DATE, column_name STRING, mean DOUBLE")

    path = f"{scratch_dir}/history"
    replace_dates(profile(1, 1.0), path, "as_of")
    replace_dates(profile(2, 2.0), path, "as_of")
    stored = replace_dates(profile(2, 5.0), path, "as_of")
    assert sorted((r.as_of.day, r.mean) for r in stored.collect()) == [(1, 1.0), (2, 5.0)]


def test_weeks_merged_from_days_match_one_pass_over_their_events(spark, sf001):
    events = activity.feed_events(spark, sf001, "event_time", "user_id", *activity.FIELDS.values()).withColumn("day", utc_date("event_time")).cache()
    got = {r.as_of: r for r in activity.rolling_week_activity(spark, sf001).collect()}
    assert set(got) == {r.day for r in events.select("day").distinct().collect()}
    for day in (min(got), min(got) + dt.timedelta(days=9), max(got)):
        for suffix, last in (("", day), ("_before", day - dt.timedelta(days=7))):
            week = events.where((F.col("day") <= F.lit(last)) & (F.col("day") > F.lit(last - dt.timedelta(days=7))))
            users = week.select("user_id").dropna().distinct().count()
            assert abs(got[day]["users" + suffix] - users) <= max(2, 0.05 * users)
            for name, column in activity.FIELDS.items():
                values = sorted(r[0] for r in activity.read_ints(week, [column]).select(column).dropna().collect())
                median = got[day][f"{name}_median{suffix}"]
                assert (median is None) == (not values)
                if values:
                    assert sum(v <= median for v in values) >= 0.47 * len(values)
                    assert sum(v >= median for v in values) >= 0.47 * len(values)
