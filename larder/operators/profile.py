"""Column profiles, summary snapshots and drift measures.

Profiles of many columns come from one aggregate (one scan, partial
aggregation, a one-row merge), then ``inline`` turns the wide row into one row
per column. Drift compares two periods of one table inside one aggregate: the
period is a condition on each count, not a separate scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PSI_FLOOR = 0.0001


def summary_snapshot(df: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of every column as text, stamped with a run time.

    The layout of ``DataFrame.describe``; all five rows share one ``timestamp``:
    ``as_of`` when given, else the query's current time.
    """
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return df.describe().withColumn("timestamp", stamp)



def column_profile(df: DataFrame, columns: Sequence[str], by: Sequence[Column | str] = ()) -> DataFrame:
    """One row per (group, column): count, nulls, mean, sample stddev, min, max.

    ``by`` groups the profile (e.g. by day); without it the whole frame is one
    group. NULLs are left out of every statistic and counted in ``nulls``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.avg(F.col(c).cast("double")).alias(f"_mean{i}"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"_sd{i}"),
            F.min(c).alias(f"_min{i}"),
            F.max(c).alias(f"_max{i}"),
        ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    keys = [F.col(k) if isinstance(k, str) else k for k in grouped.columns[: len(by)]]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").alias("count"),
                (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_sd{i}").alias("stddev"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return grouped.select(*keys, F.inline(rows))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per column: ``column_name, q, value``.

    ``percentile_approx`` keeps a bounded-size sketch per partition and merges
    them, so memory does not grow with the data; the answer is always one of the
    column's values, with rank error about ``1 / accuracy``. NULLs are ignored.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = df.agg(*[F.percentile_approx(F.col(c), probs, accuracy).alias(f"_q{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(float(p)).alias("q"),
                F.col(f"_q{i}")[j].cast("double").alias("value"),
            )
            for i, c in enumerate(columns)
            for j, p in enumerate(probabilities)
        ]
    )
    return wide.select(F.inline(rows))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULL values, blank texts (empty or white space) and their rate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    types = dict(df.dtypes)
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if types[c] == "string":
            blank = F.regexp_replace(F.col(c), F.lit(r"\s"), F.lit("")) == F.lit("")
            aggs.append(F.count_if(blank).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_n{i}").cast("bigint").alias("nulls"),
                F.col(f"_b{i}").cast("bigint").alias("blanks"),
                F.try_divide(F.col(f"_n{i}") + F.col(f"_b{i}"), F.col("_rows")).cast("double").alias("null_rate"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def _shift(base_mean: Column, base_sd: Column, cur_mean: Column) -> Column:
    return F.when(base_sd != 0, F.abs(cur_mean - base_mean) / base_sd)


def mean_shift(
    df: DataFrame, columns: Sequence[str], is_base: Column, is_current: Column, threshold: float
) -> DataFrame:
    """Mean shift of each column between two periods of one frame, in baseline deviations.

    ``shift = |current mean - base mean| / base sample stddev``; NULL when the
    deviation is 0 or NULL; ``flagged`` when above ``threshold``. Alerts only.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.avg(F.when(is_base, v)).alias(f"_bm{i}"),
            F.stddev_samp(F.when(is_base, v)).alias(f"_bs{i}"),
            F.avg(F.when(is_current, v)).alias(f"_cm{i}"),
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_bm{i}").alias("base_mean"),
                F.col(f"_bs{i}").alias("base_stddev"),
                F.col(f"_cm{i}").alias("current_mean"),
                _shift(F.col(f"_bm{i}"), F.col(f"_bs{i}"), F.col(f"_cm{i}")).alias("shift"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return (
        df.agg(*aggs)
        .select(F.inline(rows))
        .withColumn("flagged", F.coalesce(F.col("shift") > F.lit(threshold), F.lit(False)))
    )


def compare_means(base: DataFrame, current: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """``mean_shift`` between two frames with the same columns (stacked, then one aggregate)."""
    tagged = base.select(*columns, F.lit(True).alias("_base")).unionByName(
        current.select(*columns, F.lit(False).alias("_base"))
    )
    return mean_shift(tagged, columns, F.col("_base"), ~F.col("_base"), threshold)


def _bin_of(v: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """Number of the equal-width bin of ``v`` over [lo, hi], whose last one also holds ``hi``.

    -1 holds NULL, -2 what lies below and ``bins`` what lies above. A constant baseline
    has the one bin 0, and so has one without any value.
    """
    if lo is None:
        return F.when(v.isNull(), -1).otherwise(0)
    width = (hi - lo) / bins or 1.0
    place = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    return F.when(v.isNull(), -1).when(v < F.lit(lo), -2).when(v > F.lit(hi), bins).otherwise(place)


def population_stability(
    df: DataFrame, columns: Sequence[str], is_base: Column, is_current: Column, bins: int = 10
) -> DataFrame:
    """Population stability index of each column, current period against baseline.

    Bins come from the baseline's non-null range: ``bins`` equal-width bins plus
    ``under``, ``over`` and ``null`` (or ``below``, ``equal``, ``above``, ``null``
    when the baseline is constant). Shares are over all rows of the period;
    empty bins count as ``0.0001``. ``psi = sum((cur - base) * ln(cur / base))``.

    Two small aggregates: the baseline range (two numbers per column, read on
    the driver to place the bin edges) and the rows per column and bin of both periods.
    """
    bounds = df.where(is_base).agg(
        *[F.min(F.col(c).cast("double")).alias(f"_lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"_hi{i}") for i, c in enumerate(columns)],
    ).first()
    places = [
        F.struct(F.lit(c).alias("name"), _bin_of(F.col(c).cast("double"), bounds[f"_lo{i}"], bounds[f"_hi{i}"], bins).alias("bin"))
        for i, c in enumerate(columns)
    ]
    counts = (
        df.select(is_base.alias("base"), is_current.alias("current"), F.inline(F.array(*places)))
        .groupBy("name", "bin")
        .agg(F.count_if("base").alias("base"), F.count_if("current").alias("current"))
    )
    # Every row has one bin per column, so a column's bins add up to the period's rows.
    # A bin that is empty in both periods adds nothing.
    of_column = Window.partitionBy("name")
    base, current = (
        F.when(F.col(p) == 0, F.lit(PSI_FLOOR)).otherwise(F.try_divide(F.col(p), F.sum(p).over(of_column)))
        for p in ("base", "current")
    )
    terms = counts.select("name", base.alias("base"), current.alias("current")).withColumn(
        "term", (F.col("current") - F.col("base")) * F.log(F.col("current") / F.col("base"))
    )
    sums = [F.coalesce(F.sum(F.when(F.col("name") == c, F.col("term"))), F.lit(0.0)).alias(f"_{i}") for i, c in enumerate(columns)]
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("psi")) for i, c in enumerate(columns)]
    return terms.agg(*sums).select(F.inline(F.array(*rows)))


def psi_flags(psi: DataFrame, threshold: float = 0.2) -> DataFrame:
    return psi.withColumn("flagged", F.coalesce(F.col("psi") > F.lit(threshold), F.lit(False)))
