"""Per-user basket features from the silver order-line table.

An order is identified by ``(user_id, order_number)``, not by ``order_id``: two
order ids that share the pair are one order. Rows with a NULL user take no
part; rows with a NULL order number count toward the reorder percentage but
belong to no order.

All features are native aggregates. A two-level aggregate (lines to orders,
orders to users) replaces three passes of per-user Python: each level keeps
Spark's partial (map-side) aggregation, so a user or order holding a large
share of the rows is collapsed before the shuffle instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark.sql.types import StructType

from larder.functions import ship_code

USER = "user_id"
ORDER_KEYS = ["user_id", "order_number"]
FEATURE_COLUMNS = ["pct_reorders", "avg_days_btw_orders", "avg_order_size"]


def _with_user(silver: DataFrame) -> DataFrame:
    return silver.where(F.col(USER).isNotNull())


def _orders(silver: DataFrame) -> DataFrame:
    return silver.where(F.col(USER).isNotNull() & F.col("order_number").isNotNull())


def silver_rows(silver: DataFrame) -> DataFrame:
    """Silver in the per-order row form: each line stands for one line."""
    return silver.select(
        *ORDER_KEYS,
        "days_since_prior_order",
        F.lit(1).cast("bigint").alias("lines"),
        F.col("reordered").cast("bigint").alias("reorders"),
    )


def pct_reorders(silver: DataFrame) -> DataFrame:
    """Per user, 100 * (sum of reordered, NULL as 0) / (all the user's rows).

    NULL flags stay in the denominator, so a user whose flags are all NULL gets
    0; this is deliberately not ``avg(reordered)``.
    """
    return pct_reorders_from_orders(silver_rows(silver))


def pct_reorders_from_orders(orders: DataFrame) -> DataFrame:
    """``pct_reorders`` from rows reduced per order (``lines``, ``reorders``)."""
    return (
        _with_user(orders)
        .groupBy(USER)
        .agg(
            (F.coalesce(F.sum("reorders"), F.lit(0)).cast("double") * F.lit(100.0) / F.sum("lines")).alias(
                "pct_reorders"
            )
        )
    )


def order_gaps(silver: DataFrame) -> DataFrame:
    """One row per user order with its smallest non-null days since the prior order."""
    return order_gaps_from_orders(silver_rows(silver))


def order_gaps_from_orders(orders: DataFrame) -> DataFrame:
    return (
        _orders(orders)
        .groupBy(*ORDER_KEYS)
        .agg(F.min("days_since_prior_order").alias("days_since_prior_order"))
    )


def avg_days_btw_orders(gaps: DataFrame) -> DataFrame:
    """Per user, the mean gap over orders, each order once and a missing gap as 0."""
    return gaps.groupBy(USER).agg(
        F.avg(F.coalesce(F.col("days_since_prior_order"), F.lit(0)).cast("double")).alias("avg_days_btw_orders")
    )


def order_sizes(silver: DataFrame) -> DataFrame:
    """Lines per user order; repeated products and repeated raw rows count each time."""
    return order_sizes_from_orders(silver_rows(silver))


def order_sizes_from_orders(orders: DataFrame) -> DataFrame:
    return _orders(orders).groupBy(*ORDER_KEYS).agg(F.sum("lines").alias("order_size"))


def avg_order_size(sizes: DataFrame) -> DataFrame:
    """Per user, the mean order size, each order once."""
    return sizes.groupBy(USER).agg(F.avg(F.col("order_size").cast("double")).alias("avg_order_size"))


def join_features(frames: Sequence[DataFrame], on: Sequence[str] = (USER,)) -> DataFrame:
    """Inner-join feature frames on their key; an entity missing from one is dropped."""
    return reduce(lambda a, b: a.join(b, list(on), "inner"), frames)


def user_features(silver: DataFrame) -> DataFrame:
    """The three user features in one two-level aggregate.

    Equal to the inner join of ``pct_reorders``, ``avg_days_btw_orders`` and
    ``avg_order_size``: a user needs at least one row with a non-null order
    number. The first level groups by ``(user_id, order_number)`` keeping the
    NULL order-number group for the percentage; the second level groups by user.
    """
    return user_features_from_orders(silver_rows(silver))


def user_features_from_orders(orders: DataFrame, by: Sequence[str] = (USER,)) -> DataFrame:
    """The three user features from rows already reduced per order.

    ``orders`` holds ``user_id, order_number, days_since_prior_order`` with
    ``lines`` (silver rows the row stands for) and ``reorders`` (their sum of
    reordered, NULL when all are NULL). Silver itself is the case of one line
    per row; ``plans.basket.order_lines_summary`` gives one row per order, so
    lines need not travel through the order join. ``by`` names the user and what
    else tells apart the rows of the result, such as a span of dates.
    """
    per_order = (
        _with_user(orders)
        .groupBy(*by, "order_number")
        .agg(
            F.sum("lines").alias("_lines"),
            F.sum("reorders").alias("_reorders"),
            F.min("days_since_prior_order").alias("_gap"),
        )
    )
    has_order = F.col("order_number").isNotNull()
    return (
        per_order.groupBy(*by)
        .agg(
            (F.coalesce(F.sum("_reorders"), F.lit(0)).cast("double") * F.lit(100.0) / F.sum("_lines")).alias(
                "pct_reorders"
            ),
            F.avg(F.when(has_order, F.coalesce(F.col("_gap"), F.lit(0)).cast("double"))).alias("avg_days_btw_orders"),
            F.avg(F.when(has_order, F.col("_lines").cast("double"))).alias("avg_order_size"),
            F.count("order_number").alias("_orders"),
        )
        .where(F.col("_orders") > 0)
        .drop("_orders")
    )


def features_before_order(orders: DataFrame) -> DataFrame:
    """The three user features as they stood before each order, and ``prior_orders``, how many they rest on.

    Takes the per-order rows of ``user_features_from_orders``, with NULL ``lines`` for orders
    without any: these get a row but add to no later one. A running frame over the user's
    orders, which ends before the current one, gives all features in one pass.
    """
    per_order = (
        _orders(orders)
        .groupBy(*ORDER_KEYS)
        .agg(
            F.sum("lines").alias("_lines"),
            F.sum("reorders").alias("_reorders"),
            F.min(F.when(F.col("lines").isNotNull(), F.col("days_since_prior_order"))).alias("_gap"),
        )
    )
    before = Window.partitionBy(USER).orderBy("order_number").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.when(F.col("_lines").isNotNull(), F.coalesce("_gap", F.lit(0)).cast("double"))
    lines = F.sum("_lines").over(before)
    return per_order.select(
        *ORDER_KEYS,
        F.count("_lines").over(before).alias("prior_orders"),
        F.when(lines > 0, F.coalesce(F.sum("_reorders").over(before), F.lit(0)).cast("double") * 100.0 / lines).alias("pct_reorders"),
        F.avg(gap).over(before).alias("avg_days_btw_orders"),
        F.avg(F.col("_lines").cast("double")).over(before).alias("avg_order_size"),
    )


def cohort_filter(df: DataFrame, cohort: Iterable | DataFrame, key: str = USER) -> DataFrame:
    """Keep rows of the listed entities.

    A short list becomes an ``IN`` predicate that reaches the Parquet scan; a
    cohort kept as a table is applied with a left-semi join, which scales with
    the cohort and never multiplies rows.
    """
    if isinstance(cohort, DataFrame):
        return df.join(cohort.select(F.col(cohort.columns[0]).alias(key)), key, "left_semi")
    ids = list(cohort)
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(key).isin(ids))


def put_together(results: Iterable[pd.DataFrame | list[tuple]], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Few frames out of the results of many groups: one for all rows given as tuples in a run, one for frames of like types."""
    filled = (r for r in results if len(r))
    for kind, alike in groupby(filled, key=lambda r: None if isinstance(r, list) else [*r.columns, *r.dtypes]):
        if kind is None:
            yield pd.DataFrame(list(chain.from_iterable(alike)), columns=columns, dtype=object)
        else:
            yield pd.concat(list(alike), ignore_index=True)


def map_groups(
    batches: Iterable[pd.DataFrame], keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame | list[tuple]],
    null_flags: Mapping[str, str], columns: Sequence[str],
) -> Iterator[pd.DataFrame]:
    """Run ``fn`` on each group of rows sorted by key, which may span batches; results are put together per batch.

    Whole numbers come without NULLs, and ``null_flags`` names the column that says where they
    were. So a NULL in one group does not turn the numbers of others into floats.
    """
    held: list[pd.DataFrame] = []  # parts of the group that the next batch may continue
    last = None
    key_columns = [*keys, *[null_flags[k] for k in keys if k in null_flags]]
    for batch in batches:
        if batch.empty:
            continue
        changed = np.zeros(len(batch), dtype=bool)
        ends = []
        for name in key_columns:
            column, before = batch[name], batch[name].shift()
            changed |= ((column != before) & ~(column.isna() & before.isna())).to_numpy(dtype=bool)
            ends.append((column.iloc[0], column.iloc[-1]))
        first = [None if pd.isna(value) else value for value, _ in ends]
        changed[0] = last is not None and first != last
        last = [None if pd.isna(value) else value for _, value in ends]
        flags = batch[list(null_flags.values())]
        missing = {c: flags[f].to_numpy(dtype=bool) for c, f in null_flags.items() if flags[f].any()}
        rows = batch.drop(columns=list(null_flags.values()))
        results, at = [], 0
        for start in [*np.flatnonzero(changed).tolist(), len(rows)]:
            part = rows.iloc[at:start].reset_index(drop=True)
            for name, nulls in missing.items():
                if nulls[at:start].any():
                    part[name] = part[name].astype(object if part[name].dtype == bool else float).mask(nulls[at:start], None)
            if at < start:
                held.append(part)
            if start < len(rows):
                results.append(fn(held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)))
                held = []
            at = start
        yield from put_together(results, columns)
    if held:
        yield from put_together([fn(pd.concat(held, ignore_index=True))], columns)


def grouped_feature(
    df: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame | list[tuple]],
    schema: str,
) -> DataFrame:
    """Run a pandas function over each entity's rows with a declared result schema.

    For features native aggregates cannot express. Only ``columns`` (plus the
    key) are shipped to Python, since column pruning stops at a grouped pandas
    function. Each group is handed to ``fn`` whole, so one group must fit in a
    Python worker's memory: reduce rows natively first (e.g. lines to orders)
    so a group holds what the function needs, not every raw row.

    ``fn`` returns a frame, or a list of tuples in the order of ``schema``. Building a frame takes
    longer than most functions do on a small group, and tuples need one per batch, not per group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    needed = keys + [c for c in columns if c not in keys]
    ship_code(fn)
    ship_code(map_groups)
    # An explicit partition count keeps adaptive execution from merging the
    # (often small) input into a few tasks: the Python work is the costly part,
    # so it should spread over all cores.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = {c: f"{c} is null" for c, t in df.select(*needed).dtypes if t in ("tinyint", "smallint", "int", "bigint", "boolean")}
    sorted_rows = df.select(*needed).repartition(parts, *keys).sortWithinPartitions(*keys).select(
        *[F.coalesce(c, F.lit(0).cast(df.schema[c].dataType)).alias(c) if c in whole else c for c in needed],
        *[F.col(c).isNull().alias(flag) for c, flag in whole.items()],
    )

    columns = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map_groups(batches, keys, fn, whole, columns)

    return sorted_rows.mapInPandas(run, schema)
