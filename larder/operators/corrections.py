"""Folding late rows and corrections into keyed tables.

The newest version of each key wins. Picking it is an aggregate, not a window:
``max(struct(rank..., payload...))`` per key keeps Spark's partial aggregation,
so a key with many versions is reduced on the map side before the shuffle and
rows are never sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], rank: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``rank`` tuple (compared left to right).

    Rank columns are kept in the output. Ties on the whole rank tuple are broken
    by the payload, so the result is deterministic.
    """
    rank_cols = [F.col(r) if isinstance(r, str) else r for r in rank]
    payload = [c for c in df.columns if c not in keys]
    ranked = df.select(
        *keys,
        F.struct(
            *[c.alias(f"_r{i}") for i, c in enumerate(rank_cols)],
            *[F.col(c) for c in payload],
        ).alias("_v"),
    )
    return ranked.groupBy(*keys).agg(F.max("_v").alias("_v")).select(*keys, *[F.col(f"_v.{c}") for c in payload])


def apply_corrections(
    current: DataFrame,
    late: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Fold ``late`` rows into ``current``: per key the greatest ``order_by`` wins,
    and a late row beats a current row with the same order."""
    tagged = current.withColumn("_late", F.lit(0)).unionByName(late.withColumn("_late", F.lit(1)))
    out = latest_by(tagged, keys, [*order_by, "_late"])
    return out.drop("_late")
