"""A per-user feature that native aggregates cannot express: the phases of a shopping rhythm.

Where a user's days between orders change for good, a new phase begins. The best split of
all is found by dynamic programming in a grouped pandas function. Orders are first reduced
natively to one row each, so a user's group holds a few numbers per order.
"""

from __future__ import annotations

from math import lcm

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import features as feat
from larder.plans.basket import order_rows_of, typed_orders_of

PHASE_COST = 300  # what a further phase must save in squared days
PHASES_SCHEMA = "user_id BIGINT, phase INT, first_order INT, last_order INT, orders BIGINT, mean_gap DOUBLE"


def best_phases(gaps: list[int], phase_cost: int = PHASE_COST) -> list[int]:
    """Where the phases begin that make squared distances from phase means, plus ``phase_cost`` each, least.

    Of equally good splits, the one with fewest phases counts, then the one whose second
    phase begins earliest, then the third. Sums are whole numbers, scaled by a
    common multiple of all phase lengths, so equal totals are equal.
    """
    size = len(gaps)
    scale = lcm(*range(1, size + 1))
    best = [(0, 0, size)] * (size + 1)  # from each place on: total, phases, where the next phase begins
    for first in range(size - 1, -1, -1):
        total = squares = 0
        choices = []
        for after in range(first + 1, size + 1):
            total += gaps[after - 1]
            squares += gaps[after - 1] ** 2
            cost = squares * scale - total**2 * (scale // (after - first)) + phase_cost * scale
            choices.append((cost + best[after][0], 1 + best[after][1], after))
        best[first] = min(choices)
    starts, at = [], 0
    while at < size:
        starts.append(at)
        at = best[at][2]
    return starts


def rhythm_phases(orders: pd.DataFrame) -> list[tuple]:
    """One user's orders with their gaps -> one row per phase, as ``PHASES_SCHEMA`` says."""
    placed = sorted(zip(orders["order_number"].tolist(), orders["days_since_prior_order"].tolist(), strict=True))
    numbers, gaps = [n for n, _ in placed], [int(g) for _, g in placed]
    starts = best_phases(gaps)
    user = orders["user_id"].iloc[0]
    return [
        (user, phase, numbers[a], numbers[b - 1], b - a, sum(gaps[a:b]) / (b - a))
        for phase, (a, b) in enumerate(zip(starts, [*starts[1:], len(gaps)], strict=True), 1)
    ]


def phases_of(gaps: DataFrame) -> DataFrame:
    """Phases per user from one row per order; orders without a gap are left out."""
    known = gaps.where("days_since_prior_order is not null")
    return feat.grouped_feature(known, "user_id", ["order_number", "days_since_prior_order"], rhythm_phases, PHASES_SCHEMA)


def order_rhythm_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user's shopping rhythm changed, over all orders."""
    return phases_of(feat.order_gaps_from_orders(typed_orders_of(spark, data_dir)))


def grouped_custom_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same phases over each user's silver rows: orders that hold known products."""
    return phases_of(feat.order_gaps_from_orders(order_rows_of(spark, data_dir)))
