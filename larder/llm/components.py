"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.storage import keep


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that links a-b connect; a group's label is its smallest index."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one type. Returns ``node`` and ``root``
    for every node other than the root itself. Each round connects all neighbours
    of a node to its smallest one, first the larger neighbours, then the rest
    (the star steps of Kiveris et al., 2014), which takes few rounds even on long
    chains. No node's neighbours are gathered in one place: a minimum per node is
    aggregated in parts and joined back. A busy node's links, two numbers each, meet in one task there.
    Links with a null end, or from a node to itself, connect nothing.
    """
    edges = keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("low"))
        larger = (
            both.where("v > u").join(lowest, F.col("u") == F.col("at"))
            .select(F.col("v").alias("u"), F.least("low", "at").alias("v")).distinct()
        )
        larger = keep(larger)
        lowest = larger.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("low"))
        joined = larger.join(lowest, F.col("u") == F.col("at"))
        edges = keep(
            joined.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .unionAll(lowest.select("at", "low")).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
