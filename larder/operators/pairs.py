"""Items that often share a group, such as products that share a basket.

Rare items are dropped before any pair is formed: a pair is never more frequent than
its rarer item. A group is one row with its frequent items, so groups spread evenly over
tasks however common an item is, and each task adds up its pairs before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.storage import keep


def frequent_pairs(rows: DataFrame, group: str, item: str, one_in: int, repeated: bool = True) -> DataFrame:
    """Pairs of different items that share at least one in ``one_in`` of all groups.

    Returns ``item_a < item_b``, the groups that hold each and both, and ``groups``, their
    number. An item counts once per group, rows without a group or an item do not count.
    Stored rows that hold each item once per group need not be stored again: ``repeated`` is False for them.
    """
    present = rows.select(F.col(group).alias("group"), F.col(item).alias("item")).dropna()
    if repeated:
        present = keep(present.repartition("group").distinct())
    groups = present.select("group").distinct().count()
    frequent = keep(present.groupBy("item").agg(F.count("*").alias("held")).where(F.col("held") * one_in >= groups))
    baskets = (
        present.join(frequent.select("item"), "item", "left_semi")
        .groupBy("group").agg(F.sort_array(F.collect_list("item")).alias("items")).where("size(items) > 1")
    )
    # Items are sorted and differ, so those behind an item are the greater ones.
    firsts = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("item_b"))
    both = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("both")).where(F.col("both") * one_in >= groups)
    return (
        both.join(frequent.select(F.col("item").alias("item_a"), F.col("held").alias("held_a")), "item_a")
        .join(frequent.select(F.col("item").alias("item_b"), F.col("held").alias("held_b")), "item_b")
        .select("item_a", "item_b", "held_a", "held_b", "both", F.lit(groups).cast("long").alias("groups"))
    )
