"""Functions run per group, however the rows come in batches."""

import pandas as pd

from larder.operators.features import grouped_feature


def described(group: pd.DataFrame) -> pd.DataFrame:
    kind = f"{group['x'].dtype} {group['x'].isna().sum()} {list(group.index) == list(range(len(group)))}"
    return pd.DataFrame({"rows": [len(group)], "total": [str(group["x"].sum())], "kind": [kind], "k": [group["k"].iloc[0]]})


def test_groups_that_span_batches_are_given_whole(spark):
    big = 2**60 + 1  # no float holds it
    rows = [(None, 1), (None, 2), (0, 3), (big, 4), (2, big), (2, 5), (2, 6), (2, None), (3, big)]
    frame = spark.createDataFrame(rows, "k BIGINT, x BIGINT")
    schema = "k BIGINT, rows BIGINT, kind STRING, total STRING"
    expected = {tuple(r) for r in frame.groupBy("k").applyInPandas(described, schema).collect()}
    saved = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for size in (1, 2, 3, 100):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            found = grouped_feature(frame, "k", ["x"], described, schema)
            assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().toString()
            assert {tuple(r) for r in found.collect()} == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", saved)


def test_functions_may_return_rows_without_a_frame_for_each_group(spark):
    def summed(group: pd.DataFrame) -> list[tuple]:
        return [(group["k"].iloc[0], int(group["x"].sum()), None)] if group["x"].sum() else []

    big = 2**60 + 1  # no float holds it
    frame = spark.createDataFrame([(1, big), (1, 1), (2, 0), (3, 5)], "k BIGINT, x BIGINT")
    found = grouped_feature(frame, "k", ["x"], summed, "k BIGINT, total BIGINT, note STRING").collect()
    assert {tuple(r) for r in found} == {(1, big + 1, None), (3, 5, None)}
