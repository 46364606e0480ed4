"""The stored pipeline: CSV or Parquet sources, reruns and restarts give the same tables."""

import csv
import datetime as dt
import os
from larder.sources.raw import RAW_SCHEMAS
from tests import fixtures

AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def write_csv_folder(spark, folder):
    """The fixture tables as headed CSV files, as an export would deliver them."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in fixtures.TABLES.items():
        header = fixtures.frame(spark, name).columns
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as fh:
            writer = csv.writer(fh)
            writer.writerow(header)
            writer.writerows([["" if v is None else v for v in row] for row in rows])
    return folder


def test_csv_reader_uses_declared_schema(spark, tmp_path):
    csv_dir = write_csv_folder(spark, str(tmp_path / "csv"))
    from larder.sources.raw import read_raw

    df = read_raw(spark, csv_dir, "shop_orders", fmt="csv")
    assert df.schema.simpleString() == spark.createDataFrame([], RAW_SCHEMAS["shop_orders"]).schema.simpleString()
    assert df.count() == len(fixtures.ORDERS)
