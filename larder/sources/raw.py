"""Raw grocery sources with declared schemas.

Raw order and line files carry their numeric fields as text, exactly as the
export writes them; the typed view comes from ``larder.plans.basket``. Readers
never infer a schema: a declared schema keeps a run from depending on a sample
of the data and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Schema of each raw source, as delivered.
RAW_SCHEMAS = {
    "aisles": "aisle_id BIGINT, aisle STRING",
    "departments": "department_id BIGINT, department STRING",
    "products": "product_id BIGINT, product_name STRING, aisle_id BIGINT, department_id BIGINT",
    "shop_orders": (
        "order_id BIGINT, user_id BIGINT, eval_set STRING, order_number STRING, "
        "order_dow STRING, order_hour_of_day STRING, days_since_prior_order STRING"
    ),
    "lines_prior": "order_id BIGINT, product_id BIGINT, add_to_cart_order STRING, reordered STRING",
    "lines_train": "order_id BIGINT, product_id BIGINT, add_to_cart_order STRING, reordered STRING",
    "quality_rules": "name STRING, `constraint` STRING, tag STRING",
    "order_feed": (
        "event_id BIGINT, order_id BIGINT, user_id BIGINT, eval_set STRING, order_number STRING, "
        "order_dow STRING, order_hour_of_day STRING, days_since_prior_order STRING, "
        "event_time TIMESTAMP, arrival_time TIMESTAMP"
    ),
}


def source_path(data_dir: str, name: str) -> str:
    """Location of one raw source inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with its declared schema.

    ``fmt`` is ``parquet`` (``<name>.parquet``), ``csv`` (a headed ``<name>.csv``, which must be
    readable throughout) or ``loaded`` (what ``load_csv`` stored of one).
    """
    if fmt == "csv":
        return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], mode="FAILFAST")
    if fmt == "loaded":
        stored = spark.read.schema(f"{RAW_SCHEMAS[name]}, {UNREADABLE} STRING, readable BOOLEAN").parquet(f"{data_dir.rstrip('/')}/{name}")
        return stored.where("readable").drop(UNREADABLE, "readable")
    if fmt != "parquet":
        raise ValueError(f"unknown source format {fmt!r}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(source_path(data_dir, name))


# Text is kept as it is: a quote within quotes is doubled, and quoted text may hold line breaks.
# A file with such text is read by one task, so large exports come in many files.
CSV_TEXT = {"escape": '"', "multiLine": "true"}
UNREADABLE = "unreadable_row"


def read_csv(spark: SparkSession, path: str, schema: str, unreadable: str | None = None, **options: str) -> DataFrame:
    """Read a headed CSV file or folder, its columns matched by name, never by position.

    Columns that ``schema`` does not name are left out; one that the header lacks raises.
    ``unreadable`` names an added column with the original text of each row that does not fit
    the schema, which needs all columns to be read. Other reader options pass through.
    """
    reader = spark.read.options(**{"header": "true", **CSV_TEXT, **options})
    declared = {field.name: field for field in StructType.fromDDL(schema)}
    header = reader.csv(path).columns
    missing = declared.keys() - set(header)
    if missing:
        raise ValueError(f"{path} has no column {sorted(missing)}; its header is {header}")
    fields = [declared.get(name, StructField(name, StringType())) for name in header]
    if unreadable:
        fields.append(StructField(unreadable, StringType()))
        reader = reader.option("columnNameOfCorruptRecord", unreadable)
    # The header of every file is checked against the first one's.
    found = reader.option("enforceSchema", "false").schema(StructType(fields)).csv(path)
    return found.select(*declared, *[unreadable] * bool(unreadable))


def load_csv(spark: SparkSession, export_dir: str, name: str, target: str) -> None:
    """Store an exported ``<name>.csv`` under ``target``, its unreadable rows apart from the others.

    One pass writes both; ``read_raw(spark, target, name, "loaded")`` gives the readable rows.
    """
    rows = read_csv(spark, f"{export_dir.rstrip('/')}/{name}.csv", RAW_SCHEMAS[name], unreadable=UNREADABLE)
    rows.withColumn("readable", rows[UNREADABLE].isNull()).write.partitionBy("readable").parquet(f"{target.rstrip('/')}/{name}")
