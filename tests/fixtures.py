"""Small hand-written grocery tables for golden tests.

All rows are made up for the tests. Odd rows are deliberate: a day name and
out-of-range values in orders, a NULL user, a NULL order number, two order ids
sharing one (user, order number), a repeated line, lines naming a missing order
or product, NULL reorder flags.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.sources.raw import RAW_SCHEMAS

ORDERS = [
    (1, 9, "prior", "1", "2", "8", None),
    (2, 9, "prior", "2", "3", "0", "15.0"),
    (3, 9, "train", "3", "6", "23", "30.0"),
    (4, 9, "test", "4", "1", "10", "7.0"),
    (5, 10, "prior", "1", "7", "24", None),
    (6, 30, "prior", "1", "Monday", "12", None),
    (7, 30, "prior", "2", "0", "-1", "4.9"),
    (8, 40, "prior", None, "5", "9", "3.0"),
    (9, None, "prior", "1", "4", "14", None),
    (10, 51, "prior", "1", "1", "1", None),
    (11, 51, "prior", "1", "1", None, "6.0"),
]
LINES_PRIOR = [
    (1, 1, "1", "0"),
    (1, 2, "2", "0"),
    (2, 1, "1", "1"),
    (2, 2, "2", "1"),
    (2, 3, "3", "0"),
    (5, 1, "1", "0"),
    (5, 99, "2", "1"),
    (6, 2, "1", None),
    (7, 2, "1", "1"),
    (7, 2, "1", "1"),
    (7, 3, "2", "0"),
    (7, 1, "3", "0"),
    (8, 1, "1", "1"),
    (9, 1, "1", "0"),
    (10, 1, "1", None),
    (11, 2, "1", None),
    (99, 1, "1", "0"),
]
LINES_TRAIN = [(3, 1, "1", "1")]
PRODUCTS = [(1, "Oat milk", 1, 1), (2, "Beans, black", 2, 2), (3, None, 2, 2)]
AISLES = [(1, "milk"), (2, None)]
DEPARTMENTS = [(1, "chilled"), (2, "pantry")]
RULES = [
    ("aisle_has_id", "aisle_id IS NOT NULL", "aisle_validity_check"),
    ("aisle_has_name", "aisle IS NOT NULL", "aisle_validity_check"),
    ("department_has_id", "department_id IS NOT NULL", "dept_validity_check"),
    ("product_has_name", "product_name IS NOT NULL", "product_validity_check"),
    ("order_has_user", "user_id IS NOT NULL", "order_validity_check"),
    ("weekday_in_range", "order_dow BETWEEN 0 AND 6", "order_validity_check"),
    ("hour_in_range", "order_hour_check(order_hour_of_day)", "order_validity_check"),
]
TABLES = {
    "shop_orders": ORDERS,
    "lines_prior": LINES_PRIOR,
    "lines_train": LINES_TRAIN,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "quality_rules": RULES,
}


def frame(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame(TABLES[name], RAW_SCHEMAS[name])


def write_folder(spark: SparkSession, folder: str) -> str:
    """Store the fixture tables as ``<name>.parquet`` in ``folder``, the raw layout jobs read."""
    for name in TABLES:
        frame(spark, name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
