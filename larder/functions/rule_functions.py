"""SQL functions that rule text may call.

Rules are SQL predicates kept in a table, so any helper they call must be a
function the session knows by name. These are SQL functions, not Python UDFs:
Catalyst inlines them and the rule stays in generated code with no Python
worker.

Rules may also call functions of the caller's own, registered with ``register_check`` for
what SQL cannot say, or with ``CREATE TEMPORARY FUNCTION``, before the job starts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# name -> SQL definition. order_hour_check is true exactly for hours 0 to 23;
# NULL and anything else is false.
RULE_FUNCTIONS = {
    "order_hour_check": (
        "CREATE OR REPLACE TEMPORARY FUNCTION order_hour_check(h INT) "
        "RETURNS BOOLEAN RETURN coalesce(h >= 0 AND h < 24, false)"
    ),
}


def register_rule_functions(spark: SparkSession) -> None:
    """Make the rule helper functions callable from rule text in this session."""
    for ddl in RULE_FUNCTIONS.values():
        spark.sql(ddl)


def ship_code(fn: Callable) -> None:
    """Send a function's module along with the tasks, whose workers may not have it installed."""
    module = sys.modules.get(fn.__module__)
    if module is not None and fn.__module__ != "__main__":
        cloudpickle.register_pickle_by_value(module)


def register_check(spark: SparkSession, name: str, check: Callable[..., pd.Series]) -> None:
    """Let rule text call ``name``, a function of whole column batches.

    ``check`` takes a pandas Series for each argument and returns one of booleans.
    """
    ship_code(check)

    def vectorized(*columns: pd.Series) -> pd.Series:
        return check(*columns)

    vectorized.__annotations__ = {"columns": pd.Series, "return": pd.Series}
    spark.udf.register(name, F.pandas_udf(vectorized, "boolean"))
