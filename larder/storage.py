"""Where jobs keep what they write.

Jobs that store tables, checkpoints or stream state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. That folder is visible to
every executor and survives executor loss, which a machine-local temporary
folder does not.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder (``spark.checkpoint.dir``).

    Raises when the session names none; set it when building the session, e.g.
    ``--conf spark.checkpoint.dir=s3a://bucket/larder``.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; larder needs a shared folder for tables and state"
        )
    return path.rstrip("/")


# Layout version of stored tables and stream state. Stream checkpoints and
# versioned tables are resumed by later runs, so a change to what they hold
# takes a new layout folder instead of meeting state it cannot read.
LAYOUT = "layout3"


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared folder."""
    return "/".join([shared_dir(spark), "larder", LAYOUT, *parts])


def input_key(data_dir: str) -> str:
    """A short stable name for an input folder.

    Stream checkpoints and versioned tables remember what they have consumed,
    so each input folder gets its own state folder.
    """
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def keep(df: DataFrame) -> DataFrame:
    """Store a result that several later steps read, in the cluster's shared folder.

    The stored rows survive lost executors and are computed once.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def write_dates(rows: DataFrame, path: str, date: str) -> None:
    """Store rows by date: they replace earlier ones of the same date, and other dates stay.

    A date with few rows is one file; one with many is split.
    """
    rows.hint("rebalance", F.col(date)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path)


def replace_dates(rows: DataFrame, path: str, date: str) -> DataFrame:
    """Store rows with ``write_dates`` and return all stored rows."""
    write_dates(rows, path, date)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # A later run may replace the files, so the rows are kept apart from them.
    return keep(stored.select(*rows.columns))
