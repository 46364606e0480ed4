"""Keyed tables updated in place on plain Parquet.

Parquet has no MERGE, and Spark cannot overwrite a table it is reading. A
versioned table keeps each state in its own folder (``v000001``,
``v000002``...). An update reads the newest complete version and writes the next
one; the ``_SUCCESS`` marker of a finished write makes a version visible, so a
job stopped mid-write leaves the previous version current and a rerun writes a
new one. Readers always see one complete state, and keep it: no version is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def filesystem(spark: SparkSession, path: str):
    """Hadoop file system, path object and JVM view for ``path`` (any scheme Spark can read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Every version under ``path``, and whether its write finished."""
    fs, p, jvm = filesystem(spark, path)
    if not fs.exists(p):
        return {}
    out = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            out[int(name[1:])] = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    return out


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions under ``path`` whose write finished."""
    return sorted(number for number, finished in _versions(spark, path).items() if finished)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:06d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, or None when the table has none."""
    versions = complete_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(version_path(path, versions[-1]))


def write_next(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back.

    The number follows all earlier ones, unfinished writes included. A folder that
    exists is never written over, so a second writer that took the same number fails.
    """
    spark = df.sparkSession
    target = version_path(path, max(_versions(spark, path), default=0) + 1)
    df.write.mode("error").parquet(target)
    return spark.read.parquet(target)
