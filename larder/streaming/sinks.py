"""Exactly-once sinks for update-mode streams.

A stateful streaming aggregate in update mode emits, per micro-batch, the full
new value of every key it changed. ``write_batch`` stores each micro-batch in
its own folder named by the batch id, replacing that folder: when a job is
stopped and restarted, Spark replays the unfinished batch with the same id and
the same rows, so the replay overwrites instead of appending twice.

``latest_rows`` reads the log back as a table: per key, the row of the highest
batch id. Reading is one grouped aggregate with partial aggregation.

``compact`` bounds that read for long-running streams: it stores the latest
rows as of the newest batch as a snapshot; later reads take the newest
snapshot plus only the batches after it (the ``batch_id`` filter prunes the
older folders, which are left in place).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.corrections import latest_by


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under its batch id, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All stored micro-batches, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    from larder.sources.versioned import complete_versions

    versions = complete_versions(spark, _snapshot_root(path))
    return versions[-1] if versions else None


def _with_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The log as seen after the newest snapshot: snapshot rows plus newer batches."""
    from larder.sources.versioned import version_path

    log = read_log(spark, path)
    snap = _latest_snapshot(spark, path)
    if snap is None:
        return log
    snapshot = spark.read.parquet(version_path(_snapshot_root(path), snap))
    return snapshot.unionByName(log.where(F.col("batch_id") > F.lit(snap)))


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest micro-batch; ``batch_id`` dropped."""
    log = _with_snapshot(spark, path)
    return latest_by(log, keys, [F.col("batch_id")]).drop("batch_id")


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Store the latest rows as of the newest batch as a snapshot; returns its batch id.

    Safe to run while no batch is being written; a rerun rewrites the same snapshot.
    """
    from larder.sources.versioned import version_path

    log = _with_snapshot(spark, path)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    latest = latest_by(log, keys, [F.col("batch_id")]).withColumn("batch_id", F.lit(newest).cast(log.schema["batch_id"].dataType))
    latest.write.mode("overwrite").parquet(version_path(_snapshot_root(path), int(newest)))
    return int(newest)


COMPACT_EVERY = 50


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the micro-batches stored under ``path``."""
    from larder.sources.versioned import filesystem

    fs, p, _ = filesystem(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id=") and name[len("batch_id="):].isdigit():
            out.append(int(name[len("batch_id="):]))
    return sorted(out)


def compact_if_due(spark: SparkSession, path: str, keys: Sequence[str], every: int = COMPACT_EVERY) -> int | None:
    """Compact when ``every`` or more batches were stored since the newest snapshot.

    For the job that looks after the stream's state: readers never start this.
    """
    snap = _latest_snapshot(spark, path)
    pending = [b for b in batch_ids(spark, path) if snap is None or b > snap]
    if len(pending) >= every:
        return compact(spark, path, keys)
    return snap


def run_available(writer, timeout_seconds: float | None = None):
    """Start a stream that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_seconds)
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query
