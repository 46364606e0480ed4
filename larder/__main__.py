"""Run one job from the command line.

    python -m larder basket.user_features s3a://bucket/raw --out s3a://bucket/out/user_features
    python -m larder streaming.feed.latest_order_state s3a://bucket/raw --show 20

``job`` names a function of ``(spark, data_dir)``: ``<module>.<function>`` in
``larder.plans`` (e.g. ``quality.rule_metrics``) or ``streaming.<module>.<function>``.
The session comes from ``spark-submit``/``SparkSession.builder`` settings; jobs
that store tables need ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Sequence

from larder.session import builder


def resolve(job: str):
    """The job function for a dotted name such as ``basket.user_features``."""
    module_name, _, func_name = job.rpartition(".")
    if not module_name or not func_name:
        raise ValueError(f"job must look like module.function, got {job!r}")
    package = "larder" if module_name.startswith("streaming.") else "larder.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    fn = getattr(module, func_name, None)
    if not callable(fn):
        raise ValueError(f"{job!r} is not a job")
    return fn


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description="Run one larder job on a folder of raw sources.")
    parser.add_argument("job", help="module.function, e.g. basket.user_features or streaming.feed.orders_per_hour")
    parser.add_argument("data_dir", help="folder holding the raw sources as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet; the path must not exist yet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = builder(f"larder {args.job}").getOrCreate()
    result = fn(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
