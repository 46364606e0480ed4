"""larder: typed ingest, rule-driven data quality and per-user features on Spark.

The package turns raw grocery-order tables into checked machine-learning
features. Every function takes and returns DataFrames (or writes tables), so
Catalyst plans each job as a whole:

* ``larder.functions``  column expressions: lenient integer reading, weekday
  codes, SQL functions that rule text may call.
* ``larder.sources``    declared schemas, raw readers (Parquet, CSV) and table
  sinks, including the keyed feature table.
* ``larder.operators``  quality rules, features, profiles, drift and
  late-correction merges.
* ``larder.plans``      the grocery jobs built from those operators; each job
  function takes ``(spark, data_dir)``.
* ``larder.streaming``  the same rules and merges over the real-time order feed.
"""

__version__ = "0.1.0"
