"""The grocery jobs. Each public job function takes ``(spark, data_dir)``, where
``data_dir`` holds the raw sources as ``<name>.parquet``, and returns a DataFrame."""
