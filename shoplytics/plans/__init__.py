"""Table-level queries: each public function takes ``(spark, data_dir)`` where
``data_dir`` holds ``shoppers.parquet``, ``shoppers_legacy.parquet`` and
``product_catalog.parquet``."""
