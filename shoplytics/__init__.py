"""Spark-native analytics for an online shop's user and catalog exports.

The package profiles and cleans the raw user export, flattens the JSON
purchase and login documents, selects high-value users, summarises
distributions and mines purchase patterns (frequent itemsets, association
rules, calendar counts, ordered pairs and refund rates).

Layout:

* ``functions`` - column expressions (strict JSON, wall-clock dates, labels)
  and small statistics helpers such as exact distributed quantiles.
* ``sources``   - readers and writers (Parquet exports, the catalog, CSV,
  JSON reports, text listings).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - table-level queries and the four end-to-end jobs; every
  function there takes ``(spark, data_dir)``.
* ``streaming`` - incremental counts over export files as they arrive.
"""

from shoplytics.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
