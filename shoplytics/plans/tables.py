"""Locating and loading the input tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplytics.operators.purchases import purchase_headers, purchase_items
from shoplytics.sources.exports import UNKNOWN, load_catalog, read_shoppers, scan_parquet

SHOPPERS = "shoppers"
LEGACY = "shoppers_legacy"
CATALOG = "product_catalog"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def shoppers(spark: SparkSession, data_dir: str, row_no: bool = False) -> DataFrame:
    return read_shoppers(spark, table_path(data_dir, SHOPPERS), row_no=row_no)


def legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, LEGACY))


def catalog(spark: SparkSession, data_dir: str, names: bool = False) -> DataFrame:
    return load_catalog(spark, table_path(data_dir, CATALOG), names=names)


def export_paths(data_dir: str) -> dict[str, str]:
    return {SHOPPERS: table_path(data_dir, SHOPPERS), LEGACY: table_path(data_dir, LEGACY)}


def items(spark: SparkSession, data_dir: str, row_no: bool = True) -> DataFrame:
    """Catalog-enriched items of the current export (the purchase fact table).

    ``row_no`` (input order) costs one extra aggregate over the files; counts
    that do not depend on order leave it out.
    """
    headers = purchase_headers(shoppers(spark, data_dir, row_no=row_no))
    return purchase_items(headers, catalog(spark, data_dir))


def headers(spark: SparkSession, data_dir: str, row_no: bool = False) -> DataFrame:
    """Purchases of the current export with their items still inside."""
    return purchase_headers(shoppers(spark, data_dir, row_no=row_no))


def category_domain(spark: SparkSession, data_dir: str) -> list[str]:
    """Every category an item can carry: the catalog's categories plus 未知.

    Read from the catalog (small, bounded by its category list) rather than
    from the item table.
    """
    cats = {r[0] for r in catalog(spark, data_dir).select("category").distinct().collect()}
    return sorted(cats | {UNKNOWN})
