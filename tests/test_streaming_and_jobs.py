"""Streaming equals batch (also across a restart); jobs write their outputs."""

import os
import shutil

import pyarrow.parquet as pq

from shoplytics.operators import purchases as P
from shoplytics.plans import jobs
from shoplytics.plans import tables as T
from shoplytics.streaming import counts as S


def _split_export(src: str, dest: str, parts: int) -> None:
    """Write the export as ``parts`` Parquet files (the test's own input copy)."""
    table = pq.read_table(src)
    os.makedirs(dest)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i}.parquet"))


def test_stream_equals_batch_after_restart(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "shoppers")
    _split_export(T.table_path(data, T.SHOPPERS), os.path.join(scratch, "all"), 4)
    os.makedirs(folder)
    files = sorted(os.listdir(os.path.join(scratch, "all")))
    for f in files[:2]:
        shutil.copy(os.path.join(scratch, "all", f), folder)
    catalog = T.catalog(spark, data)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    S.run_counts(S.export_stream(spark, folder), lambda s: S.refund_counts(s, catalog), out, ck).awaitTermination()
    for f in files[2:]:
        shutil.copy(os.path.join(scratch, "all", f), folder)
    # A new query on the same checkpoint resumes after the files already read.
    S.run_counts(S.export_stream(spark, folder), lambda s: S.refund_counts(s, catalog), out, ck).awaitTermination()
    got = {r.category: (r.refund_count, r.total_count) for r in S.published(spark, out).collect()}
    batch = P.refund_counts(T.items(spark, data))
    exp = {r.category: (r.refund_count, r.total_count) for r in batch.collect()}
    assert got == exp


def test_gender_stream_equals_batch(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "shoppers")
    _split_export(T.table_path(data, T.SHOPPERS), folder, 3)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    S.run_counts(S.export_stream(spark, folder), S.gender_counts, out, ck).awaitTermination()
    got = {r.gender: r.row_count for r in S.published(spark, out).collect()}
    exp = {r.gender: r["count"] for r in T.shoppers(spark, data).where("gender is not null")
           .groupBy("gender").count().collect()}
    assert got == exp


def test_jobs_write_outputs(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    q = jobs.run_quality_cleaning(spark, data, os.path.join(scratch, "quality"))
    assert spark.read.parquet(q["cleaned"]).count() == jobs.quality_cleaning_job(spark, data).count()
    assert spark.read.json(q["audit"]).count() > 0
    h = jobs.run_high_value_selection(spark, data, os.path.join(scratch, "segment"))
    assert spark.read.json(h["report"]).where("section = 'size'").count() == 2
    p = jobs.run_purchase_patterns(spark, data, os.path.join(scratch, "patterns"))
    listing = spark.read.text(p["rule_listing"])
    items = jobs.all_items(spark, data)
    expected = sum(jobs.PP.mine(items, kind)[1].count() for kind in jobs.PP.RULE_SETTINGS)
    assert listing.count() == expected
    assert {r.kind for r in listing.select("kind").distinct().collect()} <= set(jobs.PP.RULE_SETTINGS)
    d = jobs.run_distributions(spark, data, os.path.join(scratch, "dist"))
    assert spark.read.option("header", True).csv(d["activity_tiers"]).count() == 3


def test_file_manifest_counts(spark, data_root, scratch):
    from shoplytics.sources.exports import file_manifest
    data = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "shoppers")
    _split_export(T.table_path(data, T.SHOPPERS), folder, 3)
    # An empty file of the same schema counts with 0 rows.
    table = pq.read_table(T.table_path(data, T.SHOPPERS))
    pq.write_table(table.slice(0, 0), os.path.join(folder, "part-empty.parquet"))
    rows = file_manifest(spark, {"shoppers": folder}).collect()
    assert len(rows) == 4
    assert sum(r.row_count for r in rows) == table.num_rows
    assert sorted(r.row_count for r in rows)[0] == 0


def test_unreadable_file_is_skipped(spark, data_root, scratch):
    from shoplytics.sources.exports import read_user_exports
    data = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "shoppers")
    _split_export(T.table_path(data, T.SHOPPERS), folder, 2)
    # A made-up damaged file: Parquet magic bytes around garbage.
    with open(os.path.join(folder, "part-broken.parquet"), "wb") as f:
        f.write(b"PAR1" + b"\x00garbage" * 10 + b"PAR1")
    df = read_user_exports(spark, {"shoppers": folder, "shoppers_legacy": T.table_path(data, T.LEGACY)})
    expected = pq.read_table(T.table_path(data, T.SHOPPERS)).num_rows + \
        pq.read_table(T.table_path(data, T.LEGACY)).num_rows
    assert df.count() == expected
