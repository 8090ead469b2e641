"""The purchase table equals the export's different rows, also over several runs."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplytics.operators.purchases import purchase_headers
from shoplytics.plans import streams
from shoplytics.plans import tables as T
from shoplytics.streaming.intake import unusable_rows

COLUMNS = ["user_id", "order_no", "ts", "payment_method", "payment_status", "item_slots"]


def test_intake_goes_on_where_it_stopped(spark, data_root, scratch):
    table = pq.read_table(T.table_path(os.path.join(data_root, "sf0.001"), T.SHOPPERS))
    folder, state = os.path.join(scratch, "shoppers.parquet"), os.path.join(scratch, "state")
    os.makedirs(folder)
    pq.write_table(table.slice(0, 300), os.path.join(folder, "b.parquet"))
    first = streams.purchase_intake_job(spark, scratch, state).count()
    assert first > 0
    assert streams.purchase_intake_job(spark, scratch, state).count() == first
    # The second file repeats rows of the first, and is older.
    late = os.path.join(folder, "a.parquet")
    pq.write_table(pa.concat_tables([table.slice(200), table.slice(0, 50)]), late)
    os.utime(late, (1_600_000_000, 1_600_000_000))
    got = streams.purchase_intake_job(spark, scratch, state)
    different = spark.read.parquet(folder).distinct()
    expected = purchase_headers(different, texts=("order_no",))
    assert got.columns == COLUMNS
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(COLUMNS).collect()))
    aside = spark.read.parquet(os.path.join(state, "quarantine"))
    assert got.count() + aside.count() == different.count()
    assert aside.where(F.col("reason").isNull()).count() == 0


def test_counts_go_on_where_they_stopped(spark, data_root, scratch):
    source = T.table_path(os.path.join(data_root, "sf0.001"), T.SHOPPERS)
    folder, state = os.path.join(scratch, "shoppers.parquet"), os.path.join(scratch, "state")
    os.makedirs(folder)
    for name in ("one.parquet", "two.parquet"):
        shutil.copy(source, os.path.join(folder, name))
        got = {r.gender: r.row_count for r in streams.stream_gender_counts(spark, scratch, state).collect()}
        expected = spark.read.parquet(folder).where("gender is not null").groupBy("gender").count().collect()
        assert got == {r.gender: r["count"] for r in expected}


def test_unusable_rows_are_found_without_a_broadcast(spark):
    batch = spark.range(5).selectExpr("cast(id as string) as _row", "id")
    unusable = unusable_rows(batch, batch.where("id > 1"))
    assert sorted(r.id for r in unusable.collect()) == [0, 1]
    assert "Broadcast" not in unusable._jdf.queryExecution().executedPlan().toString()
