"""Export folders whose files differ, and streams over old files. All rows are made up for the tests."""
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplytics.functions.dates import parse_wallclock
from shoplytics.functions.json import json_valid
from shoplytics.operators.rules import association_rules
from shoplytics.sources.exports import _count_rows, _open_table, check_files, file_manifest, merge_folder, read_user_exports, scan_parquet, with_row_no
from shoplytics.streaming import counts as S


@pytest.fixture
def folder(spark, scratch):
    """Two good files with other columns and types, and one that is no Parquet."""
    path = os.path.join(scratch, "export")
    os.makedirs(path)
    pq.write_table(pa.table({"id": [1, 2], "income": [10, 20], "gender": ["男", None]}), f"{path}/a.parquet")
    pq.write_table(pa.table({"id": [3], "income": [1.5], "gender": ["女"], "phone_number": ["5"]}), f"{path}/b.parquet")
    with open(f"{path}/c.parquet", "w") as file:
        file.write("not a table")
    return path


def test_differing_files_keep_every_row_and_value(spark, folder):
    rows = {r.id: (r.income, r.phone_number) for r in read_user_exports(spark, {"x": folder}).collect()}
    assert rows == {1: (10.0, None), 2: (20.0, None), 3: (1.5, "5")}
    numbered = with_row_no(scan_parquet(spark, folder)).select("id", "row_no").collect()
    assert {r.id: r.row_no for r in numbered} == {1: 0, 2: 1, 3: 2}


def test_damage_behind_a_good_footer_is_found(spark, scratch):
    path = os.path.join(scratch, "damaged")
    os.makedirs(path)
    for name in "ab":
        pq.write_table(pa.table({"id": range(20_000), "text": [f"{name}{i}" for i in range(20_000)]}), f"{path}/{name}.parquet", row_group_size=10_000, use_dictionary=False)
    with open(f"{path}/b.parquet", "r+b") as file:
        footer = os.path.getsize(file.name) - 20_000
        file.seek(footer // 2)
        file.write(bytes(footer // 4))
    files = {os.path.basename(r.file): (r.row_count, r.reason is None) for r in check_files(spark, path, whole=True).collect()}
    assert files == {"a.parquet": (20_000, True), "b.parquet": (None, False)}
    merged = merge_folder(spark, check_files(spark, path, whole=True))
    assert (merged.count(), merged.where("text LIKE 'b%'").count()) == (20_000, 0)
    with pytest.raises(Exception):  # never a part of the file
        scan_parquet(spark, path).collect()


def test_reading_a_whole_file_takes_little_memory(scratch):
    path = os.path.join(scratch, "long.parquet")
    pq.write_table(pa.table({"text": ["%01000d" % (n % 50) for n in range(100_000)]}), path)
    before, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        with pa.OSFile(path) as source:
            assert _count_rows(_open_table(source)) == 100_000
    finally:
        pa.set_memory_pool(before)
    assert pool.max_memory() < 24 << 20  # of 100 MB


def test_large_whole_numbers_beside_doubles_keep_every_digit(spark, scratch):
    path = os.path.join(scratch, "numbers")
    os.makedirs(path)
    pq.write_table(pa.table({"large": [2**53 + 1, None], "small": [7, 8]}), f"{path}/a.parquet")
    pq.write_table(pa.table({"large": [0.1], "small": [1.5]}), f"{path}/b.parquet")
    rows = merge_folder(spark, check_files(spark, path)).collect()
    assert {(r.large, r.small) for r in rows} == {("9007199254740993", 7.0), (None, 8.0), ("0.1", 1.5)}


def test_manifest_lists_own_columns(spark, folder, scratch):
    good = os.path.join(scratch, "good")
    os.makedirs(good)
    for name in "ab":
        os.link(f"{folder}/{name}.parquet", f"{good}/{name}.parquet")
    rows = {os.path.basename(r.file_path): (r.row_count, r.columns) for r in file_manifest(spark, {"x": good}).collect()}
    assert rows == {"a.parquet": (2, ["id", "income", "gender"]), "b.parquet": (1, ["id", "income", "gender", "phone_number"])}


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_stream_counts_old_files(spark, scratch, prefix):
    path = os.path.join(scratch, "arrived")
    for day, gender in ((0, "男"), (10, "女")):
        spark.createDataFrame([(gender,)], "gender string").coalesce(1).write.mode("append").parquet(path)
    for number, name in enumerate(sorted(n for n in os.listdir(path) if n.endswith(".parquet"))):
        os.utime(f"{path}/{name}", (1e9 + number * 864000 * 3,) * 2)
    query = S.run_counts(S.export_stream(spark, prefix + path), S.gender_counts, f"{scratch}/out", f"{scratch}/state")
    query.awaitTermination()
    assert {(r.gender, r.row_count) for r in S.published(spark, f"{scratch}/out").collect()} == {("男", 1), ("女", 1)}


def test_trailing_text_is_refused(spark):
    rows = spark.createDataFrame([("2023-05-07\n", '1,"#end#"] junk'), ("2023-05-07", '{"a": 1}')], "d string, j string")
    got = rows.select(parse_wallclock("d").isNull().alias("d"), json_valid("j").alias("j")).collect()
    assert [(r.d, r.j) for r in got] == [(True, False), (False, True)]


def test_lift_is_equal_both_ways(spark):
    sets = spark.createDataFrame([(["a"], 7), (["b"], 3), (["a", "b"], 2)], "items array<string>, basket_count bigint")
    assert len({r.lift for r in association_rules(sets, 11, 0.01).collect()}) == 1


def test_every_split_of_a_large_itemset_is_tried(spark):
    items = [f"{i:02d}" for i in range(15)]
    sides = [([x], 5) for x in items] + [([y for y in items if y != x], 5) for x in items]
    sets = spark.createDataFrame([(items, 5), *sides], "items array<string>, basket_count bigint")
    rules = association_rules(sets, 5, 1.0).where(F.size("antecedent") + F.size("consequent") == 15)
    assert rules.count() == 30
