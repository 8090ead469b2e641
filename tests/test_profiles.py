"""The kept profile against exact figures of all rows that have arrived."""
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoplytics.functions.json import json_valid
from shoplytics.operators.profiles import QUARTILE_COLUMNS
from shoplytics.plans import streams


def check(spark, profile, rows):
    got = {r.column_name: r for r in profile.collect()}
    assert set(got) == set(rows.column_names)
    valid_json = {name: spark.createDataFrame([(v,) for v in rows[name].to_pylist()], f"{name} string")
                  .where(~json_valid(name)).count() for name in ("purchase_history", "login_history")}
    for name in rows.column_names:
        r, everything = got[name], rows[name].to_pylist()
        values = sorted(v for v in everything if v is not None and v == v)
        assert (r.row_count, r.null_count) == (len(everything), len(everything) - len(values))
        assert abs(r.distinct_count - len(set(values))) <= 0.05 * len(set(values))
        wrong = {"age": sum(not 0 <= v <= 120 for v in values) if name == "age" else None,
                 "email": sum("@" not in (v or "") for v in everything) if name == "email" else None, **valid_json}
        assert r.invalid_count == wrong.get(name)
        for share, found in zip((0.25, 0.5, 0.75), (r.q1, r.median, r.q3)):
            if name not in QUARTILE_COLUMNS or not values:
                assert found is None
                continue
            ranks = [i for i, v in enumerate(values) if v == found]
            exact = share * (len(values) - 1)
            assert ranks and ranks[0] - exact <= 0.01 * len(values) + 1 and exact - ranks[-1] <= 0.01 * len(values) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_follows_arriving_files(spark, data_root, scratch, folder):
    rows = pq.read_table(os.path.join(data_root, folder, "shoppers.parquet"))
    os.makedirs(f"{scratch}/data/shoppers.parquet")
    size, arrived = math.ceil(rows.num_rows / 4), []
    for numbers in ((3,), (), (0, 2), (1,)):
        for number in numbers:
            part = rows.slice(number * size, size)
            pq.write_table(part, f"{scratch}/data/shoppers.parquet/part-{number}.parquet")
            arrived.append(part)
        profile = streams.incremental_quality_profile(spark, f"{scratch}/data", f"{scratch}/state")
        check(spark, profile, pa.concat_tables(arrived))


def test_columns_without_values(spark, data_root, scratch):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "shoppers.parquet")).slice(0, 3)
    os.makedirs(f"{scratch}/data/shoppers.parquet")
    empty = pa.table({f.name: pa.nulls(3, f.type) for f in rows.schema})
    pq.write_table(empty, f"{scratch}/data/shoppers.parquet/part-0.parquet")
    check(spark, streams.incremental_quality_profile(spark, f"{scratch}/data"), empty)
