"""Patterns over arriving files equal those over all files at once."""
import os
import shutil

import pyarrow.parquet as pq
import pytest

from shoplytics.operators.rules import frequent_itemsets, itemsets_of_counted_sets
from shoplytics.plans import patterns, streams
from shoplytics.streaming.snapshots import Snapshots


@pytest.fixture
def arriving(data_root, scratch):
    """A data folder whose export arrives in parts: late ones first, then the rest."""
    source, folder = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "data")
    os.makedirs(f"{folder}/shoppers.parquet")
    shutil.copy(f"{source}/product_catalog.parquet", folder)
    rows = pq.read_table(f"{source}/shoppers.parquet")

    def arrive(*numbers):
        for number in numbers:
            pq.write_table(rows.slice(number * 200, 200), f"{folder}/shoppers.parquet/part-{number}.parquet")
    return folder, arrive


@pytest.mark.parametrize("stream, batch", [(streams.stream_sequential_patterns, patterns.sequential_patterns),
                                           (streams.stream_category_itemsets, patterns.category_itemsets)])
def test_stream_equals_batch_in_any_order(spark, arriving, scratch, stream, batch):
    folder, arrive = arriving
    for numbers in ((3,), (0, 2), (), (1,)):
        arrive(*numbers)
        got = {str(r) for r in stream(spark, folder, f"{scratch}/state").collect()}
        assert got == {str(r) for r in batch(spark, folder).collect()} and got


def test_counted_sets_have_the_same_itemsets(spark):
    baskets = [["a"], ["a", "b"], ["a", "b"], ["b", "c", "d"], ["a", "b", "c", "d"], ["d"]]
    plain = frequent_itemsets(spark.createDataFrame([(b,) for b in baskets], "items array<string>"), "items", 0.3)[0]
    counted = spark.createDataFrame([(b, baskets.count(b)) for b in baskets if b != ["a", "b"]] + [(["a", "b"], 2)], "items array<string>, n int")
    assert {str(r) for r in itemsets_of_counted_sets(counted, "items", "n", 0.3).collect()} == {str(r) for r in plain.collect()}
    assert itemsets_of_counted_sets(counted.limit(0), "items", "n", 0.3).count() == 0


def test_readers_see_whole_snapshots_only(spark, scratch):
    table = Snapshots(spark, scratch)
    assert table.read() is None
    for value in range(4):
        table.write(spark.range(value, value + 1))
    assert table.complete() == [2, 3]
    os.remove(f"{scratch}/version-3/_SUCCESS")  # as if the write had broken off
    assert [r.id for r in table.read().collect()] == [2]
    table.write(spark.range(9, 10))
    assert [r.id for r in table.read().collect()] == [9]
    table.write(spark.range(0), number=4)  # whole already
    assert [r.id for r in table.read().collect()] == [9]
