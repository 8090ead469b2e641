"""The quality profile of an export kept current while its files arrive.

Each batch merges the profile of its rows with that of all batches before it and
stores the result as a snapshot with its number. A batch that is run again after a
failure finds its snapshot or starts from the one before, so no row counts twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.profiles import merge_parts, profile_part, read_profile
from shoplytics.streaming.counts import published
from shoplytics.streaming.snapshots import Snapshots

STATE = "profile"


def keep_profile(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Take newly arrived files into the profile in ``state_dir``; earlier ones are not read again."""
    profiles = Snapshots(stream.sparkSession, os.path.join(state_dir, STATE))

    def add(batch: DataFrame, number: int) -> None:
        part, before = profile_part(batch), profiles.read(before=number)
        profiles.write(merge_parts(part if before is None else part.unionByName(before)).coalesce(1), number)

    return (stream.writeStream.option("checkpointLocation", os.path.join(state_dir, "progress"))
            .foreachBatch(add).trigger(availableNow=True).start())


def profile(spark: SparkSession, state_dir: str) -> DataFrame:
    """The profile of all files taken in so far."""
    return read_profile(published(spark, os.path.join(state_dir, STATE)))
