"""Incremental jobs: any split into files, overlaps, broken batches and lost checkpoints give the same tables."""

import os

import pytest
from pyspark.sql import functions as F
from cauce.streaming import landing, offsets

LANDED_SQL = "SELECT topic, \"partition\", \"offset\" FROM sensor_messages WHERE topic = 'sensores'"


@pytest.fixture()
def copies(spark, data_root, scratch):
    """Files that hold the topic in parts, latest records first, each with some records of the one before."""
    base = os.path.join(data_root, "odd")
    records = spark.read.parquet(f"{base}/sensor_messages.parquet")
    for i, condition in enumerate(["offset % 3 <> 1", "offset % 3 <> 0", "offset % 2 = 0"]):
        records.where(condition).orderBy(F.desc("timestamp")).coalesce(1).write.mode("append").parquet(f"{scratch}/topic{i}")
    return base, scratch


def _stream(spark, scratch, i):
    return landing.envelope_file_stream(spark, f"{scratch}/topic{i}", 1)


def test_seen_offsets_are_kept_as_ranges(spark):
    rows = [("t", p, o) for p in (0, 1) for o in range(500) if o != 250] + [("t", 1, 250), ("t", 1, 250)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long")
    ranges = offsets.offset_ranges(records)
    assert sorted(map(tuple, ranges.collect())) == [("t", 0, 0, 249), ("t", 0, 251, 499), ("t", 1, 0, 499)]
    more = spark.createDataFrame([("t", 0, 250), ("t", 0, 499), ("u", 0, 1), ("t", 1, 500)], "topic string, partition int, offset long")
    assert sorted(map(tuple, offsets.outside(more, ranges).collect())) == [("t", 0, 250), ("t", 1, 500), ("u", 0, 1)]
    assert offsets.merge_ranges(ranges.unionByName(offsets.offset_ranges(more))).count() == 3
