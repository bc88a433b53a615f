"""Incremental jobs on a sensor topic: raw landing, each record exactly once, and a table of latest readings.

The stream source is either Kafka itself or a folder (or file glob) of parquet
copies of the record envelope. Each micro-batch is one commit of the target table
(:mod:`cauce.sources.commits`) under the stream's and the batch's number. A batch that
failed is redone; one that was written before the checkpoint knew is not written again.

The landing keeps, with each commit, the ranges of offsets that were landed so far.
Copies of a topic may therefore overlap, and a lost checkpoint repeats nothing.

Runs use the available-now trigger: process what the source holds, in bounded
micro-batches, then stop. Nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.messages import latest_per_device, latest_readings, raw_readings
from cauce.session import materialize
from cauce.sources.commits import ReplacedTable, commit, find_commit, read_last
from cauce.sources.kafka import ENVELOPE
from cauce.streaming.offsets import RANGES, merge_ranges, offset_ranges, outside

LANDED = "topic string, partition int, offset long, id string, dispositivo string, temperatura string, humedad string, fecha timestamp, ts timestamp"
LANDED_COLUMNS = tuple(c.split()[0] for c in LANDED.split(", "))
LATEST = "device string, fecha timestamp, temperatura double, humedad double, partition int, offset long, ts timestamp"


def kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None, options: dict | None = None
) -> DataFrame:
    """A topic as a stream of record envelopes, from the earliest offset on first start (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def envelope_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet copies of record envelopes as a stream; ``path`` is a folder or a file glob.

    New files under the path are picked up by later runs; files already
    processed are remembered in the checkpoint and never read twice.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def landed_rows(envelope: DataFrame, topic: str) -> DataFrame:
    """Records of one topic as landed rows: envelope position, raw reading fields, typed fecha and record time."""
    records = envelope.where(F.col("topic") == F.lit(topic)).withColumnRenamed("timestamp", "ts")
    raw = raw_readings(records, keep=("topic", "partition", "offset", "ts"))
    return raw.select(*LANDED_COLUMNS)


def process_available(stream: DataFrame, checkpoint: str, table: str, take: Callable[[DataFrame, str], None]) -> dict:
    """Give ``take`` each micro-batch that the source holds now, with a key of its own, unless it is in ``table`` already.

    Errors in any micro-batch propagate and fail the run; the next run resumes
    with that batch. Returns the last progress figures.
    """

    def once(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        stream_id = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        key = f"{stream_id}-{number}"
        if find_commit(spark, table, key) is None:
            take(batch, key)

    query = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    progress = query.lastProgress or {}
    return {"batch": progress.get("batchId"), "rows": progress.get("numInputRows", 0)}


def land_available(envelope_stream: DataFrame, topic: str, target: str, checkpoint: str) -> dict:
    """Append the records of a topic that the source holds now and ``target`` does not."""

    def land(batch: DataFrame, key: str) -> None:
        records = batch.where(F.col("topic") == F.lit(topic))
        seen = read_last(batch.sparkSession, target, RANGES, "ranges")
        ranges = materialize(offset_ranges(records))
        distinct = ranges.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
        if distinct < records.count():  # files of one batch overlap
            records = records.dropDuplicates(["topic", "partition", "offset"])
        # Parsing the values takes longest. A batch may lie in one file, so its records are dealt out first.
        new = outside(records, seen).repartition("partition", "offset")
        commit(landed_rows(new, topic), target, key, {"ranges": merge_ranges(seen.unionByName(ranges)).coalesce(1)})

    return process_available(envelope_stream, checkpoint, target, land)


def keep_latest(envelope_stream: DataFrame, topic: str, target: str, checkpoint: str) -> dict:
    """Bring the table of latest readings up to what the source holds now.

    The later of two readings does not depend on which came first, so neither order,
    nor batches, nor a batch that is processed twice changes the table.
    """
    table = ReplacedTable(target)

    def update(batch: DataFrame, key: str) -> None:
        known = read_last(batch.sparkSession, target, LATEST)
        new = latest_readings(batch.where(F.col("topic") == F.lit(topic)))
        table.replace(latest_per_device(known.unionByName(new)), key)

    return process_available(envelope_stream, checkpoint, target, update)
