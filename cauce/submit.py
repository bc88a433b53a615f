"""The batch jobs on sensor data by name, for ``spark-submit`` and schedulers.

    spark-submit --py-files cauce.zip cauce/submit.py kafka-to-csv --bootstrap-servers broker:9092 --output s3a://bucket/sensores.csv

Sensor rows come from a database (``--jdbc-url``) and messages from a broker
(``--bootstrap-servers``), or both from Parquet copies below ``--tables``. A job that
fails ends with an exit code other than 0.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from cauce.operators.messages import readings_as_messages
from cauce.plans import lake_jobs, message_jobs, sensor_jobs
from cauce.session import build_session
from cauce.sources.jdbc import read_jdbc, with_url_flags
from cauce.sources.kafka import read_topic, records_of, write_topic
from cauce.sources.tables import read_table

#: The database password is read from this environment variable, so that no process list shows it.
PASSWORD_VARIABLE = "JDBC_PASSWORD"


def sensor_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.jdbc_url:
        return read_jdbc(spark, url=with_url_flags(args.jdbc_url), table=args.table, user=args.user, password=os.environ[PASSWORD_VARIABLE])
    return read_table(spark, args.tables, "sensor_readings")


def sensor_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.bootstrap_servers:
        return read_topic(spark, args.bootstrap_servers, args.topic)
    return records_of(read_table(spark, args.tables, "sensor_messages"), args.topic)


def preview_table(spark: SparkSession, args: argparse.Namespace) -> None:
    sensor_jobs.sensor_table_preview_from(sensor_rows(spark, args), args.rows).show(args.rows, truncate=False)


def table_to_kafka(spark: SparkSession, args: argparse.Namespace) -> None:
    write_topic(readings_as_messages(sensor_rows(spark, args), args.rows), args.bootstrap_servers, args.topic)


def kafka_to_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    message_jobs.kafka_sensor_to_csv_from(sensor_records(spark, args), args.output)


def land_raw(spark: SparkSession, args: argparse.Namespace) -> None:
    message_jobs.kafka_sensor_raw_landing_from(sensor_records(spark, args), args.bucket, args.topic)


def preview_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    message_jobs.landed_parquet_preview(spark, args.bucket, f"raw/kafka/{args.topic}", args.rows).show(args.rows, truncate=False)


def copy_table(spark: SparkSession, args: argparse.Namespace) -> None:
    lake_jobs.sensor_table_to_lake(sensor_rows(spark, args), args.lake)


def audit_copy(spark: SparkSession, args: argparse.Namespace) -> None:
    found = lake_jobs.sensor_copy_audit(sensor_rows(spark, args), args.lake)
    found.groupBy("problem").count().orderBy("problem").show()
    found.orderBy("id", "problem").show(args.rows, truncate=False)


def compact_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    message_jobs.raw_landing_compaction(spark, args.landing)


JOBS = {
    "preview-table": (preview_table, "show the first rows of the sensor table, its schema and its row count"),
    "table-to-kafka": (table_to_kafka, "send the first rows of the sensor table to a topic"),
    "kafka-to-csv": (kafka_to_csv, "export a topic as one CSV file"),
    "land-raw": (land_raw, "append a topic to its raw folder"),
    "preview-landed": (preview_landed, "show rows of a raw folder, its schema and its row count"),
    "copy-table": (copy_table, "append the new rows of the sensor table to its lake copy"),
    "audit-copy": (audit_copy, "count what the lake copy lacks, repeats or changed, and show the first cases"),
    "compact-landing": (compact_landing, "merge the small files of an incremental landing"),
}
#: What each job cannot do without; several names in one entry are alternatives.
NEEDS = {
    "preview-table": [("tables", "jdbc_url")],
    "table-to-kafka": [("tables", "jdbc_url"), ("bootstrap_servers",)],
    "kafka-to-csv": [("tables", "bootstrap_servers"), ("output",)],
    "land-raw": [("tables", "bootstrap_servers"), ("bucket",)],
    "preview-landed": [("bucket",)],
    "copy-table": [("tables", "jdbc_url"), ("lake",)],
    "audit-copy": [("tables", "jdbc_url"), ("lake",)],
    "compact-landing": [("landing",)],
}


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cauce", description="Batch jobs on sensor data.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, (_, text) in JOBS.items():
        job = jobs.add_parser(name, help=text)
        job.add_argument("--tables", help="folder of Parquet copies of the table and the topic")
        job.add_argument("--jdbc-url", help=f"database of the sensor table; the password is read from {PASSWORD_VARIABLE}")
        job.add_argument("--user", default="spark")
        job.add_argument("--table", default="sensores")
        job.add_argument("--bootstrap-servers")
        job.add_argument("--topic", default=message_jobs.DEFAULT_TOPIC)
        job.add_argument("--bucket", help="folder above the raw folders")
        job.add_argument("--output", help="the CSV file")
        job.add_argument("--lake", help="folder of the table's copy in the lake")
        job.add_argument("--landing", help="folder of an incremental landing")
        job.add_argument("--rows", type=int, default=10)
    args = parser.parse_args(argv)
    for choices in NEEDS[args.job]:
        if not any(getattr(args, c) for c in choices):
            parser.error(f"{args.job} needs " + " or ".join(f"--{c.replace('_', '-')}" for c in choices))
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    spark = build_session(app_name=f"cauce {args.job}")
    try:
        JOBS[args.job][0](spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
