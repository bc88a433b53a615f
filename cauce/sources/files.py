"""Parquet folders and single-file CSV exports on any Hadoop file system (local, HDFS, S3A)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def folder(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *(p.strip("/") for p in parts)])


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows as new parquet files; existing files are never touched."""
    df.write.mode("append").parquet(path)


def read_parquet_prefix(spark: SparkSession, base: str, prefix: str = "") -> DataFrame:
    """Every parquet file under ``base/prefix``; a missing path raises and fails the job."""
    return spark.read.parquet(folder(base, prefix) if prefix else base)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, jpath, jpath.getFileSystem(conf), conf


def path_exists(spark: SparkSession, path: str) -> bool:
    _, jpath, fs, _ = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` onto ``target``, replacing an older ``target`` in one file-system call."""
    jvm, src, _, conf = _hadoop(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    gateway = spark.sparkContext._gateway
    rename_opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(context.makeQualified(src), context.makeQualified(dst), rename_opts)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created during the same run."""
    _, jpath, fs, _ = _hadoop(spark, path)
    fs.delete(jpath, True)


# Header line, quotes doubled inside quoted fields, null as an empty field, and text
# written exactly: Spark's writer trims outer spaces unless told not to.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_single_csv(
    df: DataFrame, target_file: str, sort_by: list[str] | None = None, options: dict | None = None, columns: list[str] | None = None
) -> int:
    """Write ``df`` as one CSV file with a header at ``target_file``, replacing an older file.

    ``columns`` picks the written columns after sorting, so the sort keys need not be written.

    Rows are counted by an observed metric in the same pass as the write, so the
    source is read once. One named file means one writing task; it streams rows and
    holds none of them in memory.
    """
    observation = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
    # Sorted output: a distributed range sort, then one writer reading the sorted
    # ranges in order. Unsorted: one exchange, so upstream work stays parallel.
    # Rows are counted above the sort: its sampling pass reads what lies below once more.
    single = df.orderBy(*sort_by).coalesce(1) if sort_by else df.repartition(1)
    single = single.observe(observation, F.count(F.lit(1)).alias("rows"))
    if columns:
        single = single.select(*columns)
    staging = f"{target_file.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    single.write.options(**{**CSV_OPTIONS, **(options or {})}).mode("errorifexists").csv(staging)
    try:
        _, jstaging, fs, _ = _hadoop(spark=df.sparkSession, path=staging)
        parts = [s.getPath().toString() for s in fs.listStatus(jstaging) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one CSV part file, found {len(parts)}")
        _replace_file(df.sparkSession, parts[0], target_file)
    finally:
        _remove_own_folder(df.sparkSession, staging)
    return int(observation.get["rows"])
