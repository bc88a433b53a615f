"""Exact copies by content sort: equal texts end up side by side, and the smallest identifier of each run stays.

Texts are equal when they are identical after every run of ASCII white space
becomes one space. Spark samples splitters of (first bytes, hash), deals the
texts out by range and sorts each range externally by the whole text, so equal
neighbours are found by full comparison.

A text that a large part of the corpus shares would fill one range. Each task
therefore first folds the copies within a batch into one row that carries their
identifiers, so a batch sends a text once however often it holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARACTERS = 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch: the row with the smallest identifier, and all identifiers in order."""
    for batch in batches:
        row = batch.column("row")
        ids = batch.column("id")
        text = pc.replace_substring_regex(pc.fill_null(batch.column("text"), ""), r"[\x20\x09-\x0D]+", " ")
        codes = text.dictionary_encode().indices.to_numpy()
        order = np.lexsort((pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(), codes))
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        members = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), ids.take(pa.array(order)))
        first = pa.array(order[starts])
        yield pa.RecordBatch.from_arrays([row.take(first), members], ["row", "members"])


def sorted_runs(docs: DataFrame) -> DataFrame:
    """Folded rows in content order, with what their run of equal texts says.

    ``row`` holds a document with all its columns and ``members`` the identifiers
    folded into it; ``keep_id`` and ``group_size`` hold for the whole run, and
    ``place`` is 1 for the row that stays. Null identifiers come last.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.col("text"))
    schema = T.StructType([packed.schema["row"], T.StructField("members", T.ArrayType(T.LongType()))])
    folded = packed.mapInArrow(_fold_batches, schema)
    text = normalised(F.col("row.text"))
    keyed = folded.select("*", F.substring(text, 1, PREFIX_CHARACTERS).alias("prefix"), F.xxhash64(text).alias("hash"))
    dealt = keyed.repartitionByRange("prefix", "hash").withColumn("content", text)
    run = Window.partitionBy("prefix", "hash", "content")
    by_id = run.orderBy(F.col("members")[0].asc_nulls_last())
    return dealt.select(
        "row",
        "members",
        "content",
        F.row_number().over(by_id).alias("place"),
        F.first(F.col("members")[0]).over(by_id).alias("keep_id"),
        F.sum(F.size("members")).over(run).cast("long").alias("group_size"),
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Null texts count as empty and empty texts as equal. Of rows that repeat the
    smallest identifier, one is kept.
    """
    runs = sorted_runs(docs.select("doc_id", "text"))
    hashed = runs.select("members", "place", "keep_id", "group_size", F.sha2("content", 256).alias("text_sha256"))
    return hashed.select("*", F.posexplode("members").alias("position", "doc_id")).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("place") == 1) & (F.col("position") == 0)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay, with all their columns as they were."""
    return sorted_runs(docs).where("place = 1").select("row.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Find exact copies among all ``documents``."""
    return mark_copies(read_table(spark, base, "documents"))
