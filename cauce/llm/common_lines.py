"""Lines that several documents share: only the last document that holds such a line keeps it.

1. Every long line becomes a narrow row: a 128-bit hash of its key, its document
   and its position. Texts stay where they are.
2. The rows are dealt out by ranges of (hash, document) and sorted by document and
   position, so the first occurrence of a line in each document passes by in order.
   A line that stands in a third of all documents spans many ranges. Counting first
   occurrences tells in how many documents a line stands, and which is the last.
3. What a document loses comes back as a compressed bitmap: one entry per 64 lines
   that hold a dropped one. Bitmaps, not texts, are the result; ``drop_lines`` applies them.

A line's key is the line without ASCII white space at its ends, with A-Z in lower case.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.llm.batches import save
from cauce.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
LINE = ["high", "low"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_key(text: Column) -> Column:
    """Tells rows with one identifier apart; a null text is an empty one."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def line_places(docs: DataFrame) -> DataFrame:
    """``(high, low, doc_id, text_key, position)`` of every line whose key is long enough."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(F.col("text")).alias("text_key"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    keyed = lines.select("doc_id", "text_key", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= LEAST_CHARACTERS)
    return keyed.select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc_id", "text_key", "position")


def shared_lines(places: DataFrame) -> DataFrame:
    """``(high, low, last)``: lines that enough documents hold, and the largest identifier among them."""
    in_document = Window.partitionBy(*LINE, "doc_id").orderBy("position")
    dealt = places.select(*LINE, "doc_id", "position").repartitionByRange(*LINE, "doc_id").sortWithinPartitions(*LINE, "doc_id", "position")
    first = dealt.withColumn("place", F.row_number().over(in_document)).where("place = 1")
    return first.groupBy(*LINE).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")).where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")


def dropped_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, dropped)`` for documents that lose lines.

    ``dropped`` lists ``(block, bits)`` in order: bit ``i`` of block ``b`` is set
    when line ``64 * b + i`` goes. Blocks that lose nothing are left out.
    """
    places = save(line_places(docs), "lines")
    lost = places.join(shared_lines(places), LINE).where(~F.col("doc_id").eqNullSafe(F.col("last")))
    bit = F.expr("shiftleft(1L, position % 64)")
    blocks = lost.groupBy("doc_id", "text_key", F.expr("position div 64").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def _all_blocks(dropped: Column) -> Column:
    """The bits of every block up to the last listed one."""

    def with_gap(entry: Column, i: Column) -> Column:
        before = F.when(i == 0, F.lit(-1)).otherwise(F.get(dropped, i - 1)["block"])
        return F.concat(F.array_repeat(F.lit(0).cast("long"), (entry["block"] - before - 1).cast("int")), F.array(entry["bits"]))

    return F.flatten(F.transform(dropped, with_gap))


def _kept_text(text: Column, bits: Column) -> Column:
    def stays(line: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0

    return F.array_join(F.filter(_lines(text), stays), "\n")


def without_lines(docs: DataFrame) -> DataFrame:
    """``(row, kept_text, n_dropped)`` for every row of ``docs``: the row as it is, its text without shared lines, and how many went."""
    masks = dropped_lines(docs).select(F.col("doc_id").alias("mask_id"), F.col("text_key").alias("mask_key"), _all_blocks(F.col("dropped")).alias("bits"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(F.col("mask_id")) & (_text_key(F.col("row.text")) == F.col("mask_key"))
    text = F.coalesce("row.text", F.lit(""))
    lost = F.aggregate("bits", F.lit(0), lambda n, b: n + F.bit_count(b))
    return rows.join(masks, same, "left").select(
        "row",
        F.when(F.col("bits").isNull(), text).otherwise(_kept_text(text, F.col("bits"))).alias("kept_text"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_lines(docs: DataFrame) -> DataFrame:
    """All documents with all their columns; ``text`` lacks the lines that a later document keeps.

    Null texts count as empty. Rows that repeat an identifier are one document, and
    rows without one are together the first. A document may lose all its lines.
    """
    return without_lines(docs).select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def measure_lines(docs: DataFrame) -> DataFrame:
    """Per document: its number of lines, how many went, and the SHA-256 of what stays."""
    text = F.coalesce("row.text", F.lit(""))
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return without_lines(docs.select("doc_id", "text")).select("row.doc_id", n_lines.cast("long").alias("n_lines"), "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Drop shared lines from all ``documents``."""
    return measure_lines(read_table(spark, base, "documents"))
