"""Passages that already stood earlier in the corpus, found by suffix order.

A byte is a later copy when some string of ``LENGTH`` bytes that covers it also
starts earlier: in a document with a smaller identifier, or earlier in the same
one. In longest-previous-factor terms: order all suffixes, let ties stand in
order of position, and a suffix whose previous smaller neighbour shares
``LENGTH`` bytes with it is a later copy; its first occurrence stays.

Sorting every suffix of a large corpus is out of reach, so suffixes are dealt
out by content and most are never sorted one by one:

1. The least hash among the short strings inside a suffix's first ``LENGTH``
   bytes is its anchor. Equal strings have equal anchors, and neighbouring
   suffixes mostly share theirs; a stretch of suffixes with one anchor is one row.
2. Equal stretches are later copies as a whole, but for the first.
3. Only where an anchor has different stretches, at the ends of shared passages,
   are suffixes cut out and put in order, each with its first ``LENGTH`` bytes.

A hot passage gives one narrow row per document that Spark sorts externally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.llm.batches import BYTE_CODES, mix, save, substring_hashes, text_bytes, text_slices
from cauce.sources.tables import read_table

LENGTH = 100
#: Bytes in an anchor: 32 and a smaller power of two. Longer ones repeat less often by chance, shorter ones are fewer.
ANCHOR = 36
#: Distances from the anchor that travel together.
BLOCK = 32
#: Suffix starts per pass; with their positions in the low bits, hashes keep the other 44.
PIECE = 1 << 20
MULTIPLIERS = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 5, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STRETCHES = "anchor long, stretch long, doc_id long, start long, lead int, n int"


def _anchor_positions(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix with ``LENGTH`` bytes: where its anchor starts; and the hash of the string at every position."""
    by_width = {1: BYTE_CODES[data]}
    width = 1
    for multiplier in MULTIPLIERS:
        h = by_width[width]
        by_width[2 * width] = h[:-width] * multiplier + h[width:]
        width *= 2
    rest = ANCHOR - width
    hashes = mix(by_width[width][: len(data) - ANCHOR + 1] * MULTIPLIERS[0] + by_width[rest][width : len(data) - rest + 1])
    low = np.uint64(PIECE * 2 - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    windows, span = LENGTH - ANCHOR + 1, 1
    while span * 2 <= windows:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = windows - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return (least & low).astype(np.int64), hashes


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of suffixes with one anchor: document index, start, bytes from start to anchor, suffixes, two hashes."""
    anchors, hashes = _anchor_positions(data)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= offsets[document + 1])
    new = np.ones(len(inside), bool)
    new[1:] = (anchors[inside[1:]] != anchors[inside[:-1]]) | (np.diff(inside) != 1)
    first = np.flatnonzero(new)
    start, count = inside[first], np.diff(np.append(first, len(inside)))
    anchor = anchors[start]
    whole = substring_hashes(data, start, start + count + LENGTH - 1)
    return document[start], start - offsets[document[start]], anchor - start, count, hashes[anchor], whole


def _emit_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", PIECE // 2):
        data, offsets = text_bytes(part.column("text"))
        ids = part.column("doc_id")
        for begin in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
            end = min(begin + PIECE + LENGTH - 1, len(data))
            if len(offsets) == 2:  # a long text goes piece by piece; suffixes do not depend on where it is cut
                document, start, lead, count, anchor, whole = stretches(data[begin:end], np.array([0, end - begin]))
                start = start + begin
            elif begin == 0:
                document, start, lead, count, anchor, whole = stretches(data, offsets)
            else:
                break
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), ids.take(pa.array(document)), pa.array(start), pa.array(lead.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["anchor", "stretch", "doc_id", "start", "lead", "n"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans ``(doc_id, from, to)`` in bytes, possibly overlapping, of every string that also starts earlier."""
    texts = docs.select("doc_id", "text")
    position = ["doc_id", "start"]
    same = Window.partitionBy("anchor", "stretch")
    anchored = (
        texts.mapInArrow(_emit_stretches, STRETCHES)
        .repartition("anchor")
        .withColumn("later", F.rank().over(same.orderBy(*position)) > 1)
        .withColumn("mixed", F.min("stretch").over(Window.partitionBy("anchor")) != F.max("stretch").over(Window.partitionBy("anchor")))
        .where("later OR mixed")
    )
    found = save(anchored, "stretches")
    whole = found.where("later").select("doc_id", F.col("start").alias("from"), (F.col("start") + F.col("n") + LENGTH - 1).alias("to"))
    # Equal suffixes lie equally far before their anchor. So a stretch is dealt out in blocks of
    # distances, which splits the rows of a hot anchor, and taken apart only where it arrives.
    lead, last = F.col("lead"), F.col("lead") - F.col("n") + 1
    blocks = (
        found.where("NOT later")
        .join(texts, "doc_id")
        .select("anchor", "doc_id", "start", "lead", "n", F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("n") + LENGTH - 1).alias("bytes"))
        .select("*", F.explode(F.sequence(F.floor(last / BLOCK), F.floor(lead / BLOCK))).alias("block"))
        .select("*", (lead - F.least(lead, F.col("block") * BLOCK + BLOCK - 1)).cast("int").alias("first"), (lead - F.greatest(last, F.col("block") * BLOCK)).cast("int").alias("end"))
        .select("anchor", "block", "doc_id", (F.col("start") + F.col("first")).alias("start"), (lead - F.col("first")).alias("lead"), F.expr(f"substring(bytes, first + 1, end - first + {LENGTH})").alias("bytes"))
        .repartition("anchor", "block")
    )
    suffixes = blocks.select("*", F.explode(F.sequence(F.lit(0), F.length("bytes") - LENGTH)).alias("i")).select(
        "anchor", "block", (F.col("lead") - F.col("i")).alias("distance"), F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)).alias("suffix"), "doc_id", (F.col("start") + F.col("i")).alias("start")
    )
    in_order = Window.partitionBy("anchor", "block", "distance", "suffix").orderBy(*position)
    copies = suffixes.withColumn("place", F.rank().over(in_order)).where("place > 1")
    return whole.unionByName(copies.select("doc_id", F.col("start").alias("from"), (F.col("start") + LENGTH).alias("to")))


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the spans, and the number of runs that went."""
    kept, at, runs, last = [], 0, 0, -1
    for begin, end in sorted(spans):
        end = min(end, len(text))
        if begin > last:
            runs += 1
        if begin > at:
            kept.append(text[at:begin])
        at = last = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), runs


def _with_spans(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add the spans of every document in a new column, and say how it is called.

    Texts are dealt out by identifier twice, to look at suffixes and to cut; both
    times as the same columns, so that Spark can do with one exchange.
    """
    name = "spans"
    while name in docs.columns:
        name += "_"
    known = docs.where("doc_id IS NOT NULL")
    spans = repeated_spans(known).groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias(name))
    unknown = docs.where("doc_id IS NULL").withColumn(name, F.lit(None).cast(spans.schema[name].dataType))
    return known.join(spans, "doc_id", "left").select(*docs.columns, name).unionByName(unknown), name


def _spans_of(column: pa.Array) -> Iterator[list[tuple[int, int]]]:
    for spans in column:
        yield [(x["from"], x["to"]) for x in spans.as_py() or ()]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), _spans_of(batch.column("spans")), strict=True):
            whole = (text.as_py() or "").encode()
            kept, runs = _cut(whole, spans)
            rows.append((len(whole), len(whole) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        )


def measure_repeats(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes removed as later copies, maximal removed runs, and the SHA-256 of the rest.

    Null texts count as empty. Rows that repeat an identifier count as one
    document given twice and do not remove each other; documents without an
    identifier stay whole.
    """
    joined, _ = _with_spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    return joined.mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without later copies of passages; ``n_chars``, where there is one, follows the text.

    A character that a cut would split goes as a whole. Texts without repeats stay as they were.
    """
    joined, name = _with_spans(docs)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c) for c in names}
            texts = columns["text"].to_pylist()
            lengths = columns["n_chars"].to_pylist() if "n_chars" in columns else texts[:]
            for i, spans in enumerate(_spans_of(batch.column(name))):
                if spans and texts[i]:
                    texts[i] = _cut(texts[i].encode(), spans)[0].decode(errors="ignore")
                    lengths[i] = len(texts[i])
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(cut, docs.schema)


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Find later copies of passages in all ``documents``."""
    return measure_repeats(read_table(spark, base, "documents"))
