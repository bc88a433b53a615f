"""Near copies: documents whose five-word shingles overlap by a similarity of 0.8 or more.

1. ProbMinHash signatures. Every shingle sends a Poisson process of arrivals to
   random registers, faster the more often the document holds it; a register
   keeps the earliest. Two documents agree in a register with the probability
   Jaccard similarity of their weighted shingles. A shingle stops as soon as its
   next arrival is later than all registers, so most send one or two.
2. Banding puts documents that agree in a whole band of registers in one bucket.
   A document that repeats a shingle also gets the bands of its plain set, since
   that is what verification compares.
3. Verification compares shingle sets with a few leaders of each bucket, not all
   pairs. What no leader covers goes on to another round with more leaders. Links
   that leaders hide are then sought between the classes that share a bucket.
   Parity bits of the sets rule out most pairs inside the join, so only likely
   ones are compared in full. Within the buckets, no link between classes is lost.
4. Linked documents form classes; the smallest identifier stands for its class.

Texts with the same sequence of words are one document throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.llm.batches import mix, save, text_slices, word_codes, word_hashes
from cauce.llm.components import components
from cauce.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
#: Two sets of this similarity differ in this share of their summed sizes.
SPREAD = (1 - SIMILARITY) / (1 + SIMILARITY)
BANDS, ROWS = 20, 5
PARITY_BITS = 512
SKETCH = "doc_id long, words_key binary, bands array<long>, parity array<long>, shingles array<int>"


def shingle_hashes(codes: np.ndarray, offsets: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document index of every run of five words; a shorter text is one shingle."""
    words = hashes[codes]
    lengths = np.diff(offsets)
    counts = np.where(lengths >= WORDS, lengths - WORDS + 1, np.minimum(lengths, 1))
    document = np.repeat(np.arange(len(lengths)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[document]
    size = np.minimum(lengths, WORDS)[document]
    out = size.astype(np.uint64)
    for i in range(WORDS):
        inside = i < size
        out = np.where(inside, mix(out + words[np.where(inside, start + i, 0)]), out) if len(words) else out
    return out, document


def weigh(shingles: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each document in order of document, and how often it holds them."""
    order = np.lexsort((shingles, document))
    shingles, document = shingles[order], document[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    return shingles[first], document[first], np.diff(np.append(first, len(order)))


def signatures(shingles: np.ndarray, document: np.ndarray, weights: np.ndarray, documents: int, registers: int) -> np.ndarray:
    """For every document, the shingle with the earliest arrival in each register (0 where it has none)."""
    earliest = np.full(documents * registers, np.inf)
    winner = np.zeros(documents * registers, np.uint64)
    active, clock, step = np.arange(len(shingles)), np.zeros(len(shingles)), 0
    while len(active):
        step += 1
        draw = mix(shingles[active] + np.uint64(step * 0xD1342543DE82EF95 % (1 << 64)))
        clock = clock - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weights[active]
        cell = document[active] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, cell, clock)
        won = clock == earliest[cell]
        winner[cell[won]] = shingles[active[won]]
        latest = earliest.reshape(documents, registers).max(axis=1)
        going = clock < latest[document[active]]
        active, clock = active[going], clock[going]
    return winner.reshape(documents, registers)


def band_keys(shingles: np.ndarray, document: np.ndarray, weights: np.ndarray, documents: int) -> np.ndarray:
    """For every document, a key of each band of its registers."""
    registers = signatures(shingles, document, weights, documents, BANDS * ROWS)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], documents, 0)
    for i in range(ROWS):
        bands = mix(bands + registers[:, i::ROWS])
    return bands


def all_bands(shingles: np.ndarray, document: np.ndarray, weights: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The bands of every document and their offsets: a second set, of weights of one, follows where a shingle repeats."""
    repeats = np.zeros(documents, bool)
    repeats[document[weights > 1]] = True
    offsets = np.concatenate([[0], np.cumsum(BANDS * (1 + repeats))])
    bands = np.empty(offsets[-1], np.uint64)
    bands[offsets[:-1, None] + np.arange(BANDS)] = band_keys(shingles, document, weights, documents)
    if repeats.any():
        inside = repeats[document]
        plain = band_keys(shingles[inside], (np.cumsum(repeats) - 1)[document[inside]], np.ones(inside.sum()), int(repeats.sum()))
        bands[offsets[:-1][repeats][:, None] + BANDS + np.arange(BANDS)] = plain
    return bands, offsets


def parities(shingles: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
    """For every document, bits that tell whether an odd number of its shingles falls on them."""
    cell = document * PARITY_BITS + (mix(shingles) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = (np.bincount(cell, minlength=documents * PARITY_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        codes, offsets, words = word_codes(part.column("text"))
        hashes = word_hashes(words)
        n = part.num_rows
        runs, document = shingle_hashes(codes, offsets, hashes)
        shingles, owner, weights = weigh(runs, document)
        bands, ends = all_bands(shingles, owner, weights, n)
        # Two independent 64-bit sums over (place, word) tell sequences of words apart.
        place = np.arange(len(codes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
        keys = np.zeros((n, 2), np.uint64)
        for k in range(2):
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(mix(hashes[codes] + np.uint64(k)) + place), dtype=np.uint64)])
            keys[:, k] = sums[offsets[1:]] - sums[offsets[:-1]]
        edges = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
        parts = PARITY_BITS // 64
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([k.tobytes() for k in keys], pa.binary()),
                pa.ListArray.from_arrays(ends.astype(np.int32), bands.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, n * parts + 1, parts, dtype=np.int32), parities(shingles, owner, n)),
                pa.ListArray.from_arrays(edges, (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            ],
            ["doc_id", "words_key", "bands", "parity", "shingles"],
        )


def _may_link(x: str, y: str) -> Column:
    """Whether two documents can be near copies: sets differ in at least as many shingles as their parity bits do."""
    apart = sum((F.bit_count(F.col(f"{x}.parity")[i].bitwiseXOR(F.col(f"{y}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    sizes = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & (apart <= SPREAD * (sizes[0] + sizes[1]) + 1e-6)


def _near_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of the distinct pairs ``(a, b)`` whose shingle sets are as similar as near copies."""
    sets = sketches.select("doc_id", "shingles")
    one = pairs.join(sets, F.col("a") == F.col("doc_id")).select("a", "b", F.col("shingles").alias("one"))
    both = one.join(sets, F.col("b") == F.col("doc_id")).select("a", "b", F.size("one").alias("n"), F.size("shingles").alias("m"), F.size(F.array_intersect("one", "shingles")).alias("shared"))
    return both.where(F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")) >= SIMILARITY).select("a", "b").distinct()


def verified_links(sketches: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all near copies among documents with different words."""
    members = (
        sketches.where("size(shingles) > 0")
        .select(F.explode("bands").alias("bucket"), "words_key", "doc_id")
        .groupBy("bucket", "words_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("bucket", "doc_id")
    )
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    bounds = sketches.select("doc_id", "parity", F.size("shingles").alias("size"))
    members = waiting = save(members.join(crowded, "bucket").join(bounds, "doc_id"), "buckets")
    # Most documents are alone in all their buckets; the rounds below shuffle the sets of the others only.
    sketches = save(sketches.select("doc_id", "shingles").join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "sets")
    links, leaders = members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).where("false"), 1
    while not waiting.isEmpty():
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id"))
        chosen = waiting.withColumn("rank", rank).where(F.col("rank") <= leaders).drop("rank")
        beside = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc_id") < F.col("y.doc_id")) & _may_link("x", "y")
        near = save(chosen.alias("x").join(waiting.alias("y"), beside).select("x.bucket", F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")), "near")
        found = save(_near_pairs(near.select("a", "b").distinct(), sketches), "found")
        links = links.unionByName(found)
        settled = near.join(found, ["a", "b"]).select("bucket", F.col("b").alias("doc_id")).unionByName(chosen.select("bucket", "doc_id"))
        left = waiting.join(settled, ["bucket", "doc_id"], "left_anti")
        crowded = left.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
        waiting = save(left.join(crowded, "bucket"), "buckets")
        leaders *= 4
    return links.unionByName(_links_between_classes(members, links, sketches))


def _links_between_classes(members: DataFrame, links: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that the leaders hide: between documents of one bucket that other links leave in different classes.

    At least one end of such a link lies outside the bucket's largest class, so the
    many documents of one class are not compared with each other.
    """
    placed = members.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = save(placed.withColumn("component", F.coalesce("component", "doc_id")), "placed")
    largest = placed.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("classes"))
    mixed = placed.join(largest.where("classes > 1"), "bucket")
    between = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y")
    pairs = mixed.alias("x").join(mixed.where("component <> largest").alias("y"), between)
    return _near_pairs(pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct(), sketches)


def classify(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id, kept)``: the class of every document, named for its smallest identifier, which stays.

    Null texts count as empty; texts without words form one class. Texts of fewer
    than five words are near copies only of texts with the same words. Rows that
    repeat an identifier belong to one document; rows without one are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id IS NOT NULL")
    sketches = save(texts.mapInArrow(_sketch, SKETCH), "sketches")
    keys = sketches.select("doc_id", "words_key")
    first = keys.groupBy("words_key").agg(F.min("doc_id").alias("node"))
    named = first.join(components(verified_links(sketches)), "node", "left").select("words_key", F.coalesce("component", "node").alias("class_id"))
    return keys.join(named, "words_key").select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents that stand for their class, with all their columns; rows without an identifier stay."""
    losers = classify(docs).where("NOT kept").select(F.col("doc_id").alias("loser")).distinct()
    return docs.join(losers, docs["doc_id"] == losers["loser"], "left_anti")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Classes of near copies among all ``documents``."""
    return classify(read_table(spark, base, "documents"))
