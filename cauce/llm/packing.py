"""Pack token sequences into training sequences of fixed length, with little space left over.

Bounded-space online best fit: a fixed number of sequences is open at a time. A
bitset with one bit per amount of free space finds the tightest open sequence a
piece fits in; when too many are open, the fullest closes first.

Pieces are dealt at random into groups of bounded size, each packed by one task. They
arrive in short blocks, the longest of a block first, so that short pieces fill what
long ones leave; what a block leaves stays open for the next ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.batches import save, text_slices
from cauce.llm.bpe import SLICE_BYTES, encoder, tokenizer_file
from cauce.sources.tables import read_table

SEQUENCE_LENGTH = 2048
OPEN_SEQUENCES = 1024
#: Pieces that arrive in order of length; no more than may be open, so that a block closes nothing of its own.
BLOCK_PIECES = 1024
GROUP_PIECES = 8192
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Places pieces one at a time; at most ``open_limit`` sequences stay open."""

    def __init__(self, capacity: int, open_limit: int):
        self.capacity, self.open_limit = capacity, open_limit
        self.free_bits = 0
        self.by_free: dict[int, list[int]] = {}
        self.open = self.opened = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.free_bits ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence a piece goes to and its offset there."""
        fitting = self.free_bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.opened
            self.opened += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.free_bits |= 1 << left
            self.open += 1
            if self.open > self.open_limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
        return sequence, self.capacity - free


def cut_documents(docs: DataFrame, path: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode every text, end it with ``END_ID`` and cut what is longer than a sequence into pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, offsets = encoder(path).encode(part.column("text"))
            sizes = np.diff(offsets) + 1
            ended = np.full(sizes.sum(), END_ID, "<u4")
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            inside = np.ones(len(ended), bool)
            inside[bounds[1:] - 1] = False
            ended[inside] = ids
            pieces = -(-sizes // length)
            document = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            size = np.minimum(sizes[document] - start, length)
            begin = bounds[document] + start
            sums = [zlib.crc32(ended[a:b]) for a, b in zip(begin.tolist(), (begin + size).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(document)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, open_limit: int = OPEN_SEQUENCES, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(capacity, open_limit)
        group = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [fit.place(n) for n in batch.column("length").to_pylist()]
            sequences, offsets = zip(*places, strict=True) if places else ((), ())
            columns = [pa.array([group + s for s in sequences], pa.int64()), pa.array(offsets, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "sequence_id", "offset"])

    groups = max(1, -(-pieces.count() // group_pieces))
    names = [f"`{c}`" for c in pieces.columns]
    block = F.pmod(F.xxhash64(*names, F.lit(1)), F.lit(max(1, group_pieces // BLOCK_PIECES)))
    dealt = pieces.repartition(groups, F.xxhash64(*names)).sortWithinPartitions(block, F.desc("length"), *names)
    return dealt.mapInArrow(run, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, path: str) -> DataFrame:
    """One row per piece of a document: where it starts there, and its place in a training sequence.

    Null and empty texts are one piece that holds only the end id. Repeated rows
    are packed as often as they occur.
    """
    return pack(save(cut_documents(docs, path), "pieces"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2,048 tokens of the lower-case word vocabulary."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
