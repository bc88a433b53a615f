"""Token ids in compressed binary files that give any one document quickly.

Short arrays compress badly on their own, so all share a zstandard dictionary
trained on serialised arrays. Every document is its own frame; the index has
its file, place and size. A file begins with ``MAGIC`` and the SHA-256 of the
dictionary that it needs, then come the frames in order of ``doc_id``.

A dataset is a folder: ``dictionary``, ``*.tokens`` and the Parquet table ``index``. Files
are named once and for all, and only those of finished tasks are in the index, so
a task that runs again does no harm.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cauce.llm.batches import WordParts, flat, gather, strings, text_slices
from cauce.llm.bpe import tokenizer_file
from cauce.session import scratch_path
from cauce.sources.tables import read_table

MAGIC = b"tokens01"
END_ID = 2
SLICE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on the short ones, which profit most, of so many documents; that changes the size of the files only.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 10_000
#: Parts of words whose ids a worker remembers from one slice to the next.
KNOWN_PARTS = 500_000
INDEX = "doc_id long, file string, place long, size int, n_tokens long, start_in_file long"
#: White space that belongs to no single word: two in a row, or at an end of the text.
LOOSE_SPACE = r"[\s\v\pZ\x{85}\x{1c}-\x{1f}]{2}|^[\s\v\pZ\x{85}\x{1c}-\x{1f}]|[\s\v\pZ\x{85}\x{1c}-\x{1f}]$|\x02"


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


_known: dict[str, dict[str, bytes]] = {}


def part_ids(parts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all parts and their offsets; most parts were in earlier texts and are looked up."""
    known = _known.setdefault(path, {})
    if len(known) > KNOWN_PARTS:
        known.clear()
    new = [p for p in parts if p not in known]
    for part, found in zip(new, _tokenizer(path).encode_batch_fast(new, add_special_tokens=False), strict=True):
        known[part] = array("I", found.ids).tobytes()
    ids = [known[p] for p in parts]
    return np.frombuffer(b"".join(ids), np.uint32), np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts and their offsets, each distinct word encoded once.

    A byte-level vocabulary keeps the space before a word with the word, so a text
    may be cut before single spaces and around single line feeds. Texts with other
    white space are encoded whole.
    """
    tokenizer = _tokenizer(path)
    texts = pc.fill_null(texts, "")
    loose = pc.match_substring_regex(texts, LOOSE_SPACE).to_numpy(zero_copy_only=False)
    marked = pc.replace_substring(pc.replace_substring(texts.filter(~loose), " ", "\x02 "), "\n", "\x02\n\x02")
    lists = pc.split_pattern(marked, "\x02")
    coded = lists.flatten().dictionary_encode()
    parts = WordParts(coded.dictionary, lower=False)
    plain, plain_ends = part_ids(strings(pa.concat_arrays([parts.stems, parts.tails])), path)
    others, other_ends = flat([e.ids for e in tokenizer.encode_batch_fast(parts.others.to_pylist(), add_special_tokens=False)])
    words, bounds = parts.join(np.concatenate([plain, others]), np.concatenate([plain_ends, plain_ends[-1] + other_ends[1:]]))
    ids, ends = gather(words, bounds, coded.indices.to_numpy())
    list_offsets = lists.offsets.to_numpy()
    ends = ends[list_offsets - list_offsets[0]]
    more, limits = flat([e.ids for e in tokenizer.encode_batch_fast(texts.filter(loose).to_pylist(), add_special_tokens=False)])
    row = np.empty(len(texts), np.int64)
    row[~loose], row[loose] = np.arange((~loose).sum()), np.arange(loose.sum()) + (~loose).sum()
    return gather(np.concatenate([ids, more]), np.concatenate([ends, ends[-1] + limits[1:]]), row)


def documents_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text with the end id."""
    ids, offsets = encode(texts, path)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield np.append(ids[a:b], END_ID).astype("<u4")


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there; Spark's names of S3 mean S3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def train_dictionary(docs: DataFrame, path: str) -> bytes:
    """Train on the ids of a bounded sample; a few short documents serve as the dictionary themselves."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    short = docs.join(F.broadcast(picked), "doc_id", "left_semi").where(F.char_length("text") <= SAMPLE_CHARACTERS)
    texts = short.select("text").limit(SAMPLE_DOCUMENTS)
    sample = texts.toArrow()["text"].combine_chunks()
    samples = [ids.tobytes() for ids in documents_ids(sample, path)] if len(sample) else []
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)


def write_tokens(docs: DataFrame, folder: str, path: str) -> DataFrame:
    """Encode every text into files below ``folder`` and return the index.

    Null texts count as empty and hold the end id alone; null identifiers come first.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(texts, path)
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)  # else every document digests the dictionary anew
        compressor = zstandard.ZstdCompressor(dict_data=shared)
        store, root = open_store(folder)
        name, start, out = f"{uuid.uuid4().hex}.tokens", 0, None
        try:
            for part in text_slices(batches, "text", SLICE_BYTES):
                if out is None:
                    out = store.open_output_stream(f"{root}/{name}")
                    out.write(MAGIC + hashlib.sha256(dictionary).digest())
                    place = len(MAGIC) + 32
                rows = []
                for ids in documents_ids(part.column("text"), path):
                    frame = compressor.compress(ids.tobytes())
                    out.write(frame)
                    rows.append((place, len(frame), len(ids), start))
                    place, start = place + len(frame), start + len(ids)
                places, sizes, lengths, starts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([name] * len(rows)), pa.array(places, pa.int64()), pa.array(sizes, pa.int32()), pa.array(lengths, pa.int64()), pa.array(starts, pa.int64())],
                    ["doc_id", "file", "place", "size", "n_tokens", "start_in_file"],
                )
        finally:
            if out is not None:
                out.close()

    in_order = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


class TokenFile:
    """Reads single documents of one file."""

    def __init__(self, folder: str, name: str):
        store, root = open_store(folder)
        with store.open_input_stream(f"{root}/dictionary") as source:
            dictionary = source.read()
        self.file = store.open_input_file(f"{root}/{name}")
        if self.file.read(len(MAGIC) + 32) != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def read(self, place: int, size: int) -> np.ndarray:
        self.file.seek(place)
        return np.frombuffer(self.decompressor.decompress(self.file.read(size)), "<u4")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """Read every document back: where its ids start among those of all documents, their number and CRC-32."""
    totals = index.groupBy("file").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("least"), F.max(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("most"), F.sum("n_tokens").alias("n")).orderBy("least", "most").collect()
    before = np.concatenate([[0], np.cumsum([t["n"] for t in totals], dtype=np.int64)]).tolist()
    first = {t["file"]: start for t, start in zip(totals, before, strict=False)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in batches:
            rows = []
            for row in batch.select(["file", "place", "size", "start_in_file"]).to_pylist():
                if row["file"] != name:
                    name, file = row["file"], TokenFile(folder, row["file"])
                ids = file.read(row["place"], row["size"])
                rows.append((first[name] + row["start_in_file"], len(ids), zlib.crc32(ids.tobytes())))
            columns = list(zip(*rows, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns]], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write all ``documents`` as token files and read them back."""
    folder = scratch_path(spark, "tokens")
    folder = folder if "://" in folder or not folder.startswith("file:") else "file://" + folder.removeprefix("file:")
    return read_tokens(write_tokens(read_table(spark, base, "documents"), folder, tokenizer_file("byte_bpe_50k.json")), folder)
