"""Arrow helpers for text operators: small slices, word codes and hashes of many substrings at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cauce.session import scratch_path

# Odd multipliers and their inverse modulo 2**64, for hashes of substrings from running sums.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back: lineage ends at files every executor sees."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``max_bytes``; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # workers wait for their next task with what they hold


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets of each text (one more than texts); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1 modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have)
    return have[:n]


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes wherever they lie."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    aligned = (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts]
    return mix(aligned + (ends - starts).astype(np.uint64))


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: a code for every word of all texts, the texts' offsets into them, the distinct words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = codes != pc.index(words, "").as_py()
    kept = np.concatenate([[0], np.cumsum(full)])
    return codes[full], kept[offsets], words


def word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(words)
    return substring_hashes(data, offsets[:-1], offsets[1:])


def gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the lists ``values[offsets[r]:offsets[r + 1]]`` of the given rows; returns the values and their offsets."""
    lengths = (offsets[1:] - offsets[:-1])[rows]
    ends = np.cumsum(lengths)
    index = np.repeat(offsets[rows] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
    return values[index], np.concatenate([[0], ends])


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of token ids as one array and offsets."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
    return np.fromiter((i for x in lists for i in x), np.uint32, int(offsets[-1])), offsets


#: Latin letters, with the space before them if it belongs to the word, then punctuation that neither begins a contraction nor a special token.
PLAIN_WORD = "^(?P<stem> ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)(?P<tail>[!-&(-/:;=-@\\[-`{-~]*)$"


class WordParts:
    """Distinct words taken apart into stem and punctuation, since far fewer parts than words are distinct.

    ``stems``, ``tails`` and ``others`` (words of another shape, whole) are the
    distinct parts, numbered one after the other; ``join`` puts the ids of parts
    together again word by word.
    """

    def __init__(self, words: pa.Array, lower: bool):
        found = pc.extract_regex(words, PLAIN_WORD)
        plain = found.is_valid().to_numpy(zero_copy_only=False)
        stem, tail = pc.struct_field(found, "stem").filter(plain), pc.struct_field(found, "tail").filter(plain)
        stem, tail = (pc.utf8_lower(stem) if lower else stem).dictionary_encode(), tail.dictionary_encode()
        self.stems, self.tails, self.others = stem.dictionary, tail.dictionary, words.filter(~plain)
        self._parts = np.empty((len(words), 2), np.int64)
        first_other = len(self.stems) + len(self.tails)
        self._parts[plain, 0] = stem.indices.to_numpy()
        self._parts[plain, 1] = tail.indices.to_numpy() + len(self.stems)
        self._parts[~plain, 0] = np.arange(first_other, first_other + len(self.others))
        self._parts[~plain, 1] = first_other + len(self.others)  # nothing follows

    def join(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = gather(ids, np.append(offsets, offsets[-1]), self._parts.ravel())
        return ids, ends[::2]


def strings(values: pa.Array) -> list[str]:
    """The strings of an array that has no line feeds in them; one split is faster than a conversion each."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), "\n")[0].as_py().split("\n") if len(values) else []
