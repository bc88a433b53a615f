"""Byte-pair encoding by forced boundaries.

A merge only ever joins bytes that stand side by side inside some vocabulary
token. Where two neighbouring bytes never do so, every encoding has a cut, so
the fragments between such cuts can be encoded on their own and their tokens
joined. Few fragments are distinct, and each is encoded once per batch.

Words of Latin letters and punctuation, nearly all of a text, go this way. The
library encodes what is left (digits, other scripts, special tokens), each
distinct word once. Made for vocabularies that drop white space, such as
``word_bpe_49k.json``.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from cauce.llm.batches import WordParts, flat, gather, strings, text_bytes, text_slices, word_codes
from cauce.sources.tables import read_table

SLICE_BYTES = 4 << 20


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ForcedBoundaryEncoder:
    """Encodes distinct words as the tokenizers library does with the same file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(text)
        model, suffix = settings["model"], settings["model"]["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.last = Tokenizer(models.BPE(model["vocab"], merges, end_of_word_suffix=suffix or None))
        self.inner = Tokenizer(models.BPE(model["vocab"], merges))
        # Whether the file's own splitter parts letters from punctuation, as the split into stem and punctuation does.
        self.parts_words = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("ab.,")] == ["ab", ".,"]
        self.lower = self.tokenizer.normalizer.normalize_str("A") == "a"
        self.letters = np.array([ord(self.tokenizer_letter(b)) for b in range(256)], np.uint16)
        self.joined = np.zeros((512, 512), bool)
        codes = np.frombuffer("\u01ff".join(t.removesuffix(suffix) for t in model["vocab"] if t.isprintable()).encode("utf-16-le"), np.uint16) & 511
        self.joined[codes[:-1], codes[1:]] = True

    @staticmethod
    def tokenizer_letter(byte: int) -> str:
        """The letter that stands for a byte in byte-level vocabularies: printable Latin-1 as it is, the others from U+0100 on."""
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        return chr(byte) if byte in shown else chr(256 + sum(b not in shown for b in range(byte)))

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of normalised parts that the splitter leaves whole: cut at forced boundaries, encode distinct fragments, join."""
        data, bounds = text_bytes(parts)
        codes = self.letters[data]
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.joined[codes[:-1], codes[1:]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        text = codes.tobytes().decode("utf-16-le")
        fragments = [text[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        at_end = np.isin(edges[1:], bounds)
        ids, offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        row = np.zeros(len(fragments), np.int64)
        for model, chosen in ((self.inner, ~at_end), (self.last, at_end)):
            coded = pa.array(fragments, pa.string()).filter(pa.array(chosen)).dictionary_encode()
            more, ends = flat([e.ids for e in model.encode_batch_fast(strings(coded.dictionary), add_special_tokens=False)])
            row[chosen] = coded.indices.to_numpy() + len(offsets) - 1
            ids, offsets = np.concatenate([ids, more]), np.concatenate([offsets, offsets[-1] + ends[1:]])
        ids, ends = gather(ids, offsets, row)
        return ids, ends[np.searchsorted(edges, bounds)]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every word, as one array and offsets."""
        if not self.parts_words:
            return flat([e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)])
        parts = WordParts(words, self.lower)
        ids, offsets = self.encode_parts(pa.concat_arrays([parts.stems, parts.tails]))
        more, ends = flat([e.ids for e in self.tokenizer.encode_batch_fast(strings(parts.others), add_special_tokens=False)])
        return parts.join(np.concatenate([ids, more]), np.concatenate([offsets, offsets[-1] + ends[1:]]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of every text, as one array and offsets; null is empty."""
        codes, offsets, words = word_codes(texts)
        ids, bounds = self.encode_words(words)
        ids, ends = gather(ids, bounds, codes)
        return ids, ends[offsets]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@cache
def encoder(path: str) -> ForcedBoundaryEncoder:
    """One encoder per file and Python worker."""
    return ForcedBoundaryEncoder(path)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text: token count, and SHA-256 of the ids (little-endian, 32 bits) and of the decoded text.

    Null texts count as empty; an empty text has no tokens. Repeated rows give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, offsets = encoder(path).encode(part.column("text"))
            rows = [ids[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            hashes = [hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows]
            decoded = [hashlib.sha256(text.encode()).hexdigest() for r in rows for text in encoder(path).decode([r.tolist()])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode all ``documents`` with the lower-case word vocabulary."""
    return round_trip(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
