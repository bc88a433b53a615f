"""Token counts of texts under a unigram vocabulary, without encoding them.

The best segmentation of a word is the one whose pieces have the highest sum of
log probabilities; forward scores find it from left to right. Distinct words
form a trie. Walking it in sorted order computes the scores of a prefix once for
all words that share it, and the count at a word's end is stored for the word.

A piece of rank r in the vocabulary gets the probability 1 / (r + 10), as Zipf's law has it.
A character that no piece covers costs one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cauce.llm.batches import text_slices, word_codes
from cauce.llm.bpe import SLICE_BYTES, tokenizer_file
from cauce.sources.tables import read_table

WORD_START = "▁"
UNKNOWN_BYTE = -25.0


@cache
def piece_scores(path: str) -> dict[str, float]:
    """Log probability of every ordinary piece of a sentencepiece file."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -log(rank + 10) for rank, piece in enumerate(pieces)}


def count_words(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the best segmentation of each distinct word; of equal scores the longer last piece wins."""
    longest = max(map(len, scores), default=1)
    counts: dict[str, int] = {}
    best, tokens, before = [0.0], [0], ""
    for word in sorted(words):
        text = WORD_START + word
        shared, limit = 0, min(len(text), len(before))
        while shared < limit and text[shared] == before[shared]:
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(text) + 1):
            width = len(text[end - 1].encode())
            top, count = best[-1] + width * UNKNOWN_BYTE, tokens[-1] + width
            for start in range(max(0, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None and best[start] + score > top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        counts[word], before = tokens[-1], text
    return counts


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every text; null and empty texts have none. Repeated rows give repeated rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(path)
        for part in text_slices(batches, "text", SLICE_BYTES):
            codes, offsets, words = word_codes(part.column("text"))
            words = words.to_pylist()
            counts = count_words(words, scores)
            sums = np.concatenate([[0], np.cumsum(np.array([counts[w] for w in words], np.int64)[codes])]) if words else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(sums[offsets]))], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of all ``documents`` under the 32,000-piece vocabulary."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))
