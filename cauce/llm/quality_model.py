"""A learned quality score: supervised subword embeddings.

Every word is the mean of learned vectors for itself and its character n-grams,
hashed into a fixed table; a document is the mean of its words; a softmax over
two classes gives the score. A word that repeats the one before it counts as one
mark, whatever the word, so that the model can learn what stuttering means. Numpy trains it by stochastic gradient descent.

The model is fitted on at most ``TRAINING_DOCUMENTS`` labelled documents, chosen by a
hash of their identifier; it scores every document, whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.llm.batches import mix, substring_hashes, text_bytes, text_slices, word_codes
from cauce.sources.tables import read_table

TRAINING_DOCUMENTS = 4000
BUCKETS, DIMENSIONS = 1 << 15, 8
GRAMS = (2, 3, 4)
ACCEPT = 0.7
REPEATED = "= ="


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("long").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def marked_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes as ``word_codes`` gives them, where a word that repeats the one before it becomes a mark of its own."""
    codes, offsets, words = word_codes(texts)
    again = np.zeros(len(codes), bool)
    again[1:] = codes[1:] == codes[:-1]
    again[offsets[:-1][offsets[:-1] < len(codes)]] = False
    return np.where(again, len(words), codes), offsets, pa.concat_arrays([words, pa.array([REPEATED], words.type)])


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and its n-grams, with ``<`` and ``>`` at its ends, and for each the word's index."""
    data, offsets = text_bytes(pc.binary_join_element_wise("<", words, ">", ""))
    starts, ends = offsets[:-1], offsets[1:]
    features, owners = [substring_hashes(data, starts, ends)], [np.arange(len(words))]
    word = np.repeat(owners[0], ends - starts)
    for n in GRAMS:
        at = np.flatnonzero(np.arange(len(data)) + n <= ends[word]) if len(data) else np.zeros(0, np.int64)
        code = np.full(len(at), n, np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + data[at + i]
        features.append(mix(code))
        owners.append(word[at])
    return (np.concatenate(features) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


@dataclass
class SubwordClassifier:
    vectors: np.ndarray
    weights: np.ndarray
    bias: float

    def _score(self, averages: np.ndarray) -> np.ndarray:
        # Softmax over two classes depends only on the difference of their outputs.
        return 1 / (1 + np.exp(-np.clip(averages @ self.weights + self.bias, -50, 50)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality; texts without words get the score of an average of zero."""
        codes, offsets, words = marked_words(texts)
        feature, word = word_features(words)
        counts = np.maximum(np.bincount(word, minlength=len(words)), 1)
        document = np.repeat(np.arange(len(texts)), np.diff(offsets))
        sizes = np.maximum(np.diff(offsets), 1)
        averages = np.empty((len(texts), self.vectors.shape[1]))
        for d in range(self.vectors.shape[1]):
            by_word = np.bincount(word, self.vectors[feature, d], len(words)) / counts
            averages[:, d] = np.bincount(document, by_word[codes], len(texts)) / sizes
        return self._score(averages)

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.5, seed: int = 5) -> SubwordClassifier:
        """Stochastic gradient descent with step sizes adapted to each vector (rare features move as far as common ones)."""
        random = np.random.default_rng(seed)
        model = cls(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 0.1, DIMENSIONS), 0.0)
        rows = [_document_features(text) for text in texts]
        moved, moved_out = np.full(BUCKETS, 1e-8), 1e-8
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for begin in range(0, len(order), batch):
                chosen = order[begin : begin + batch]
                sizes = [len(rows[i][0]) for i in chosen]
                feature = np.concatenate([rows[i][0] for i in chosen])
                share = np.concatenate([rows[i][1] for i in chosen])
                document = np.repeat(np.arange(len(chosen)), sizes)
                averages = np.stack([np.bincount(document, model.vectors[feature, d] * share, len(chosen)) for d in range(DIMENSIONS)], 1)
                error = model._score(averages) - labels[chosen]
                pull = np.bincount(feature, error[document] * share, BUCKETS)
                touched = np.flatnonzero(pull)
                step = np.outer(pull[touched], model.weights)
                moved[touched] += (step**2).mean(axis=1)
                slope = error @ averages
                moved_out += (slope**2).mean() + error.sum() ** 2
                model.vectors[touched] -= rate * 0.2 * step / np.sqrt(moved[touched])[:, None]
                model.weights -= rate * slope / np.sqrt(moved_out)
                model.bias -= rate * error.sum() / np.sqrt(moved_out)
        return model


def _document_features(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one document and the share of each in its average."""
    codes, _, words = marked_words(pa.array([text.as_py()], pa.string()))
    if not len(codes):
        return np.zeros(0, np.int64), np.zeros(0)
    feature, word = word_features(words)
    share = np.bincount(codes, minlength=len(words)) / len(codes) / np.maximum(np.bincount(word, minlength=len(words)), 1)
    total = np.bincount(feature, share[word], BUCKETS)
    used = np.flatnonzero(total)
    return used, total[used]


def fit_quality_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SubwordClassifier:
    """Fit on at most ``limit`` documents with a quality label that are not held out.

    Without any label every score is one half.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    one_each = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return SubwordClassifier(np.zeros((BUCKETS, DIMENSIONS)), np.zeros(DIMENSIONS), 0.0)
    return SubwordClassifier.fit(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(float))


def score_documents(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 4 << 20):
            scores = shared.value.score(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), pa.array(scores), pa.array((scores >= ACCEPT).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return texts.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Learn quality from ``labels`` and score all ``documents``."""
    docs = read_table(spark, base, "documents")
    return score_documents(docs, fit_quality_model(docs, read_table(spark, base, "labels")))
