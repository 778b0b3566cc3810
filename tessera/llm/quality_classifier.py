"""A text classifier of averaged subword embeddings, trained with plain stochastic gradient descent.

Every word, word pair and run of three or four bytes is hashed to a learned vector;
a document is the mean of its vectors, and a softmax layer turns that mean into
a class. The mean and the layer are linear, so a trained model folds into one
number per hash bucket, and scoring is a table lookup over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table
from tessera.llm.hashing import blocks, mix, word_hashes

BUCKET_BITS = 16
DIMENSIONS = 8
EPOCHS = 6
RATE = 0.5
#: Labelled documents used for training: the first by a hash of their id.
TRAINING_DOCUMENTS = 3000
#: Documents scoring below this are taken for bad.
GOOD_FROM = 0.5


@dataclass(frozen=True)
class Model:
    """Log-odds contributed by each hash bucket, and those of an empty text."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of label 1, from 0 to 1."""
        total, n = 0.0, 0
        for features in text_features(text):
            total += float(self.weights[features].sum(dtype=np.float64))
            n += len(features)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -30, 30))))


def text_features(text: str | None) -> Iterator[np.ndarray]:
    """Hash buckets of all words, word pairs and byte n-grams, block by block."""
    for block in blocks((text or "").encode("utf-8", "replace")):
        b = np.frombuffer(block, np.uint8).astype(np.uint32)
        three = b[:-2] | b[1:-1] << 8 | b[2:] << 16 if len(b) > 2 else b[:0]
        four = three[:-1] | b[3:] << 24
        spread = np.uint32(2654435761)
        shift = np.uint32(32 - BUCKET_BITS)
        words = word_hashes(block)
        # Word pairs are hashed by their difference, so that every immediate repeat shares one bucket.
        pairs = mix(words[1:] - words[:-1])
        yield np.concatenate(
            [
                (np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32),
                three * spread >> shift,
                (four ^ np.uint32(0x5BD1E995)) * spread >> shift,
            ]
        )


def feature_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text and the share of its features in each."""
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for features in text_features(text):
        counts += np.bincount(features, minlength=len(counts))
    used = np.flatnonzero(counts)
    return used.astype(np.int32), (counts[used] / max(counts.sum(), 1)).astype(np.float32)


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> Model:
    """Train on (buckets, shares, label) samples; without samples every score is one half."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(samples)):
            buckets, shares, label = samples[i]
            mean = shares @ vectors[buckets]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            # Shares are tiny in long texts; relative to the largest, frequent features still learn most.
            vectors[buckets] -= np.outer(rate * shares / max(shares.max(initial=0), 1e-9), back)
    direction = layer[:, 1] - layer[:, 0]
    return Model((vectors @ direction).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on at most ``limit`` labelled documents outside the held-out third.

    ``labels`` has doc_id and quality (0 or 1); other or null labels are left
    out. The sample is bounded because training runs in one process; each text
    reaches it as its bucket shares, so its size doesn't depend on text length.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .join(docs.select("doc_id", "text"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [feature_shares(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["label"],
                    pa.array([r[0].tobytes() for r in rows], pa.binary()),
                    pa.array([r[1].tobytes() for r in rows], pa.binary()),
                ],
                names=["doc_id", "label", "buckets", "shares"],
            )

    table = texts.mapInArrow(features, "doc_id long, label int, buckets binary, shares binary").toArrow().sort_by("doc_id")
    return fit(
        [
            (np.frombuffer(b.as_py(), np.int32), np.frombuffer(s.as_py(), np.float32), y.as_py())
            for b, s, y in zip(table["buckets"], table["shares"], table["label"], strict=True)
        ]
    )


def score_texts(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, the probability of label 1 for the whole text; null scores as empty text."""

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return docs.withColumn(name, score(F.coalesce(F.col(text), F.lit(""))))


def keep_good_documents(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model takes for good, with their own columns only.

    The model learns from the texts of ``labelled``. These should be unfiltered:
    ``docs`` may have lost the bad examples to earlier steps.
    """
    scored = score_texts(docs, train(labelled, labels), name="__score")
    return scored.filter(F.col("__score") >= GOOD_FROM).drop("__score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a model of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
