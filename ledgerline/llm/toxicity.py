"""Toxicity scores from averaged subword embeddings and a linear softmax.

A word's features are the word itself and its character n-grams, so a misspelling
shares most of its vectors with the word it stands for.  The vectors of all words of a
text are averaged and a linear layer with softmax gives the class probabilities.
Vectors and layer are trained together in numpy on labelled texts.

Averaging and the layer are both linear, so a trained model needs only the product of
each feature's vector with the layer to score a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.fitting import fold, kept, labelled_texts, scored
from ledgerline.llm.textbytes import Texts, per_slice

#: Feature vectors; features are hashed to one of them.
BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
DIMENSIONS = 8
#: Factor on the average, so that a few words among thousands can decide.
SCALE = 100.0
#: Pull of all parameters towards zero.
DECAY = 2e-5
#: Labelled texts used for training, at most.
MOST_TRAINING = 4000
#: A text is rejected from this score on.
LIMIT = 0.7


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words in a row, and the text of each."""
    first, end, places = texts.letter_runs()
    hashes = texts.hasher()
    found, owners = [hashes(places[first], places[end])], [places[first]]
    size = end - first
    for n in GRAMS:
        # N-grams of a word with its edges marked by the missing characters.
        count = np.maximum(size - n + 1, 0)
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)
        found.append(hashes(places[at], places[at + n]) + np.uint64(n))
        owners.append(places[at])
    owner = np.searchsorted(texts.offsets, np.concatenate(owners), side="right") - 1
    return (np.concatenate(found) >> np.uint64(20)).astype(np.int64) % BUCKETS, owner


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text with their share of the text's features."""
    for batch, texts in per_slice(batches, "text"):
        features, owner = subwords(texts)
        keys, counts = np.unique(owner * BUCKETS + features, return_counts=True)
        owner, features = keys // BUCKETS, (keys % BUCKETS).astype(np.int32)
        shares = (counts / np.maximum(np.bincount(owner, weights=counts, minlength=len(texts)), 1)[owner]).astype(np.float32)
        ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), pa.ListArray.from_arrays(ends, features), pa.ListArray.from_arrays(ends, shares)],
            names=["label", "features", "shares"])


def fit(bags: pa.Table, steps: int = 60, rate: float = 0.1, seed: int = 5) -> tuple[np.ndarray, float]:
    """Train vectors and softmax layer together; returns each feature's log-odds of label 1, and the offset."""
    label = bags["label"].to_numpy().astype(np.int64)
    if len(np.unique(label)) < 2:
        return np.zeros(BUCKETS, np.float32), float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    features = bags["features"].combine_chunks()
    sizes = features.value_lengths().to_numpy()
    index, shares = features.flatten().to_numpy(), bags["shares"].combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(label), dtype=np.int32), sizes)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.log(np.bincount(label, minlength=2) / len(label))
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer)]
    for step in range(1, steps + 1):
        values = vectors @ layer
        odds = np.bincount(owner, (values[:, 1] - values[:, 0])[index] * shares, len(label)) * SCALE + bias[1] - bias[0]
        error = (1 / (1 + np.exp(-odds)) - label) / len(label) * SCALE
        each = np.bincount(index, error.astype(np.float32)[owner] * shares, BUCKETS).astype(np.float32)
        sides = np.stack([-each, each], axis=1)
        for parameter, moment, slope in ((vectors, moments[0], sides @ layer.T + DECAY * vectors),
                                         (layer, moments[1], vectors.T @ sides + DECAY * layer)):
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope * slope - moment[1])
            parameter -= rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-8)
    values = vectors @ layer * SCALE
    return (values[:, 1] - values[:, 0]).astype(np.float32), float(bias[1] - bias[0])


def train(docs: DataFrame, labels: DataFrame, column: str = "toxic") -> tuple[np.ndarray, float]:
    """A model from labelled documents; the tasks reduce texts to feature shares, numpy fits them."""
    rows = labelled_texts(docs, labels, column, MOST_TRAINING)
    return fit(rows.mapInArrow(_bags, "label int, features array<int>, shares array<float>").toArrow())


def _scores(texts: Texts, model: tuple[np.ndarray, float]) -> np.ndarray:
    odds, offset = model
    features, owner = subwords(texts)
    count = np.bincount(owner, minlength=len(texts))
    total = np.bincount(owner, odds[features], len(texts)) / np.maximum(count, 1) + offset
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every row of ``docs``.

    Whole texts are scored.  A text without letters, empty or null gets the share of
    toxic texts among the training texts.
    """
    return scored(docs, model, _scores)


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], limit: float = LIMIT) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    return kept(docs, model, _scores, lambda score: score < limit)


def held_out(key: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(fold(key, 3) == 1, F.lit(False))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(docs, train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LIMIT).cast("int").alias("predicted"))
