"""Language of a text from word frequencies, backing off to character n-grams.

A word seen in training counts with its log frequency in each language.  An unseen word
is scored by its characters instead: at each position by the longest known n-gram,
from four characters down to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.fitting import fold
from ledgerline.llm.textbytes import Texts, per_slice

LONGEST = 4
#: Training texts, at most.
MOST_TRAINING = 20_000
UNKNOWN = "und"


def _terms(texts: Texts) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of the words, of the n-grams of each length at each letter, and each word's span of letters.

    An n-gram that would leave its word has the hash 0.
    """
    first, end, places = texts.letter_runs()
    hashes = texts.hasher()
    size = end - first
    edges = np.append(0, np.cumsum(size))
    at = np.arange(edges[-1]) + np.repeat(first - edges[:-1], size)
    stop = np.repeat(end, size)
    grams = [np.where(at + n <= stop, hashes(places[at], places[np.minimum(at + n, stop)]) + np.uint64(n), 0)
             for n in range(1, LONGEST + 1)]
    return hashes(places[first], places[end]), grams, edges


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in per_slice(batches, "text"):
        first, _, places = texts.letter_runs()
        owner = np.searchsorted(texts.offsets, places[first], side="right") - 1
        words, grams, edges = _terms(texts)
        names, lang = np.unique(np.array(batch.column(1).to_pylist(), dtype=object).astype(str), return_inverse=True)
        letter_lang = np.repeat(lang[owner], np.diff(edges))
        for size, (terms, langs) in enumerate([(words, lang[owner]), *((g, letter_lang) for g in grams)]):
            for k, name in enumerate(names):
                found, counts = np.unique(terms[(langs == k) & (terms != 0)], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(np.full(len(found), size, np.int32)),
                     pa.array(found.view(np.int64)), pa.array(counts)], names=["lang", "size", "term", "n"])


class Frequencies:
    """Sorted term hashes of each size with a row of log frequencies, one for each language."""

    def __init__(self, langs: list[str], tables: list[tuple[np.ndarray, np.ndarray]]):
        self.langs, self.tables = langs, tables

    def find(self, size: int, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each term is known, and its row."""
        known = self.tables[size][0]
        if not len(known):
            return np.zeros(len(terms), dtype=bool), np.zeros(len(terms), dtype=np.int64)
        at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        return known[at] == terms, at


def train(docs: DataFrame) -> Frequencies:
    """Frequencies from documents with a text and a ``lang``; the counts are added up by Spark.

    Every word and n-gram of the training texts is known, also those seen once.  The number
    of these texts bounds the model.
    """
    picked = (docs.select("doc_id", "lang").where("lang is not null and doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING).select("doc_id").distinct())
    rows = docs.where("lang is not null and text is not null").join(F.broadcast(picked), "doc_id").select("text", "lang")
    found = (rows.mapInArrow(_counts, "lang string, size int, term bigint, n bigint")
             .groupBy("size", "term", "lang").agg(F.sum("n").alias("n"))).toArrow()
    named = found["lang"].combine_chunks().dictionary_encode()
    order = np.argsort(np.array(named.dictionary.to_pylist(), dtype=object))
    langs, lang = named.dictionary.to_numpy(False)[order], np.argsort(order)[named.indices.to_numpy()]
    size, n = found["size"].to_numpy(), found["n"].to_numpy().astype(np.float64)
    term = found["term"].to_numpy().view(np.uint64)
    tables = []
    for k in range(LONGEST + 1):
        own = size == k
        known, row = np.unique(term[own], return_inverse=True)
        table = np.zeros((len(known), len(langs)))
        table[row, lang[own]] = n[own]
        table = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(len(known), 1)))
        tables.append((known, table.astype(np.float32)))
    return Frequencies(langs.tolist(), tables)


def _word_scores(texts: Texts, model: Frequencies) -> tuple[np.ndarray, np.ndarray]:
    """The first byte of every word and its row of scores, one for each language."""
    first, _, places = texts.letter_runs()
    words, grams, edges = _terms(texts)
    known, row = model.find(0, words)
    scores = np.zeros((len(words), len(model.langs)), dtype=np.float32)
    scores[known] = model.tables[0][1][row[known]]
    size = np.diff(edges)
    open_letters = np.flatnonzero(np.repeat(~known, size))
    letter_scores = np.zeros((edges[-1], len(model.langs)), dtype=np.float32)
    for n in range(LONGEST, 0, -1):
        found, row = model.find(n, grams[n - 1][open_letters])
        letter_scores[open_letters[found]] = model.tables[n][1][row[found]]
        open_letters = open_letters[~found]
    if len(words):
        sums = np.add.reduceat(letter_scores, edges[:-1], axis=0) / size[:, None]
        scores[~known] = sums[~known]
    return places[first], scores


def predict_language(docs: DataFrame, model: Frequencies) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the likelihood of an average word).

    Whole texts are read.  A null text and one without letters is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.langs, UNKNOWN], dtype=object)
        for batch, texts in per_slice(batches, "text"):
            at, scores = _word_scores(texts, model)
            owner = np.searchsorted(texts.offsets, at, side="right") - 1
            count = np.bincount(owner, minlength=len(texts))
            best, share = np.full(len(texts), len(model.langs)), np.zeros(len(texts))
            if len(model.langs):
                mean = np.stack([np.bincount(owner, scores[:, k], len(texts)) for k in range(len(model.langs))], axis=1)
                mean = mean / np.maximum(count, 1)[:, None]
                odds = np.exp(mean - mean.max(axis=1, keepdims=True))
                best = np.where(count > 0, mean.argmax(axis=1), best)
                share = np.where(count > 0, 1 / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(share)],
                                             names=["doc_id", "lang_pred", "score"])

    picked = docs.select("doc_id", "text")
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(rows, f"doc_id {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """Documents whose language is never learned from."""
    return F.coalesce(fold(key, 4) == 2, F.lit(False))


def document_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    predicted = predict_language(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
