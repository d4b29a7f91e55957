"""Masked pseudo-likelihood: how well each word of a text fits between its neighbours.

Words are counted over the whole corpus, in a table that grows with it.  Frequent words have
a class of their own; the others share a class with words of the same ending.  A small network
predicts the class of every word from the two words before and the two after it; the
word's share of its class does the rest.  The sum of these conditional log probabilities
scores a text.

There are more classes the more distinct words the corpus has.  They are the leaves of a tree of
three levels: the network predicts a branch at each, so its work for each word grows with the
cube root of the number of classes.

The network is trained in numpy where the texts are: every task takes steps on words of
all its texts, and the tasks' parameters are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.textbytes import Texts, per_slice

#: A word's number: a hash of the word above these bits, one of its last three bytes in them.
ENDING = (1 << 16) - 1
#: Neighbours on each side.
SIDE = 2
HIDDEN = 16
#: Rounds of training; in each, every word of every text is predicted.
ROUNDS = 2
#: Words in one step.
BATCH = 8192
#: What is added to a count, so that words and classes without any stay possible.
UNSEEN = 0.5
#: Words counted at once, words scored at once, and parameters averaged at once.
_HELD, _CHUNK, _BLOCK = 1 << 20, 4096, 1 << 13
#: Tasks whose parameters are averaged at once, before these means are.
_TASKS = 256


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word, and the index of each text's first word."""
    starts, ends, first = texts.words()
    hashes = texts.hasher()
    endings = hashes(np.maximum(starts, ends - 3), ends) >> np.uint64(48)
    return (hashes(starts, ends) & ~np.uint64(ENDING) | endings).view(np.int64), first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counts() -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    held = []
    for _, texts in per_slice(batches, "text"):
        held.append(_words(texts)[0])
        if sum(map(len, held)) > _HELD:
            yield counts()
            held = []
    if held:
        yield counts()


@dataclass
class Vocabulary:
    """Frequent words in ascending order with their classes, and the words counted in each class."""

    #: Branches at each of the three levels of the tree of classes.
    width: int
    frequent: np.ndarray
    own: np.ndarray
    #: Classes from here on are shared.
    shared: int
    #: Occurrences and distinct words of each class.
    total: np.ndarray
    distinct: np.ndarray

    def classes(self, words: np.ndarray) -> np.ndarray:
        found = self.shared + (words & ENDING) % (self.width ** 3 - self.shared)
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            found = np.where(self.frequent[at] == words, self.own[at], found)
        return found


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """Classes for a table of ``word`` and ``n``: about six times the square root of its rows."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow()
    n, many = sizes["n"].to_numpy(), sizes["words"].to_numpy()
    width = max(4, 2 * int(np.ceil((6.25 * many.sum() ** 0.5) ** (1 / 3) / 2)))
    size = width ** 3
    shared = size - size // 8
    order = np.argsort(-n)
    fitting = n[order][np.cumsum(many[order]) <= shared]
    frequent = F.col("n") >= int(fitting[-1] if len(fitting) else n.max(initial=0) + 1)
    top = counts.where(frequent).toArrow()
    words, seen = top["word"].to_numpy(), top["n"].to_numpy()
    rank = np.lexsort((words, -seen))
    own = np.empty(len(words), np.int64)
    own[rank] = np.arange(len(words))
    total, distinct = np.zeros(size), np.zeros(size)
    total[own], distinct[own] = seen, 1
    ending = F.col("word").bitwiseAND(F.lit(ENDING)) % (size - shared)
    rest = counts.where(~frequent).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    at = shared + rest["ending"].to_numpy()
    total[at], distinct[at] = rest["n"].to_numpy(), rest["words"].to_numpy()
    ascending = np.argsort(words)
    return Vocabulary(width, words[ascending], own[ascending], shared, total, distinct)


def _split(flat: np.ndarray, width: int) -> list[np.ndarray]:
    """Neighbours and their offset, then for each level the weights, and the gates and offsets of the branches so far."""
    shapes = [(2 * SIDE * (width ** 3 + 1), HIDDEN), (1, HIDDEN)]
    for level in range(3):
        shapes += [(HIDDEN, width), (width ** level, HIDDEN + width)]
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat[:ends[-1]], ends[:-1]), shapes, strict=True)]


def untrained(vocabulary: Vocabulary) -> np.ndarray:
    """Parameters that predict every class by its frequency."""
    width = vocabulary.width
    rng = np.random.default_rng(11)
    size = (2 * SIDE * (width ** 3 + 1) + 1 + 3 * width) * HIDDEN + sum(width ** n for n in range(3)) * (HIDDEN + width)
    flat = rng.normal(0, 0.1, size).astype(np.float32)
    for level, tied in enumerate(_split(flat, width)[3::2]):
        weights = (vocabulary.total + UNSEEN).reshape(width ** level, width, -1).sum(axis=2)
        tied[:, :HIDDEN] += 1
        tied[:, HIDDEN:] = np.log(weights / weights.sum(axis=1, keepdims=True))
    return flat


def _neighbours(classes: np.ndarray, first: np.ndarray, empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes with ``empty`` places between texts, and the position of every word among them."""
    at = np.arange(len(classes)) + SIDE * (np.repeat(np.arange(len(first) - 1), np.diff(first)) + 1)
    padded = np.full(len(classes) + SIDE * len(first), empty, dtype=np.int64)
    padded[at] = classes
    return padded, at


_OFFSETS = np.array([k for k in range(-SIDE, SIDE + 1) if k])


def _softmax(values: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities in place of the values, and the log probability of each row's own column."""
    if values.max() > 80 or values.min() < -80:
        values -= values.max(axis=1, keepdims=True)
    chosen = values[np.arange(len(own)), own]
    np.exp(values, out=values)
    total = values @ np.ones(values.shape[1], np.float32)
    values *= (1 / total)[:, None]
    return values, chosen - np.log(total)


def _forward(padded: np.ndarray, at: np.ndarray, parts: list[np.ndarray], width: int) -> tuple:
    """Log probability of the class that stands at each place, and what a step needs besides."""
    rows = padded[at + _OFFSETS[:, None]] + np.arange(2 * SIDE)[:, None] * (width ** 3 + 1)
    hidden = parts[0].take(rows[0], axis=0)
    for row in rows[1:]:
        hidden += parts[0].take(row, axis=0)
    hidden += parts[1]
    np.tanh(hidden, out=hidden)
    node, score, levels = padded[at], np.zeros(len(at), np.float32), []
    for level in (2, 1, 0):
        branch = node // width
        tied = parts[3 + 2 * level].take(branch, axis=0)
        values = (hidden * tied[:, :HIDDEN]) @ parts[2 + 2 * level]
        values += tied[:, HIDDEN:]
        turn = node - branch * width
        chances, own = _softmax(values, turn)
        score += own
        levels.append((level, branch, turn, tied, chances))
        node = branch
    return score, rows, hidden, levels


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows from each start to the next; two columns, of which there are an even number, at a time."""
    return np.add.reduceat(values.view(np.complex64), starts).view(np.float32)


def _move(part: np.ndarray, square: np.ndarray, rows: np.ndarray, change: np.ndarray, rate: float) -> None:
    """A step of some rows, at rates that shrink for parameters that have moved much."""
    squares = square.take(rows, axis=0) + change * change
    square[rows] = squares
    part[rows] -= rate * change / (np.sqrt(squares) + 1e-6)


def _learn(padded: np.ndarray, at: np.ndarray, parts: list[np.ndarray], squares: list[np.ndarray], width: int,
           rate: float = 0.1) -> None:
    """One step on the words at some places.  Only rows that occur here move."""
    at = at[np.argsort(padded[at])]
    _, rows, hidden, levels = _forward(padded, at, parts, width)
    each, size, back = np.arange(len(at)), np.float32(1 / len(at)), np.zeros_like(hidden)
    for level, branch, turn, tied, error in levels:
        error[each, turn] -= 1
        error *= size
        weights, gate = parts[2 + 2 * level], tied[:, :HIDDEN]
        behind = error @ weights.T
        back += behind * gate
        slope = (hidden * gate).T @ error
        np.multiply(behind, hidden, out=gate)
        tied[:, HIDDEN:] = error
        # The words are sorted by class, so those of a branch stand together.
        starts = np.flatnonzero(np.append(True, branch[1:] != branch[:-1]))
        _move(parts[3 + 2 * level], squares[3 + 2 * level], branch[starts], _sums(tied, starts), rate)
        _move(weights, squares[2 + 2 * level], np.arange(HIDDEN), slope, rate)
    back *= 1 - hidden * hidden
    _move(parts[1], squares[1], np.zeros(1, np.int64), back.sum(axis=0, keepdims=True), rate)
    for row in rows:
        order = np.argsort(row)
        row = row[order]
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        _move(parts[0], squares[0], row[starts], _sums(back.take(order, axis=0), starts), rate)


def _classified(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """The class of every word of each text, and the words that share theirs."""
    for batch, texts in per_slice(batches, "text"):
        words, first = _words(texts)
        classes = vocabulary.classes(words)
        rare = classes >= vocabulary.shared
        ends = np.append(0, np.cumsum(rare))[first].astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), pa.ListArray.from_arrays(first.astype(np.int32), classes.astype(np.int32)),
            pa.ListArray.from_arrays(ends, words[rare])], names=["place", "doc_id", "classes", "rare"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about ``_HELD`` words, their classes, and the index of each text's first word."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("classes"))
        ends, classes = column.offsets.to_numpy(), column.values.to_numpy()
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + _HELD, side="right")) - 1)
            yield batch.slice(low, high - low), classes[ends[low]:ends[high]], ends[low:high + 1] - ends[low]
            low = high


def _steps(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, start: np.ndarray) -> tuple[int, np.ndarray]:
    """Small steps on every word of a task's texts; returns the number of words and the parameters."""
    own, width, seen = start.copy(), vocabulary.width, 0
    parts, squares = _split(own, width), _split(np.full(len(own), 1e-6, np.float32), width)
    chance = np.random.default_rng(13)
    for _, classes, first in _lines(batches):
        padded, at = _neighbours(classes, first, width ** 3)
        at = chance.permutation(at)
        for low in range(0, len(at), BATCH):
            _learn(padded, at[low:low + BATCH], parts, squares, width)
        seen += len(at)
    return seen, own


def _mean(parts: pa.Table) -> pa.Table:
    """The mean of one block of parameters over some tasks, weighted by their words."""
    seen = parts["seen"].to_numpy()
    values = parts["values"].combine_chunks().flatten().to_numpy().reshape(len(seen), -1)
    mean = (seen / seen.sum() @ values).astype(np.float32)
    return pa.table({"block": parts["block"][:1], "part": parts["part"][:1], "seen": [seen.sum()],
                     "values": pa.array([mean], pa.list_(pa.float32()))})


def _classes(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``place`` (a number for each row), ``doc_id``, ``classes`` and ``rare`` words of every text, saved for several reads."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    picked = docs.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text")
    kind = picked.schema["doc_id"].dataType.simpleString()
    return saved(picked.mapInArrow(lambda batches: _classified(batches, shared.value),
                                   f"place bigint, doc_id {kind}, classes array<int>, rare array<bigint>"))


@dataclass
class Model:
    """Counts of all words of the corpus, their classes, and the network's parameters."""

    counts: DataFrame
    vocabulary: Vocabulary
    flat: np.ndarray


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a number) and ``n`` for every word of every text."""
    return saved(docs.select("text").mapInArrow(_counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def _trained(classified: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The network's parameters after all rounds over texts given as classes."""
    flat = untrained(vocabulary)
    for _ in range(ROUNDS):
        shared = classified.sparkSession.sparkContext.broadcast((vocabulary, flat))

        def steps(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seen, own = _steps(batches, *shared.value)
            part = TaskContext.get().partitionId() // _TASKS
            for at in range(0, len(own) if seen else 0, _BLOCK):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([part]), pa.array([seen], pa.int64()), pa.array([own[at:at + _BLOCK]], pa.list_(pa.float32()))],
                    names=["block", "part", "seen", "values"])

        kind = "block bigint, part bigint, seen bigint, values array<float>"
        means = classified.select("classes").mapInArrow(steps, kind).groupBy("block", "part").applyInArrow(_mean, kind)
        mean = means.groupBy("block").applyInArrow(_mean, kind).toArrow()
        flat = flat.copy()
        for at, values in zip(mean["block"].to_pylist(), mean["values"], strict=True):
            flat[at:at + _BLOCK] = values.values.to_numpy()
    return flat


def train(docs: DataFrame) -> Model:
    """A model of all words of all documents."""
    counts = count_words(docs)
    vocabulary = vocabulary_of(counts)
    return Model(counts, vocabulary, _trained(_classes(docs, vocabulary), vocabulary))


def _scored(classified: DataFrame, model: Model) -> DataFrame:
    shared = classified.sparkSession.sparkContext.broadcast((model.vocabulary, model.flat))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, flat = shared.value
        parts = _split(flat, vocabulary.width)
        # A shared class also holds one word that was never seen.
        sizes = np.log(vocabulary.total + UNSEEN * (vocabulary.distinct + 1))
        sizes[:vocabulary.shared] = 0
        for batch, classes, first in _lines(batches):
            padded, at = _neighbours(classes, first, vocabulary.width ** 3)
            scores = -sizes[classes]
            for low in range(0, len(at), _CHUNK):
                scores[low:low + _CHUNK] += _forward(padded, at[low:low + _CHUNK], parts, vocabulary.width)[0]
            count = np.diff(first)
            total = np.bincount(np.repeat(np.arange(len(count)), count), scores, len(count)).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(count, pa.int64()), pa.array(total)],
                                             names=["place", "doc_id", "n_words", "total"])

    kind = classified.schema["doc_id"].dataType.simpleString()
    found = classified.select("place", "doc_id", "classes").mapInArrow(rows, f"place bigint, doc_id {kind}, n_words bigint, total double")
    own = (classified.select("place", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("place")
           .agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("own")))
    total = F.col("total") + F.coalesce("own", F.lit(0.0))
    return found.join(own, "place", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def score_fluency(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words) and ``mean_log_likelihood`` for every row.

    Whole texts are scored.  A text without words, empty or null has the sum 0 and no mean.
    The counts of words that share a class are joined from the table of all words.
    """
    return _scored(_classes(docs, model.vocabulary), model)


def document_fluency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the same corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = count_words(docs)
    vocabulary = vocabulary_of(counts)
    # The same texts are learned from and scored, so their classes are found once.
    classified = _classes(docs, vocabulary)
    return _scored(classified, Model(counts, vocabulary, _trained(classified, vocabulary)))
