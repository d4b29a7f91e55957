"""Quality scores learned from preferences between documents (Bradley-Terry).

A document's score is a weighted sum of its features: measures of the whole text, and the
share of each word in it.  Each training pair holds a document labelled good and one
labelled poor; the weights minimise the logistic loss of the difference of their features,
so that good ones score higher.  The share of poor documents among the labelled ones gives
the score quantile at which documents fail.

All pairs of all labelled documents count.  They are not listed: what a document adds to
the slope depends on the others only through the distribution of their scores, which is
counted in narrow cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.fitting import fold, kept, scored
from ledgerline.llm.signatures import shingle_sets
from ledgerline.llm.textbytes import Texts, per_slice

#: A document fails below this score.
LIMIT = 0.3
#: Weights of words; words are hashed to one of them.
BUCKETS = 1 << 16
#: Factor on the shares of words, so that a few among hundreds can tell.
WORD_SCALE = 3.0
#: Cells in which scores are counted while training, and for the final quantile.
CELLS, FINE_CELLS = 1 << 10, 1 << 16
#: Slopes are added up as whole multiples of 1 / UNIT, so that the order of adding does not matter.
UNIT = 1 << 28

#: Kinds of bytes whose share in the text is measured: capitals, digits, symbols, punctuation, line ends, non-ASCII, blanks.
_KINDS = [bytes(range(65, 91)), b"0123456789", b"#$%&*@^~<>{}[]=_+\\/|", b".,;:?!'\"()-", b"\n", bytes(range(128, 256)), b" \t"]


def measures(texts: Texts) -> np.ndarray:
    """One row of measures for each text."""
    length = np.maximum(np.diff(texts.offsets), 1)
    columns = []
    for kind in _KINDS:
        table = np.zeros(256, dtype=bool)
        table[list(kind)] = True
        hits = np.append(0, np.cumsum(table[texts.data], dtype=np.int64))
        share = np.diff(hits[texts.offsets]) / length
        columns += [share, np.sqrt(share)]
    starts, ends, first = texts.words()
    words = np.maximum(np.diff(first), 1)
    sizes = np.append(0, np.cumsum(ends - starts))
    columns.append(np.diff(sizes[first]) / words / 10)
    long_words = np.append(0, np.cumsum(ends - starts > 20))
    columns.append(np.diff(long_words[first]) / words)
    columns.append(np.log1p(np.diff(first)) / 10)
    for width in (1, 3):
        distinct = np.array([len(s) for s in shingle_sets(texts, width)])
        columns.append(distinct / np.maximum(words - width + 1, 1))
    columns.append(columns[-1] ** 2)
    return np.stack(columns, axis=1)


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The weight number of every word, and the text it stands in."""
    starts, ends, first = texts.words()
    buckets = (texts.span_hashes(starts, ends) >> np.uint64(20)).astype(np.int64) % BUCKETS
    return buckets, np.repeat(np.arange(len(texts)), np.diff(first))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, measures, and the distinct words of each text with their share of its words."""
    for batch, texts in per_slice(batches, "text"):
        values = measures(texts)
        ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
        words, owner = words_of(texts)
        keys, counts = np.unique(owner * BUCKETS + words, return_counts=True)
        owner, words = keys // BUCKETS, (keys % BUCKETS).astype(np.uint16).view(np.int16)
        shares = (counts / np.bincount(owner, counts, len(texts))[owner]).astype(np.float32)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
             pa.ListArray.from_arrays(bounds, pa.array(words)), pa.ListArray.from_arrays(bounds, pa.array(shares))],
            names=["doc_id", "measures", "words", "shares"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The labels and features of each batch of documents as one row of packed arrays."""
    for batch in batches:
        label, values, words, shares = batch.columns
        arrays = [label.to_numpy() > 0, values.flatten().to_numpy(), words.value_lengths().to_numpy(),
                  words.flatten().to_numpy(), shares.flatten().to_numpy()]
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays],
                                             names=["good", "measures", "sizes", "words", "shares"])


def _labels_and_measures(block: Row) -> tuple[np.ndarray, np.ndarray]:
    good = np.frombuffer(block.good, bool)
    return good, np.frombuffer(block.measures).reshape(len(good), -1)


def _moments(block: Row) -> np.ndarray:
    """Number of documents and of good ones, sums of the measures and of their squares."""
    good, values = _labels_and_measures(block)
    return np.concatenate([[len(good), good.sum()], values.sum(axis=0), (values ** 2).sum(axis=0)])


def _compared(block: Row, model: dict, grid: np.ndarray, pulls: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """What the documents of a block add to the slopes, and their scores counted by cell of ``grid``, poor ones first.

    ``pulls`` holds scores, and how far a poor and a good document with each of them are pulled.
    """
    good, values = _labels_and_measures(block)
    words, shares = np.frombuffer(block.words, np.uint16), np.frombuffer(block.shares, np.float32)
    owner = np.repeat(np.arange(len(good)), np.frombuffer(block.sizes, np.int32))
    values = np.clip((values - model["mean"]) / model["width"], -5, 5)
    now = values @ model["weights"] + np.bincount(owner, model["words"][words] * shares, len(good)) * WORD_SCALE
    pull = np.where(good, np.interp(now, pulls[0], pulls[2]), np.interp(now, pulls[0], pulls[1]))
    slopes = np.append(pull @ values, np.bincount(words, pull[owner] * shares, BUCKETS) * WORD_SCALE)
    cell = np.rint((now - grid[0]) / (grid[1] - grid[0])).astype(np.int64).clip(0, len(grid) - 1)
    return np.append(np.rint(slopes * UNIT).astype(np.int64), np.bincount(cell + good * len(grid), minlength=2 * len(grid)))


def _total(blocks: RDD, part: Callable[[Row], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks, 0 without any; sums of many tasks are added up by tasks again."""
    return blocks.map(part).treeAggregate(0, np.add, np.add, depth=1 if blocks.getNumPartitions() <= 64 else 2)


def _grid(weights: list[np.ndarray], cells: int) -> np.ndarray:
    """Evenly spaced scores that span all that documents can have."""
    reach = 5 * np.abs(weights[0]).sum() + WORD_SCALE * np.abs(weights[1]).max() + 1e-3
    return np.linspace(-reach, reach, cells)


def fit(blocks: RDD, steps: int = 60, rate: float = 0.03) -> dict | None:
    """Weights from all pairs of a good and a poor document, and the scale of the scores; None without documents.

    Each step compares every document with the scores that all of the other kind had one step before.
    """
    found = _total(blocks, _moments)
    if not np.ndim(found):
        return None
    count, n_good = found[:2]
    mean, squares = np.split(found[2:] / count, 2)
    width = np.sqrt(np.maximum(squares - mean ** 2, 0)) + 1e-6
    weights = [np.zeros(len(mean)), np.zeros(BUCKETS)]
    model = {"mean": mean, "width": width, "weights": weights[0], "words": weights[1], "cut": 0.0, "scale": 1.0}
    if n_good in (0, count):
        return model | {"cut": -1.0 if n_good else 1.0, "scale": 3.0}
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    # One task for each core, so that the number of sums does not grow with the documents.
    blocks = blocks.coalesce(blocks.context.defaultParallelism)
    # Without weights all scores are equal, and either document of a pair comes first with probability one half.
    sides = np.array([-count / (count - n_good), count / n_good])
    pulls = (np.zeros(1), sides[:1] / 2, sides[1:] / 2)

    def compare(grid: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        shared = blocks.context.broadcast((model, grid, pulls))
        sums = _total(blocks, lambda block: _compared(block, *shared.value))
        shared.destroy()
        slopes, cells = np.split(sums, [len(mean) + BUCKETS])
        return np.split(slopes / UNIT / count, [len(mean)]), cells.reshape(2, -1)

    for step in range(1, steps + 1):
        grid = _grid(weights, CELLS)
        slopes, (poor, good) = compare(grid)
        # How likely a good document with the score of the row loses against a poor one with that of the column.
        loses = 1 / (1 + np.exp(np.clip(grid[:, None] - grid, -50, 50)))
        pulls = (grid, good @ loses / n_good * sides[0], loses @ poor / (count - n_good) * sides[1])
        for weight, moment, slope in zip(weights, moments, slopes, strict=True):
            slope = slope - 1e-4 * weight
            moment[0] += 0.1 * (slope - moment[0])
            moment[1] += 0.01 * (slope * slope - moment[1])
            weight += rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.99 ** step)) + 1e-6)
    grid = _grid(weights, FINE_CELLS)
    cells = compare(grid)[1].sum(axis=0)
    # The share of poor documents, corrected for those that score above good ones by accident.
    rank = (count - 1) * (1 - n_good / count)
    below, above = grid[np.searchsorted(np.cumsum(cells), [np.floor(rank), np.ceil(rank)], side="right")]
    centre = cells @ grid / count
    spread = np.sqrt(cells @ (grid - centre) ** 2 / count)
    return model | {"cut": below + (above - below) * (rank % 1), "scale": 4 / (spread + 1e-9)}


def train(docs: DataFrame, labels: DataFrame, column: str = "quality") -> dict | None:
    """A model from all labelled documents, or None without any.

    Labels or ids that are null, and labels without a document, count for nothing.  Texts are
    read once and never shuffled, only their features; these stay on the workers' disks meanwhile.
    """
    picked = labels.select("doc_id", F.col(column).cast("int").alias("label")).where("doc_id is not null and label is not null")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_features, f"doc_id {kind}, measures array<double>, words array<smallint>, shares array<float>")
    # Labels are far smaller than features, so they are hashed; sorting would move the features once more.
    rows = found.join(picked.hint("shuffle_hash"), "doc_id").select("label", "measures", "words", "shares")
    blocks = rows.mapInArrow(_blocks, "good binary, measures binary, sizes binary, words binary, shares binary").rdd
    blocks.persist(StorageLevel.DISK_ONLY)
    try:
        return fit(blocks)
    finally:
        blocks.unpersist()


def _scores(texts: Texts, model: dict | None) -> np.ndarray:
    if model is None:
        return np.full(len(texts), 0.5)
    values = np.clip((measures(texts) - model["mean"]) / model["width"], -5, 5)
    words, owner = words_of(texts)
    usual = np.bincount(owner, model["words"][words], len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
    ahead = (values @ model["weights"] + usual * WORD_SCALE - model["cut"]) * model["scale"] + np.log(LIMIT / (1 - LIMIT))
    return 1 / (1 + np.exp(-np.clip(ahead, -50, 50)))


def score_quality(docs: DataFrame, model: dict | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; ``LIMIT`` lies at the model's quantile.

    Whole texts are measured; null texts count as empty.  Without a model every score is 0.5.
    """
    return scored(docs, model, _scores)


def drop_poor(docs: DataFrame, model: dict | None, limit: float = LIMIT) -> DataFrame:
    """The rows of ``docs`` that score ``limit`` or more, with all their columns."""
    return kept(docs, model, _scores, lambda score: score >= limit)


def held_out(key: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(fold(key, 5) == 0, F.lit(False))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, train(docs, labels.where(~held_out(F.col("doc_id")))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LIMIT).cast("int").alias("predicted"))
