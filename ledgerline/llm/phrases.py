"""Words that stand together more often than apart: frequent phrases and how tightly they hold.

Nearly all phrases of a corpus are rare, so they are not counted as text at first.  A first
pass sends hashes of all phrases to hash partitions, where Misra-Gries summaries keep every
phrase that may be frequent: a summary with more counters than its partition's occurrences
divided by the threshold cannot lose one.  A bitmap of the surviving hashes goes back to the
tasks, and a second pass counts the phrases that it lets through exactly, as text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import LOWER, Texts, mix, per_slice
from ledgerline.session import checkpoint_dir

#: Words of the longest phrase.
LONGEST = 4
#: Occurrences from which a phrase is frequent.
FREQUENT = 30
#: Of a phrase and the longer one around it: the share, in percent, at which the shorter is dropped.
INSIDE_PERCENT = 80
#: Phrases listed per language.
LISTED = 2000

#: Phrase occurrences that a hash partition is planned for, and that a task gathers before it sends them off.
PARTITION, GATHERED = 1 << 22, 1 << 21
#: The bitmap has a bit for every this many occurrences, but never more bits than its largest size
#: (32 MB): a full bitmap lets more rare phrases through to be counted, and loses none.
OCCURRENCES_PER_BIT, MOST_BITS = 2, 1 << 28
#: Text bytes from which the second pass counts phrases at once.
COUNTED_BYTES = 1 << 21

_SEED = np.uint64(0x9E3779B97F4A7C15)
#: Bytes between words, and those that end a piece, over which no phrase reaches.
BREAK = np.zeros(256, dtype=bool)
BREAK[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
GAP = BREAK.copy()
GAP[[0x20, 0x09]] = True


class Phrases:
    """The words of a slice of texts in lower case, and hashes of the phrases that begin at each."""

    def __init__(self, texts: Texts, languages: np.ndarray):
        inside = ~GAP[texts.data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(inside))]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.owner = np.searchsorted(texts.offsets, self.starts, side="right") - 1
        breaks = BREAK[texts.data].astype(np.int32)
        self._piece = np.cumsum(breaks)[self.starts] + self.owner
        self._texts = texts
        words = texts.span_hashes(self.starts, self.ends)
        self._hashes = [mix(words + languages[self.owner] * _SEED)]
        for n in range(1, LONGEST):
            before = self._hashes[-1][:max(0, len(words) - n)]
            self._hashes.append(mix(before * _SEED + words[n:]))

    def of_length(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``n`` words that lie within one piece, and their hashes."""
        end = max(0, len(self.starts) - n + 1)
        whole = np.flatnonzero(self._piece[:end] == self._piece[n - 1:n - 1 + end])
        return whole, self._hashes[n - 1][whole]

    def written(self, firsts: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
        """Phrases of ``sizes`` words from the words ``firsts`` on, with single spaces between their words."""
        lengths = self.ends - self.starts
        places = np.concatenate([[0], np.cumsum(lengths + 1)])
        line = np.full(places[-1], 0x20, dtype=np.uint8)
        inside = _ranges(self.starts, lengths)
        line[_ranges(places[:-1], lengths)] = LOWER[self._texts.data[inside]]
        size = places[firsts + sizes] - 1 - places[firsts]
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        data = line[_ranges(places[firsts], size)]
        return pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of spans, one span after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _language_keys(batch: pa.RecordBatch) -> np.ndarray:
    """A number for the language of every row."""
    codes = batch.column(1).dictionary_encode()
    keys = np.array([crc32(name.encode()) for name in codes.dictionary.to_pylist()], dtype=np.uint64)
    return keys[codes.indices.to_numpy()]


# Misra-Gries summaries ---------------------------------------------------------------

def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


class Summary:
    """Misra-Gries counters that any number of other summaries can be merged into.

    With ``capacity`` counters for ``m`` occurrences, no count is too small by more than
    ``m / (capacity + 1)``; ``error`` says by how much at most.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        over = len(self.counts) - self.capacity
        if over > 0:
            # All counters lose what the largest one beyond the capacity holds, so it and all smaller ones go.
            cut = int(np.partition(self.counts, over - 1)[over - 1])
            keep = self.counts > cut
            self.keys, self.counts, self.error = self.keys[keep], self.counts[keep] - cut, self.error + cut

    def may_reach(self, threshold: int) -> np.ndarray:
        """Keys whose true count may be ``threshold`` or more."""
        return self.keys[self.counts + self.error >= threshold]


def _gathered(partitions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """First pass: hash counts of all phrases, a block for every hash partition."""
    def block(hashes: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(hashes), return_counts=True)
        part = _partition(keys, partitions)
        edges = np.searchsorted(part, np.arange(partitions + 1))
        filled = np.flatnonzero(np.diff(edges))
        places = _within(keys, partitions)
        steps = np.diff(places, prepend=np.uint32(0))
        steps[edges[filled]] = places[edges[filled]]
        bounds = pa.array(np.append(edges[filled], edges[-1]), pa.int64())
        return pa.RecordBatch.from_arrays([
            pa.array(filled, pa.int32()), pa.array(np.add.reduceat(counts, edges[filled]), pa.int64()),
            _binary(steps, bounds), _binary(counts.astype(np.uint32), bounds)], names=["part", "mass", "steps", "counts"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, texts in per_slice(batches, "text"):
            phrases = Phrases(texts, _language_keys(batch))
            for n in range(1, LONGEST + 1):
                held.append(phrases.of_length(n)[1])
                size += len(held[-1])
            if size >= GATHERED:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    return rows


def _partition(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Hash partitions are equal ranges of the upper 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)


def _within(keys: np.ndarray, partitions: int) -> np.ndarray:
    """The place of a hash in its partition, in order, as 32 bits."""
    upper = (keys >> np.uint64(32)) * np.uint64(partitions)
    lower = ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(partitions)) >> np.uint64(32)
    return ((upper + lower) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _binary(values: np.ndarray, bounds: pa.Array) -> pa.Array:
    offsets = np.asarray(bounds) * 4
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1,
                                            [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _survivors(bits: int, threshold: int) -> Callable[[pa.Table], pa.Table]:
    """Merges the blocks of one hash partition and marks in its ``bits`` of the bitmap what may be frequent."""
    def merged(blocks: pa.Table) -> pa.Table:
        mass = sum(blocks["mass"].to_pylist())
        summary = Summary(mass // threshold + 1)
        held, size = [], 0
        for steps, counts in zip(blocks["steps"], blocks["counts"]):
            held.append((np.cumsum(np.frombuffer(steps.as_buffer(), np.uint32), dtype=np.uint32),
                         np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)))
            size += len(held[-1][0])
            if size > 4 * summary.capacity:
                summary.merge(*map(np.concatenate, zip(*held)))
                held, size = [], 0
        if held:
            summary.merge(*map(np.concatenate, zip(*held)))
        marks = np.zeros(bits, dtype=np.uint8)
        marks[_bit(summary.may_reach(threshold), bits)] = 1
        return pa.table({"part": blocks["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    return merged


def _bit(places: np.ndarray, bits: int) -> np.ndarray:
    return ((places.astype(np.uint64) * np.uint64(bits)) >> np.uint64(32)).astype(np.int64)


def frequent_hashes(docs: DataFrame, threshold: int) -> tuple[np.ndarray, int, int]:
    """The bitmap of all phrase hashes that may occur ``threshold`` times, its partitions and their bits."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A word takes two bytes at least, and about six in most texts; each begins LONGEST phrases at most.
    occurrences = LONGEST * size // 6
    partitions = max(1, math.ceil(occurrences / PARTITION))
    bits = max(8, min(MOST_BITS, occurrences // OCCURRENCES_PER_BIT) // partitions // 8 * 8)
    blocks = docs.mapInArrow(_gathered(partitions), "part int, mass long, steps binary, counts binary")
    found = blocks.groupBy("part").applyInArrow(_survivors(bits, threshold), "part int, marks binary").toArrow()
    bitmap = np.zeros((partitions, bits // 8), dtype=np.uint8)
    for part, marks in zip(found["part"].to_pylist(), found["marks"]):
        bitmap[part] = np.frombuffer(marks.as_buffer(), np.uint8)
    return bitmap.reshape(-1), partitions, bits


def count_phrases(docs: DataFrame, threshold: int = FREQUENT) -> DataFrame:
    """How often every phrase of 1 to 4 words occurs that does so ``threshold`` times in its language.

    Returns ``lang``, ``phrase``, ``words`` and ``times``, and for each language a row with
    0 words, a null phrase and the number of all its words.  A to Z count as lower case, words lie
    between spaces and tabs, and no phrase reaches over ``.,;:!?`` or a line end.  Null texts are
    empty, a null language is ``und``.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_hashes(docs, threshold))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, partitions, bits = shared.value
        for batch, texts in per_slice(batches, "text", COUNTED_BYTES):
            phrases = Phrases(texts, _language_keys(batch))
            firsts, hashes, sizes = [], [], []
            for n in range(1, LONGEST + 1):
                first, keys = phrases.of_length(n)
                place = _partition(keys, partitions).astype(np.int64) * bits + _bit(_within(keys, partitions), bits)
                passed = (bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0
                firsts.append(first[passed])
                hashes.append(keys[passed])
                sizes.append(np.full(len(firsts[-1]), n))
            _, one, times = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
            first, words = np.concatenate(firsts)[one], np.concatenate(sizes)[one]
            languages = batch.column(1)
            yield pa.RecordBatch.from_arrays([
                languages.take(pa.array(phrases.owner[first])), phrases.written(first, words),
                pa.array(words, pa.int32()), pa.array(times, pa.int64())], names=["lang", "phrase", "words", "times"])
            yield pa.RecordBatch.from_arrays([
                languages, pa.nulls(len(batch), pa.string()), pa.array(np.zeros(len(batch)), pa.int32()),
                pa.array(np.bincount(phrases.owner, minlength=len(batch)), pa.int64())], names=["lang", "phrase", "words", "times"])

    found = docs.mapInArrow(rows, "lang string, phrase string, words int, times long")
    counted = found.groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    return counted.filter((F.col("times") >= threshold) | (F.col("words") == 0))


# Collocations ------------------------------------------------------------------------

def _part(words: Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(counts: DataFrame, most: int = LISTED) -> DataFrame:
    """The phrases of each language that hold together best, from :func:`count_phrases`.

    A phrase of 2 to 4 words that occurs ``a`` times is cut after its first, second or third
    word.  With ``l`` and ``r`` for the occurrences of the two parts its score is
    ``floor(2000000 * a / (l + r))``, of which the lowest cut counts (the earliest, if several
    do).  Phrases inside a longer one that occurs at least 80 % as often are dropped.  Returns
    the ``most`` best of each language with their ``rank``; ``n`` is the language's number of words.
    """
    exact = "decimal(20,0)"
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"), F.split("phrase", " ").alias("w"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _part(F.col("w"), start, size))))
    covered = (phrases.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
               .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    alone = phrases.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast(exact) * 100 < F.col("a").cast(exact) * INSIDE_PERCENT))

    cuts = alone.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("w"), 1, F.col("k")).alias("left"),
        _part(F.col("w"), F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    parts = counts.filter("words between 1 and 3")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    apart = F.col("l").cast(exact) + F.col("r").cast(exact)
    score = F.call_function("div", F.col("a").cast(exact) * 2_000_000, apart)
    loosest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = loosest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A first choice within parts of each language, so that no task ranks all phrases of one.
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    chosen = scored.withColumn("rank", F.row_number().over(spread)).filter(F.col("rank") <= most)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).filter(F.col("rank") <= most)
    totals = counts.filter("words = 0").select("lang", F.col("times").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of every language of the documents of a folder."""
    checkpoint_dir(spark)
    return collocations(count_phrases(spark.read.parquet(f"{folder}/documents.parquet")).checkpoint(eager=True))
