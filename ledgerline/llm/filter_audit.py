"""How filters that are applied one after another share the documents they remove.

Which filter removes a document depends on the order of the filters.  The audit therefore
counts every order: documents are first counted per part of the corpus and set of failed
filters (a mask of bits), and each of these few counts is then folded through all orders by
Spark's higher-order functions, so no document is looked at once per order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import Texts, per_slice

#: Measures of :func:`audit_orders` that are added up over the cells of a part.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

#: Limits of the text filters.
FEWEST_WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT = 200, 50, 3
#: Which bytes are capitals, begin a character, and are symbols.
CAPITALS, CHARACTERS, SYMBOLS = np.zeros((3, 256), dtype=np.int64)
CAPITALS[ord("A"):ord("Z") + 1] = 1
CHARACTERS[[b for b in range(256) if b & 0xC0 != 0x80]] = 1
SYMBOLS[list(b"#$%&*|")] = 1


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """What every filter does at every step of every order of ``filters``, one letter each.

    ``cells`` counts documents by ``part`` and ``failed`` (bit i is set if filter i fails), with
    the columns ``docs``, ``good`` and ``toxic``; several rows may describe one cell.  Returns a
    row, zeros included, for each part, order and step, from 1.  ``redundant`` counts documents
    that fail the filter but are gone already, ``unique_fails`` those that fail no other, and
    ``shapley`` adds up the filter's ``removed`` over all orders.  Without cells it is empty.
    """
    bits = [[1 << i for i in order] for order in permutations(range(len(filters)))]
    orders = F.from_json(F.lit(json.dumps(bits)), "array<array<int>>")
    names = F.split(F.lit(",".join(map("".join, permutations(filters)))), ",")

    def count(condition: Column, docs: str = "docs") -> Column:
        return F.when(condition, F.col(docs)).otherwise(0).cast("long")

    def step(so_far: Column, bit: Column) -> Column:
        """One filter of an order: ``alive`` says whether the cell's documents have come this far."""
        alive, fails = so_far["alive"], F.col("failed").bitwiseAND(bit) != 0
        here = F.struct(count(alive & ~fails).alias("kept"), count(alive & fails).alias("removed"),
                        count(~alive & fails).alias("redundant"), count(F.col("failed") == bit).alias("unique_fails"),
                        count(alive & fails, "good").alias("good_lost"), count(alive & fails, "toxic").alias("toxic_lost"))
        return F.struct((alive & ~fails).alias("alive"), F.concat(so_far["steps"], F.array(here)).alias("steps"))

    none = F.array().cast(f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>")
    start = F.struct(F.lit(True).alias("alive"), none.alias("steps"))
    folded = F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda end: end["steps"])))
    merged = cells.select("part", F.posexplode(folded).alias("place", "counts")).groupBy("part", "place").agg(
        *[F.sum(f"counts.{c}").alias(c) for c in COUNTS])
    order = F.element_at(names, F.floor(F.col("place") / len(filters)).cast("int") + 1)
    steps = merged.select("part", order.alias("filter_order"), (F.col("place") % len(filters) + 1).cast("int").alias("step"), *COUNTS)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(same_filter))


def _text_failures(texts: Texts) -> np.ndarray:
    """Which of four filters each whole text fails, as bits: few words, repeated words, capitals, symbols."""
    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(chosen[texts.data])])[texts.offsets])

    starts, ends, first = texts.words()
    words = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), words)
    hashes = texts.span_hashes(starts, ends, lower=False)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=len(texts))
    fails = (words < FEWEST_WORDS, 100 * distinct < DISTINCT_PERCENT * words,
             100 * per_text(CAPITALS) > CAPITAL_PERCENT * per_text(CHARACTERS), per_text(SYMBOLS) > 0)
    return sum(fail.astype(np.int32) << bit for bit, fail in enumerate(fails))


def _read_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in per_slice(batches, "text"):
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(_text_failures(texts), pa.int32())],
                                         names=["doc_id", "part", "digest", "failed"])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The cells of :func:`audit_orders` for four text filters and one for exact copies (bits 0 to 4).

    A text fails with fewer than 200 words, if under half of its words are distinct, if over 3 %
    of its characters are capitals A to Z, or with one of the symbols ``#$%&*|``.  Words lie
    between white space and are told apart by case.  A null text counts as empty.

    Parts are the values of ``lang``, null as the empty text.  A copy is a document whose whole
    text is that of one with a smaller ``doc_id``, wherever it lies and whether or not another
    filter removes it; of documents with equal or null ids one counts as the first.  ``good``
    and ``toxic`` count documents labelled ``quality`` 1 and ``toxic`` 1; documents without
    a label are neither.

    Documents are counted per text and label before copies are told apart, so even a text
    with very many copies is a few rows.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    whole = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), "text")
    id_type = whole.schema["doc_id"].dataType.simpleString()
    read = whole.mapInArrow(_read_failures, f"doc_id {id_type}, part string, digest binary, failed int")
    marked = read.join(marks, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "part", "failed", "digest", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    texts = marked.groupBy("digest", "failed", "part", "good", "toxic").agg(
        F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("docs"))
    by_id = Window.partitionBy("digest").orderBy(F.col("smallest").asc_nulls_last(), "part", "good", "toxic")
    first = F.when(F.row_number().over(by_id) == 1, 1).otherwise(0)
    split = texts.withColumn("first", first).select(
        "part", "good", "toxic", F.inline(F.array(F.struct("failed", F.col("first").cast("long").alias("docs")),
                                                  F.struct((F.col("failed") + 16).alias("failed"), (F.col("docs") - F.col("first")).alias("docs")))))
    return split.groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"))


def document_filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """All orders of five filters over the documents of a folder: short, repetitive, shouting, symbols, copies."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return audit_orders(failure_cells(docs, labels), "ABCDE")
