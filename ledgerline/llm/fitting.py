"""What the text classifiers of this package share: training texts, scoring and filtering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.textbytes import Texts, per_slice


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a document id, from the CRC-32 of its text form."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents.

    They are picked by a hash of their id, so the choice does not depend on the order
    of rows.  Labels or ids that are null, and labels without a document, count for
    nothing.  The ids picked are few by construction and are broadcast.
    """
    picked = (labels.select(F.col("doc_id").alias("id"), F.col(column).cast("int").alias("label"))
              .where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label").limit(most))
    return (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
            .select("doc_id", "text", "label"))


def scored(docs: DataFrame, model: object, score: Callable[[Texts, object], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every row; the model is sent to each worker once."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in per_slice(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(texts, shared.value))], names=["doc_id", "score"])

    picked = docs.select("doc_id", "text")
    return picked.mapInArrow(rows, f"doc_id {picked.schema['doc_id'].dataType.simpleString()}, score double")


def kept(docs: DataFrame, model: object, score: Callable[[Texts, object], np.ndarray],
         passes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows whose score passes; rows are filtered where they are read, without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in per_slice(batches, "text"):
            yield batch.filter(pa.array(passes(score(texts, shared.value))))

    return docs.mapInArrow(rows, docs.schema)
