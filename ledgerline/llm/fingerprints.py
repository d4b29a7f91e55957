"""Locality-sensitive digests of whole texts: quartile codes of hashed byte triplets.

A triplet joins every other byte of five in a row.  Triplets are counted in buckets;
a bucket's code tells in which quarter of all counts its own lies.  A small change moves
few counts over a quartile, so digests of similar texts differ in few codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

BUCKETS = 128
_TABLES = [np.random.default_rng(40 + k).permutation(256).astype(np.uint8) for k in range(3)]
#: Mean code difference of unrelated texts over buckets that either uses; from there on the likeness is 0.
UNRELATED = 4 / 3
#: Each step of the length byte stands for a tenth more bytes.
LENGTH_STEP = np.log(1.1)


def digest(text: bytes) -> bytes:
    """A length byte and two bits for each bucket; texts too short for a triplet are filled up with zeros."""
    data = np.frombuffer(text.ljust(5, b"\0") if text else text, dtype=np.uint8)
    n = max(len(data) - 4, 0)
    hashed = _TABLES[0][data[:n]] ^ _TABLES[1][data[2:2 + n]] ^ _TABLES[2][data[4:4 + n]]
    counts = np.bincount(hashed, minlength=256).reshape(2, BUCKETS).sum(axis=0)
    quarters = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quarters).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return bytes([min(255, int(np.log1p(len(text)) / LENGTH_STEP))]) + packed.tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal digests, 0 for those that differ as much as unrelated texts or more.

    Buckets in the lowest quarter of both texts tell nothing: most are empty in short texts.
    """
    a, b = np.frombuffer(one, dtype=np.uint8), np.frombuffer(other, dtype=np.uint8)
    shifts = np.arange(0, 8, 2, dtype=np.uint8)
    codes = [(x[1:, None] >> shifts & 3).astype(np.int8) for x in (a, b)]
    used = max(1, np.count_nonzero(codes[0] | codes[1]))
    apart = np.abs(codes[0] - codes[1]).sum() / used / UNRELATED + max(0, abs(int(a[0]) - int(b[0])) - 1) / 50
    return max(0.0, 1.0 - float(apart))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the start of another."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


_FIELDS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(key: object, text: str, own: bytes, following: str, following_digest: bytes) -> tuple:
    changed = edited(text, following).encode()
    changed_digest = digest(changed)
    return (key, len(text), hashlib.sha256(changed).digest(), own, changed_digest,
            likeness(own, changed_digest), likeness(own, following_digest))


def fingerprint_pairs(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness.

    Documents are taken in ascending order of ``doc_id`` (null first; equal ids by a hash of
    the text), and the last is followed by the first.  ``near_edited`` compares a text
    with itself after its last quarter was replaced by the start of the next document,
    ``near_next`` with the next document.  A null text counts as empty.

    The texts are sorted once.  Each task compares neighbours as they stream by; only
    the last document of each task, whose neighbour another task holds, waits for a
    second step over one row of each task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    ordered = (docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("print"))
               .repartitionByRange("doc_id", "print").sortWithinPartitions("doc_id", "print").select("doc_id", "text"))
    result = (f"doc_id {kind}, n_chars bigint, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double")
    types = [None, pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]

    def table(rows: list[tuple], key_type: pa.DataType, task: int, first: list, last: list) -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], types[i] or key_type) for i in range(len(types))]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array([task] * len(rows), pa.int32()), pa.array(first, pa.string()), pa.array(last, pa.string())],
            names=[*_FIELDS, "task", "first_text", "last_text"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, first, held, key_type = TaskContext.get().partitionId(), None, None, None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for key, value in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = digest(value.encode())
                    if held is None:
                        first = value
                    else:
                        rows.append(_compared(*held, value, own))
                    held = (key, value, own)
                yield table(rows, key_type, task, [None] * len(rows), [None] * len(rows))
        if held is not None:
            yield table([(held[0], *[None] * 6)], key_type, task, [first], [held[1]])

    found = saved(ordered.mapInArrow(stream, f"{result}, task int, first_text string, last_text string"))

    # One row of each task: its last document meets the first of the next task that has any.
    ends = found.where("last_text is not null")
    # Only the task numbers are put in order; the texts are then joined by them.
    order = Window.orderBy("task")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = ends.select("task", F.coalesce(F.lead("task").over(order), F.first("task").over(whole)).alias("next"))
    following = ends.select(F.col("task").alias("next"), F.col("first_text").alias("following"))
    ends = ends.join(pairs, "task").join(following, "next").select("doc_id", "last_text", "following")

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(key, value, digest(value.encode()), following, digest(following.encode()))
                    for key, value, following in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield table(rows, batch.schema.field(0).type, 0, [None] * len(rows), [None] * len(rows)).select(_FIELDS)

    return found.where("last_text is null").select(_FIELDS).union(ends.mapInArrow(join_ends, result))


def document_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents as hexadecimal text."""
    found = fingerprint_pairs(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})
