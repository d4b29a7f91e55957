"""Near-duplicate documents: banded MinHash candidates, tested by odd sketches, confirmed on full sets.

Documents are compared as sets of word shingles.  MinHash samples are grouped in
bands to find candidates, and folded into a parity bitmap (an odd sketch) whose
XOR population count estimates how many samples differ.  A second parity bitmap,
of the whole set, gives a lower bound on the number of differing shingles, so it
rejects candidates without ever losing a link.  What passes both is confirmed on
the full shingle sets.

Large groups cost no pairs of all their members: equal sets are one node, the
members of a band bucket are compared with one pivot first, and only members that
this leaves outside the bucket's main component are compared with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import components, saved
from ledgerline.llm.signatures import (SAMPLES, SKETCH_WORDS, band_keys, minhash, odd_sketches, set_parity,
                                       shingle_sets)
from ledgerline.llm.textbytes import mix, per_slice

#: Ids broadcast at most (16 MB); beyond that the join is shuffled.
BROADCAST_IDS = 2_000_000
PARITY_WORDS = 16


def _list_column(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit print of the set, band keys and both bitmaps for each document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in per_slice(batches, "text"):
            sizes, prints, samples, parity = [], [], [], []
            for shingles in shingle_sets(texts, width):
                sizes.append(len(shingles))
                spread = mix(shingles)
                prints.append((spread.sum(dtype=np.uint64), mix(spread + np.uint64(1)).sum(dtype=np.uint64)))
                samples.append(minhash(shingles))
                parity.append(set_parity(shingles, PARITY_WORDS))
            prints = np.array(prints, dtype=np.uint64).view(np.int64)
            samples = np.array(samples)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 _list_column(band_keys(samples)), _list_column(odd_sketches(samples)),
                 _list_column(np.array(parity))],
                names=["doc_id", "n_shingles", "set_high", "set_low", "bands", "sketch", "parity"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {kind}, n_shingles bigint, set_high bigint, set_low bigint, "
                                 "bands array<bigint>, sketch array<bigint>, parity array<bigint>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in per_slice(batches, "text"):
            sets = list(shingle_sets(texts, width))
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)],
                                             names=["node", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"node {kind}, shingles array<bigint>")


def with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of documents on ``doc_id``; saved ids are broadcast only if they are few."""
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how)


def _may_link(percent: int) -> Column:
    """Whether the bitmaps of nodes ``l`` and ``r`` allow a similarity of ``percent``.

    Each differing sample changes at most two bits of the odd sketch.  A pair at the
    threshold exceeds the expected number of differing samples by five standard
    deviations about once in three million.  The set's own bitmap never differs in
    more bits than the sets differ in shingles.
    """
    def differing(column: str, words: int) -> Column:
        total = F.lit(0)
        for i in range(words):
            total = total + F.bit_count(F.col(f"l.{column}")[i].bitwiseXOR(F.col(f"r.{column}")[i]))
        return total

    share = 1 - percent / 100
    samples = SAMPLES * share + 5 * (SAMPLES * share * (1 - share)) ** 0.5
    both = F.col("l.n_shingles") + F.col("r.n_shingles")
    return ((differing("parity", PARITY_WORDS) * (100 + percent) <= both * (100 - percent))
            & (differing("sketch", SKETCH_WORDS) <= int(2 * samples)))


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    pairs = saved(pairs)
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = saved(_full_sets(with_ids(docs, ids, "left_semi"), width).distinct())
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    judged = pairs.join(left, "a").join(right, "b").select(
        "a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("both"))
    return saved(judged.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
                 .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are runs of bytes other than white space, with A-Z lower-cased.  A text
    of fewer than ``width`` words has its word sequence as its only shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether the row carries that smallest id).  Null and empty texts have no
    shingles and link with nothing.  Rows that share an id are one document: a link
    of one of them holds for all.  A row without an id is kept and has a null
    component.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    signatures = saved(_signatures(docs, width))
    told = signatures.where("doc_id is not null and n_shingles > 0")
    nodes = saved(told.groupBy("set_high", "set_low").agg(
        F.min("doc_id").alias("node"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch", "parity"))))
    features = nodes.select("node", "n_shingles", "sketch", "parity")

    # Buckets of one band key with two members or more.
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count("*").alias("members"))
                   .where("members > 1").drop("members"))
    members = saved(buckets.join(shared, "bucket"))

    # First every member against the pivot of its bucket.
    stars = members.where("pivot <> node").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    stars = (stars.join(features.alias("l"), F.col("a") == F.col("l.node"))
             .join(features.alias("r"), F.col("b") == F.col("r.node")).where(_may_link(percent)).select("a", "b").distinct())
    links = _confirmed(stars, docs, width, percent)
    # Different texts under one id belong together.
    same_id = told.groupBy("doc_id").agg(F.min("set_high").alias("x"), F.max("set_high").alias("y")).where("x <> y")
    same_id = told.join(same_id, "doc_id").join(nodes.select("set_high", "set_low", "node"), ["set_high", "set_low"])
    links = saved(links.union(same_id.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))).distinct())
    groups = components(links)

    # Then the members outside a bucket's main component against those of other components.
    members = saved(members.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")))
    counts = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = saved(counts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                               F.count("*").alias("parts")).where("parts > 1").drop("parts"))
    mixed = saved(members.join(mixed, "bucket").join(features, "node"))
    outside = mixed.where("component <> main")
    pairs = outside.alias("l").join(mixed.alias("r"), (F.col("l.bucket") == F.col("r.bucket"))
                                    & (F.col("l.component") != F.col("r.component"))
                                    & ((F.col("r.component") == F.col("r.main")) | (F.col("r.node") > F.col("l.node")))
                                    & _may_link(percent))
    pairs = pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()
    more = _confirmed(pairs, docs, width, percent)
    if not more.isEmpty():
        groups = components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(more))

    labels = nodes.select("set_high", "set_low", "node").join(groups, "node", "left").select(
        "set_high", "set_low", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (signatures.select("doc_id", "n_shingles", "set_high", "set_low")
            .join(labels, ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows that share an id one stays.  Rows without an id all stay.
    """
    judged = saved(near_duplicates(docs, width, percent))
    dropped = saved(judged.where("not kept").select("doc_id").distinct())
    repeated = saved(judged.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    kept = with_ids(docs, dropped, "left_anti")
    if repeated.isEmpty():
        return kept
    once = with_ids(kept, repeated, "left_semi").dropDuplicates(["doc_id"])
    return with_ids(kept, repeated, "left_anti").unionByName(once.select(kept.columns))


def document_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4)
