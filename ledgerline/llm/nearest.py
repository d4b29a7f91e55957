"""Approximate nearest neighbours by cross-polytope hashing.

Pseudo-rotations (random signs and fast Hadamard transforms) turn the vectors; the
signed axis nearest to a turned vector is its bucket.  Several tables use different
rotations, and a query looks into the buckets of its nearest few axes in each.  The
vectors found there are ranked by their exact inner product with the query.

Vectors of about the same length form a band with buckets of its own, and a query looks
into every band, so a few long vectors do not crowd the others into the same buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

#: Hash tables, and buckets a query looks into as a share of a table's buckets.
TABLES, PROBED = 10, 0.09
#: Bands of length for each doubling; vectors of length 1 lie in the middle of one.
BANDS = 4
#: Vectors compared in one task at once; fuller buckets are split into several parts.
PART = 4096
#: Pairs whose final scores are computed at once.
_PAIRS = 1 << 15


def _turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform; the width is a power of two."""
    signs = np.random.default_rng(1000 + table)
    rows, width = vectors.shape
    for _ in range(3):
        vectors = vectors * signs.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = vectors.reshape(rows, -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
            step *= 2
        vectors /= np.sqrt(width)
    return vectors


def _unit(vectors: np.ndarray, longest: np.ndarray, query: bool) -> np.ndarray:
    """Unit vectors whose nearness follows the inner product, with zeros up to a power of two.

    Vectors shorter than the longest of their band get an extra coordinate that fills up
    their length; queries have 0 there.
    """
    norms = np.linalg.norm(vectors, axis=1)
    size = vectors.shape[1]
    out = np.zeros((len(vectors), 1 << size.bit_length()))
    out[:, :size] = vectors / (norms if query else longest)[:, None]
    if not query:
        out[:, size] = np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _buckets(vectors: DataFrame, queries: bool) -> DataFrame:
    """A row for each table (and probed axis) with its ``bucket``; vectors may have different widths.

    ``vectors`` has ``vec_id``, ``vector``, ``band`` and the length of the band's ``longest`` vector.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(1).value_lengths().to_numpy()
            for width in np.unique(widths):
                for at in range(0, int((widths == width).sum()), 2048):
                    part = batch.take(pa.array(np.flatnonzero(widths == width)[at:at + 2048]))
                    unit = _unit(_matrix(part.column(1)), part.column(3).to_numpy(), queries)
                    axes = unit.shape[1]
                    many = max(1, round(2 * axes * PROBED)) if queries else 1
                    for table in range(TABLES):
                        turned = _turned(unit, table)
                        both = np.concatenate([turned, -turned], axis=1)
                        best = np.argpartition(-both, many - 1, axis=1)[:, :many]
                        for k in range(many):
                            yield pa.RecordBatch.from_arrays(
                                [part.column(0), part.column(1), part.column(2), pa.array(best[:, k] + 2 * axes * table)],
                                names=["vec_id", "vector", "band", "bucket"])

    return (vectors.select("vec_id", "vector", "band", "longest")
            .mapInArrow(rows, "vec_id bigint, vector array<double>, band bigint, bucket bigint"))


def _best(queries: pa.Table, vectors: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest of one part of a bucket for each of its queries.

    A matrix product finds the candidates.  Its last digits may depend on where a vector stands
    in the matrix, so their scores are summed again pair by pair: equal vectors get equal scores,
    and of a vector with very many copies only the first ``count`` leave the task.
    """
    ids, own = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(ids) and len(own):
        matrix = _matrix(vectors["vector"].combine_chunks())
        lines = _matrix(queries["vector"].combine_chunks())
        for at in range(0, len(own), 256):
            scores = lines[at:at + 256] @ matrix.T
            scores[own[at:at + 256, None] == ids] = -np.inf
            # Everything that ties with the last place stays in.
            least = -np.partition(-scores, min(count, len(ids)) - 1, axis=1)[:, min(count, len(ids)) - 1]
            row, column = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None])) & np.isfinite(scores))
            exact = np.empty(len(row))
            for low in range(0, len(row), _PAIRS):
                pairs = slice(low, low + _PAIRS)
                exact[pairs] = (lines[at + row[pairs]] * matrix[column[pairs]]).sum(axis=1)
            order = np.lexsort((ids[column], -exact, row))
            row, column, exact = row[order], column[order], exact[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < count
            found["query_id"].append(own[at + row[first]])
            found["vec_id"].append(ids[column[first]])
            found["score"].append(exact[first])
    return pa.table({k: np.concatenate(v) if v else np.zeros(0, np.float64 if k == "score" else np.int64)
                     for k, v in found.items()})


def _inner(left: str, right: str) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first, ties to
    the smaller id.  All other rows are candidates.  Rows without an id, null and zero
    vectors and those with a null or non-finite component take no part; equal rows count
    once.  Only vectors of the same length are compared.  A query whose buckets hold
    fewer than ``count`` vectors is compared with all of them.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), vector.alias("vector"), is_query.alias("asks"))
    fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = saved(usable.where(F.col("vec_id").isNotNull() & fine & F.exists("vector", lambda v: v != 0)).distinct())
    total = usable.count()
    length = F.sqrt(_inner("vector", "vector"))
    band = F.coalesce(F.floor(F.log2(length) * BANDS + 0.5), F.lit(0)).cast("bigint")
    bands = saved(usable.select(band.alias("band"), length.alias("length")).groupBy("band").agg(F.max("length").alias("longest"))
                  .withColumn("longest", F.when(F.col("longest") > 0, F.col("longest")).otherwise(1.0)))
    placed = _buckets(usable.withColumn("band", band).join(F.broadcast(bands), "band"), queries=False)
    asked = _buckets(usable.where("asks").withColumns({"band": F.lit(0).cast("bigint"), "longest": F.lit(1.0)}), queries=True)
    asked = asked.drop("band").crossJoin(F.broadcast(bands.select("band")))
    # One row for each bucket that needs more than one part; at most n / PART of them in a table.
    sizes = saved(placed.groupBy("band", "bucket").agg(F.ceil(F.count("*") / PART).alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1).cast("bigint"))
    placed = placed.join(sizes, ["band", "bucket"], "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts))
    asked = asked.join(sizes, ["band", "bucket"], "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))

    def compared(asked_rows: pa.Table, placed_rows: pa.Table) -> pa.Table:
        return _best(asked_rows, placed_rows, count)

    result = "query_id bigint, vec_id bigint, score double"
    found = (asked.select("vec_id", "vector", "band", "bucket", "part").groupBy("band", "bucket", "part")
             .cogroup(placed.select("vec_id", "vector", "band", "bucket", "part").groupBy("band", "bucket", "part"))
             .applyInArrow(compared, result))
    found = saved(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    full = found.groupBy("query_id").count().where(F.col("count") >= count)
    short = saved(usable.where("asks").join(full, F.col("vec_id") == F.col("query_id"), "left_anti"))
    if total and not short.isEmpty():
        # Too few found: every part of the table against these queries, whatever the buckets say.
        blocks = -(-total // PART)
        everyone = usable.withColumn("part", F.expr(f"pmod(xxhash64(vec_id), {blocks}L)"))
        again = short.withColumn("part", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        all_found = (again.select("vec_id", "vector", "part").groupBy("part")
                     .cogroup(everyone.select("vec_id", "vector", "part").groupBy("part")).applyInArrow(compared, result))
        found = found.join(full, "query_id", "left_semi").union(all_found)
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))
