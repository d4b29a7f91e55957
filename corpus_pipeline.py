"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Each stage reads what the one before it wrote, and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, mixing, near_duplicates, quality, toxicity
from ledgerline.session import scratch_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    labels = _labels(spark, folder).where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def of_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that reach the quality limit."""
    labels = _labels(spark, folder).where(~quality.held_out(F.col("doc_id")))
    return quality.drop_poor(docs, quality.train(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts, with their number."""
    return byte_bpe.encode(docs).withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", of_quality),
    ("near duplicates", without_copies),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder.

    Stages are written under the session's shared checkpoint folder; the result reads
    the last one, the others are removed as soon as the next stage is written.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            old = spark._jvm.org.apache.hadoop.fs.Path(before)
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        before = path
    return docs
