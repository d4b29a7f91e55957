"""Incremental load of raw card movements into a clean table, one row per movement.

The raw files are read as a file stream with the declared schema; progress is
kept in a streaming checkpoint, so each run takes only files not yet
processed and a restart resumes where the last committed batch ended.

Each micro-batch is written by ``foreachBatch`` into its own folders
``month=<yyyymm>/batch_id=<n>``.  A batch that is replayed after a failure
overwrites exactly its own folders, so nothing is written twice.  Copies are
dropped within the batch, and movements already stored by earlier batches
are removed with an anti join that reads only the months the batch touches
(copies share ``txn_at``, hence the month), so the work per batch grows with
the batch, not with the table.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import period_of
from ledgerline.schemas import MOVEMENT_COLUMNS, TABLES
from ledgerline.session import scratch_path, stable_key
from ledgerline.sources.tables import check_files, check_schema, table_path

KEY = ["card_no", "txn_no"]
#: Files that one batch takes by default, so that the first of many batches does not hold the whole history.
FILES_PER_BATCH = 1000


def movement_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over the raw movements with the declared schema.

    Each row carries its file in ``source_file``, by which every batch checks the
    types of the files that arrived (:func:`check_arrived_files`).
    """
    check_schema(spark.read.parquet(source).schema, TABLES["card_txn"], "card_txn")
    reader = spark.readStream.schema(TABLES["card_txn"]).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_as_glob(source)).select("*", F.col("_metadata.file_path").alias("source_file"))


def check_arrived_files(spark: SparkSession, batch: DataFrame) -> list[int]:
    """Stop the load if a file of the batch does not have the declared column types; returns the batch's months."""
    found = batch.select("source_file", period_of("txn_at").alias("month")).distinct().collect()
    files = {unquote(r.source_file) for r in found}
    if files:
        check_files(spark, sorted(files), "card_txn")
    return sorted({r.month for r in found})


def _as_glob(path: str) -> str:
    """The same location written as a one-match glob.

    The file stream source treats a plain path as the folder holding the
    files; written as a glob it accepts a single file as well as a folder.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}" if name else path


STORED_SCHEMA = T.StructType(TABLES["card_txn"].fields + [T.StructField("month", T.LongType()),
                                                           T.StructField("batch_id", T.LongType())])


def _fs(spark: SparkSession, path: str):
    from ledgerline.sources.sinks import _hadoop_fs

    return _hadoop_fs(spark, path)


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    if not paths:
        return []
    fs, _, jvm = _fs(spark, paths[0])
    return [p for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p))]


def _read_stored(spark: SparkSession, table: str, paths: list[str]) -> DataFrame | None:
    found = _existing(spark, paths)
    if not found:
        return None
    return spark.read.schema(STORED_SCHEMA).option("basePath", table).parquet(*found)


def write_new_movements(spark: SparkSession, batch: DataFrame, batch_id: int, table: str,
                        months: list[int] | None = None) -> DataFrame:
    """Store the batch's movements that no earlier batch stored; returns what was stored.

    ``months`` are those that the batch touches, if they are known already.

    The table is laid out as ``month=<yyyymm>/batch_id=<n>``: only the folders
    of the months the batch touches are listed and read, and the batch's own
    folders are replaced on a replay (dynamic partition overwrite).
    """
    table = table.rstrip("/")
    if months is None:
        months = sorted(r[0] for r in batch.select(period_of("txn_at")).distinct().collect())
    # One range shuffle on (month, card_no, txn_no) serves both the removal of
    # copies (copies share their month) and the write: each task holds a
    # contiguous run of months, so a batch writes about one file per task and
    # month boundary instead of one per task and month.  The full key keeps a
    # busy card splittable.
    rows = (batch.select(*MOVEMENT_COLUMNS).withColumn("month", period_of("txn_at"))
                 .repartitionByRange("month", "card_no", "txn_no")
                 .dropDuplicates(["month", *KEY])
                 .withColumn("batch_id", F.lit(batch_id).cast("long")))
    earlier = _read_stored(spark, table, [f"{table}/month={m}" for m in months])
    if earlier is not None:
        seen = earlier.filter(F.col("batch_id") < batch_id).select(*KEY, "month")
        rows = rows.join(seen, [*KEY, "month"], "left_anti")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "batch_id").parquet(table))
    written = _read_stored(spark, table, [f"{table}/month={m}/batch_id={batch_id}" for m in months])
    if written is None:
        return spark.createDataFrame([], TABLES["card_txn"])
    return written.select(*MOVEMENT_COLUMNS)


def _load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> None:
    write_new_movements(spark, batch, batch_id, table, check_arrived_files(spark, batch))


def load_card_movements(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process every raw file not yet loaded, then stop (restart-safe)."""
    stream = movement_stream(spark, source, files_per_batch)
    query = (stream.writeStream
                   .foreachBatch(lambda df, bid: _load_batch(spark, df, bid, table))
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def read_movements(spark: SparkSession, table: str) -> DataFrame:
    stored = _read_stored(spark, table.rstrip("/"), [table.rstrip("/")])
    if stored is None:
        return spark.createDataFrame([], TABLES["card_txn"])
    return stored.select(*MOVEMENT_COLUMNS)


def card_movement_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Load ``<base>/card_txn.parquet`` into a clean table kept in the checkpoint folder.

    The table and the stream's progress live under a folder named after the
    source, so running again finds nothing new and changes nothing.
    """
    source = table_path(base, "card_txn")
    root = scratch_path(spark, f"card-movements-{stable_key(source)}", unique=False)
    load_card_movements(spark, source, f"{root}/table", f"{root}/progress")
    return read_movements(spark, f"{root}/table")
