"""Monthly advance-levy summary kept current while card movements arrive.

Every micro-batch (``foreachBatch``):

1. keeps the batch's in-window movements that no earlier batch delivered
   (the same per-month anti join as the movement loader, into a store that
   holds only in-scope movements of the year);
2. computes the levy summary of just those new movements - late rows land in
   their own month because months come from ``txn_at``, not arrival order;
3. adds it to the running totals of the previous batch and writes the result
   as ``totals/batch_id=<n>``.

The totals are at most two rows per month, so step 3 is tiny.  A replayed
batch recomputes its totals from the previous batch's and overwrites its own
folder, so a restart at any point gives the same final totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import rules
from ledgerline.functions.dates import in_window, year_bounds
from ledgerline.plans import cards
from ledgerline.session import scratch_path, stable_key
from ledgerline.sources.sinks import _hadoop_fs
from ledgerline.sources.tables import Tables, table_path
from ledgerline.streaming.movement_load import FILES_PER_BATCH, check_arrived_files, movement_stream, write_new_movements

SUMMARY_KEY = ["month_year", "txn_type"]


def _latest_totals(spark: SparkSession, totals: str, before: int) -> DataFrame | None:
    fs, path, jvm = _hadoop_fs(spark, totals)
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            n = int(name.split("=", 1)[1])
            ok = jvm.org.apache.hadoop.fs.Path(f"{totals}/{name}/_SUCCESS")
            if n < before and fs.exists(ok):
                done.append(n)
    if not done:
        return None
    return spark.read.parquet(f"{totals}/batch_id={max(done)}")


def update_totals(spark: SparkSession, batch: DataFrame, batch_id: int, t: Tables, as_of,
                  store: str, totals: str) -> None:
    months = check_arrived_files(spark, batch)
    lo, hi = year_bounds(as_of, 0)
    kinds = t.txn_kind.filter(rules.levy_scope(F.col("name"))).select("txn_kind_id")
    in_scope = (batch.filter(in_window("txn_at", lo, hi))
                     .join(F.broadcast(kinds), "txn_kind_id", "left_semi"))
    fresh = write_new_movements(spark, in_scope, batch_id, store, months)
    delta = cards.advance_levy_summary(fresh, t.credit_card, t.bank_client, t.txn_kind, t.levy_band, as_of)
    previous = _latest_totals(spark, totals, batch_id)
    if previous is not None:
        both = previous.unionByName(delta)
        delta = both.groupBy(*SUMMARY_KEY).agg(F.sum("total_amount").cast("long").alias("total_amount"),
                                              F.sum("levy_total").cast("long").alias("levy_total"))
    delta.coalesce(1).write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")


def run_levy_summary_stream(spark: SparkSession, base: str, root: str, as_of=cards.LEVY_AS_OF,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Process all arrived movement files, then return the current summary."""
    t = Tables(spark, base)
    cards.require_valid_bands(t.levy_band)
    stream = movement_stream(spark, table_path(base, "card_txn"), files_per_batch)
    query = (stream.writeStream
                   .foreachBatch(lambda df, bid: update_totals(spark, df, bid, t, as_of,
                                                               f"{root}/store", f"{root}/totals"))
                   .option("checkpointLocation", f"{root}/progress")
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    latest = _latest_totals(spark, f"{root}/totals", 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "month_year string, txn_type string, total_amount long, levy_total long")
    return latest.select("month_year", "txn_type", "total_amount", "levy_total")


def advance_levy_summary_stream_job(spark: SparkSession, base: str, as_of=cards.LEVY_AS_OF) -> DataFrame:
    source = table_path(base, "card_txn")
    root = scratch_path(spark, f"levy-summary-stream-{stable_key(source)}-{as_of}", unique=False)
    return run_levy_summary_stream(spark, base, root, as_of)

