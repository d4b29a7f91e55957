"""Card movements: distinct movements and the joins to cards, holders and kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import in_window
from ledgerline.operators.joins import HOT_KEY_SHARE_CONF, bounded_broadcast, isolate_hot_keys_join

MOVEMENT_KEY = ["card_no", "txn_no"]


def distinct_movements(txns: DataFrame, lo=None, hi=None) -> DataFrame:
    """One row per ``(card_no, txn_no)``; stored rows equal on that key are copies.

    The optional window filter is applied first so it reaches the scan.  The
    de-duplication shuffles on the full key, which spreads even the busiest
    card evenly, and drops copies map-side before the shuffle.
    """
    if lo is not None:
        txns = txns.filter(in_window("txn_at", lo, hi))
    return txns.dropDuplicates(MOVEMENT_KEY)


def with_holder(movements: DataFrame, cards: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Attach the holder run of registered cards (inner join; unregistered cards drop).

    The card table grows with the data, so it is broadcast only below the row
    bound; above it the join shuffles on card_no and adaptive execution splits
    the partition of a busy card.  With ``spark.ledgerline.skew.hotKeyShare``
    set (for example 0.01), cards holding that share of the movements are
    joined map-side instead (see :func:`isolate_hot_keys_join`).
    """
    dim = cards.select("card_no", "run")
    small = bounded_broadcast(dim, max_rows)
    share = movements.sparkSession.conf.get(HOT_KEY_SHARE_CONF, None)
    if share and small is dim:
        # Cards too many to broadcast: keep the busiest cards off the shuffle.
        return isolate_hot_keys_join(movements, dim, "card_no", "inner", float(share))
    return movements.join(small, "card_no")


def with_client(df: DataFrame, clients: DataFrame, columns: list[str],
                max_rows: int | None = None, how: str = "inner") -> DataFrame:
    """Attach client columns by run."""
    return df.join(bounded_broadcast(clients.select("run", *columns), max_rows), "run", how)


def with_kind(df: DataFrame, kinds: DataFrame, name: str = "kind_name", how: str = "inner") -> DataFrame:
    """Attach the movement kind name (kinds are a small rule table)."""
    k = kinds.select("txn_kind_id", F.col("name").alias(name))
    return df.join(bounded_broadcast(k, 100_000), "txn_kind_id", how)
