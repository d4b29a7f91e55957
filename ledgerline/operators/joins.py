"""Join operators.

Broadcasting is only used behind a size check: :func:`bounded_broadcast`
compares Spark's size estimate of the candidate side with a bound and falls back
to a regular shuffle join when the side may be larger.  Shuffle joins run with
adaptive execution, which splits skewed partitions (one busy card or client) at runtime.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for broadcasting a dimension side (rows); a session can lower or
# raise it with the setting below.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_ROWS_CONF = "spark.ledgerline.broadcast.maxRows"


# Bytes that a row of a dimension takes in its files, on average and at most.
ROW_BYTES = 32


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of a plan's size, from file sizes; it reads no data and runs no job.

    Joins multiply the sizes of their sides, so an estimate errs on the large side.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` is estimated to hold at most ``max_rows`` rows."""
    return estimated_bytes(df) <= max_rows * ROW_BYTES


def broadcast_bound(df: DataFrame, max_rows: int | None = None) -> int:
    """The row bound for broadcasting: the argument, else the session setting, else the default."""
    if max_rows is not None:
        return max_rows
    return int(df.sparkSession.conf.get(BROADCAST_MAX_ROWS_CONF, str(BROADCAST_MAX_ROWS)))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, within: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when its estimated size is below the bound, else ``df``.

    Estimates of joined tables are far too large.  ``within`` names a table that has at
    least as many rows as ``df``, by which the size is judged instead.

    Beyond the bound the caller's join stays a shuffle join, which adaptive
    execution may still turn into a broadcast once the shuffle has measured
    the side, and which it splits when one key is skewed.
    """
    bound = broadcast_bound(df, max_rows)
    return F.broadcast(df) if bound > 0 and fits(df if within is None else within, bound) else df


HOT_KEY_SHARE_CONF = "spark.ledgerline.skew.hotKeyShare"


def hot_keys(fact: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows of ``fact``.

    There can be at most ``1 / share`` such keys, so the result is small by
    construction.  Counts per key are combined map-side; the total is a
    one-row aggregate joined back through a broadcast of that row.
    """
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    return (counts.join(F.broadcast(total), F.col("__n") >= F.col("__total") * F.lit(share))
                  .select(key))


def isolate_hot_keys_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                          share: float = 0.01) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique on ``key``) with hot keys handled map-side.

    Rows of keys that hold at least ``share`` of the fact are joined against
    a broadcast of just those keys' dimension rows (at most ``1 / share``
    rows), so no single reducer receives them; all other rows take the
    ordinary shuffle join.  The result equals ``fact.join(dim, key, how)``
    for ``how`` in inner and left.
    """
    hot = F.broadcast(hot_keys(fact, key, share))
    hot_dim = F.broadcast(dim.join(hot, key, "left_semi"))
    hot_rows = fact.join(hot, key, "left_semi").join(hot_dim, key, how)
    cold_rows = fact.join(hot, key, "left_anti").join(dim, key, how)
    return hot_rows.unionByName(cold_rows)


def present_in_period(df: DataFrame, events: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Flag rows of ``df`` that have at least one event for their key."""
    marks = events.select(*keys).distinct().withColumn(flag, F.lit(True))
    return (df.join(marks, keys, "left")
              .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def join_on_parsed_id(df: DataFrame, formatted: str, dim: DataFrame, key: str,
                      how: str = "inner") -> DataFrame:
    """Join on the number recovered from formatted id text such as ``12.345.678-K``.

    Dots are removed and everything from the hyphen on is dropped; text that
    does not parse joins nothing.
    """
    number = F.expr(f"try_cast(split(replace(`{formatted}`, '.', ''), '-')[0] AS BIGINT)")
    return df.withColumn("__parsed_id", number).join(
        dim, F.col("__parsed_id") == dim[key], how).drop("__parsed_id")
