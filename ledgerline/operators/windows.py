"""Per-key "window-shaped" operators: latest row, tail rows, schedule extension, missed periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import add_months_keep_month_end
from ledgerline.functions.rules import apply_rate


def latest_per_key(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """The row with the highest ``order`` per key, as an aggregate (partial-aggregated).

    ``max`` of a struct compares its first field first, so the struct leads
    with ``order``.  Rows tied on ``order`` must be copies of each other.
    """
    rest = [c for c in columns if c != order and c not in keys]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in [order] + rest])


def tail_per_key(df: DataFrame, keys: list[str], order: str, span: int = 2) -> DataFrame:
    """Rows with ``order >= max(order) - span`` within their key (by value, not by rank).

    The rows are read and shuffled once; a key's rows (a loan's schedule) are few.
    """
    top = F.max(order).over(Window.partitionBy(*keys))
    return df.withColumn("__top", top).filter(F.col(order) >= F.col("__top") - span).select(*df.columns)


def extend_schedule(last: DataFrame, n: str, rate: str, key: str = "loan_no",
                    number: str = "instalment_no", due: str = "due_on",
                    amount: str = "amount") -> DataFrame:
    """Generate ``n`` future monthly rows per key after its last row.

    Row ``i`` gets number ``last + i``, due date ``last_due`` plus ``i`` months
    at midnight (month-end stays month-end) and value ``round(last * (1 + rate))``,
    not compounded.  ``n`` must already be validated as positive.
    """
    i = F.col("__i")
    return (last.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), F.col(n).cast("long"))))
                .withColumn("__new_no", F.col(number) + i)
                .withColumn("__new_due", add_months_keep_month_end(F.col(due), i.cast("int")).cast("timestamp_ntz"))
                .withColumn("__new_amount", apply_rate(F.col(amount), F.col(rate)))
                .drop(number, due, amount)
                .withColumnRenamed("__new_no", number)
                .withColumnRenamed("__new_due", due)
                .withColumnRenamed("__new_amount", amount)
                .drop("__i"))


def missed_periods(flags: DataFrame, paid_prev: Column, paid_prev2: Column,
                   name: str = "missed") -> DataFrame:
    """Consecutive missed periods (1 or 2) for keys that did not pay the previous period."""
    return (flags.filter(~paid_prev)
                 .withColumn(name, F.when(paid_prev2, F.lit(1)).otherwise(F.lit(2)).cast("int")))
