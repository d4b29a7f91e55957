"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stepped_id_filter(df: DataFrame, col: str, lo: int, hi: int, step: int) -> DataFrame:
    """Ids in ``[lo, hi]`` lying on the step from ``lo``."""
    c = F.col(col)
    return df.filter(c.between(lo, hi) & (((c - lo) % step) == 0))


def late_rows(df: DataFrame, due: str, paid: str, name: str = "days_late") -> DataFrame:
    """Rows paid on a calendar day after the due day, with the whole days late."""
    days = F.datediff(F.to_date(F.col(paid)), F.to_date(F.col(due)))
    return df.filter(F.col(paid).isNotNull() & (days > 0)).withColumn(name, days.cast("int"))
