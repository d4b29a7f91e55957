"""Data-quality gates.  Each returns a DataFrame of violations (empty means pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.bands import unbanded_rows, validate_bands

__all__ = ["missing_keys", "expected_ids", "validate_bands", "unbanded_rows", "first_failure"]


def expected_ids(spark: SparkSession, lo: int, hi: int, step: int, name: str) -> DataFrame:
    """The ids ``lo, lo + step, ..., <= hi`` as a distributed range."""
    return spark.range(lo, hi + 1, step).select(F.col("id").alias(name))


def missing_keys(expected: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
    """Expected keys with no row in ``df``."""
    return expected.join(df.select(*keys), keys, "left_anti")


def first_failure(checks: list[tuple[str, object]]):
    """Ordered rejection reasons as one column: the first true condition names the reason."""
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
