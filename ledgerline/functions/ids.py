"""National-id (RUN) parsing and display formats, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _group_by_length(digits: Column) -> Column:
    n = F.length(digits)
    return (F.when(n.between(7, 9),
                   F.concat(F.substring(digits, F.lit(1), n - 6), F.lit("."),
                            F.substring(digits, n - 5, F.lit(3)), F.lit("."),
                            F.substring(digits, n - 2, F.lit(3))))
            .otherwise(digits))


def run_by_length(run: str | Column, check: str | Column) -> Column:
    """7, 8 or 9 digits grouped as d.ddd.ddd / dd.ddd.ddd / ddd.ddd.ddd, check upper-cased."""
    digits = _c(run).cast("string")
    return F.concat(_group_by_length(digits), F.lit("-"), F.upper(_c(check)))


def run_padded8(run: str | Column, check: str | Column) -> Column:
    """Zero-padded to 8 digits and cut to the first 8 (a 9-digit run loses its last digit)."""
    digits = F.lpad(_c(run).cast("string"), 8, "0")
    return F.concat(F.substring(digits, 1, 2), F.lit("."), F.substring(digits, 3, 3), F.lit("."),
                    F.substring(digits, 6, 3), F.lit("-"), _c(check))


def run_padded(run: str | Column, check: str | Column) -> Column:
    """All digits, zero-padded to 8 at least and grouped as dd.ddd.ddd or ddd.ddd.ddd; check as stored."""
    digits = _c(run).cast("string")
    digits = F.when(F.length(digits) < 8, F.lpad(digits, 8, "0")).otherwise(digits)
    return F.concat(_group_by_length(digits), F.lit("-"), _c(check))


def run_grouped(run: str | Column, check: str | Column) -> Column:
    """A dot every three digits from the right, check character as stored."""
    return F.concat(F.replace(F.format_number(_c(run), 0), F.lit(","), F.lit(".")),
                    F.lit("-"), _c(check))


def parse_ids(df: DataFrame, col: str, prefix: str = "parsed") -> DataFrame:
    """Split typed RUN text into number and check character.

    The text is upper-cased and stripped of dots, hyphens and spaces; the last
    character is the check character (a digit or K) and the rest must be 7 to
    9 digits.  Adds ``<prefix>_run`` (long), ``<prefix>_check`` and
    ``<prefix>_valid``; invalid entries get null parts.  The check digit itself
    is not verified.
    """
    clean = F.translate(F.upper(F.col(col)), ".- ", "")
    body = F.expr(f"substring(translate(upper(`{col}`), '.- ', ''), 1, "
                  f"length(translate(upper(`{col}`), '.- ', '')) - 1)")
    check = F.substring(clean, -1, 1)
    valid = (F.coalesce(body.rlike("^[0-9]{7,9}$"), F.lit(False))
             & F.coalesce(check.rlike("^[0-9K]$"), F.lit(False)))
    return (df.withColumn(f"{prefix}_valid", valid)
              .withColumn(f"{prefix}_run", F.when(F.col(f"{prefix}_valid"), body.cast("long")))
              .withColumn(f"{prefix}_check", F.when(F.col(f"{prefix}_valid"), check)))
