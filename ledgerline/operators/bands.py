"""Inclusive band lookups (value between ``band_low`` and ``band_high``).

:class:`BandTable` reads a band table when a job is planned, so a rewritten table takes
effect at once.  A few bands become a ``when`` chain in the value's expression: no join
and no shuffle.  A longer table stays a DataFrame and is joined by bins of values, so
each row meets only the bands near its value, whatever the length of the table.  A band
with a null bound or inverted bounds contains nothing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import bounded_broadcast

#: Up to this many bands a ``when`` chain is used.
CHAINED_BANDS = 64
#: Bins of level ``n`` are 16 ** n values wide; a band lies in the narrowest level where it meets two bins at most.
BIN_BITS, BIN_LEVELS = 4, 16


class Band:
    __slots__ = ("low", "high", "pct")

    def __init__(self, low: int, high: int, pct: Decimal):
        self.low, self.high, self.pct = low, high, pct


def load_bands(bands: DataFrame, low: str = "band_low", high: str = "band_high",
               pct: str = "levy_pct") -> list[Band]:
    """Usable bands ordered by lower bound (rows with a null bound are skipped)."""
    rows = bands.select(low, high, pct).collect()
    usable = [Band(r[0], r[1], r[2]) for r in rows if r[0] is not None and r[1] is not None]
    usable.sort(key=lambda b: (b.low, b.high, b.pct if b.pct is not None else Decimal(0)))
    return usable


def _contains(value: Column, band: Band) -> Column:
    return (value >= F.lit(band.low)) & (value <= F.lit(band.high))


def _pct_lit(band: Band) -> Column:
    return F.lit(band.pct).cast("decimal(9,4)")


def band_first(value: Column, bands: list[Band]) -> Column:
    """Percentage of the matching band with the lowest lower bound; null when none."""
    expr = None
    for b in bands:
        expr = F.when(_contains(value, b), _pct_lit(b)) if expr is None else expr.when(_contains(value, b), _pct_lit(b))
    return expr if expr is not None else F.lit(None).cast("decimal(9,4)")


def band_first_low(value: Column, bands: list[Band]) -> Column:
    """Lower bound of the matching band with the lowest one; null when none."""
    return F.coalesce(F.lit(None).cast("long"), *[F.when(_contains(value, b), F.lit(b.low).cast("long")) for b in bands])


def band_matches(value: Column, bands: list[Band]) -> Column:
    """How many bands contain the value (0 for a null value)."""
    total = F.lit(0)
    for b in bands:
        total = total + F.when(_contains(value, b), 1).otherwise(0)
    return F.coalesce(total, F.lit(0))


def band_max(value: Column, bands: list[Band]) -> Column:
    """Largest percentage among all bands containing the value; null when none."""
    if not bands:
        return F.lit(None).cast("decimal(9,4)")
    if len(bands) == 1:
        b = bands[0]
        return F.when(_contains(value, b), _pct_lit(b))
    return F.greatest(*[F.when(_contains(value, b), _pct_lit(b)) for b in bands])


class BandTable:
    """The usable bands of a table, ready to be looked up by any number of rows."""

    def __init__(self, bands: DataFrame, low: str = "band_low", high: str = "band_high", pct: str = "levy_pct"):
        self.bands = bands.select(F.col(low).cast("long").alias("low"), F.col(high).cast("long").alias("high"),
                                  F.col(pct).cast("decimal(9,4)").alias("pct")).filter("low <= high")
        self.few = load_bands(self.bands.limit(CHAINED_BANDS + 1), "low", "high", "pct")
        self.empty = not self.few and bands.isEmpty()

    def attach(self, df: DataFrame, value: str | Column, first: str | None = None, first_low: str | None = None,
               matches: str | None = None, largest: str | None = None) -> DataFrame:
        """Add what the bands say of ``value`` under the names given.

        ``first`` and ``first_low`` are the percentage and lower bound of the matching band
        with the lowest lower bound, ``largest`` the largest percentage of all matching
        bands (all null when there is none), and ``matches`` how many bands match.
        """
        value = F.col(value) if isinstance(value, str) else value
        columns = df.columns
        if len(self.few) <= CHAINED_BANDS:
            found = {first: band_first(value, self.few), first_low: band_first_low(value, self.few),
                     matches: band_matches(value, self.few), largest: band_max(value, self.few)}
        else:
            df, hits = self._near(df, value)
            found = {first: F.array_min(hits)["pct"], first_low: F.array_min(hits)["low"], matches: F.size(hits),
                     largest: F.array_max(F.transform(hits, lambda b: b["pct"]))}
        return df.select(*columns, *[column.alias(name) for name, column in found.items() if name])

    def _near(self, df: DataFrame, value: Column) -> tuple[DataFrame, Column]:
        """``df`` joined to the bins of each level, and the bands that hold the value as an array."""
        level = F.lit(BIN_LEVELS - 1)
        for n in reversed(range(BIN_LEVELS - 1)):
            narrow = F.try_subtract(F.shiftright("high", BIN_BITS * n), F.shiftright("low", BIN_BITS * n)) <= 1
            level = F.when(narrow, n).otherwise(level)
        levels = self.bands.withColumn("level", level)
        hits = []
        for n in sorted(r.level for r in levels.select("level").distinct().collect()):
            width = BIN_BITS * n
            bins = (levels.filter(F.col("level") == n)
                    .select(F.explode(F.sequence(F.shiftright("low", width), F.shiftright("high", width))).alias("__bin"),
                            F.struct("low", "high", "pct").alias("band"))
                    .groupBy("__bin").agg(F.collect_list("band").alias(f"__bands_{n}")))
            df = df.join(bounded_broadcast(bins), F.shiftright(value, width) == F.col("__bin"), "left").drop("__bin")
            near = F.filter(f"__bands_{n}", lambda b: (value >= b["low"]) & (value <= b["high"]))
            hits.append(F.coalesce(near, F.array().cast("array<struct<low:bigint,high:bigint,pct:decimal(9,4)>>")))
        return df, F.concat(*hits)


def band_join_max(df: DataFrame, value: str, bands: DataFrame, out: str = "levy_pct",
                  default: Decimal | None = Decimal("0")) -> DataFrame:
    """Attach the largest percentage of all bands that contain the value, ``default`` when none does."""
    found = BandTable(bands).attach(df, value, largest=out)
    if default is not None:
        found = found.withColumn(out, F.coalesce(F.col(out), F.lit(default).cast("decimal(9,4)")))
    return found


def validate_bands(bands: DataFrame) -> DataFrame:
    """Problems in a band table, one row each: 'missing_bound', 'inverted', or 'empty'.

    A row with both a missing bound and inverted bounds reports only the
    missing bound; overlaps are not a problem here.  Computed lazily: the
    'empty' row comes from a global count, which always yields one row.
    """
    lo, hi = F.col("band_low"), F.col("band_high")
    problem = (F.when(lo.isNull() | hi.isNull(), F.lit("missing_bound"))
                .when(lo > hi, F.lit("inverted")))
    rows = (bands.select("band_low", "band_high", "levy_pct", problem.alias("problem"))
                 .filter(F.col("problem").isNotNull()))
    empty = (bands.agg(F.count(F.lit(1)).alias("n"))
                  .filter(F.col("n") == 0)
                  .select(F.lit(None).cast("long").alias("band_low"),
                          F.lit(None).cast("long").alias("band_high"),
                          F.lit(None).cast("decimal(9,4)").alias("levy_pct"),
                          F.lit("empty").alias("problem")))
    return rows.unionByName(empty)


def unbanded_rows(df: DataFrame, value: str, bands: DataFrame) -> DataFrame:
    """Rows whose non-null ``value`` lies in no band."""
    counted = BandTable(bands).attach(df.filter(F.col(value).isNotNull()), value, matches="__matches")
    return counted.filter("__matches = 0").drop("__matches")
