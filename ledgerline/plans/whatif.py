"""What other rules would cost: points tiers, reward rates and levy bands given as arguments.

Each question is answered from one aggregate per holder or client, or one pass over the
year's advances, however many sets of rules are asked about.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import year_bounds
from ledgerline.plans import cards, credit
from ledgerline.sources.tables import Tables


class TierSet(NamedTuple):
    """Limits of three spend tiers (low, high, low, high, low) and points per block: base, then each tier's extra."""

    name: str
    limits: tuple[int | None, ...]
    points: tuple[int, int, int, int] = (250, 300, 550, 700)

    @property
    def status(self) -> str:
        low1, high1, low2, high2, _ = self.limits
        if None in self.limits:
            return "incomplete"
        return "inverted" if low1 > high1 or low2 > high2 else "ok"

    @property
    def tiers(self) -> list[tuple[int | None, int | None, int]]:
        """The tiers as :func:`ledgerline.plans.cards.card_points` takes them."""
        low1, high1, low2, high2, low3 = self.limits
        return [(low1, high1, self.points[1]), (low2, high2, self.points[2]), (low3, None, self.points[3])]


class RateSet(NamedTuple):
    """Limits of the yearly loans, pesos per unit, and extra pesos per unit up to each limit and above."""

    name: str
    limits: tuple[int, int]
    per_unit: int
    extra: tuple[int, int, int] = (100, 300, 550)

    @property
    def tiers(self) -> list[tuple[None, int | None, int]]:
        return [(None, self.limits[0], self.extra[0]), (None, self.limits[1], self.extra[1]), (None, None, self.extra[2])]


TIER_SETS = (
    TierSet("current", (500_000, 700_000, 700_001, 900_000, 900_001)),
    TierSet("raised", (1_000_000, 2_000_000, 2_000_001, 4_000_000, 4_000_001)),
    TierSet("inverted", (700_000, 500_000, 700_001, 900_000, 900_001)),
    TierSet("incomplete", (500_000, 700_000, 700_001, None, 900_001)),
)
RATE_SETS = (
    RateSet("current", (1_000_000, 3_000_000), 1_200),
    RateSet("raised", (2_000_000, 6_000_000), 1_500),
)


def _one_row_each(df: DataFrame, names: Sequence[str], sums: dict[str, list]) -> DataFrame:
    """Sums over ``df``, given as one column per name under each heading, as one row per name."""
    totals = df.agg(*[F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(f"{heading}_{i}")
                      for heading, columns in sums.items() for i, column in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(name).alias("name"), *[F.col(f"{heading}_{i}").alias(heading) for heading in sums])
                     for i, name in enumerate(names)])
    return totals.select(F.inline(rows))


def points_by_tier_set(holders: DataFrame, sets: Sequence[TierSet] = TIER_SETS) -> DataFrame:
    """Points that the year of ``holders`` (:func:`~ledgerline.plans.cards.points_holders`) costs under each set.

    ``extra_points`` is the part above the base.  Sets with incomplete or inverted limits are
    named with their status and priced as null.
    """
    priced = [cards.holder_points(s.tiers, s.points[0]) for s in sets]
    totals = _one_row_each(holders, [s.name for s in sets],
                           {"points": [p for p, _ in priced], "extra_points": [extra for _, extra in priced]})
    status = F.create_map(*[F.lit(text) for s in sets for text in (s.name, s.status)])[F.col("name")]
    return totals.select(F.col("name").alias("tier_set"), status.alias("status"),
                         *[F.when(status == "ok", F.col(c)).alias(c) for c in ("points", "extra_points")])


def rewards_by_rate_set(loans: DataFrame, sets: Sequence[RateSet] = RATE_SETS) -> DataFrame:
    """Clients rewarded and rewards paid for ``loans`` (:func:`~ledgerline.plans.credit.yearly_loans`) under each set."""
    priced = [credit.loan_reward(s.per_unit, s.tiers) for s in sets]
    totals = _one_row_each(loans, [s.name for s in sets], {
        "clients": [(reward > 0).cast("int") for reward, _ in priced], "reward": [reward for reward, _ in priced],
        "extra": [extra for _, extra in priced]})
    return totals.withColumnRenamed("name", "rate_set")


def graduated_bands(spark, steps: int = 100_000) -> DataFrame:
    """A levy table of ``steps`` bands: from the square of k to that of k + 1, at 1 + k / 1000 percent, 5.5 at most."""
    k = F.col("id")
    return spark.range(steps).select((k * k).alias("band_low"), (k * k + 2 * k).alias("band_high"),
                                     F.least((F.lit(1000) + k).cast("decimal(9,0)") / 1000, F.lit(5.5)).cast("decimal(9,4)").alias("levy_pct"))


def graduated_levy(txns: DataFrame, cards_df: DataFrame, clients: DataFrame, txn_kinds: DataFrame, bands: DataFrame,
                   graduated: DataFrame, as_of=cards.LEVY_AS_OF) -> DataFrame:
    """The year's levy under the ``graduated`` table beside that of each present band.

    Both tables are looked up for the same advances, which are read once.
    """
    held, _ = cards._held_advances(txns, cards_df, clients, txn_kinds, *year_bounds(as_of, 0))
    levied = cards.with_levy(cards.with_levy(held, bands, band_low="band_low"), graduated, "graduated_levy")
    return levied.groupBy("band_low").agg(
        F.count(F.lit(1)).alias("movements"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("total_amount"),
        F.sum("levy").alias("levy"), F.sum("graduated_levy").alias("graduated_levy"))


# Entry points over a folder of tables ----------------------------------------------

def points_by_tier_set_job(spark, base, as_of=cards.POINTS_AS_OF, sets=TIER_SETS):
    t = Tables(spark, base)
    return points_by_tier_set(cards.points_holders(t.card_txn, t.credit_card, t.bank_client, t.client_kind, t.txn_kind, as_of), sets)


def rewards_by_rate_set_job(spark, base, as_of=credit.REWARDS_AS_OF, sets=RATE_SETS):
    t = Tables(spark, base)
    return rewards_by_rate_set(credit.yearly_loans(t.bank_client, t.client_kind, t.loan, as_of), sets)


def graduated_levy_job(spark, base, as_of=cards.LEVY_AS_OF):
    t = Tables(spark, base)
    return graduated_levy(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, t.levy_band, graduated_bands(spark), as_of)
