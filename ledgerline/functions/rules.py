"""Rule expressions: first-match text classes, flags, tiers and exact rates.

All tests work on the upper-cased label without accent folding unless a rule
says otherwise; a null label behaves as empty text.  Rules are plain data
(ordered lists) turned into ``when`` chains, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_label(col: str | Column, width: int | None = None) -> Column:
    """Upper-cased label, null as empty, optionally cut to ``width`` characters first."""
    c = _c(col)
    if width:
        c = F.substring(c, 1, width)
    return F.upper(F.coalesce(c, F.lit("")))


def contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(text, F.lit(w))
    return cond


def classify_text(text: Column, rules: Sequence[tuple[Sequence[str], object]], default=None) -> Column:
    """First rule whose words all occur in ``text`` gives the value."""
    expr = None
    for words, value in rules:
        cond = F.lit(True)
        for w in words:
            cond = cond & F.contains(text, F.lit(w))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def rate_lookup(label: Column, rates: dict, default=0) -> Column:
    """Value for an exact label from a small mapping, ``default`` for any other label."""
    expr = None
    for key, value in rates.items():
        cond = label == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def decision_table(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First rule whose condition holds gives the outcome (an ordered ``when`` chain)."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d


# Movement kinds --------------------------------------------------------------

# Points categories by first match on the upper-cased kind name.
POINTS_CATEGORY_RULES = [(["SUPER"], "super"), (["AVANCE"], "advance")]
POINTS_CATEGORY_DEFAULT = "purchase"


def points_category(kind_name: str | Column) -> Column:
    return classify_text(upper_label(kind_name), POINTS_CATEGORY_RULES, POINTS_CATEGORY_DEFAULT)


def levy_scope(kind_name: str | Column) -> Column:
    """Cash advances for the banded levy: the name contains AVANCE."""
    return F.contains(upper_label(kind_name), F.lit("AVANCE"))


def levy_super(kind_name: str | Column) -> Column:
    """Super advance in the banded levy: the 40-character name contains SUPER or SÚPER."""
    return contains_any(upper_label(kind_name, 40), ["SUPER", "SÚPER"])


def strict_scope(kind_name: str | Column) -> Column:
    """Cash advances for the reconciled levy: AVANCE and not COMPRA."""
    u = upper_label(kind_name)
    return F.contains(u, F.lit("AVANCE")) & ~F.contains(u, F.lit("COMPRA"))


def strict_super(kind_name: str | Column) -> Column:
    """Super advance in the reconciled levy: the name matches S%PER%."""
    return upper_label(kind_name).like("S%PER%")


# Client kinds ----------------------------------------------------------------

# Client kinds whose upper-cased name contains one of these earn extra card points.
POINTS_EXTRA_WORDS = ["DUE", "PENSION", "TERCERA"]
# Client kinds whose lower-cased name contains this count as independent workers.
INDEPENDENT_WORD = "independ"


def points_extra_kind(kind_name: str | Column) -> Column:
    return contains_any(upper_label(kind_name), POINTS_EXTRA_WORDS)


def independent_kind(kind_name: str | Column) -> Column:
    return F.contains(F.lower(F.coalesce(_c(kind_name), F.lit(""))), F.lit(INDEPENDENT_WORD))


# Tiers -----------------------------------------------------------------------

def tier_value(amount: Column, tiers: Sequence[tuple[int | None, int | None, int]], default=0) -> Column:
    """Value of the first tier ``(low, high, value)`` with ``low <= amount <= high``.

    A ``None`` bound is open.  A null amount falls in no tier.
    """
    expr = None
    for low, high, value in tiers:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (amount >= F.lit(low))
        if high is not None:
            cond = cond & (amount <= F.lit(high))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


def check_tiers(tiers: Sequence[tuple[int | None, int | None, int]], open_low: bool = False) -> None:
    """Reject tiers that are missing, incomplete or inverted.

    Only the last tier may lack its upper bound; lower bounds may be left open
    with ``open_low``, where tiers are told apart by their upper bounds alone.
    """
    if not tiers:
        raise ValueError("no tiers are given")
    for place, (low, high, value) in enumerate(tiers, 1):
        if value is None or (low is None and not open_low) or (high is None and place < len(tiers)):
            raise ValueError(f"tier {place} is incomplete: {(low, high, value)}")
        if low is not None and high is not None and low > high:
            raise ValueError(f"tier {place} is inverted: {low} > {high}")


# Extra points per block by the holder's yearly card total.
POINTS_EXTRA_TIERS = [(500_000, 700_000, 300), (700_001, 900_000, 550), (900_001, None, 700)]
POINTS_BLOCK = 100_000
POINTS_BASE = 250

# Reward tiers for independent workers by the yearly granted loan total.
REWARD_UNIT = 100_000
REWARD_PER_UNIT = 1_200
REWARD_EXTRA_TIERS = [(None, 1_000_000, 100), (None, 3_000_000, 300), (None, None, 550)]


def floor_div(amount: Column, divisor: int) -> Column:
    """Exact floor division of a long (also for negatives)."""
    return F.call_function("div", amount - F.pmod(amount, F.lit(divisor)), F.lit(divisor).cast("long"))


def tiered_points(df, amount: str, basis: str, eligible: str, out: str = "points",
                  tiers=POINTS_EXTRA_TIERS, block: int = POINTS_BLOCK, base: int = POINTS_BASE):
    """``floor(amount / block) * (base + tier bonus)``; the bonus comes from ``basis``
    (for example a yearly total) and applies only where ``eligible`` is true."""
    bonus = F.when(F.col(eligible), tier_value(F.col(basis), tiers)).otherwise(0)
    blocks = floor_div(F.coalesce(F.col(amount), F.lit(0)), block)
    return df.withColumn(out, (blocks * (F.lit(base) + bonus)).cast("long"))


# Loan deferral classes --------------------------------------------------------

# Product classes by first match on the upper-cased product name.
DEFERRAL_CLASS_RULES = [(["HIPOTEC"], "mortgage"), (["CONSUM"], "consumer"), (["AUTOMOT"], "vehicle")]
# Rate by class and number of deferred instalments; pairs not listed are not allowed.
DEFERRAL_RATES = {
    ("mortgage", 1): Decimal("0"),
    ("mortgage", 2): Decimal("0.005"),
    ("consumer", 1): Decimal("0.01"),
    ("vehicle", 1): Decimal("0.02"),
}


def deferral_class(product_name: str | Column) -> Column:
    return classify_text(upper_label(product_name), DEFERRAL_CLASS_RULES, None)


def deferral_rate(cls: Column, n: Column) -> Column:
    expr = None
    for (klass, count), rate in DEFERRAL_RATES.items():
        cond = (cls == F.lit(klass)) & (n == F.lit(count))
        value = F.lit(rate).cast("decimal(9,4)")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(None).cast("decimal(9,4)"))


# Exact money -------------------------------------------------------------------

def apply_pct(amount: Column, pct: Column) -> Column:
    """``round(amount * pct / 100)`` in whole pesos, halves away from zero, exact."""
    exact = amount.cast("decimal(20,0)") * pct.cast("decimal(9,4)") / F.lit(100).cast("decimal(3,0)")
    return F.round(exact, 0).cast("long")


def apply_rate(amount: Column, rate: Column) -> Column:
    """``round(amount * (1 + rate))`` in whole pesos, halves away from zero, exact."""
    exact = amount.cast("decimal(20,0)") * (F.lit(1).cast("decimal(1,0)") + rate.cast("decimal(9,4)"))
    return F.round(exact, 0).cast("long")
