"""Card jobs: loyalty points, banded levy on cash advances and card activity reports.

Shape of the plans (checked with ``explain``):

* the year window is a pushed Parquet filter on ``txn_at``;
* copies of a movement are removed with one shuffle on ``(card_no, txn_no)``,
  which spreads the busiest card over all reducers;
* rule tables (movement kinds, client kinds, levy bands) are small and fixed:
  kinds are broadcast behind a size check and bands become a ``when`` chain;
* cards and clients grow with the data: they are broadcast only below a row
  bound, otherwise joined by shuffle with adaptive skew splitting;
* per-holder totals are aggregated (map-side combined) before they are joined
  back, and monthly summaries are aggregated from the detail, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import rules
from ledgerline.functions.dates import (in_window, month_bounds, month_key, month_key_order,
                                        to_datetime, ts_literal, year_bounds)
from ledgerline.operators.aggregates import (active_months, below_peak, monthly_pivot,
                                             monthly_summary_dense, monthly_summary_sparse)
from ledgerline.operators.bands import BandTable, validate_bands
from ledgerline.operators.gates import first_failure
from ledgerline.operators.joins import bounded_broadcast, broadcast_bound, fits, present_in_period
from ledgerline.operators.movements import distinct_movements, with_client, with_holder, with_kind
from ledgerline.session import checkpoint_dir, scratch_path, stable_key
from ledgerline.sources import sinks
from ledgerline.sources.tables import Tables, read_table

POINTS_AS_OF = "2025-01-15"
LEVY_AS_OF = "2020-07-01"
RECONCILED_AS_OF = "2025-03-31"
ACTIVITY_YEAR = 2024
ACTIVITY_MONTH = "2025-06"

# Labels of the two levy summaries.
LEVY_PLAIN, LEVY_SUPER = "Avance", "Súper Avance"
STRICT_PLAIN, STRICT_SUPER = "Avance en Efectivo", "Súper Avance en Efectivo"

DETAIL_COLUMNS = ["run", "run_check", "card_no", "txn_no", "txn_at", "txn_kind"]


class LevyError(RuntimeError):
    """The levy cannot be computed (no bands, or a total outside every band)."""


def _kind_flags(client_kinds: DataFrame) -> DataFrame:
    return client_kinds.select("client_kind_id",
                               rules.points_extra_kind("name").alias("points_extra"),
                               rules.independent_kind("name").alias("independent"))


# Points ------------------------------------------------------------------------

def held_movements(txns: DataFrame, cards: DataFrame, as_of=POINTS_AS_OF) -> DataFrame:
    """Distinct movements of the year before ``as_of`` on registered cards, with the holder run."""
    lo, hi = year_bounds(as_of, -1)
    movements = distinct_movements(
        txns.select("card_no", "txn_no", "txn_at", "txn_kind_id", "amount"), lo, hi)
    return with_holder(movements, cards)


def points_from_held(held: DataFrame, clients: DataFrame, client_kinds: DataFrame, txn_kinds: DataFrame,
                     tiers=rules.POINTS_EXTRA_TIERS, base_points: int = rules.POINTS_BASE) -> DataFrame:
    """Points per held movement; the holder's yearly total is taken over ``held``."""
    rules.check_tiers(tiers)
    # One row per holder: check character, kind flag and yearly total -> extra.
    totals = held.groupBy("run").agg(F.sum("amount").alias("year_total"))
    holders = (clients.select("run", "run_check", "client_kind_id")
               .join(bounded_broadcast(_kind_flags(client_kinds), 100_000), "client_kind_id")
               .join(totals, "run"))
    extra = F.when(F.col("points_extra"),
                   rules.tier_value(F.col("year_total"), tiers)).otherwise(0)
    holders = holders.select("run", "run_check", extra.alias("extra"))
    if fits(clients.select("run", "run_check", "client_kind_id"), broadcast_bound(held)):
        holders = F.broadcast(holders)
    else:
        # Written down, the holders are no longer dealt out by run, so both sides are shuffled
        # for the join and adaptive execution can split the busiest holder's movements.
        holders = holders.checkpoint(eager=True)

    detail = with_kind(held.join(holders, "run"), txn_kinds, "txn_kind")
    blocks = rules.floor_div(F.coalesce(F.col("amount"), F.lit(0)), rules.POINTS_BLOCK)
    points = (blocks * (F.lit(base_points) + F.col("extra"))).cast("long")
    return detail.select(*DETAIL_COLUMNS, "amount", points.alias("points"))


def card_points(txns: DataFrame, cards: DataFrame, clients: DataFrame, client_kinds: DataFrame,
                txn_kinds: DataFrame, as_of=POINTS_AS_OF, tiers=rules.POINTS_EXTRA_TIERS,
                base_points: int = rules.POINTS_BASE) -> DataFrame:
    """Points per movement of the year before ``as_of``.

    ``points = floor(amount / 100000) * (base_points + extra)``; ``extra`` is the
    value of the tier ``(low, high, value)`` that holds the holder's yearly total
    over all registered cards and kinds, and only for client kinds that earn extra
    points.  Missing or inverted tiers are an error.  The year's distinct, card-joined
    movements are checkpointed (written once to the shared checkpoint folder,
    lineage cut), so both the per-holder totals and the detail read them
    without de-duplicating the year twice.
    """
    rules.check_tiers(tiers)
    held = held_movements(txns, cards, as_of)
    checkpoint_dir(held.sparkSession)
    return points_from_held(held.checkpoint(eager=True), clients, client_kinds, txn_kinds, tiers, base_points)


POINTS_SUMMARY_COLUMNS = ["month_year", "purchase_amount", "purchase_points", "advance_amount",
                          "advance_points", "super_amount", "super_points"]


def card_points_summary(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                        client_kinds: DataFrame, txn_kinds: DataFrame, as_of=POINTS_AS_OF,
                        detail: DataFrame | None = None) -> DataFrame:
    """Monthly amount and points per category, zero-filled.

    Every month with any stored movement in the window appears, registered or
    not.  ``detail`` may be a staged copy of :func:`card_points`.
    """
    lo, hi = year_bounds(as_of, -1)
    if detail is None:
        detail = card_points(txns, cards, clients, client_kinds, txn_kinds, as_of)
    months = active_months(txns.filter(in_window("txn_at", lo, hi)), "txn_at")
    scored = detail.select(F.trunc("txn_at", "MM").alias("month"),
                           rules.points_category("txn_kind").alias("category"),
                           F.coalesce(F.col("amount"), F.lit(0)).alias("amount"), "points")
    pivot = monthly_pivot(scored, "month", "category", ["purchase", "advance", "super"],
                          {"amount": "amount", "points": "points"}, months=F.broadcast(months))
    return pivot.select(month_key("month").alias("month_year"), *POINTS_SUMMARY_COLUMNS[1:])


def publish_card_points(spark: SparkSession, base: str, root: str, as_of=POINTS_AS_OF,
                        tiers=rules.POINTS_EXTRA_TIERS, base_points: int = rules.POINTS_BASE) -> str:
    """Write detail and summary as one version under ``root`` (readers switch together).

    Missing or inverted ``tiers`` stop the job before it writes anything.

    The summary is derived from the staged detail, so nothing is computed twice.
    """
    t = Tables(spark, base)
    detail = card_points(t.card_txn, t.credit_card, t.bank_client, t.client_kind, t.txn_kind, as_of, tiers, base_points)
    return sinks.publish_checked(spark, root, {
        "detail": detail,
        "summary": lambda staged: card_points_summary(t.card_txn, t.credit_card, t.bank_client,
                                                      t.client_kind, t.txn_kind, as_of,
                                                      detail=staged["detail"])})


def holder_year(txns: DataFrame, cards: DataFrame, txn_kinds: DataFrame, as_of=POINTS_AS_OF) -> DataFrame:
    """One row per holder RUN with all that prices its points of the year before ``as_of``.

    ``year_total`` covers every movement, as the tiers need it; ``movements``, ``amount_total``
    and ``blocks`` only those of a known kind, which earn points.  Points are a number of
    blocks times a rate of the holder, so any rates are priced from these rows.  Movements are
    summed per card before they meet the cards.
    """
    lo, hi = year_bounds(as_of, -1)
    movements = distinct_movements(txns.select("card_no", "txn_no", "txn_at", "txn_kind_id", "amount"), lo, hi)
    kinds = txn_kinds.select("txn_kind_id", F.lit(True).alias("known"))
    amount = F.when(F.col("known"), F.coalesce("amount", F.lit(0)))
    per_card = movements.join(bounded_broadcast(kinds, 100_000), "txn_kind_id", "left").groupBy("card_no").agg(
        F.sum("amount").alias("year_total"), F.count("known").alias("movements"),
        F.sum(amount).alias("amount_total"), F.sum(rules.floor_div(amount, rules.POINTS_BLOCK)).alias("blocks"))
    held = per_card.join(cards.select("card_no", "run"), "card_no")
    return held.groupBy("run").agg(*[F.sum(c).alias(c) for c in ("year_total", "movements", "amount_total", "blocks")])


def points_holders(txns: DataFrame, cards: DataFrame, clients: DataFrame, client_kinds: DataFrame,
                   txn_kinds: DataFrame, as_of=POINTS_AS_OF) -> DataFrame:
    """The clients who held points movements in the year, with :func:`holder_year` and ``points_extra``.

    Their points are ``blocks * (base + extra)``; summed they equal those of :func:`card_points`.
    """
    holders = holder_year(txns, cards, txn_kinds, as_of).filter("movements > 0")
    return (clients.select("client_no", "run", "run_check", "client_kind_id")
            .join(bounded_broadcast(_kind_flags(client_kinds), 100_000), "client_kind_id").join(holders, "run"))


def holder_points(tiers=rules.POINTS_EXTRA_TIERS, base_points: int = rules.POINTS_BASE):
    """Points of a row of :func:`points_holders`, and the part of them that the tiers add."""
    extra = F.when(F.col("points_extra"), rules.tier_value(F.col("year_total"), tiers)).otherwise(0)
    return F.col("blocks") * (F.lit(base_points) + extra), F.col("blocks") * extra


# Banded levy ------------------------------------------------------------------

def _levy_scope(txns, txn_kinds, lo, hi, scope) -> DataFrame:
    """Stored in-scope movements of the window, copies included, with their kind name.

    The kind filter runs before copies are removed (they share their kind), so
    only cash advances are shuffled.
    """
    kinds = txn_kinds.filter(scope(F.col("name")))
    rows = (txns.select("card_no", "txn_no", "txn_at", "txn_kind_id", "total_amount")
                .filter(in_window("txn_at", lo, hi)))
    return with_kind(rows, kinds, "kind_name")


def _held_advances(txns, cards, clients, txn_kinds, lo, hi) -> tuple[DataFrame, DataFrame]:
    """Advances on registered cards with their holder, and the stored rows in scope."""
    scoped = _levy_scope(txns, txn_kinds, lo, hi, rules.levy_scope)
    return with_client(with_holder(distinct_movements(scoped), cards), clients, ["run_check"]), scoped


def with_levy(held: DataFrame, bands: DataFrame, levy: str = "levy", band_low: str | None = None) -> DataFrame:
    """Add the levy of the first matching band to held advances, and that band's lower bound if named.

    Fails when the band table is empty, and at evaluation when a total lies in no band.
    """
    table = BandTable(bands)
    if table.empty:
        raise LevyError("levy_band is empty")
    value = F.coalesce(F.col("total_amount"), F.lit(0))
    banded = table.attach(held, value, first="__pct", first_low=band_low)
    # A filter, so that a result of which only some columns are read fails as well.  It names the
    # holder and so stays above the joins: totals of unregistered cards are no error.
    outside = F.raise_error(F.concat_ws("", F.lit("levy: total "), value, F.lit(" of holder "), "run", F.lit("-"),
                                        "run_check", F.lit(" lies in no levy band"))).cast("boolean")
    checked = banded.filter(F.when(F.col("__pct").isNull(), outside).otherwise(F.lit(True)))
    return checked.withColumn(levy, rules.apply_pct(value, F.col("__pct"))).drop("__pct")


def _levy_detail(txns, cards, clients, txn_kinds, bands, as_of, window=None) -> tuple[DataFrame, DataFrame]:
    """The levy rows, and the stored rows from which a summary lists its months."""
    lo, hi = window or year_bounds(as_of, 0)
    held, scoped = _held_advances(txns, cards, clients, txn_kinds, lo, hi)
    detail = with_levy(held, bands).select("run", "run_check", "card_no", "txn_no", "txn_at",
                                           F.substring("kind_name", 1, 40).alias("txn_kind"), "total_amount", "levy")
    return detail, scoped


def advance_levy(txns: DataFrame, cards: DataFrame, clients: DataFrame, txn_kinds: DataFrame,
                 bands: DataFrame, as_of=LEVY_AS_OF) -> DataFrame:
    """Levy on each cash advance of ``as_of``'s year from the first matching band.

    Unregistered cards and holders drop silently.  A null total counts as 0.
    Evaluation fails when a total lies in no band (and eagerly when the band
    table is empty).
    """
    return _levy_detail(txns, cards, clients, txn_kinds, bands, as_of)[0]


def _levy_summary_from(detail: DataFrame, scoped: DataFrame) -> DataFrame:
    months = active_months(scoped, "txn_at", "month")
    typed = detail.select(F.trunc("txn_at", "MM").alias("month"),
                          F.when(rules.levy_super(F.col("txn_kind")), F.lit(LEVY_SUPER))
                           .otherwise(F.lit(LEVY_PLAIN)).alias("txn_type"),
                          F.coalesce(F.col("total_amount"), F.lit(0)).alias("total_amount"), "levy")
    dense = monthly_summary_dense(typed, "month", "txn_type", [LEVY_PLAIN, LEVY_SUPER],
                                  {"total_amount": "total_amount", "levy_total": "levy"},
                                  months=F.broadcast(months))
    return dense.select(month_key("month").alias("month_year"), "txn_type", "total_amount",
                        "levy_total")


def advance_levy_summary(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                         txn_kinds: DataFrame, bands: DataFrame, as_of=LEVY_AS_OF,
                         window=None) -> DataFrame:
    """Two rows (plain and super advance) per month with an in-scope movement, zeros kept."""
    detail, scoped = _levy_detail(txns, cards, clients, txn_kinds, bands, as_of, window)
    return _levy_summary_from(detail, scoped)


def transaction_report(detail: DataFrame, by_txn_no: bool = True, format_date: bool = False) -> DataFrame:
    """A movement detail listed by time, RUN and (optionally) movement number.

    With ``format_date`` the time is shown as DD/MM/YYYY in a ``txn_date``
    column in place of ``txn_at``.
    """
    order = [F.col("txn_at").asc_nulls_last(), F.col("run").asc_nulls_last()]
    if by_txn_no:
        order.append(F.col("txn_no").asc_nulls_last())
    listed = detail.orderBy(*order)
    if not format_date:
        return listed
    return listed.select(*[F.date_format("txn_at", "dd/MM/yyyy").alias("txn_date") if c == "txn_at"
                           else F.col(c) for c in detail.columns])


def advance_levy_report(detail: DataFrame) -> DataFrame:
    """The levy detail by date, RUN and movement number, with the date as DD/MM/YYYY."""
    return transaction_report(detail, by_txn_no=True, format_date=True)


def levy_monthly_report(summary: DataFrame) -> DataFrame:
    """A levy summary in calendar order of its MMYYYY key, then by type."""
    return summary.orderBy(month_key_order("month_year").asc_nulls_last(),
                           F.col("txn_type").asc_nulls_last())


def require_valid_bands(bands: DataFrame) -> None:
    """Stop a job that writes levies when the band table has a problem."""
    problems = validate_bands(bands).limit(5).collect()
    if problems:
        raise LevyError(f"levy_band has problems, e.g. {problems[:3]}")


def publish_advance_levy(spark: SparkSession, base: str, root: str, as_of=LEVY_AS_OF) -> str:
    """Check the bands, then stage detail and summary (from the staged detail) and publish both."""
    t = Tables(spark, base)
    require_valid_bands(t.levy_band)
    detail, scoped = _levy_detail(t.card_txn, t.credit_card, t.bank_client, t.txn_kind,
                                  t.levy_band, as_of)
    return sinks.publish_checked(spark, root, {
        "detail": detail,
        "summary": lambda staged: _levy_summary_from(staged["detail"], scoped)})


# Reconciled levy ----------------------------------------------------------------

def _reconciled_frame(txns, cards, clients, txn_kinds, bands, as_of) -> DataFrame:
    """In-scope movements with registration flag, band match count and levy."""
    lo, hi = year_bounds(as_of, 0)
    scoped = distinct_movements(_levy_scope(txns, txn_kinds, lo, hi, rules.strict_scope))
    holders = (cards.select("card_no", "run")
               .join(clients.select("run", "run_check", F.lit(True).alias("registered")), "run"))
    flagged = BandTable(bands).attach(scoped.join(bounded_broadcast(holders), "card_no", "left"), "total_amount",
                                      first="pct", matches="band_matches")
    return flagged.select(
        "run", "run_check", "card_no", "txn_no", "txn_at",
        F.substring("kind_name", 1, 40).alias("txn_kind"), "total_amount",
        F.when(F.col("band_matches") == 1, rules.apply_pct(F.col("total_amount"), F.col("pct"))).alias("levy"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "band_matches",
        F.when(rules.strict_super(F.col("kind_name")), F.lit(STRICT_SUPER))
         .otherwise(F.lit(STRICT_PLAIN)).alias("txn_type"))


def _checkpointed_frame(txns, cards, clients, txn_kinds, bands, as_of) -> DataFrame:
    """The flagged frame written once to the checkpoint folder: the gate counts and
    the published rows then read the same rows instead of computing them twice."""
    frame = _reconciled_frame(txns, cards, clients, txn_kinds, bands, as_of)
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def _reconciled_counts(frame: DataFrame) -> DataFrame:
    bad = F.col("registered") & (F.col("total_amount").isNull() | (F.col("band_matches") != 1))
    return frame.agg(F.count(F.lit(1)).alias("expected"),
                     F.count(F.when(F.col("registered"), 1)).alias("processed"),
                     F.count(F.when(bad, 1)).alias("unbanded"))


def _reconciled_pass(frame: DataFrame) -> bool:
    row = _reconciled_counts(frame).first()
    return row["expected"] > 0 and row["expected"] == row["processed"] and row["unbanded"] == 0


def advance_levy_reconciled(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                            txn_kinds: DataFrame, bands: DataFrame, as_of=RECONCILED_AS_OF,
                            _frame: DataFrame | None = None) -> DataFrame:
    """Strict levy; empty unless every in-scope movement reaches a card and client
    and every total lies in exactly one band.

    The gates are one global aggregate evaluated before the detail is returned.
    """
    frame = _frame if _frame is not None else _checkpointed_frame(txns, cards, clients, txn_kinds, bands, as_of)
    ok = _reconciled_pass(frame)
    detail = frame.filter(F.col("registered") & F.lit(ok))
    return detail.select(*DETAIL_COLUMNS, "total_amount", "levy")


def _reconciled_summary_from(detail_typed: DataFrame) -> DataFrame:
    rows = detail_typed.select(month_key("txn_at").alias("month_year"), "txn_type",
                               "total_amount", "levy")
    return monthly_summary_sparse(rows, "month_year", "txn_type",
                                  {"total_amount": "total_amount", "levy_total": "levy"},
                                  positive="total_amount")


def advance_levy_reconciled_summary(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                                    txn_kinds: DataFrame, bands: DataFrame,
                                    as_of=RECONCILED_AS_OF) -> DataFrame:
    """Per month and advance type with a positive total; empty whenever the detail is."""
    frame = _checkpointed_frame(txns, cards, clients, txn_kinds, bands, as_of)
    ok = _reconciled_pass(frame)
    return _reconciled_summary_from(frame.filter(F.col("registered") & F.lit(ok)))


def levy_count_reconciliation(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                              txn_kinds: DataFrame, as_of=RECONCILED_AS_OF) -> DataFrame:
    """One row: in-scope advances of the year, how many reach a card and client, and whether equal."""
    lo, hi = year_bounds(as_of, 0)
    scoped = distinct_movements(_levy_scope(txns, txn_kinds, lo, hi, rules.strict_scope))
    holders = (cards.select("card_no", "run")
               .join(clients.select("run", F.lit(True).alias("registered")), "run"))
    flagged = scoped.join(bounded_broadcast(holders), "card_no", "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("expected"),
                         F.count(F.when(F.col("registered"), 1)).alias("processed"))
    return counts.select(F.lit(to_datetime(as_of).year).cast("int").alias("year"),
                         "expected", "processed",
                         (F.col("expected") == F.col("processed")).alias("balanced"))


def unmatched_movements(txns: DataFrame, cards: DataFrame, clients: DataFrame, txn_kinds: DataFrame) -> DataFrame:
    """Movements that reach no registered card, holder or kind, each with the first reason.

    These are the rows that keep a levy from being reconciled.  A movement is listed exactly
    when it does not join cards, clients and kinds.  All three are looked up in one pass over
    the movements, and only the few listed rows are shuffled to drop copies.
    """
    holders = clients.select("run").distinct().withColumn("holder", F.lit(True))
    known_cards = cards.select("card_no", "run").join(holders, "run", "left").select(
        "card_no", F.coalesce("holder", F.lit(False)).alias("held"))
    kinds = txn_kinds.select("txn_kind_id", F.lit(True).alias("known_kind"))
    looked_up = (txns.select("card_no", "txn_no", "txn_at", "txn_kind_id", "total_amount")
                 .join(bounded_broadcast(known_cards, within=cards.select("card_no", "run")), "card_no", "left")
                 .join(bounded_broadcast(kinds, 100_000), "txn_kind_id", "left"))
    reason = first_failure([("unknown_card", F.col("held").isNull()), ("unknown_holder", ~F.col("held")),
                            ("unknown_kind", F.col("known_kind").isNull())])
    listed = looked_up.select("card_no", "txn_no", "txn_at", "txn_kind_id", "total_amount", reason.alias("reason"))
    return distinct_movements(listed.filter("reason is not null"))


def publish_advance_levy_reconciled(spark: SparkSession, base: str, root: str,
                                    as_of=RECONCILED_AS_OF) -> str | None:
    """Compute the flagged frame once, gate on it, publish detail and summary.

    Returns the new version, or ``None`` when a gate failed (the previously
    published tables are left as they were).
    """
    t = Tables(spark, base)
    require_valid_bands(t.levy_band)
    frame = _checkpointed_frame(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, t.levy_band, as_of)
    if not _reconciled_pass(frame):
        return None
    detail = frame.filter("registered")
    return sinks.publish_checked(spark, root, {
        "detail": detail.select(*DETAIL_COLUMNS, "total_amount", "levy"),
        "summary": _reconciled_summary_from(detail)})


# Card activity ------------------------------------------------------------------

def card_total_by_client(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                         year: int = ACTIVITY_YEAR) -> DataFrame:
    """Yearly spend (nulls skipped) and movement count per holder of registered cards.

    Totals are formed per card first, so only one row per card reaches the
    card join, and then summed per holder.
    """
    lo, hi = year_bounds(f"{year}-01-01")
    movements = distinct_movements(txns.select("card_no", "txn_no", "txn_at", "amount"), lo, hi)
    per_card = movements.groupBy("card_no").agg(F.sum("amount").alias("t"),
                                                F.count(F.lit(1)).alias("n"))
    held = per_card.join(cards.select("card_no", "run"), "card_no")
    held = held.join(clients.select("run"), "run", "left_semi")
    return held.groupBy("run").agg(F.sum("t").cast("long").alias("year_total"),
                                   F.sum("n").cast("long").alias("movements"))


def clients_with_card_total(txns: DataFrame, cards: DataFrame, clients: DataFrame,
                            year: int = ACTIVITY_YEAR) -> DataFrame:
    """Every client with its yearly card spend, 0 when none."""
    totals = card_total_by_client(txns, cards, clients, year).select("run", "year_total")
    return (clients.select("client_no", "run").join(totals, "run", "left")
            .select("client_no", "run", F.coalesce("year_total", F.lit(0)).cast("long").alias("year_total")))


def movement_count_by_month(txns: DataFrame) -> DataFrame:
    """Stored rows and distinct movements per calendar month."""
    return (txns.select(F.trunc("txn_at", "MM").alias("month_start"), "card_no", "txn_no")
                .groupBy("month_start")
                .agg(F.count(F.lit(1)).alias("stored_rows"),
                     F.count_distinct("card_no", "txn_no").alias("movements")))


def cards_below_peak(txns: DataFrame, cards: DataFrame, year: int = ACTIVITY_YEAR) -> DataFrame:
    """Registered cards with fewer yearly movements than the busiest card (0 counts)."""
    lo, hi = year_bounds(f"{year}-01-01")
    movements = distinct_movements(txns.select("card_no", "txn_no", "txn_at"), lo, hi)
    per_card = movements.groupBy("card_no").agg(F.count(F.lit(1)).alias("n"))
    counts = (cards.select("card_no").join(per_card, "card_no", "left")
              .select("card_no", F.coalesce("n", F.lit(0)).cast("long").alias("movements")))
    return below_peak(counts, "movements")


def _parse_month(month) -> tuple[int, int]:
    """``(year, month)`` from a tuple, ``YYYY-MM``, ``MMYYYY`` or ``YYYYMM`` text.

    Six digits whose first two form a month (01-12) read as ``MMYYYY``.
    """
    if isinstance(month, tuple):
        return month
    text = str(month).strip()
    if "-" in text:
        y, m = text.split("-")[:2]
        return int(y), int(m)
    if len(text) == 6 and text.isdigit() and 1 <= int(text[:2]) <= 12:
        return int(text[2:]), int(text[:2])
    return int(text[:4]), int(text[4:6])


def idle_cards_in_month(txns: DataFrame, cards: DataFrame, month=ACTIVITY_MONTH) -> DataFrame:
    """Registered cards used in the month before ``month`` and not in ``month``."""
    y, m = _parse_month(month)
    prev_lo, _ = month_bounds(y, m, -1)
    cur_lo, cur_hi = month_bounds(y, m)
    flags = (txns.select("card_no", "txn_at").filter(in_window("txn_at", prev_lo, cur_hi))
                 .groupBy("card_no")
                 .agg(F.max(F.col("txn_at") < ts_literal(cur_lo)).alias("used_prev"),
                      F.max(F.col("txn_at") >= ts_literal(cur_lo)).alias("used_now")))
    idle = flags.filter(F.col("used_prev") & ~F.col("used_now")).select("card_no")
    return idle.join(cards.select("card_no", "run"), "card_no")


def cards_active_in_month(txns: DataFrame, cards: DataFrame, month=ACTIVITY_MONTH) -> DataFrame:
    """Every registered card with whether it has any movement in ``month``."""
    y, m = _parse_month(month)
    lo, hi = month_bounds(y, m)
    used = txns.select("card_no", "txn_at").filter(in_window("txn_at", lo, hi))
    return present_in_period(cards.select("card_no"), used, ["card_no"], "active")


# Rule tables ----------------------------------------------------------------------

def txn_kind_classes(txn_kinds: DataFrame) -> DataFrame:
    """Each movement kind's points category and levy scope/super flags."""
    return txn_kinds.select(
        "txn_kind_id", "name",
        rules.points_category("name").alias("points_category"),
        rules.levy_scope("name").alias("levy_scope"),
        rules.levy_super("name").alias("levy_super"),
        rules.strict_scope("name").alias("strict_scope"),
        rules.strict_super("name").alias("strict_super"))


def client_kind_flags(client_kinds: DataFrame) -> DataFrame:
    """Which client kinds earn extra card points and which are independent workers."""
    return client_kinds.select("client_kind_id", "name",
                               rules.points_extra_kind("name").alias("points_extra"),
                               rules.independent_kind("name").alias("independent"))


# Month replace of the written levy summary ----------------------------------------

LEVY_SUMMARY_SCHEMA = T.StructType([
    T.StructField("txn_type", T.StringType()),
    T.StructField("total_amount", T.LongType()),
    T.StructField("levy_total", T.LongType()),
    T.StructField("month_year", T.StringType()),
])


def replace_levy_summary_month(spark: SparkSession, base: str, table: str, month="062020") -> DataFrame:
    """Rebuild month ``month`` (MMYYYY) of the levy summary table stored by month.

    The table is created with the whole year's summary if it does not exist, or if an
    earlier run was cut off while it did so.
    Only the folder of ``month`` is rewritten (cleared when the month has no
    rows now); other months stay as written.  Returns the month's rows.
    """
    y, m = _parse_month(month)
    key = f"{m:02d}{y:04d}"
    t = Tables(spark, base)
    require_valid_bands(t.levy_band)
    as_of = f"{y:04d}-{m:02d}-01"
    fs, complete, _ = sinks._hadoop_fs(spark, f"{table}/_SUCCESS")
    if not fs.exists(complete):
        full = advance_levy_summary(t.card_txn, t.credit_card, t.bank_client, t.txn_kind,
                                    t.levy_band, as_of)
        full.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_year").parquet(table)
    month_rows = advance_levy_summary(t.card_txn, t.credit_card, t.bank_client, t.txn_kind,
                                      t.levy_band, as_of, window=month_bounds(y, m))
    sinks.replace_period(month_rows, table, "month_year", key)
    stored = spark.read.schema(LEVY_SUMMARY_SCHEMA).parquet(table)
    return stored.filter(F.col("month_year") == key).select("month_year", "txn_type",
                                                            "total_amount", "levy_total")


# Entry points over a folder of tables ------------------------------------------------

def scan_card_movements_job(spark: SparkSession, base: str) -> DataFrame:
    """The raw movements with the declared schema enforced, every stored row kept."""
    return read_table(spark, base, "card_txn",
                      ["card_no", "txn_no", "txn_at", "txn_kind_id", "amount", "total_amount"])


def card_points_job(spark, base, as_of=POINTS_AS_OF):
    t = Tables(spark, base)
    return card_points(t.card_txn, t.credit_card, t.bank_client, t.client_kind, t.txn_kind, as_of)


def card_points_summary_job(spark, base, as_of=POINTS_AS_OF):
    t = Tables(spark, base)
    return card_points_summary(t.card_txn, t.credit_card, t.bank_client, t.client_kind, t.txn_kind, as_of)


def advance_levy_job(spark, base, as_of=LEVY_AS_OF):
    t = Tables(spark, base)
    return advance_levy(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, t.levy_band, as_of)


def advance_levy_summary_job(spark, base, as_of=LEVY_AS_OF):
    t = Tables(spark, base)
    return advance_levy_summary(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, t.levy_band, as_of)


def advance_levy_reconciled_job(spark, base, as_of=RECONCILED_AS_OF):
    t = Tables(spark, base)
    return advance_levy_reconciled(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, t.levy_band, as_of)


def advance_levy_reconciled_summary_job(spark, base, as_of=RECONCILED_AS_OF):
    t = Tables(spark, base)
    return advance_levy_reconciled_summary(t.card_txn, t.credit_card, t.bank_client, t.txn_kind,
                                           t.levy_band, as_of)


def levy_count_reconciliation_job(spark, base, as_of=RECONCILED_AS_OF):
    t = Tables(spark, base)
    return levy_count_reconciliation(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, as_of)


def unmatched_movements_job(spark, base):
    t = Tables(spark, base)
    return unmatched_movements(t.card_txn, t.credit_card, t.bank_client, t.txn_kind)


def advance_levy_report_job(spark, base, as_of=LEVY_AS_OF):
    return advance_levy_report(advance_levy_job(spark, base, as_of))


def levy_monthly_report_job(spark, base, as_of=LEVY_AS_OF):
    return levy_monthly_report(advance_levy_summary_job(spark, base, as_of))


def card_points_report_job(spark, base, as_of=POINTS_AS_OF):
    """The points detail by date, RUN and movement number."""
    return transaction_report(card_points_job(spark, base, as_of))


def advance_levy_reconciled_report_job(spark, base, as_of=RECONCILED_AS_OF):
    """The reconciled levy detail by date and RUN."""
    return transaction_report(advance_levy_reconciled_job(spark, base, as_of), by_txn_no=False)


def levy_reconciled_monthly_report_job(spark, base, as_of=RECONCILED_AS_OF):
    """The reconciled levy summary in calendar order."""
    return levy_monthly_report(advance_levy_reconciled_summary_job(spark, base, as_of))


def validate_bands_job(spark, base):
    return validate_bands(Tables(spark, base).levy_band)


def unbanded_rows_job(spark, base):
    from ledgerline.operators.bands import unbanded_rows

    t = Tables(spark, base)
    # Copies share their total, so the band test runs before de-duplication.
    found = unbanded_rows(t.card_txn.select("card_no", "txn_no", "total_amount"), "total_amount", t.levy_band)
    return distinct_movements(found)


def band_join_max_job(spark, base):
    from ledgerline.operators.bands import band_join_max

    t = Tables(spark, base)
    movements = distinct_movements(t.card_txn.select("card_no", "txn_no", "total_amount"))
    return band_join_max(movements.filter(F.col("total_amount").isNotNull()), "total_amount", t.levy_band)


def card_total_by_client_job(spark, base, year=ACTIVITY_YEAR):
    t = Tables(spark, base)
    return card_total_by_client(t.card_txn, t.credit_card, t.bank_client, year)


def clients_with_card_total_job(spark, base, year=ACTIVITY_YEAR):
    t = Tables(spark, base)
    return clients_with_card_total(t.card_txn, t.credit_card, t.bank_client, year)


def movement_count_by_month_job(spark, base):
    return movement_count_by_month(Tables(spark, base).card_txn)


def cards_below_peak_job(spark, base, year=ACTIVITY_YEAR):
    t = Tables(spark, base)
    return cards_below_peak(t.card_txn, t.credit_card, year)


def idle_cards_in_month_job(spark, base, month=ACTIVITY_MONTH):
    t = Tables(spark, base)
    return idle_cards_in_month(t.card_txn, t.credit_card, month)


def cards_active_in_month_job(spark, base, month=ACTIVITY_MONTH):
    t = Tables(spark, base)
    return cards_active_in_month(t.card_txn, t.credit_card, month)


def txn_kind_classes_job(spark, base):
    return txn_kind_classes(Tables(spark, base).txn_kind)


def client_kind_flags_job(spark, base):
    return client_kind_flags(Tables(spark, base).client_kind)


def levy_summary_month_replace_job(spark, base, month="062020", table: str | None = None):
    """Month replace against a summary table kept in the shared checkpoint folder."""
    table = table or scratch_path(spark, f"levy-summary-by-month-{stable_key(base)}", unique=False)
    return replace_levy_summary_month(spark, base, table, month)


# Holder and client-kind reports ------------------------------------------------------

def points_by_holder(holders: DataFrame) -> DataFrame:
    """Yearly movements, spend and points per card holder, from :func:`points_holders`."""
    points, _ = holder_points()
    return holders.groupBy("run", "run_check").agg(
        F.sum("movements").alias("movements"), F.sum("amount_total").alias("amount_total"),
        F.sum(points).alias("points_total"))


def levy_by_client_kind(levy: DataFrame, clients: DataFrame, client_kinds: DataFrame) -> DataFrame:
    """Advance count, advanced total and levy per client kind, from the levy detail.

    The detail is aggregated per holder first, so one row per holder meets the
    client join, then per kind.
    """
    per_holder = levy.groupBy("run").agg(F.count(F.lit(1)).alias("n"),
                                         F.sum(F.coalesce(F.col("total_amount"), F.lit(0))).alias("t"),
                                         F.sum("levy").alias("l"))
    kinds = client_kinds.select("client_kind_id", F.col("name").alias("client_kind"))
    joined = (per_holder.join(clients.select("run", "client_kind_id"), "run")
                        .join(bounded_broadcast(kinds, 100_000), "client_kind_id", "left"))
    return joined.groupBy("client_kind_id", "client_kind").agg(
        F.sum("n").cast("long").alias("advances"),
        F.sum("t").cast("long").alias("total_amount"),
        F.sum("l").cast("long").alias("levy_total"))


def points_by_holder_job(spark, base, as_of=POINTS_AS_OF):
    t = Tables(spark, base)
    return points_by_holder(points_holders(t.card_txn, t.credit_card, t.bank_client, t.client_kind, t.txn_kind, as_of))


def levy_by_client_kind_job(spark, base, as_of=LEVY_AS_OF):
    t = Tables(spark, base)
    return levy_by_client_kind(advance_levy_job(spark, base, as_of), t.bank_client, t.client_kind)
