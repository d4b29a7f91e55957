"""Building fees: arrears and their fines, collection per building and the account of each flat.

Units that skipped last month's payment are fined in indexed units.  Inputs (all DataFrames):

* ``charges``  - one row per fee charge: ``period`` (YYYYMM), ``building_id``,
  ``unit_no``, ``payer_run``, ``pay_by`` (the day to pay by), ``fine``;
* ``payments`` - one row per payment received: ``period``, ``building_id``, ``unit_no``;
* ``buildings`` (``building_id``, ``building_name``, ``admin_run``), ``admins``
  (``admin_run``, ``admin_check``, name parts) and ``payers`` (``payer_run``,
  ``payer_check``, name parts) for the report.

The run reads only two payment periods, aggregates them per unit (one
shuffle, map-side combined) and joins the flags to the period's charges.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import period_of, shift_period
from ledgerline.functions.ids import run_grouped
from ledgerline.functions.names import name_compact
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.windows import missed_periods
from ledgerline.session import scratch_path
from ledgerline.sources import sinks
from ledgerline.sources.tables import Tables

UNIT = ["building_id", "unit_no"]
KEY = ["period", "building_id", "unit_no"]
# Service-cut notice written on fined units; the dated form adds the day the charge is to be paid by.
CUT_NOTICE = "Se realizara el corte del combustible y agua"
CUT_NOTICE_DATED = "Se realizara el corte del combustible y agua a contar del "
# Pesos of the indexed unit in which fines are set, and the months that are run by default.
UNIT_VALUE = 29_509
PERIODS = range(202501, 202513)
COLLECTION_PERIOD = 202505


def escalate_penalty(missed: Column, unit_value: int, pay_by: Column) -> tuple[Column, Column]:
    """Fine (1 or 2 indexed units) and notice for a missed-month count.

    Two or more missed months double the fine and date the service cut with
    the day the charge is to be paid by, as DD/MM/YYYY.
    """
    factor = F.when(missed >= 2, F.lit(2)).otherwise(F.lit(1))
    fine = (factor * F.lit(unit_value)).cast("long")
    notice = F.when(missed >= 2, F.concat(F.lit(CUT_NOTICE_DATED), F.date_format(pay_by, "dd/MM/yyyy"))) \
              .otherwise(F.lit(CUT_NOTICE))
    return fine, notice


def payment_flags(payments: DataFrame, period: int) -> DataFrame:
    """Per unit: whether it paid in the previous period and in the one before."""
    prev, prev2 = shift_period(period, -1), shift_period(period, -2)
    return (payments.select("period", *UNIT)
                    .filter(F.col("period").isin(prev, prev2))
                    .groupBy(*UNIT)
                    .agg(F.max(F.col("period") == prev).alias("paid_prev"),
                         F.max(F.col("period") == prev2).alias("paid_prev2")))


def _missed(charges: DataFrame, payments: DataFrame, period: int) -> DataFrame:
    due = charges.filter(F.col("period") == period)
    flags = payment_flags(payments, period).select(
        *[F.col(c).alias(f"__{c}") for c in UNIT], "paid_prev", "paid_prev2")
    # Null-safe: a unit whose building is unknown still matches its own payments.
    on = [due[c].eqNullSafe(flags[f"__{c}"]) for c in UNIT]
    flagged = due.join(flags, on, "left").drop(*[f"__{c}" for c in UNIT])
    return missed_periods(flagged, F.coalesce(F.col("paid_prev"), F.lit(False)),
                          F.coalesce(F.col("paid_prev2"), F.lit(False)))


def arrears_notices(charges: DataFrame, payments: DataFrame, period: int, uf: int) -> DataFrame:
    """Units of ``period`` with no payment the month before, their fine ``missed * uf`` and notice."""
    rows = _missed(charges, payments, period)
    fine, notice = escalate_penalty(F.col("missed"), uf, F.col("pay_by"))
    return rows.select(*[F.col(c).cast("long").alias(c) for c in KEY], "missed", fine.alias("fine"), notice.alias("notice"))


def arrears_fines(charges: DataFrame, payments: DataFrame, period: int, uf: int) -> DataFrame:
    """Units of ``period`` with no payment the month before; ``fine = missed * uf``."""
    return arrears_notices(charges, payments, period, uf).drop("notice")


def arrears_rows(charges: DataFrame, payments: DataFrame, buildings: DataFrame, admins: DataFrame,
                 payers: DataFrame, period: int, uf: int) -> DataFrame:
    """The arrears table rows of ``period`` with names and formatted ids.

    Every unit in arrears has its row; what the other tables do not know of it is null.
    """
    rows = _missed(charges, payments, period)
    fine, notice = escalate_penalty(F.col("missed"), uf, F.col("pay_by"))
    a = admins.select("admin_run", "admin_check",
                      name_compact("first_name", "middle_name", "last_name", "mother_last_name")
                      .alias("admin_name"))
    p = payers.select("payer_run", "payer_check",
                      name_compact("first_name", "middle_name", "last_name", "mother_last_name")
                      .alias("payer_name"))
    joined = (rows.join(buildings.select("building_id", "building_name", "admin_run"), "building_id", "left")
                  .join(a, "admin_run", "left").join(p, "payer_run", "left"))
    return joined.select(
        F.col("period").cast("long").alias("period"), "building_id", "building_name",
        run_grouped("admin_run", "admin_check").alias("admin_run"), "admin_name", "unit_no",
        run_grouped("payer_run", "payer_check").alias("payer_run"), "payer_name",
        fine.alias("fine"), notice.alias("notice"))


def arrears_report(rows: DataFrame) -> DataFrame:
    """Arrears rows by building name and unit."""
    return rows.orderBy(F.col("building_name").asc_nulls_last(), F.col("unit_no").asc_nulls_last())


def fined_charges(charges: DataFrame, fines: DataFrame, period: int) -> DataFrame:
    """The charges of ``period`` with each fined unit's fine copied onto its charge.

    Charges of units that are not in arrears keep the fine they had.
    """
    due = charges.filter(F.col("period") == period)
    return sinks.update_from(due, fines.select(*KEY, "fine"), KEY, ["fine"])


def fined_charges_report(charges: DataFrame, period: int) -> DataFrame:
    """Charges of ``period`` carrying a positive fine, by building and unit."""
    return (charges.filter((F.col("period") == period) & (F.coalesce(F.col("fine"), F.lit(0)) > 0))
                   .orderBy(F.col("building_id").asc_nulls_last(), F.col("unit_no").asc_nulls_last()))


def arrears_upsert(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows replace the target's row of the same period and unit; new keys are inserted."""
    return sinks.upsert(target, rows, KEY)


def publish_period(spark: SparkSession, root: str, charges: DataFrame, rows: DataFrame, period: int) -> str:
    """Publish a period's arrears ``rows`` and its charges, fined by them, as one version of the period.

    No other period is read or written.  The charges are those given now, so a rerun
    takes in corrected charges, and a fine whose payment has arrived since is gone.
    """
    return sinks.publish_checked(spark, sinks.period_root(root, period), {
        "arrears": rows, "charges": lambda staged: fined_charges(charges, staged["arrears"], period)})


def publish_arrears(spark: SparkSession, root: str, charges: DataFrame, payments: DataFrame,
                    buildings: DataFrame, admins: DataFrame, payers: DataFrame,
                    period: int, uf: int) -> str:
    """Publish ``period`` with the names of its buildings, administrators and payers."""
    return publish_period(spark, root, charges, arrears_rows(charges, payments, buildings, admins, payers, period, uf), period)


def arrears_by_period(spark: SparkSession, root: str, charges: DataFrame, payments: DataFrame,
                      periods: Iterable[int] = PERIODS, uf: int = UNIT_VALUE) -> DataFrame:
    """Run and publish each period by itself; returns the arrears of all periods under ``root``.

    A run reads one month of charges and two of payments, whatever the tables hold.
    """
    for period in periods:
        publish_period(spark, root, charges, arrears_notices(charges, payments, period, uf), period)
    return sinks.read_periods(spark, root, "arrears")[0]


# Collection and accounts -------------------------------------------------------------

def fee_collection_by_building(charges: DataFrame, payments: DataFrame, buildings: DataFrame,
                               period: int = COLLECTION_PERIOD) -> DataFrame:
    """What each building charged for ``period`` and what was paid of it, whenever it was paid.

    Payments are summed per charge before they meet it, so a charge paid in several steps
    counts once.  Fines are not part of the amount charged.  A payment of 0 counts as a payment.
    """
    paid = payments.filter(F.col("period") == period).groupBy(*UNIT).agg(F.sum("amount").alias("paid"), F.lit(True).alias("settled"))
    due = charges.filter(F.col("period") == period).select(*UNIT, "fee").join(paid, UNIT, "left")
    totals = due.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("fee").alias("charged"),
        F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"), F.count_if(F.col("settled").isNull()).alias("unpaid_units"))
    names = buildings.select("building_id", F.col("name").alias("building_name"))
    return totals.join(bounded_broadcast(names), "building_id", "left").select(
        "building_id", "building_name", "units", "charged", "paid", "unpaid_units")


def unit_account_statement(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """What every flat was charged and paid in each month with a charge, and what it then owes.

    Payments count in the month in which they are made, whichever month they are for; those
    made in a month without a charge enter the next balance.
    """
    charged = charges.select(*UNIT, "period", (F.col("fee") + F.coalesce("fine", F.lit(0))).alias("charged"), F.lit(0).alias("paid"))
    paid = payments.select(*UNIT, period_of("paid_on").alias("period"), F.lit(None).alias("charged"), F.col("amount").alias("paid"))
    months = charged.unionByName(paid).groupBy(*UNIT, "period").agg(F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))
    so_far = Window.partitionBy(*UNIT).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.coalesce("charged", F.lit(0)) - F.col("paid")).over(so_far)
    return months.withColumn("balance", balance).filter("charged is not null")


# Entry points over a folder of tables ------------------------------------------------

def arrears_by_period_job(spark, base, periods=PERIODS, uf=UNIT_VALUE, root: str | None = None):
    """Publishes under ``root``, or under a new folder of the shared checkpoint folder."""
    t = Tables(spark, base)
    return arrears_by_period(spark, root or scratch_path(spark, "arrears"), t.unit_charge, t.unit_payment, periods, uf)


def fee_collection_by_building_job(spark, base, period=COLLECTION_PERIOD):
    t = Tables(spark, base)
    return fee_collection_by_building(t.unit_charge, t.unit_payment, t.building, period)


def unit_account_statement_job(spark, base):
    t = Tables(spark, base)
    return unit_account_statement(t.unit_charge, t.unit_payment)
