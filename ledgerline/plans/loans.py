"""Loan jobs: instalment deferrals, schedule reports, late payments and loan arrears.

Deferral requests are few compared with the instalment table, so the
schedule is first cut to the requested loans (a semi join, broadcast only
when the request keys are proven small) before the per-loan "last
instalment" aggregate; the full schedule is touched once more only to
publish the updated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import rules
from ledgerline.functions.dates import in_window, period_bounds, period_of, shift_period, year_bounds
from ledgerline.operators.joins import bounded_broadcast
from ledgerline.operators.gates import first_failure
from ledgerline.operators.windows import extend_schedule, latest_per_key, missed_periods, tail_per_key
from ledgerline.operators.filters import late_rows
from ledgerline.plans.arrears import UNIT_VALUE, escalate_penalty
from ledgerline.schemas import INSTALMENT_COLUMNS
from ledgerline.session import checkpoint_dir
from ledgerline.sources import sinks
from ledgerline.sources.tables import Tables

DEFERRAL_AS_OF = "2026-01-05"
ARREARS_PERIOD = 202506
REQUEST_COLUMNS = ["request_id", "client_no", "loan_no", "n_instalments"]


def deferral_rates(products: DataFrame) -> DataFrame:
    """Class and rate for every product and instalment count 1 and 2 (null when not allowed)."""
    rows = products.select("product_id", "name",
                           F.explode(F.array(F.lit(1), F.lit(2))).alias("n"))
    cls = rules.deferral_class(F.col("name"))
    return rows.select("product_id", F.col("n").cast("int").alias("n"), cls.alias("class"),
                       rules.deferral_rate(cls, F.col("n")).alias("rate"))


def _requested_schedule(instalments: DataFrame, requests: DataFrame) -> DataFrame:
    keys = requests.select("loan_no").distinct()
    return instalments.join(bounded_broadcast(keys), "loan_no", "left_semi")


def _checked_requests(requests: DataFrame, loans: DataFrame, products: DataFrame,
                      instalments: DataFrame) -> DataFrame:
    """Every request with its product class, rate, last instalment and first failing reason."""
    req = requests.select(*REQUEST_COLUMNS)
    first_id = req.groupBy("loan_no").agg(F.min("request_id").alias("__first_id"))
    owned = loans.select("loan_no", "client_no", "product_id", F.lit(True).alias("__owned"))
    prods = products.select("product_id", F.col("name").alias("__product"))
    last = latest_per_key(_requested_schedule(instalments, requests), ["loan_no"], "instalment_no",
                          INSTALMENT_COLUMNS)
    last = last.select(*[F.col(c).alias(f"last_{c}") if c != "loan_no" else F.col(c)
                         for c in last.columns])
    checked = (req.join(first_id, "loan_no", "left")
                  .join(owned, ["loan_no", "client_no"], "left")
                  .join(bounded_broadcast(prods, 100_000), "product_id", "left")
                  .join(last, "loan_no", "left"))
    cls = rules.deferral_class(F.col("__product"))
    rate = rules.deferral_rate(cls, F.col("n_instalments"))
    reason = first_failure([
        ("duplicate", F.col("__first_id") < F.col("request_id")),
        ("not_found", F.col("__owned").isNull()),
        ("unknown_product", cls.isNull()),
        ("bad_count", rate.isNull()),
        ("no_instalments", F.col("last_instalment_no").isNull()),
    ])
    return checked.withColumn("class", cls).withColumn("rate", rate).withColumn("reason", reason)


def validate_requests(requests, loans, products, instalments) -> DataFrame:
    """Every request with its product class, rate and first failing reason (null when accepted)."""
    checked = _checked_requests(requests, loans, products, instalments)
    return checked.select(*REQUEST_COLUMNS, "class", "rate", "reason")


def deferral_rejects(requests, loans, products, instalments) -> DataFrame:
    """Requests that cannot be applied, each with its first failing reason."""
    checked = validate_requests(requests, loans, products, instalments)
    return checked.filter(F.col("reason").isNotNull()).select(*REQUEST_COLUMNS, "reason")


def _new_instalments(accepted: DataFrame) -> DataFrame:
    last = accepted.select("request_id", "loan_no", "n_instalments", "rate",
                           F.col("last_instalment_no").alias("instalment_no"),
                           F.col("last_due_on").alias("due_on"),
                           F.col("last_amount").alias("amount"))
    extended = extend_schedule(last, "n_instalments", "rate")
    return extended.select(
        "request_id", "loan_no", "instalment_no", "due_on", "amount",
        F.lit(None).cast("timestamp_ntz").alias("paid_on"),
        F.lit(None).cast("long").alias("paid_amount"),
        F.lit(None).cast("long").alias("balance"),
        F.lit(None).cast("long").alias("payment_method_id"))


def defer_instalments(requests, loans, products, instalments) -> DataFrame:
    """New instalments extending each accepted request's loan, priced by class and count."""
    checked = _checked_requests(requests, loans, products, instalments)
    return _new_instalments(checked.filter(F.col("reason").isNull()))


def repeat_applicants(loans: DataFrame, as_of=DEFERRAL_AS_OF) -> DataFrame:
    """Clients with more than one loan applied for in the calendar year before ``as_of``.

    Loan numbers are unique, so a count of rows per client is the count of
    distinct loans and aggregates map-side.
    """
    lo, hi = year_bounds(as_of, -1)
    return (loans.select("client_no", "loan_no", "applied_at")
                 .filter(in_window("applied_at", lo, hi))
                 .groupBy("client_no").agg(F.count(F.lit(1)).alias("loans"))
                 .filter(F.col("loans") > 1))


def defer_instalments_waived(requests, loans, products, instalments, as_of=DEFERRAL_AS_OF) -> DataFrame:
    """Last instalments of accepted requests of repeat applicants, marked paid in full on the due date."""
    checked = _checked_requests(requests, loans, products, instalments)
    return _waived(checked.filter(F.col("reason").isNull()), loans, as_of)


def _waived(accepted: DataFrame, loans: DataFrame, as_of) -> DataFrame:
    repeaters = repeat_applicants(loans, as_of).select("client_no")
    return accepted.join(repeaters, "client_no", "left_semi").select(
        "loan_no",
        F.col("last_instalment_no").alias("instalment_no"),
        F.col("last_due_on").alias("due_on"),
        F.col("last_amount").alias("amount"),
        F.col("last_due_on").alias("paid_on"),
        F.col("last_amount").alias("paid_amount"),
        F.col("last_balance").alias("balance"),
        F.col("last_payment_method_id").alias("payment_method_id"))


def instalments_after_deferral(requests, loans, products, instalments, as_of=DEFERRAL_AS_OF) -> DataFrame:
    """The whole schedule after a deferral run: waived rows updated, new rows appended.

    The few accepted requests are written down once and serve both.
    """
    checkpoint_dir(requests.sparkSession)
    accepted = _checked_requests(requests, loans, products, instalments).filter(F.col("reason").isNull()).checkpoint(eager=True)
    waived = _waived(accepted, loans, as_of)
    updated = sinks.update_from(instalments.select(*INSTALMENT_COLUMNS),
                                bounded_broadcast(waived), ["loan_no", "instalment_no"],
                                ["paid_on", "paid_amount"])
    new_rows = _new_instalments(accepted).drop("request_id")
    return updated.unionByName(new_rows)


def publish_deferral(spark: SparkSession, base: str, root: str, as_of=DEFERRAL_AS_OF) -> str:
    """Publish the updated schedule together with the rejects of the run."""
    t = Tables(spark, base)
    args = (t.deferral_request, t.loan, t.loan_product, t.loan_instalment)
    return sinks.publish_checked(spark, root, {
        "schedule": instalments_after_deferral(*args, as_of),
        "rejects": deferral_rejects(*args)})


def latest_instalment(instalments: DataFrame) -> DataFrame:
    """The highest-numbered instalment of each loan."""
    return latest_per_key(instalments, ["loan_no"], "instalment_no", ["due_on", "amount"]) \
        .select("loan_no", "instalment_no", "due_on", "amount")


def instalment_tail(instalments: DataFrame, span: int = 2, loan_nos: list[int] | None = None) -> DataFrame:
    """Rows numbered within ``span`` of their loan's highest number, in schedule order.

    ``loan_nos`` limits the report to listed loans (the filter reaches the scan).
    """
    rows = instalments.select(*INSTALMENT_COLUMNS)
    if loan_nos is not None:
        rows = rows.filter(F.col("loan_no").isin(list(loan_nos)))
    tail = tail_per_key(rows, ["loan_no"], "instalment_no", span)
    return tail.orderBy(F.col("loan_no").asc_nulls_last(), F.col("due_on").asc_nulls_last(),
                        F.col("instalment_no").asc_nulls_last())


def late_instalments(instalments: DataFrame) -> DataFrame:
    """Instalments paid on a calendar day after the due day, with days late."""
    return late_rows(instalments.select("loan_no", "instalment_no", "due_on", "paid_on"),
                     "due_on", "paid_on")


def _missed_loans(instalments: DataFrame, period: int) -> DataFrame:
    """Loans of :func:`loan_arrears` with the first day in ``period`` on which they are due.

    One scan of the three months' instalments (a pushed range filter on
    ``due_on``) and one per-loan aggregate of three flags.
    """
    prev, prev2 = shift_period(period, -1), shift_period(period, -2)
    lo, _ = period_bounds(prev2)
    _, hi = period_bounds(period)
    rows = (instalments.select("loan_no", "due_on", "paid_on")
                       .filter(in_window("due_on", lo, hi))
                       .withColumn("p", period_of("due_on")))
    paid = F.col("paid_on").isNotNull()
    flags = rows.groupBy("loan_no").agg(
        F.min(F.when(F.col("p") == period, F.col("due_on"))).alias("due_on"),
        F.max((F.col("p") == prev) & paid).alias("paid_prev"),
        F.max((F.col("p") == prev2) & paid).alias("paid_prev2"))
    due = flags.filter(F.col("due_on").isNotNull())
    return (missed_periods(due, F.col("paid_prev"), F.col("paid_prev2"))
            .select("loan_no", F.lit(period).cast("long").alias("period"), "missed", "due_on"))


def loan_arrears(instalments: DataFrame, period: int = ARREARS_PERIOD) -> DataFrame:
    """Loans due in ``period`` that paid nothing the month before; 1 or 2 missed months."""
    return _missed_loans(instalments, period).drop("due_on")


def loan_arrears_notice(instalments: DataFrame, period: int = ARREARS_PERIOD, uf: int = UNIT_VALUE) -> DataFrame:
    """Fine and notice of every loan in arrears, by the rules of the building fees."""
    fine, notice = escalate_penalty(F.col("missed"), uf, F.col("due_on"))
    return _missed_loans(instalments, period).select("loan_no", "period", "missed", fine.alias("fine"), notice.alias("notice"))


def replace_loan_notices(spark: SparkSession, base: str, table: str, period: int = ARREARS_PERIOD) -> None:
    """Replace the notices of ``period`` in the table at ``table``; other periods stay as written."""
    sinks.replace_period(loan_arrears_notice_job(spark, base, period), table, "period", str(period))


# Entry points over a folder of tables ----------------------------------------------

def _deferral_args(spark, base):
    t = Tables(spark, base)
    return t.deferral_request, t.loan, t.loan_product, t.loan_instalment


def deferral_rates_job(spark, base):
    return deferral_rates(Tables(spark, base).loan_product)


def deferral_rejects_job(spark, base):
    return deferral_rejects(*_deferral_args(spark, base))


def defer_instalments_job(spark, base):
    return defer_instalments(*_deferral_args(spark, base))


def defer_instalments_waived_job(spark, base, as_of=DEFERRAL_AS_OF):
    return defer_instalments_waived(*_deferral_args(spark, base), as_of)


def instalments_after_deferral_job(spark, base, as_of=DEFERRAL_AS_OF):
    return instalments_after_deferral(*_deferral_args(spark, base), as_of)


def repeat_applicants_job(spark, base, as_of=DEFERRAL_AS_OF):
    return repeat_applicants(Tables(spark, base).loan, as_of)


def latest_instalment_job(spark, base):
    return latest_instalment(Tables(spark, base).loan_instalment)


def instalment_tail_job(spark, base):
    return instalment_tail(Tables(spark, base).loan_instalment)


def late_instalments_job(spark, base):
    return late_instalments(Tables(spark, base).loan_instalment)


def loan_arrears_job(spark, base, period=ARREARS_PERIOD):
    return loan_arrears(Tables(spark, base).loan_instalment, period)


def loan_arrears_notice_job(spark, base, period=ARREARS_PERIOD):
    return loan_arrears_notice(Tables(spark, base).loan_instalment, period)


def deferral_rejects_by_month(requests: DataFrame, loans_df: DataFrame, products: DataFrame,
                              instalments: DataFrame) -> DataFrame:
    """Rejected deferral requests counted per month of request (MMYYYY) and reason."""
    rejects = deferral_rejects(requests, loans_df, products, instalments)
    months = requests.select("request_id", F.date_format("requested_at", "MMyyyy").alias("month_year"))
    return (rejects.join(months, "request_id")
                   .groupBy("month_year", "reason").agg(F.count(F.lit(1)).alias("requests")))


def deferral_rejects_by_month_job(spark, base):
    return deferral_rejects_by_month(*_deferral_args(spark, base))
