"""Statements and what-if totals agree with the jobs that they sum up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.movements import distinct_movements
from ledgerline.plans import cards, clinic
from ledgerline.sources.tables import Tables


def _sum(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_movements_are_either_listed_or_joined(spark, sf001):
    t = Tables(spark, sf001)
    joined = (distinct_movements(t.card_txn).join(t.credit_card, "card_no").join(t.bank_client.select("run"), "run")
              .join(t.txn_kind, "txn_kind_id").select("card_no", "txn_no"))
    listed = cards.unmatched_movements_job(spark, sf001).select("card_no", "txn_no")
    assert joined.intersect(listed).count() == 0 and listed.count() > 0
    assert joined.count() + listed.count() == distinct_movements(t.card_txn).count()


def test_debt_on_a_past_day_leaves_later_payments_open(spark):
    def day(n):
        return dt.datetime(2024, 5, n)

    bills = spark.createDataFrame([(1, day(1), 100, day(20)), (1, day(3), 50, None), (1, day(12), 9, None), (2, day(2), 70, day(9)),
                                   (3, day(10), 5, None)], "patient_run long, due_on timestamp_ntz, amount long, paid_on timestamp_ntz")
    patients = spark.createDataFrame([(1,)], "patient_run long")
    assert sorted(map(tuple, clinic.overdue_visit_debt(bills, patients, "2024-05-10").collect())) == [(1, True, 2, 150, 9)]
    assert sorted(map(tuple, clinic.overdue_visit_debt(bills, patients, "2024-05-25").collect())) == [(1, True, 2, 59, 22), (3, False, 1, 5, 15)]


def test_restored_names_are_a_correction_list(spark):
    # Names with letters lost on purpose.
    rows = [("Peña",), ("Peña",), (" Pe\ufffda ",), ("Pena",), ("Peñx",), ("\ufffdx",), ("Áx",), ("Éx",), ("M\ufffd\ufffdoz",), (None,)]
    people = spark.createDataFrame(rows, "name string")
    found = clinic.value_corrections(people, ["name"])
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("name", "M\ufffd\ufffdoz", 1, 0, None), ("name", "Pe\ufffda", 1, 1, "Peña"), ("name", "\ufffdx", 1, 2, None)]
    repaired = clinic.patch_by_value(people, clinic.as_value_fixes(found), ["name"], trimmed=True)
    assert [r[0] for r in repaired.collect()].count("Peña") == 3
