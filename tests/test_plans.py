"""Plan shape: no Python in the hot path, filters and projections reach the scan."""

from __future__ import annotations

import pytest

from ledgerline.plans import cards, loans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_window_is_pushed_to_the_scan(spark, sf0001):
    from ledgerline.sources.tables import Tables

    t = Tables(spark, sf0001)
    # card_points checkpoints these rows; the scan below them carries the window.
    plan = _plan(cards.held_movements(t.card_txn, t.credit_card))
    assert "PushedFilters: [IsNotNull(txn_at), GreaterThanOrEqual(txn_at" in plan
    scan = [line for line in plan.splitlines() if "card_txn" in line and "ReadSchema" in line]
    assert scan and "total_amount" not in scan[0]


def test_month_window_is_pushed_for_loan_arrears(spark, sf0001):
    plan = _plan(loans.loan_arrears_job(spark, sf0001))
    assert "GreaterThanOrEqual(due_on" in plan and "LessThan(due_on" in plan


def test_no_unpartitioned_window(spark, sf0001):
    plan = _plan(loans.instalment_tail_job(spark, sf0001))
    assert "SinglePartition" not in plan
