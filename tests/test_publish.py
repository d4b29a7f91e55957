"""Jobs that publish several outputs together, behind their gates."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from ledgerline.plans import cards, loans


def _files(folder):
    return sorted((str(p), p.stat().st_mtime_ns) for p in Path(folder).rglob("*"))


def test_bad_tiers_stop_points_before_anything_is_written(spark, sf0001, scratch):
    for tiers in ([(500_000, None, 300), (900_001, None, 700)], [(700_000, 500_000, 300), (900_001, None, 700)]):
        with pytest.raises(ValueError, match="tier 1"):
            cards.publish_card_points(spark, sf0001, f"{scratch}/points", tiers=tiers)
    assert not Path(f"{scratch}/points").exists()


def test_loan_notices_replace_only_their_month(spark, sf001, scratch):
    for period in (202505, 202506, 202506):
        loans.replace_loan_notices(spark, sf001, f"{scratch}/notices", period)
    stored = spark.read.parquet(f"{scratch}/notices")
    assert {r["period"]: r["count"] for r in stored.groupBy("period").count().collect()} == {
        str(p): loans.loan_arrears_job(spark, sf001, p).count() for p in (202505, 202506)}
