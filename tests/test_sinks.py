"""Writes: gated publishing, period replacement, key merges."""

from __future__ import annotations

import pytest
from ledgerline.sources.tables import SchemaMismatch, read_table


def test_declared_schema_is_enforced(spark, scratch):
    spark.createDataFrame([(1, 2)], "card_no int, txn_no long").write.parquet(f"{scratch}/card_txn.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "card_txn")
