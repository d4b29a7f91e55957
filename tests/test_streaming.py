"""Incremental loads: restarts resume without loss or duplicates; late rows count in their month."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline.plans import cards
from ledgerline.sources.tables import SchemaMismatch, Tables
from ledgerline.streaming import levy_stream
from ledgerline.streaming.movement_load import load_card_movements, read_movements, write_new_movements


def _split_source(spark, base, folder, parts):
    """Write the raw movements as several files, newest months first (so rows arrive late)
    and with every part repeating some rows of the previous one."""
    raw = Tables(spark, base).card_txn
    years = sorted(r[0] for r in raw.select(F.year("txn_at")).distinct().collect())
    chunks = [raw.filter(F.year("txn_at") == y) for y in reversed(years)]
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        part = chunks[i::parts]
        df = part[0]
        for extra in part[1:]:
            df = df.unionByName(extra)
        if i:
            df = df.unionByName(chunks[(i - 1) % len(chunks)].limit(50))
        path = f"{folder}/part{i}"
        df.coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _key_set(df):
    return sorted((str(r.card_no), r.txn_no, r.amount) for r in df.collect())


def test_load_survives_restart(spark, sf0001, scratch):
    staging = f"{scratch}/staging"
    _split_source(spark, sf0001, staging, 3)
    source = f"{scratch}/source"
    os.makedirs(source)
    table, progress = f"{scratch}/table", f"{scratch}/progress"
    # First run sees one file, the restart sees the rest.
    first = sorted(p for p in os.listdir(f"{staging}/part0") if p.endswith(".parquet"))[0]
    os.link(f"{staging}/part0/{first}", f"{source}/a.parquet")
    load_card_movements(spark, source, table, progress, files_per_batch=1)
    for i in (1, 2):
        name = sorted(p for p in os.listdir(f"{staging}/part{i}") if p.endswith(".parquet"))[0]
        os.link(f"{staging}/part{i}/{name}", f"{source}/{chr(98 + i - 1)}.parquet")
    load_card_movements(spark, source, table, progress, files_per_batch=1)
    loaded = read_movements(spark, table)
    expected = Tables(spark, sf0001).card_txn.dropDuplicates(["card_no", "txn_no"])
    assert loaded.count() == loaded.select("card_no", "txn_no").distinct().count()
    assert _key_set(loaded) == _key_set(expected)
    load_card_movements(spark, source, table, progress, files_per_batch=1)
    assert read_movements(spark, table).count() == expected.count()


def test_file_of_another_type_that_arrives_later_stops_the_load(spark, sf0001, scratch):
    source, table, progress = f"{scratch}/source", f"{scratch}/table", f"{scratch}/progress"
    some = Tables(spark, sf0001).card_txn.limit(20)
    some.coalesce(1).write.parquet(source)
    load_card_movements(spark, source, table, progress)
    before = read_movements(spark, table).count()
    some.withColumn("amount", F.col("amount").cast("int")).coalesce(1).write.mode("append").parquet(source)
    with pytest.raises((SchemaMismatch, StreamingQueryException), match="stored int"):
        load_card_movements(spark, source, table, progress)
    assert read_movements(spark, table).count() == before


def test_replayed_batch_changes_nothing(spark, sf0001, scratch):
    """A batch that failed after part of its writes is delivered again under its number."""
    txns, table = Tables(spark, sf0001).card_txn, f"{scratch}/table"
    first, second = txns.filter("txn_no % 2 = 0"), txns.filter("txn_no % 3 = 0")
    write_new_movements(spark, first, 0, table)
    write_new_movements(spark, second.filter(F.year("txn_at") < 2023), 1, table)
    for _ in range(2):
        write_new_movements(spark, second, 1, table)
        assert _key_set(read_movements(spark, table)) == _key_set(first.union(second).dropDuplicates(["card_no", "txn_no"]))


def test_stream_summary_matches_batch_with_late_rows(spark, sf0001, scratch, monkeypatch):
    staging = f"{scratch}/staging"
    files = _split_source(spark, sf0001, staging, 3)
    base = f"{scratch}/tables"
    os.makedirs(base)
    for name in ("credit_card", "bank_client", "txn_kind", "levy_band"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{base}/{name}.parquet")
    os.makedirs(f"{base}/card_txn.parquet")
    for i, folder in enumerate(files):
        for p in os.listdir(folder):
            if p.endswith(".parquet"):
                os.link(f"{folder}/{p}", f"{base}/card_txn.parquet/{i}-{p}")
    root = f"{scratch}/stream"
    got = levy_stream.run_levy_summary_stream(spark, base, root, files_per_batch=1)
    t = Tables(spark, sf0001)
    want = cards.advance_levy_summary(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, t.levy_band)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    again = levy_stream.run_levy_summary_stream(spark, base, root, files_per_batch=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))
