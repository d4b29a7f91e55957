"""Band tables, stored column types and staff ids on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.bands import BandTable, band_first, band_first_low, band_matches, band_max, load_bands
from ledgerline.plans import cards, clinic
from ledgerline.sources.tables import SchemaMismatch, Tables, read_table

BANDS = "band_low long, band_high long, levy_pct decimal(9,4)"


def test_rewritten_bands_take_effect_in_the_same_session(spark, scratch):
    path = f"{scratch}/levy_band.parquet"
    for pct in ("1.5", "2.5"):
        spark.createDataFrame([(0, 10, Decimal(pct))], BANDS).coalesce(1).write.mode("overwrite").parquet(path)
        assert [b.pct for b in load_bands(spark.read.parquet(path))] == [Decimal(pct)]


def test_many_bands_give_the_same_as_few(spark):
    many = spark.createDataFrame([(i * 10, i * 10 + 12, Decimal(i)) for i in range(2000)], BANDS)
    few = load_bands(many.filter("band_low < 600"))
    values = spark.createDataFrame([(v,) for v in (0, 5, 10, 12, 13, 595, None)], "v long")
    v = F.col("v")
    want = values.select("v", band_first(v, few), band_first_low(v, few), band_matches(v, few), band_max(v, few))
    got = BandTable(many).attach(values, "v", "first", "low", "matches", "largest")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_long_band_tables_are_joined_and_not_collected(spark):
    # 100,000 growing bands, with wide, inverted, open and negative ones among them.
    odd = spark.createDataFrame([(0, 1 << 40, Decimal(9)), (7, 3, Decimal(8)), (None, 5, Decimal(8)),
                                 (-50, -1, Decimal(7)), (-(1 << 62), 1 << 62, None)], BANDS)
    grown = spark.range(100_000).selectExpr("id * id as band_low", "id * id + 2 * id as band_high", "cast(id % 90 as decimal(9,4)) as levy_pct")
    values = [0, 1, 3, 4, 99, 10**6, 10**10 - 1, 10**10, 1 << 41, -1, -51, -(1 << 62), None]
    table = BandTable(grown.unionByName(odd))
    assert len(table.few) == 65
    got = {r.v: tuple(r)[1:] for r in table.attach(spark.createDataFrame([(v,) for v in values], "v long"), "v", "first", "low", "matches", "largest").collect()}
    for v in values:
        if v is None:
            assert got[v] == (None, None, 0, None)
            continue
        hits = [(-(1 << 62), None)] + [(-50, 7)] * (-50 <= v <= -1) + [(0, 9)] * (0 <= v <= 1 << 40)
        root = int(v ** 0.5) if v >= 0 else -1
        hits += [(root * root, root % 90)] * (0 <= root < 100_000)
        assert got[v] == (None, -(1 << 62), len(hits), max((p for _, p in hits if p is not None), default=None)), v


def test_total_outside_all_bands_fails_even_if_the_levy_is_not_read(spark, sf001):
    t = Tables(spark, sf001)
    narrow = spark.createDataFrame([(0, 10, Decimal(1))], BANDS)
    levy = cards.advance_levy(t.card_txn, t.credit_card, t.bank_client, t.txn_kind, narrow)
    with pytest.raises(Exception, match="lies in no levy band"):
        levy.count()
    # Totals of cards that nobody holds are no error.
    nobody = t.credit_card.limit(0)
    assert cards.advance_levy(t.card_txn, nobody, t.bank_client, t.txn_kind, narrow).count() == 0


def test_inverted_band_stops_every_job_that_writes_levies(spark, scratch):
    spark.createDataFrame([(10, 0, Decimal(1))], BANDS).write.parquet(f"{scratch}/levy_band.parquet")
    from ledgerline.streaming.levy_stream import run_levy_summary_stream

    for job in (lambda: cards.publish_advance_levy(spark, scratch, f"{scratch}/a"),
                lambda: cards.publish_advance_levy_reconciled(spark, scratch, f"{scratch}/b"),
                lambda: cards.replace_levy_summary_month(spark, scratch, f"{scratch}/c"),
                lambda: run_levy_summary_stream(spark, scratch, f"{scratch}/d")):
        with pytest.raises(cards.LevyError):
            job()


def test_one_file_of_another_type_is_an_error(spark, scratch):
    path = f"{scratch}/levy_band.parquet"
    spark.createDataFrame([(0, 10, Decimal(1))], BANDS).write.parquet(path)
    narrow = spark.createDataFrame([(11, 20, Decimal(1))], BANDS.replace("band_low long", "band_low int"))
    narrow.write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "levy_band")


@pytest.mark.parametrize("change", ["total_amount", "card_no"])
def test_one_part_file_with_a_missing_or_narrower_column_is_an_error(spark, sf0001, scratch, change):
    rows = Tables(spark, sf0001).card_txn.limit(3)
    other = rows.drop(change) if change == "total_amount" else rows.withColumn(change, F.lit(1).cast("decimal(20,0)"))
    rows.write.parquet(f"{scratch}/card_txn.parquet")
    other.write.mode("append").parquet(f"{scratch}/card_txn.parquet")
    with pytest.raises(SchemaMismatch, match=change):
        read_table(spark, scratch, "card_txn")


def test_doctor_with_nine_digits_is_found_again(spark):
    people = "first_name string, middle_name string, last_name string, mother_last_name string"
    doctors = spark.createDataFrame([(123456789, "1", 1, 5551234, "Ana", None, "Soto", "Vera"), (7654321, "K", 1, 5551235, "Eva", None, "Paz", None)],
                                    f"doctor_run long, doctor_check string, unit_id long, phone long, {people}")
    visits = spark.createDataFrame([(7, dt.datetime(2024, 5, 1))] * 150 + [(123456789, dt.datetime(2024, 5, 1))] * 120,
                                   "doctor_run long, visited_at timestamp_ntz")
    units = spark.createDataFrame([(1, "Cardiologia")], "unit_id long, name string")
    assigned = clinic.staff_assignment(doctors, units, visits, "2025-03-01")
    report = clinic.assignment_report(assigned, doctors).collect()
    assert [(r.doctor_run, r.visits) for r in report] == [("07.654.321-K", 0), ("123.456.789-1", 120)]
