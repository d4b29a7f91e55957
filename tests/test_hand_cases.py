"""Small hand-computed cases for the rules, on rows the tests build themselves.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import ids, names
from ledgerline.functions.dates import add_months_keep_month_end, whole_years
from ledgerline.operators.bands import band_join_max, validate_bands
from ledgerline.plans import arrears, cards, clinic, loans, staff
from ledgerline.schemas import TABLES

D = dt.datetime


def df(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table])


@pytest.fixture()
def bands(spark):
    return df(spark, "levy_band", [(0, 100_000, Decimal("1")), (100_001, 300_000, Decimal("2")),
                                   (300_001, 1_000_000, Decimal("3.5"))])


def test_id_formats(spark):
    rows = spark.createDataFrame([(1234567, "k"), (123456789, "K")], "run long, chk string")
    out = rows.select(ids.run_by_length("run", "chk").alias("a"), ids.run_padded8("run", "chk").alias("b"),
                      ids.run_grouped("run", "chk").alias("c")).collect()
    assert tuple(out[0]) == ("1.234.567-K", "01.234.567-k", "1.234.567-k")
    assert tuple(out[1]) == ("123.456.789-K", "12.345.678-K", "123.456.789-K")


def test_name_styles(spark):
    rows = spark.createDataFrame([("Ana", None, "Soto", "Vera"), (" Eva ", "", "Paz ", None)],
                                 "a string, b string, c string, d string")
    out = rows.select(names.name_fixed("a", "b", "c", "d").alias("f"),
                      names.name_compact("a", "b", "c", "d").alias("c")).collect()
    assert out[0].f == "Ana  Soto Vera" and out[0].c == "Ana Soto Vera"
    assert out[1].f == "Eva  Paz " and out[1].c == "Eva  Paz"


def test_fold_is_idempotent(spark):
    rows = spark.createDataFrame([("  Núñez ",), ("Mu�oz",), ("Peña",)], "s string")
    once = rows.select(names.fold("s").alias("f"))
    twice = once.select(names.fold("f").alias("f"))
    assert once.collect() == twice.collect()
    assert once.collect()[0].f == "NUNEZ"


def test_deferral_month_end_and_rate(spark):
    sched = df(spark, "loan_instalment", [(7, 47, D(2026, 1, 31), 100_100, None, None, None, None),
                                          (7, 48, D(2026, 2, 28), 100_100, None, None, None, None),
                                          (8, 1, D(2026, 1, 30), 50_000, None, None, None, None)])
    loans_df = df(spark, "loan", [(7, 1, 1, 1, D(2024, 1, 1), None), (8, 1, 2, 1, D(2025, 1, 1), None),
                                  (9, 1, 2, 1, D(2025, 2, 1), None), (10, 1, 2, 1, D(2024, 2, 1), None),
                                  (11, 1, 3, 1, D(2024, 2, 1), None)])
    products = df(spark, "loan_product", [(1, "Hipotecario"), (2, "Consumo"), (3, "Tarjeta")])
    reqs = df(spark, "deferral_request", [(1, 1, 7, 2, D(2025, 6, 1)), (2, 1, 8, 1, D(2025, 6, 1)),
                                          (3, 1, 8, 2, D(2025, 6, 1)), (4, 1, 7, 1, D(2025, 6, 1)),
                                          (5, 2, 12, 1, D(2025, 6, 1)), (6, 1, 9, 1, D(2025, 6, 1)),
                                          (7, 1, 10, 2, D(2025, 6, 1)), (8, 1, 11, 1, D(2025, 6, 1))])
    new = loans.defer_instalments(reqs, loans_df, products, sched).orderBy("loan_no", "instalment_no").collect()
    assert [(r.loan_no, r.instalment_no, r.due_on, r.amount) for r in new] == [
        (7, 49, D(2026, 3, 31), 100_601), (7, 50, D(2026, 4, 30), 100_601), (8, 2, D(2026, 2, 28), 50_500)]
    rejects = {r.request_id: r.reason for r in loans.deferral_rejects(reqs, loans_df, products, sched).collect()}
    assert rejects == {3: "duplicate", 4: "duplicate", 5: "not_found", 6: "no_instalments",
                       7: "bad_count", 8: "unknown_product"}
    waived = loans.defer_instalments_waived(reqs, loans_df, products, sched, "2026-01-05").collect()
    assert sorted((r.loan_no, r.instalment_no, r.paid_on, r.paid_amount) for r in waived) == [
        (7, 48, D(2026, 2, 28), 100_100), (8, 1, D(2026, 1, 30), 50_000)]
    after = loans.instalments_after_deferral(reqs, loans_df, products, sched, "2026-01-05")
    assert after.count() == 3 + 3
    assert after.select("loan_no", "instalment_no").distinct().count() == 6


def test_account_code_example(spark):
    emp = df(spark, "employee", [(100, 12345678, "K", "Maria", None, "Rojas", "Paz", 450_000,
                                  D(1980, 6, 1), D(2020, 3, 1), 2)])
    st = df(spark, "marital_status", [(2, "SOLTERO")])
    r = staff.account_rows(emp, st, "2026-01-15").collect()[0]
    assert r.user_name == "sMAR5*0K5X"
    assert r.user_code == "31982999rs100012026"
    assert staff.account_codes(spark, emp, st, "2026-01-15", 100, 110, 10).count() == 0


@pytest.mark.parametrize("status,surname,letters", [
    ("Casada", "Rojas", "ro"), ("ACUERDO DE UNIÓN CIVIL", "Rojas", "ro"), ("Divorciado", "Rojas", "rs"),
    ("viuda", "Rojas", "ja"), ("SEPARADO", "Rojas", "as"), ("Conviviente", "Rojas", "ro"),
    ("VIUDO", "Li", "l"), ("SEPARADA", "L", "l")])
def test_surname_letters(spark, status, surname, letters):
    row = spark.createDataFrame([(surname, status)], "s string, m string")
    assert row.select(staff.surname_letters(F.col("s"), F.col("m"))).first()[0] == letters


def test_completed_years(spark):
    rows = spark.createDataFrame([(D(2016, 1, 15, 12, 0),), (D(2016, 1, 15, 9, 0),), (D(2023, 2, 28),),
                                  (D(2030, 1, 1),)], "s timestamp_ntz")
    got = [r[0] for r in rows.select(whole_years("s", "2026-01-15 10:00")).collect()]
    assert got == [9, 10, 2, -4]
    leap = spark.createDataFrame([(D(2023, 2, 28),)], "s timestamp_ntz")
    assert leap.select(whole_years("s", "2024-02-29")).first()[0] == 1
    assert leap.select(whole_years("s", "2024-02-28 23:00")).first()[0] == 1
    assert leap.select(whole_years("s", "2024-02-27 23:00")).first()[0] == 0


def test_month_end_shift(spark):
    rows = spark.createDataFrame([(D(2025, 2, 28),), (D(2025, 1, 31),), (D(2025, 1, 30),)], "d timestamp_ntz")
    got = [r[0] for r in rows.select(add_months_keep_month_end("d", 1)).collect()]
    assert got == [dt.date(2025, 3, 31), dt.date(2025, 2, 28), dt.date(2025, 2, 28)]


def _card_tables(spark, kinds):
    cards_df = df(spark, "credit_card", [(Decimal(1), 11, None), (Decimal(2), 22, None)])
    clients = df(spark, "bank_client", [(1, 11, "1", "A", None, "B", None, 30), (2, 22, "2", "C", None, "D", None, 10)])
    ckinds = df(spark, "client_kind", [(10, "Asalariado"), (30, "Pensionado")])
    tkinds = df(spark, "txn_kind", kinds)
    return cards_df, clients, ckinds, tkinds


def test_points_tiers_and_categories(spark):
    cards_df, clients, ckinds, tkinds = _card_tables(
        spark, [(1, "Compra"), (2, "Súper Avance en Efectivo"), (3, "SUPER avance")])
    t = D(2024, 3, 3)
    txns = df(spark, "card_txn", [(Decimal(1), 1, t, 1, 250_000, None), (Decimal(1), 2, t, 2, 500_000, None),
                                  (Decimal(1), 2, t, 2, 500_000, None), (Decimal(2), 3, t, 3, 250_000, None),
                                  (Decimal(9), 4, D(2024, 5, 1), 1, 5, None)])
    pts = {r.txn_no: r.points for r in cards.card_points(txns, cards_df, clients, ckinds, tkinds).collect()}
    assert pts == {1: 2 * 800, 2: 5 * 800, 3: 2 * 250}
    other = cards.card_points(txns, cards_df, clients, ckinds, tkinds, tiers=[(1, None, 10)], base_points=1)
    assert {r.txn_no: r.points for r in other.collect()} == {1: 2 * 11, 2: 5 * 11, 3: 2 * 1}
    for wrong in ([], [(None, 5, 1)], [(1, None, 1), (2, 3, 1)], [(5, 4, 1)]):
        with pytest.raises(ValueError):
            cards.card_points(txns, cards_df, clients, ckinds, tkinds, tiers=wrong)
    summary = {r.month_year: r for r in cards.card_points_summary(txns, cards_df, clients, ckinds, tkinds).collect()}
    assert set(summary) == {"032024", "052024"}
    assert summary["032024"].advance_amount == 500_000 and summary["032024"].super_amount == 250_000
    assert summary["052024"].purchase_points == 0


def test_levy_rounding_and_summaries(spark, bands):
    cards_df, clients, _, tkinds = _card_tables(spark, [(1, "Avance en Efectivo"), (2, "Súper Avance")])
    t = D(2020, 4, 4)
    txns = df(spark, "card_txn", [(Decimal(1), 1, t, 1, 0, 50_050), (Decimal(1), 2, t, 1, 0, None)])
    detail = {r.txn_no: r.levy for r in cards.advance_levy(txns, cards_df, clients, tkinds, bands).collect()}
    assert detail == {1: 501, 2: 0}
    dense = cards.advance_levy_summary(txns, cards_df, clients, tkinds, bands).collect()
    assert sorted((r.txn_type, r.total_amount, r.levy_total) for r in dense) == [
        ("Avance", 50_050, 501), ("Súper Avance", 0, 0)]
    strict_txns = df(spark, "card_txn", [(Decimal(1), 1, D(2025, 4, 4), 1, 0, 50_050)])
    sparse = cards.advance_levy_reconciled_summary(strict_txns, cards_df, clients, tkinds, bands, "2025-03-31")
    assert [(r.txn_type, r.levy_total) for r in sparse.collect()] == [("Avance en Efectivo", 501)]


def test_levy_fails_outside_bands(spark, bands):
    cards_df, clients, _, tkinds = _card_tables(spark, [(1, "Avance")])
    txns = df(spark, "card_txn", [(Decimal(1), 1, D(2020, 4, 4), 1, 0, 5_000_000)])
    with pytest.raises(Exception):
        cards.advance_levy(txns, cards_df, clients, tkinds, bands).collect()
    with pytest.raises(cards.LevyError):
        cards.advance_levy(txns, cards_df, clients, tkinds, bands.limit(0))
    strict = cards.advance_levy_reconciled(df(spark, "card_txn", [(Decimal(1), 1, D(2025, 4, 4), 1, 0, 5_000_000)]),
                                           cards_df, clients, tkinds, bands, "2025-03-31")
    assert strict.count() == 0


def test_reconciliation_gate_on_orphans(spark, bands):
    cards_df, clients, _, tkinds = _card_tables(spark, [(1, "Avance")])
    txns = df(spark, "card_txn", [(Decimal(1), 1, D(2025, 4, 4), 1, 0, 10), (Decimal(7), 2, D(2025, 4, 4), 1, 0, 10)])
    assert cards.advance_levy_reconciled(txns, cards_df, clients, tkinds, bands, "2025-03-31").count() == 0
    row = cards.levy_count_reconciliation(txns, cards_df, clients, tkinds, "2025-03-31").first()
    assert (row.year, row.expected, row.processed, row.balanced) == (2025, 2, 1, False)
    empty = cards.levy_count_reconciliation(txns.limit(0), cards_df, clients, tkinds, "2025-03-31").collect()
    assert [(r.expected, r.processed, r.balanced) for r in empty] == [(0, 0, True)]


def test_band_checks(spark):
    b = df(spark, "levy_band", [(0, 10, Decimal(1)), (5, 20, Decimal(3)), (30, 20, Decimal(2)),
                                (None, 5, Decimal(9))])
    problems = sorted(r.problem for r in validate_bands(b).collect())
    assert problems == ["inverted", "missing_bound"]
    assert [r.problem for r in validate_bands(b.limit(0)).collect()] == ["empty"]
    vals = spark.createDataFrame([(7,), (15,), (25,)], "v long")
    got = sorted((r.v, r.levy_pct) for r in band_join_max(vals, "v", b).collect())
    assert got == [(7, Decimal("3.0000")), (15, Decimal("3.0000")), (25, Decimal("0.0000"))]


def test_below_peak_drops_ties(spark):
    cards_df = df(spark, "credit_card", [(Decimal(i), i, None) for i in range(1, 5)])
    t = D(2024, 1, 5)
    txns = df(spark, "card_txn", [(Decimal(1), 1, t, 1, 1, 1), (Decimal(1), 2, t, 1, 1, 1),
                                  (Decimal(2), 3, t, 1, 1, 1), (Decimal(2), 4, t, 1, 1, 1),
                                  (Decimal(3), 5, t, 1, 1, 1), (Decimal(3), 5, t, 1, 1, 1)])
    got = sorted((int(r.card_no), r.movements) for r in cards.cards_below_peak(txns, cards_df).collect())
    assert got == [(3, 1), (4, 0)]
    assert cards.cards_below_peak(txns.limit(0), cards_df).count() == 0


def test_arrears_levels(spark):
    charges = spark.createDataFrame(
        [(202601, 1, u, 9, D(2026, 1, 10), None) for u in (1, 2, 3)],
        "period long, building_id long, unit_no long, payer_run long, pay_by timestamp_ntz, fine long")
    pays = spark.createDataFrame([(202512, 1, 1), (202511, 1, 2), (202512, 1, 1)],
                                 "period long, building_id long, unit_no long")
    got = sorted((r.unit_no, r.missed, r.fine) for r in arrears.arrears_fines(charges, pays, 202601, 29509).collect())
    assert got == [(2, 1, 29_509), (3, 2, 59_018)]
    fine, notice = arrears.escalate_penalty(F.lit(2), 29509, F.lit(D(2026, 1, 10)))
    assert spark.range(1).select(notice).first()[0].endswith("a contar del 10/01/2026")


def test_building_fee_reports_list_in_order(spark):
    rows = spark.createDataFrame([("Torre B", 2), ("Torre A", 10), (None, 1), ("Torre A", 9)], "building_name string, unit_no long")
    assert [tuple(r) for r in arrears.arrears_report(rows).collect()] == [("Torre A", 9), ("Torre A", 10), ("Torre B", 2), (None, 1)]
    charges = spark.createDataFrame(
        [(202601, 2, 1, 5), (202601, 1, 7, 9), (202601, 1, 3, 9), (202601, 1, 4, 0), (202601, 1, 5, None), (202512, 1, 3, 9), (202601, None, 1, 1)],
        "period long, building_id long, unit_no long, fine long")
    assert [(r.building_id, r.unit_no, r.fine) for r in arrears.fined_charges_report(charges, 202601).collect()] == [
        (1, 3, 9), (1, 7, 9), (2, 1, 5), (None, 1, 1)]


def test_clinic_rules(spark):
    rows = spark.createDataFrame([("ATENCIÓN URGENCIA", "Muñoz", 912345678, 3),
                                  ("ATENCIÓN URGENCIA", "Li", 5, 4)], "u string, s string, p long, n long")
    out = rows.select(clinic.doctor_email("u", "s", "p").alias("e"),
                      clinic.unit_destination("u", "n").alias("d")).collect()
    assert out[0].e == "ATno2345678@medicocktk.cl"
    assert out[1].e == "ATl0000005@medicocktk.cl"
    assert out[0].d == clinic.DESTINATIONS[1] and out[1].d == clinic.DESTINATIONS[4]
    other = spark.createDataFrame([("PEDIATRÍA", 1), (None, 9)], "u string, n long").select(clinic.unit_destination("u", "n"))
    assert [r[0] for r in other.collect()] == [clinic.DESTINATIONS[3]] * 2
    rate = spark.createDataFrame([("Dermatología",), ("Neurología",)], "s string") \
        .select(clinic.specialty_fine_rate("s")).collect()
    assert [r[0] for r in rate] == [1200, 0]


def test_late_payment_fine_with_age_discount(spark):
    payments = spark.createDataFrame([(1, D(1997, 3, 1), D(1997, 3, 11, 9)), (2, D(1997, 3, 1), D(1997, 3, 1, 18)),
                                      (3, D(1997, 3, 1), None)],
                                     "visit_id long, due_on timestamp_ntz, paid_on timestamp_ntz")
    visits = spark.createDataFrame([(i, 5, 300, 5, D(1997, 3, 1)) for i in (1, 2, 3)],
                                   "visit_id long, pac_run long, specialty_id long, doctor_run long, visited_at timestamp_ntz")
    patients = spark.createDataFrame([(5, "1", "Ana", None, "Soto", "Vera", D(1927, 6, 1))],
                                     "pac_run long, pac_check string, first_name string, middle_name string, "
                                     "last_name string, mother_last_name string, born_on timestamp_ntz")
    specs = spark.createDataFrame([(300, "Dermatología")], "specialty_id long, name string")
    bands_df = spark.createDataFrame([(65, 70, Decimal(5)), (70, 80, Decimal(10)), (81, 120, Decimal(20))],
                                     "age_low long, age_high long, discount_pct decimal(9,4)")
    got = clinic.late_payment_fines(payments, visits, patients, specs, bands_df, 1998).collect()
    assert [(r.visit_id, r.days_late, r.fine) for r in got] == [(1, 10, 10_800)]


def test_period_shifts_cross_years(spark):
    from ledgerline.functions.dates import shift_period, shift_periods

    rows = spark.createDataFrame([(202601,), (202512,), (199801,)], "p long")
    got = [r[0] for r in rows.select(shift_periods("p", -1)).collect()]
    assert got == [202512, 202511, 199712]
    assert shift_period(202601, -2) == 202511 and shift_period(202511, 2) == 202601


def test_tail_report_for_listed_loans(spark):
    sched = df(spark, "loan_instalment", [(1, n, D(2025, n, 1), 10, None, None, None, None) for n in (1, 2, 3, 5)]
               + [(2, 1, D(2025, 1, 1), 10, None, None, None, None)])
    got = [(r.loan_no, r.instalment_no) for r in loans.instalment_tail(sched, loan_nos=[1]).collect()]
    assert got == [(1, 3), (1, 5)]


def test_transaction_report_orders_and_formats(spark):
    rows = spark.createDataFrame([(2, "b", 5, D(2020, 1, 2)), (1, "a", 7, D(2020, 1, 2)), (1, "a", 6, D(2020, 1, 1))],
                                 "run long, run_check string, txn_no long, txn_at timestamp_ntz")
    got = cards.transaction_report(rows, format_date=True).collect()
    assert [(r.run, r.txn_no, r.txn_date) for r in got] == [(1, 6, "01/01/2020"), (1, 7, "02/01/2020"),
                                                            (2, 5, "02/01/2020")]


def test_dataframe_level_helpers(spark):
    from ledgerline.functions import rules
    from ledgerline.functions.names import fold_text, full_names

    people = spark.createDataFrame([("Ana", None, "Núñez ", "Vera")], "a string, b string, c string, d string")
    named = full_names(people, ("a", "b", "c", "d"), "n", "compact")
    named = full_names(named, ("a", "b", "c", "d"), "u", "upper", width=8)
    row = fold_text(named, ["c"]).first()
    assert (row.n, row.u, row.c_folded) == ("Ana Núñez  Vera", "ANA  NÚÑ", "NUNEZ")
    rows = spark.createDataFrame([(250_000, 750_000, True), (250_000, 750_000, False), (None, 0, True)],
                                 "amount long, total long, ok boolean")
    got = [r.points for r in rules.tiered_points(rows, "amount", "total", "ok").collect()]
    assert got == [1_600, 500, 0]
