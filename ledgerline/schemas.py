"""Declared schemas of the bank tables.

Money is whole pesos (long), card numbers are decimal(30,0) because they do not
fit a long, rates are decimal(9,4), and timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()
CARD = T.DecimalType(30, 0)
PCT = T.DecimalType(9, 4)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "card_txn": _schema(("card_no", CARD), ("txn_no", L), ("txn_at", TS), ("txn_kind_id", L),
                        ("amount", L), ("total_amount", L)),
    "credit_card": _schema(("card_no", CARD), ("run", L), ("issued_at", TS)),
    "bank_client": _schema(("client_no", L), ("run", L), ("run_check", S), ("first_name", S),
                           ("middle_name", S), ("last_name", S), ("mother_last_name", S),
                           ("client_kind_id", L)),
    "client_kind": _schema(("client_kind_id", L), ("name", S)),
    "txn_kind": _schema(("txn_kind_id", L), ("name", S)),
    "levy_band": _schema(("band_low", L), ("band_high", L), ("levy_pct", PCT)),
    "loan_product": _schema(("product_id", L), ("name", S)),
    "loan": _schema(("loan_no", L), ("client_no", L), ("product_id", L), ("requested_amount", L),
                    ("applied_at", TS), ("granted_at", TS)),
    "loan_instalment": _schema(("loan_no", L), ("instalment_no", L), ("due_on", TS), ("amount", L),
                               ("paid_on", TS), ("paid_amount", L), ("balance", L),
                               ("payment_method_id", L)),
    "deferral_request": _schema(("request_id", L), ("client_no", L), ("loan_no", L),
                                ("n_instalments", L), ("requested_at", TS)),
    "employee": _schema(("emp_id", L), ("run", L), ("run_check", S), ("first_name", S),
                        ("middle_name", S), ("last_name", S), ("mother_last_name", S),
                        ("base_salary", L), ("born_on", TS), ("hired_on", TS),
                        ("marital_status_id", L)),
    "marital_status": _schema(("marital_status_id", L), ("name", S)),
    "typed_run": _schema(("entry_id", L), ("run_text", S)),
    "building": _schema(("building_id", L), ("name", S), ("admin_run", L)),
    "unit_charge": _schema(("building_id", L), ("unit_no", L), ("period", L), ("payer_run", L), ("from_on", TS),
                           ("to_on", TS), ("pay_by", TS), ("fee", L), ("fine", L)),
    "unit_payment": _schema(("payment_id", L), ("building_id", L), ("unit_no", L), ("period", L), ("paid_on", TS),
                            ("amount", L)),
}

INSTALMENT_COLUMNS = [f.name for f in TABLES["loan_instalment"].fields]
MOVEMENT_COLUMNS = [f.name for f in TABLES["card_txn"].fields]
