"""Helpers comparing a Spark result with DuckDB SQL of the expected result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, float):
        return ("n", Decimal(repr(v)))
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    return ("s", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def normalise(rows, ordered: bool):
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    if not ordered:
        out = sorted(out, key=lambda r: tuple((0, "") if v is None else (1, repr(v)) for v in r))
    return out


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return a list of differences (empty when the results agree)."""
    got_cols = spark_df.columns
    rel = con.sql(sql)
    want_cols = rel.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {want_cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()], ordered)
    want = normalise(rel.fetchall(), ordered)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} vs sql {len(want)}")
    if got != want:
        gs, ws = set(got), set(want)
        only_g = [r for r in got if r not in ws][:3]
        only_w = [r for r in want if r not in gs][:3]
        if only_g or only_w:
            problems.append(f"only in spark: {only_g}; only in sql: {only_w}")
        elif ordered:
            first = next(i for i, (a, b) in enumerate(zip(got, want)) if a != b)
            problems.append(f"order differs at row {first}: {got[first]} vs {want[first]}")
        else:
            problems.append("multiplicity differs")
    return problems
