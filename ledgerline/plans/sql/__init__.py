"""SQL (DuckDB dialect) stating what each job returns for its default parameters.

Each ``<query>.sql`` file is written independently of the Spark code and reads
the bank tables as views named after them; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
