"""The command line runs a job, writes its result and publishes behind gates."""

from __future__ import annotations

from ledgerline import cli


def test_list_and_run(spark, sf0001, scratch, capsys):
    assert cli.main(["list"]) == 0
    assert "card_points" in capsys.readouterr().out
    out = f"{scratch}/summary"
    assert cli.main(["advance_levy_summary", "--tables", sf0001, "--as-of", "2020-07-01", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_explain(sf0001, capsys):
    assert cli.main(["advance_levy", "--tables", sf0001, "--explain"]) == 0
    assert "PushedFilters" in capsys.readouterr().out
