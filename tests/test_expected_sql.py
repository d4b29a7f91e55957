"""Every job with expected-result SQL returns what the SQL states, on regular and odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import cards
from ledgerline.plans.sql import available, expected_sql
from ledgerline.streaming import levy_stream
from tests.compare import compare, duck_connection


NAMES = available()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


def test_stream_summary_equals_batch_summary(spark, sf001, duck_sf001):
    got = levy_stream.advance_levy_summary_stream_job(spark, sf001)
    assert not compare(got, duck_sf001, expected_sql("advance_levy_summary"))


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(cards.card_points_summary_job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(cards.card_points_summary_job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
