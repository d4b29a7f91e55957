"""Without broadcasts, the busy card's partition is split at runtime and results do not change."""

from __future__ import annotations

from ledgerline.operators.joins import BROADCAST_MAX_ROWS_CONF
from ledgerline.plans import cards

SHUFFLE_ONLY = {
    BROADCAST_MAX_ROWS_CONF: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_busy_card_is_split_and_results_match(spark, sf001):
    expected = sorted(map(tuple, cards.card_points_job(spark, sf001).collect()))
    before = {k: spark.conf.get(k, None) for k in SHUFFLE_ONLY}
    try:
        for k, v in SHUFFLE_ONLY.items():
            spark.conf.set(k, v)
        got = sorted(map(tuple, cards.card_points_job(spark, sf001).collect()))
        # The busy card's join runs in the checkpointed movements step.
        from ledgerline.sources.tables import Tables

        t = Tables(spark, sf001)
        held = cards.held_movements(t.card_txn, t.credit_card)
        held.collect()
        plan = held._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
    assert "isSkew=true" in plan or "skew=true" in plan


def test_hot_key_join_equals_plain_join(spark):
    from ledgerline.operators.joins import hot_keys, isolate_hot_keys_join

    # Key 1 holds most rows; a null key and a key missing from the dimension are included.
    fact = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 1), (3, 1), (None, 5), (9, 9)],
                                 "k long, v long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, name string")
    assert [r.k for r in hot_keys(fact, "k", 0.25).collect()] == [1]
    for how in ("inner", "left"):
        got = sorted(map(tuple, isolate_hot_keys_join(fact, dim, "k", how, 0.25).collect()), key=str)
        want = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=str)
        assert got == want


def test_card_points_with_hot_cards_joined_map_side(spark, sf001):
    from ledgerline.operators.joins import HOT_KEY_SHARE_CONF

    expected = sorted(map(tuple, cards.card_points_job(spark, sf001).collect()))
    settings = {BROADCAST_MAX_ROWS_CONF: "0", HOT_KEY_SHARE_CONF: "0.05"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = sorted(map(tuple, cards.card_points_job(spark, sf001).collect()))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
