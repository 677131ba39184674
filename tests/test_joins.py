"""Skew-aware joins return exactly the rows of the plain join."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from pnlforge.operators.joins import hot_keys, salted_join, skew_aware_join
from pnlforge.sources.tables import Sources


def test_hot_keys_finds_the_heavy_account(spark, sf001):
    ledger = Sources(spark, sf001).raw("ledger").select("account_number")
    assert 10001 in hot_keys(ledger, "account_number", 0.05)


def test_salted_join_equals_plain_join(spark, sf001):
    src = Sources(spark, sf001)
    big = src.ledger.select("id", "account_number", "amount")
    small = src.salesforce_customers.select(F.col("account_number").alias("_a"), F.col("id").alias("crm_id"))
    for how in ("left", "inner"):
        plain = big.join(small, F.col("account_number") == F.col("_a"), how)
        salted = salted_join(big, small, "account_number", "_a", how, [10001, 10002], "id", buckets=7)
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
        none_hot = salted_join(big, small, "account_number", "_a", how, [], "id")
        assert Counter(map(tuple, none_hot.collect())) == Counter(map(tuple, plain.collect()))
    forced = skew_aware_join(big, small, "account_number", "_a", "left",
                             src.raw("ledger").select("account_number"), "id", max_bytes=0)
    plain = big.join(small, F.col("account_number") == F.col("_a"), "left")
    assert Counter(map(tuple, forced.collect())) == Counter(map(tuple, plain.collect()))


def test_size_estimate_is_available(spark, sf001):
    from pnlforge.operators.joins import estimated_size_bytes

    size = estimated_size_bytes(Sources(spark, sf001).raw("fx_rates"))
    assert size is not None and 0 < size < 1_000_000
