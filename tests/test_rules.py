"""Producer rule cascade, audit samples and risk scores."""

import math

from pyspark.sql import functions as F

from payscreen import config as C
from payscreen.operators import rules


def _labelled(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    return rules.with_producer_rules(rules.with_customer_counts(history))


def test_cascade_precedence(spark):
    t0 = 1_772_400_000_000
    rows = [(f"T{i}", "C1", t0 + i * 1000, 6000.0 if i == 5 else 10.0) for i in range(6)]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, timestamp bigint, amount double")
    out = {r["transaction_id"]: r for r in rules.with_producer_rules(
        rules.with_customer_counts(df), location_rate=0.0, anomaly_rate=0.0).collect()}
    assert out["T5"]["rule_reason"] == "velocity_check_failed"
    assert 0.85 <= out["T5"]["rule_risk_score"] <= 0.99
    assert all(out[f"T{i}"]["rule_reason"] == "none" for i in range(5))


def test_samples_are_deterministic_and_within_bounds(spark, sf001):
    labelled = _labelled(spark, sf001).cache()
    eligible = labelled.filter(~F.coalesce(F.col("high_amount"), F.lit(False))
                               & ~F.coalesce(F.col("velocity_flag"), F.lit(False)))
    n = eligible.select("transaction_id").distinct().count()
    k = eligible.filter("suspicious_location").select("transaction_id").distinct().count()
    r = C.LOCATION_SAMPLE_RATE
    assert abs(k - r * n) <= 4 * math.sqrt(r * (1 - r) * n) + 1
    rest = eligible.filter(~F.col("suspicious_location"))
    n2 = rest.select("transaction_id").distinct().count()
    k2 = rest.filter("anomaly_detected").select("transaction_id").distinct().count()
    assert abs(k2 - r * n2) <= 4 * math.sqrt(r * (1 - r) * n2) + 1
    # Copies of one transaction always agree.
    per_id = labelled.groupBy("transaction_id").agg(F.countDistinct("rule_reason", "rule_risk_score").alias("v"))
    assert per_id.filter("v > 1").count() == 0
    assert labelled.filter(~F.col("high_amount").eqNullSafe(F.lit(False)) & F.col("suspicious_location")).count() == 0
    labelled.unpersist()


def test_risk_scores_in_band(spark, sf001):
    labelled = _labelled(spark, sf001)
    for reason, (lo, hi) in C.RISK_BANDS.items():
        band = labelled.filter(F.col("rule_reason") == reason)
        if reason == "velocity_check_failed":
            band = band.filter(~F.coalesce(F.col("high_amount"), F.lit(False)))
        bad = band.filter((F.col("rule_risk_score") < lo / 100) | (F.col("rule_risk_score") > hi / 100)
                          | (F.round("rule_risk_score", 2) != F.col("rule_risk_score")))
        assert bad.count() == 0, reason
    spread = labelled.filter(F.col("rule_reason") == "none").groupBy("rule_risk_score").count()
    assert spread.count() == 31
