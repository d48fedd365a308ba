"""Jobs over the transaction archive: mixed versions, backfill, 24-hour counts, relabelling."""

from pyspark.sql import functions as F

from payscreen.config import RISK_BANDS
from payscreen.operators import alerts, decode
from payscreen.operators.lookback import earlier_counts
from payscreen.plans import queries as q
from payscreen.schema import V1_COLUMNS, V2_COLUMNS


def _canonical(df):
    return df.withColumn("metadata", F.array_sort(F.map_entries("metadata")))


def test_mixed_versions_round_trip(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    back = q.read_mixed_versions(spark, sf001)
    assert back.columns == V2_COLUMNS
    assert _canonical(back).exceptAll(_canonical(history)).count() == 0
    assert _canonical(history).exceptAll(_canonical(back)).count() == 0


def test_history_backfill_scores_every_row(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    lake_rows = q.history_backfill_lake(spark, sf001)
    assert lake_rows.count() == history.count()
    expected = alerts.with_verdict(history).select("transaction_id", "is_fraud_detected", "fraud_detection_reason")
    got = lake_rows.select("transaction_id", "is_fraud_detected", "fraud_detection_reason")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_count_24h_fills_the_profile(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    out = q.count_24h(spark, sf001)
    assert out.columns == V2_COLUMNS and out.count() == history.count()
    counts = earlier_counts(history, {"n": 86_400_000}).select("transaction_id", "timestamp", "n").distinct()
    joined = out.select("transaction_id", "timestamp", F.col("customer_profile.transaction_count_24h").alias("c")) \
        .distinct().join(counts, ["transaction_id", "timestamp"])
    assert joined.filter(~F.col("c").eqNullSafe(F.col("n"))).count() == 0
    kept = [c for c in V2_COLUMNS if c not in ("customer_profile", "metadata")]
    assert out.select(*kept).exceptAll(history.select(*kept)).count() == 0


def test_producer_labels_round_trip(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    messages = q.producer_labeling_job(spark, sf001)
    assert messages.count() == history.count()
    keys = messages.select(F.json_object_keys(F.col("value").cast("string")).alias("k"))
    assert keys.filter(~F.array_contains("k", "is_fraud")).count() == history.filter(F.col("is_fraud").isNull()).count()
    assert keys.filter(F.size("k") == len(V1_COLUMNS)).count() == history.filter(F.col("is_fraud").isNull()).count()
    decoded = decode.decode_messages(messages.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), keep=())
    assert decoded.filter(F.col("customer_profile.transaction_count_24h").isNull()
                          & F.col("customer_id").isNotNull()).count() == 0
    lo = min(b[0] for b in RISK_BANDS.values()) / 100
    hi = max(b[1] for b in RISK_BANDS.values()) / 100
    assert decoded.filter((F.col("risk_score") < lo) | (F.col("risk_score") > hi)).count() == 0
    reasons = decoded.filter(F.col("is_fraud").isNotNull()).select("fraud_reason").distinct()
    assert {r[0] for r in reasons.collect()} <= set(RISK_BANDS)
    keep = ["transaction_id", "timestamp", "amount", "customer_id", "card_last_4"]
    assert decoded.select(*keep).exceptAll(history.select(*keep)).count() == 0
