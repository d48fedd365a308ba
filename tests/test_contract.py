"""Contract checks, upgrade and downgrade."""

from pyspark.sql import functions as F

from payscreen.operators import decode, evolve
from payscreen.plans import jobs
from payscreen.schema import V1_COLUMNS
from tests.conftest import message_rows
from tests.test_decode import V1, V2


def _reasons(spark, payloads):
    decoded = decode.decode_messages(message_rows(spark, payloads), keep=("offset", "value"))
    return [r["reasons"] for r in evolve.with_violations(decoded).orderBy("offset").collect()]


def test_violation_reasons(spark):
    payloads = [
        V2, V1,
        V2.replace('"currency": "USD", ', ""),
        V2.replace('"amount": 5200.5', '"amount": "abc"'),
        V2.replace('"amount": 5200.5', '"amount": "NaN"'),
        V2.replace('"card_type": "DEBIT"', '"card_type": "GIFT"').replace('"merchant_category": "TRAVEL"',
                                                                           '"merchant_category": "travel"'),
        V2.replace('"risk_score": 0.9', '"risk_score": 1.35'),
        V2.replace('"location": {"country": "JP", "city": "Osaka", "latitude": 34.69, "longitude": 135.5}',
                   '"location": {"country": null, "latitude": 1.0}'),
        V2.replace('"location": {"country": "JP", "city": "Osaka", "latitude": 34.69, "longitude": 135.5}',
                   '"location": null'),
        "{broken", None,
        V2.replace('"risk_score": 0.9', '"risk_score": null'),
    ]
    got = _reasons(spark, payloads)
    assert got[0] == [] and got[1] == [] and got[2] == []
    assert got[3] == ["amount"] and got[4] == ["amount"]
    assert got[5] == ["card_type", "merchant_category"]
    assert got[6] == ["risk_score"]
    assert got[7] == ["location.city", "location.country"]
    assert got[8] == ["location"]
    assert got[9] == ["value"] and got[10] == ["value"]
    assert got[11] == []


def test_validated_ingest_splits_every_message(spark, sf001):
    from payscreen.session import new_work_dir

    work = new_work_dir(spark, "test-ingest")
    messages = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    valid, rejects = jobs.validated_ingest_job(spark, messages, f"{work}/v", f"{work}/q")
    total = messages.count()
    assert valid.count() + rejects.count() == total
    assert valid.join(rejects, ["partition", "offset"]).count() == 0
    assert valid.filter(F.col("currency").isNull() | F.col("is_fraud").isNull() | F.col("fraud_reason").isNull()
                        | F.col("metadata").isNull() | F.col("is_online").isNull()).count() == 0
    assert rejects.filter(F.size("reasons") == 0).count() == 0


def test_upgrade_is_idempotent_and_fills_defaults(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    once = evolve.upgrade_to_v2(history)
    twice = evolve.upgrade_to_v2(once)

    def canonical(df):
        return df.withColumn("metadata", F.array_sort(F.map_entries("metadata")))

    assert canonical(once).exceptAll(canonical(twice)).count() == 0
    assert once.filter(F.col("is_fraud").isNull() | F.col("currency").isNull()).count() == 0
    assert once.filter(F.col("customer_profile").isNotNull()
                       & F.col("customer_profile.transaction_count_24h").isNull()).count() == 0
    assert once.filter(F.col("merchant_id").isNull()).count() == history.filter(F.col("merchant_id").isNull()).count()


def test_downgrade_shape(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    out = evolve.downgrade_to_v1(history)
    assert out.columns == V1_COLUMNS and out.count() == history.count()
