"""Alert shapes, the alert store and the alert topic."""

import json

from pyspark.sql import functions as F

from payscreen.operators import alerts, decode
from payscreen.plans import alert_jobs
from tests.conftest import message_rows
from tests.test_decode import V1, V2


def test_alert_documents_and_messages(spark):
    payloads = [V2, V1, V1.replace('"amount": 5200.5', '"amount": 10.0'), V2.replace('"location": {"country": "JP", "city": "Osaka", "latitude": 34.69, "longitude": 135.5}', '"location": null')]
    scored = alerts.score(decode.decode_messages(message_rows(spark, payloads)))
    docs = alerts.alert_documents(scored)
    assert docs.count() == 3
    assert docs.filter(F.col("country").isNull()).count() == 1
    values = [json.loads(r["value"]) for r in alerts.alert_messages(docs).collect()]
    with_location = [v for v in values if "country" in v]
    assert len(with_location) == 2 and all(v["transaction_time"] == "2024-01-01T10:00:00.250Z" for v in values)
    assert all("risk_score" in v and v["is_fraud"] is True for v in values)
    assert {v["fraud_reason"] for v in values} == {"Producer: unusual_amount | Spark: High Amount", "Spark: High Amount"}


def test_upsert_is_idempotent(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/alert_docs.parquet")
    decoded = decode.decode_messages(spark.read.parquet(f"{sf001}/txn_messages.parquet"),
                                     keep=("timestamp", "partition", "offset"), renames={"timestamp": "message_time"})
    new_alerts = alerts.alert_documents(alerts.score(decoded), keep=("message_time", "partition", "offset"))
    once = alert_jobs.upsert_alerts(docs, new_alerts).cache()
    ids = docs.select("transaction_id").union(new_alerts.select("transaction_id")).distinct().count()
    assert once.count() == ids
    twice = alert_jobs.upsert_alerts(once, new_alerts)
    cols = [c for c in once.columns if c != "processed_at"]
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0
    once.unpersist()


def test_upsert_keeps_every_alert_without_an_id(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/alert_docs.parquet")
    alert = docs.limit(1).withColumns({
        "transaction_id": F.lit(None).cast("string"), "message_time": F.col("processed_at"), "partition": F.lit(0)})
    new_alerts = alert.withColumn("offset", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))))
    once = alert_jobs.upsert_alerts(docs, new_alerts)
    twice = alert_jobs.upsert_alerts(once, new_alerts)
    for store in (once, twice):
        assert store.filter("transaction_id IS NULL").count() == 3
        assert store.filter("transaction_id IS NOT NULL").count() == docs.select("transaction_id").distinct().count()
