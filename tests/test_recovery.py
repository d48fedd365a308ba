"""A lake that lost messages gets them back, once."""

from __future__ import annotations

from pyspark.sql import functions as F

from payscreen.operators import alerts, decode
from payscreen.plans.recovery import lake_recovery_job
from payscreen.sources import lake


def content(rows):
    return sorted(map(str, rows.drop("processed_at", "processing_date").withColumn("metadata", F.array_sort(F.map_entries("metadata"))).collect()))


def test_recovery_restores_each_missing_copy(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/txn_messages.parquet")
    # Copies and broken payloads are rows like any other.
    messages = messages.unionByName(messages.limit(40)).unionByName(messages.limit(3).withColumn("value", F.lit(None).cast("binary")))
    whole, damaged, outputs = f"{tmp_path}/whole", f"{tmp_path}/damaged", (f"{tmp_path}/store", f"{tmp_path}/topic")
    lake.write_lake(alerts.score(decode.decode_messages(messages, keep=())), whole)
    lake.write_lake(lake.read_lake(spark, whole).where("day % 3 <> 0 and pmod(xxhash64(transaction_id), 5) > 0"), damaged)
    expected = lake.read_lake(spark, whole)
    lost = expected.count() - lake.read_lake(spark, damaged).count()
    restored = lake_recovery_job(spark, messages, damaged, *outputs)
    assert lost > 50 and restored.count() == lost
    assert content(lake.read_lake(spark, damaged)) == content(expected)
    frauds = restored.where("is_fraud_detected").count()
    assert frauds and spark.read.parquet(outputs[0]).count() == spark.read.text(outputs[1]).count() == frauds
    assert lake_recovery_job(spark, messages, damaged, *outputs).count() == 0
    assert spark.read.parquet(outputs[0]).count() == frauds
