"""Decoding of topic payloads, schema versions and the keyed-message encoding."""

from pyspark.sql import functions as F

from payscreen.functions.encoding import keyed_message
from payscreen.operators import decode
from payscreen.schema import V1_COLUMNS, V2_COLUMNS
from tests.conftest import message_rows

# Payloads below are made up for the test; some are deliberately malformed.
V2 = ('{"transaction_id": "T1", "timestamp": 1704103200250, "amount": 5200.5, "currency": "USD", '
      '"merchant_id": "M7", "merchant_category": "TRAVEL", "customer_id": "C3", "card_type": "DEBIT", '
      '"card_last_4": "4821", "location": {"country": "JP", "city": "Osaka", "latitude": 34.69, "longitude": 135.5}, '
      '"transaction_type": "PURCHASE", "is_online": true, "device_id": null, "ip_address": "192.0.2.10", '
      '"risk_score": 0.9, "customer_profile": {"age": null, "account_age_days": 400, '
      '"average_transaction_amount": 120.0, "transaction_count_24h": 2}, "metadata": {}, '
      '"is_fraud": true, "fraud_reason": "unusual_amount"}')
V1 = V2.replace(', "is_fraud": true, "fraud_reason": "unusual_amount"', "")


def test_v1_and_v2_payloads(spark):
    rows = decode.decode_messages(message_rows(spark, [V2, V1])).orderBy("offset").collect()
    assert rows[0]["is_fraud"] is True and rows[0]["fraud_reason"] == "unusual_amount"
    assert rows[1]["is_fraud"] is None and rows[1]["fraud_reason"] is None
    assert rows[1]["location"]["city"] == "Osaka" and rows[1]["customer_profile"]["age"] is None
    assert rows[0]["timestamp"] == 1704103200250 and rows[0]["metadata"] == {}


def test_dirty_payloads_are_permissive(spark):
    payloads = [
        V2.replace('"amount": 5200.5', '"amount": "abc"'),
        V2.replace('"amount": 5200.5', '"amount": "NaN"'),
        V2.replace('"currency": "USD", ', ""),
        V2.replace('"risk_score": 0.9', '"risk_score": 0.9, "unknown_key": [1, 2]'),
        V2[:120],
        "",
        None,
        "[1, 2]",
        V2.replace('"card_type": "DEBIT"', '"card_type": " debit "'),
    ]
    rows = decode.decode_messages(message_rows(spark, payloads)).orderBy("offset").collect()
    assert rows[0]["amount"] is None and rows[0]["transaction_id"] == "T1"
    assert rows[1]["amount"] != rows[1]["amount"]  # NaN
    assert rows[2]["currency"] is None and rows[2]["customer_id"] == "C3"
    assert rows[3]["risk_score"] == 0.9
    for broken in rows[4:8]:
        assert all(broken[c] is None for c in V2_COLUMNS)
    assert rows[8]["card_type"] == " debit "
    assert len(rows) == len(payloads)


def test_truncated_payload_is_null_whatever_is_selected(spark):
    msgs = message_rows(spark, [V2[:200]])
    assert decode.decode_messages(msgs).select("transaction_id").first()[0] is None
    assert decode.decode_messages(msgs).select("transaction_id", "timestamp", "card_last_4").first()[0] is None


def test_schema_versions(spark):
    payloads = [V2, V1, '{"is_fraud": null}', '{"IS_FRAUD": true}', "not json", "", None, "[1]"]
    out = decode.decode_with_version(message_rows(spark, payloads)).orderBy("offset").select("schema_version")
    assert [r[0] for r in out.collect()] == ["V2", "V1", "V2", "V1", None, None, None, None]


def test_keyed_messages_round_trip(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    messages = history.select(*keyed_message(), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"))
    decoded = decode.decode_messages(messages, keep=()).select(*V2_COLUMNS)

    def canonical(df):
        return df.withColumn("metadata", F.array_sort(F.map_entries("metadata")))

    assert canonical(decoded).exceptAll(canonical(history)).count() == 0
    assert canonical(history).exceptAll(canonical(decoded)).count() == 0
    keys = messages.select(F.col("key").cast("string").alias("k"), F.json_object_keys(F.col("value").cast("string")).alias("ks"))
    assert keys.filter(F.col("k").isNull()).count() == history.filter(F.col("customer_id").isNull()).count()
    v1 = history.filter(F.col("is_fraud").isNull()).count()
    assert keys.filter(~F.array_contains("ks", "is_fraud")).count() == v1
    assert keys.filter(F.size("ks") == len(V1_COLUMNS)).count() == v1
