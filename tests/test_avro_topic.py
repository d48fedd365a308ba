"""Avro messages with schema ids, written and read."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from payscreen.functions.avro_binary import Reader, encoder
from payscreen.plans import queries
from payscreen.sources import avro_topic


def test_known_bytes():
    # Examples of the Avro specification: zigzag numbers, text, a record, a union and a map.
    assert [encoder("long")(n).hex() for n in (0, -1, 1, -2, 2, -64, 64)] == ["00", "01", "02", "03", "04", "7f", "8001"]
    assert encoder("string")("foo").hex() == "06666f6f"
    record = {"type": "record", "fields": [{"name": "a", "type": "long"}, {"name": "b", "type": "string"}]}
    assert encoder(record)({"a": 27, "b": "foo"}).hex() == "3606666f6f"
    assert encoder(["null", "string"])("a").hex() == "020261" and encoder(["null", "string"])(None).hex() == "00"
    assert encoder({"type": "map", "values": "string"})([("k", "v")]).hex() == "02026b027600"


def test_numbers_round_trip_and_blocks_with_sizes_are_read():
    draw = random.Random(1)
    for number in [2**63 - 1, -(2**63), *(draw.getrandbits(64) - 2**63 >> draw.randint(0, 63) for _ in range(500))]:
        assert Reader(encoder("long")(number)).read("long") == number
    # One entry in a block that states its size (5 bytes), then the end.
    assert Reader(bytes.fromhex("010a026b027600")).read({"type": "map", "values": "string"}) == [("k", "v")]
    with pytest.raises(ValueError):
        Reader(b"\x06fo").read("string")


def test_a_v2_consumer_reads_both_versions(spark, sf0001):
    got = queries.avro_topic(spark, sf0001)
    stored = queries.validated_ingest(spark, sf0001)
    versions = queries.schema_versions(spark, sf0001).select("partition", "offset", "schema_version")
    v1 = F.col("schema_version") == "V1"
    expected = stored.join(versions, ["partition", "offset"]).withColumns({
        "is_fraud": F.when(v1, F.lit(False)).otherwise(F.col("is_fraud")),
        "fraud_reason": F.when(v1, F.lit("none")).otherwise(F.col("fraud_reason")),
        "schema_id": F.when(v1, 1).otherwise(2),
        "metadata": F.map_filter("metadata", lambda _, text: text.isNotNull()),
    })

    def plain(rows):
        return sorted(map(str, rows.select("schema_id", F.array_sort(F.map_entries("metadata")), *[c for c in stored.columns if c != "metadata"]).collect()))

    assert plain(got) == plain(expected)
    heads = {(r["schema_id"], bytes(r["framed_value"][:5]).hex()) for r in got.select("schema_id", "framed_value").collect()}
    assert heads == {(1, "0000000001"), (2, "0000000002")}


def test_messages_under_unknown_schemas_are_an_error(spark):
    rows = spark.createDataFrame([(bytearray(b"\0\0\0\0\x09abc"),)], "value binary")
    with pytest.raises(Exception, match="known schema"):
        rows.select(avro_topic.unframed(F.col("value"))).collect()
