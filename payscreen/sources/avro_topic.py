"""Transactions as Avro messages with a schema id in front.

A message is a zero byte, the id of its writer schema as four bytes, highest first, and
the record in Avro binary.  Consumers read each message under the schema it was written with
and fill fields that it lacks from the defaults of their own.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from payscreen.functions.avro_binary import Reader, encoder
from payscreen.operators import decode, evolve
from payscreen.schema import TRANSACTION_V2, V2_COLUMNS
from payscreen.session import ship_package
from payscreen.sources.avro import avro_schema
from payscreen.sources.topic import publish_messages

#: Ids under which the versions are registered.
SCHEMA_IDS = {1: "V1", 2: "V2"}


def _schemas() -> dict[int, dict]:
    return {number: json.loads(avro_schema(version, nullable_defaults=False)) for number, version in SCHEMA_IDS.items()}


def framed(schema_id: Column, record: Column) -> Column:
    """``record`` (a V2 struct without NULLs where the schema has none) as a message under its schema id."""
    schemas = _schemas()

    @F.arrow_udf("binary")
    def write(ids: pa.Array, records: pa.Array) -> pa.Array:
        writers = {number: (b"\0" + number.to_bytes(4, "big"), encoder(schema)) for number, schema in schemas.items()}
        chosen = [writers[number] for number in ids.to_pylist()]
        return pa.array([head + put(value) for (head, put), value in zip(chosen, records.to_pylist())], pa.binary())

    return write(schema_id, record)


def unframed(value: Column) -> Column:
    """A message read by a V2 consumer; NULL for a NULL message, an error for one under an unknown schema."""
    schemas = _schemas()
    defaults = {field["name"]: field["default"] for field in schemas[2]["fields"] if "default" in field}
    defaults["metadata"] = []
    kind = to_arrow_type(TRANSACTION_V2)

    def consume(data: bytes | None) -> dict | None:
        if data is None:
            return None
        number = int.from_bytes(data[1:5], "big")
        if data[:1] != b"\0" or number not in schemas:
            raise ValueError(f"no message under a known schema: {data[:5]!r}")
        return defaults | Reader(data[5:]).read(schemas[number])

    @F.arrow_udf(TRANSACTION_V2)
    def read(values: pa.Array) -> pa.Array:
        return pa.array([consume(data) for data in values.to_pylist()], kind)

    return read(value)


def avro_topic_job(spark: SparkSession, messages: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Write every message that meets the contract anew as Avro, under its old key.

    V1 payloads go out under the V1 schema, V2 payloads under the V2 schema.  Headers name partition and offset of
    the source message.  ``fmt`` and ``options`` are those of ``topic.publish_messages``.
    """
    ship_package(spark)
    version = F.when(decode.schema_version(F.col("value")) == "V2", 2).otherwise(1)
    checked = evolve.with_violations(decode.decode_messages(
        messages.withColumn("schema_id", version), keep=("key", "partition", "offset", "value", "schema_id")))
    valid = evolve.upgrade_to_v2(checked.where(F.size("reasons") == 0))
    # Avro maps hold no NULL.
    valid = valid.withColumn("metadata", F.map_filter("metadata", lambda _, text: text.isNotNull()))
    headers = F.array(*[
        F.struct(F.lit(f"source_{c}").alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in ("partition", "offset")])
    written = valid.select("key", framed(F.col("schema_id"), F.struct(*V2_COLUMNS)).alias("value"), headers.alias("headers"))
    publish_messages(written, path, fmt=fmt, options=options)


def read_avro_topic(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The transactions of Avro messages (value, headers), with their source and schema id."""
    ship_package(spark)
    sources = [F.col("headers")[i]["value"].cast("string").cast(kind).alias(c) for i, (c, kind) in enumerate((("partition", "int"), ("offset", "long")))]
    schema_id = F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("int")
    return messages.select(
        *sources, schema_id.alias("schema_id"), F.col("value").alias("framed_value"), unframed(F.col("value")).alias("read")
    ).select("partition", "offset", "schema_id", "framed_value", "read.*")
