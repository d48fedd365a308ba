"""Avro transaction files under versioned writer schemas.

The Avro schemas are generated from the Spark schemas in
:mod:`payscreen.schema`: enums become Avro enums, fields with a declared
default carry it (and also accept NULL, so stored rows keep their values),
optional fields are ``["null", type]`` with a NULL default, and required
fields are plain types.  Reading old V1 files with the V2 reader schema fills
``is_fraud`` and ``fraud_reason`` from their defaults.  Spark's Avro file
source is used through its class name, which works wherever the Avro library
is on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from payscreen import schema as S

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
NAMESPACE = "com.payscreen.transactions"

_ENUMS = {
    "merchant_category": ("MerchantCategory", S.MERCHANT_CATEGORIES),
    "card_type": ("CardType", S.CARD_TYPES),
    "transaction_type": ("TransactionType", S.TRANSACTION_TYPES),
}
# Declared defaults, by field path.
_DEFAULTS = {
    "currency": S.DEFAULT_CURRENCY,
    "is_online": S.DEFAULT_IS_ONLINE,
    "customer_profile.transaction_count_24h": S.DEFAULT_TRANSACTION_COUNT_24H,
    "metadata": {},
    "is_fraud": S.DEFAULT_IS_FRAUD,
    "fraud_reason": S.DEFAULT_FRAUD_REASON,
}
_OPTIONAL = {"device_id", "ip_address", "risk_score", "location.latitude", "location.longitude", "customer_profile.age"}
_PRIMITIVES = {T.StringType: "string", T.LongType: "long", T.DoubleType: "double", T.IntegerType: "int",
               T.BooleanType: "boolean"}
_RECORD_NAMES = {"location": "Location", "customer_profile": "CustomerProfile"}


def _avro_type(field: T.StructField, path: str, nullable_defaults: bool):
    if field.name in _ENUMS and "." not in path:
        name, symbols = _ENUMS[field.name]
        return {"type": "enum", "name": name, "symbols": list(symbols)}
    dtype = field.dataType
    if isinstance(dtype, T.StructType):
        return {"type": "record", "name": _RECORD_NAMES[field.name],
                "fields": [_avro_field(f, f"{path}.{f.name}", nullable_defaults) for f in dtype.fields]}
    if isinstance(dtype, T.MapType):
        return {"type": "map", "values": "string"}
    return _PRIMITIVES[type(dtype)]


def _avro_field(field: T.StructField, path: str, nullable_defaults: bool) -> dict:
    base = _avro_type(field, path, nullable_defaults)
    if path in _DEFAULTS:
        return {"name": field.name, "type": [base, "null"] if nullable_defaults else base, "default": _DEFAULTS[path]}
    if path in _OPTIONAL:
        return {"name": field.name, "type": ["null", base], "default": None}
    return {"name": field.name, "type": base}


def avro_schema(version: str, nullable_defaults: bool = True) -> str:
    """The Avro schema (JSON text) of transaction version 'V1' or 'V2'.

    Stored rows may hold NULL in fields with a default; messages may not (``nullable_defaults=False``).
    """
    spark_schema = S.TRANSACTION_V1 if version == "V1" else S.TRANSACTION_V2
    record = {
        "type": "record",
        "name": "Transaction",
        "namespace": NAMESPACE,
        "fields": [_avro_field(f, f.name, nullable_defaults) for f in spark_schema.fields],
    }
    return json.dumps(record)


def write_avro(df: DataFrame, path: str, version: str, mode: str = "errorifexists") -> None:
    """Write transactions as Avro records of the given writer schema version."""
    columns = S.V1_COLUMNS if version == "V1" else S.V2_COLUMNS
    df.select(*columns).write.format(AVRO_FORMAT).option("avroSchema", avro_schema(version)).mode(mode).save(path)


def read_avro(spark: SparkSession, paths: list[str], reader_version: str = "V2") -> DataFrame:
    """Read Avro transaction files under a reader schema, filling defaults."""
    columns = S.V1_COLUMNS if reader_version == "V1" else S.V2_COLUMNS
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema(reader_version)).load(paths).select(
        *columns)
