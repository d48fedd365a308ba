"""Decoding of transaction-topic messages and schema-version tagging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.schema import TRANSACTION_V2, V2_COLUMNS


def payload_text(value: Column) -> Column:
    """A binary message value as UTF-8 text."""
    return value.cast("string")


def parsed_payload(value: Column) -> Column:
    """The payload as a V2 record; NULL unless it is a complete JSON object.

    ``from_json`` keeps the fields it read before a syntax error, and which
    fields those are depends on the columns a query selects.  Requiring a
    well-formed object first makes a truncated or broken payload decode to
    all-NULL fields in every query.
    """
    text = payload_text(value)
    return F.when(F.json_object_keys(text).isNotNull(), F.from_json(text, TRANSACTION_V2))


def _as_columns(parsed: Column) -> Column:
    """Expand a parsed record into columns through a one-row generator.

    The generator is an optimizer barrier: filters on decoded fields stay
    above it instead of being pushed into the projection, where Catalyst
    would inline ``from_json`` once per referenced field and parse each
    payload many times.
    """
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION_V2.fields])
    return F.inline(F.array(F.coalesce(parsed, empty)))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                    renames: dict[str, str] | None = None) -> DataFrame:
    """Decode each message value into the 19 typed V2 transaction columns.

    Decoding is permissive: a missing or mistyped field is NULL and the rest
    of the row is kept, unknown keys are ignored, and broken, empty or NULL
    payloads give a row whose fields are all NULL.  No row is dropped.
    ``keep`` names message columns carried through in front; ``renames``
    gives them new names, e.g. ``{"timestamp": "message_time"}`` so they do
    not clash with payload fields.
    """
    renames = renames or {}
    carried = [F.col(c).alias(renames.get(c, c)) for c in keep]
    return messages.select(*carried, _as_columns(parsed_payload(F.col("value"))))


def schema_version(value: Column) -> Column:
    """'V2' when the payload is a JSON object with an ``is_fraud`` key, 'V1'
    for an object without it, NULL for NULL, empty, invalid or non-object
    payloads.  Key names are compared exactly."""
    text = payload_text(value)
    keys = F.json_object_keys(text)
    return (
        F.when(value.isNull() | ~F.is_valid_utf8(text) | keys.isNull(), F.lit(None).cast("string"))
        .when(F.array_contains(keys, "is_fraud"), F.lit("V2"))
        .otherwise(F.lit("V1"))
    )


def decode_with_version(messages: DataFrame, keep: Sequence[str] = ("partition", "offset"),
                        renames: dict[str, str] | None = None) -> DataFrame:
    """:func:`decode_messages` plus a ``schema_version`` column."""
    renames = renames or {}
    carried = [F.col(c).alias(renames.get(c, c)) for c in keep]
    decoded = messages.select(
        *carried, schema_version(F.col("value")).alias("schema_version"),
        _as_columns(parsed_payload(F.col("value"))),
    )
    return decoded.select(*[renames.get(c, c) for c in keep], *V2_COLUMNS, "schema_version")
