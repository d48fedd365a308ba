"""JSON encodings of transactions and alerts for the two topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscreen.schema import ALERT_MESSAGE_FIELDS, V1_COLUMNS, V2_COLUMNS

# Alert times are written in UTC with milliseconds and a Z.
ALERT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_KEEP_NULLS = {"ignoreNullFields": "false"}
_ALERT_JSON = {"timestampFormat": ALERT_TIME_FORMAT, "timeZone": "UTC"}


def transaction_json(prefix: str = "") -> Column:
    """One transaction as JSON text with NULLs written out.

    A record whose ``is_fraud`` is NULL is a V1 record and is written without
    the two fraud keys; every other record carries both.
    """
    v1 = F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in V1_COLUMNS]), _KEEP_NULLS)
    v2 = F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in V2_COLUMNS]), _KEEP_NULLS)
    return F.when(F.col(prefix + "is_fraud").isNull(), v1).otherwise(v2)


def keyed_message(key_col: str = "customer_id") -> list[Column]:
    """(key, value) binary columns of a transaction-topic message."""
    return [
        F.encode(F.col(key_col), "UTF-8").alias("key"),
        F.encode(transaction_json(), "UTF-8").alias("value"),
    ]


def alert_json() -> Column:
    """An alert as compact JSON; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in ALERT_MESSAGE_FIELDS]), _ALERT_JSON)
