"""The live job's scoring step and the shapes of its outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen.config import AMOUNT_THRESHOLD
from payscreen.functions.encoding import alert_json
from payscreen.functions.timecols import with_time_columns
from payscreen.functions.verdict import verdict, verdict_reason
from payscreen.schema import DEBUG_VIEW_COLUMNS, LAKE_COLUMNS


def with_verdict(df: DataFrame, threshold: float = AMOUNT_THRESHOLD) -> DataFrame:
    """Add ``is_fraud_detected`` and ``fraud_detection_reason``."""
    is_fraud, reason, amount = F.col("is_fraud"), F.col("fraud_reason"), F.col("amount")
    return df.withColumns(
        {
            "is_fraud_detected": verdict(is_fraud, amount, threshold),
            "fraud_detection_reason": verdict_reason(is_fraud, reason, amount, threshold),
        }
    )


def score(decoded: DataFrame, threshold: float = AMOUNT_THRESHOLD,
          processed_at: Column | None = None) -> DataFrame:
    """Stamp time columns and add the live verdict, in lake column order."""
    scored = with_verdict(with_time_columns(decoded, processed_at), threshold)
    extra = [c for c in decoded.columns if c not in LAKE_COLUMNS]
    return scored.select(*extra, *LAKE_COLUMNS)


def alert_documents(scored: DataFrame, keep: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """Flat alert documents of the rows with a true verdict.

    A NULL or false verdict is dropped.  Location is flattened into country
    and city; the verdict and reason are renamed ``is_fraud`` and
    ``fraud_reason``.  Values are copied as they are.  ``keep`` columns go
    in front, ``extra`` columns at the end.
    """
    loc = F.col("location")
    return scored.filter(F.col("is_fraud_detected")).select(
        *keep,
        "transaction_id",
        "transaction_time",
        "customer_id",
        "card_last_4",
        "amount",
        "merchant_id",
        "merchant_category",
        loc["country"].alias("country"),
        loc["city"].alias("city"),
        F.col("is_fraud_detected").alias("is_fraud"),
        F.col("fraud_detection_reason").alias("fraud_reason"),
        "risk_score",
        "processed_at",
        *extra,
    )


def alert_messages(documents: DataFrame) -> DataFrame:
    """One JSON ``value`` per alert document, NULL fields left out."""
    return documents.select(alert_json().alias("value"))


def debug_view(scored: DataFrame) -> DataFrame:
    """Id, customer, amount, verdict and reason of every scored row."""
    return scored.select(*DEBUG_VIEW_COLUMNS)

