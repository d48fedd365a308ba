"""The live screening verdict and its reason text.

The verdict is ``is_fraud OR amount > threshold`` in three-valued logic: an
upstream flag that is NULL (a V1 record) with a low amount gives NULL, not
false, and so does a false flag with a NULL amount.  NaN ranks above every number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payscreen.config import AMOUNT_THRESHOLD

# Reason fragments of the live job.
PRODUCER_PREFIX = "Producer: "
PRODUCER_SEPARATOR = " | "
HIGH_AMOUNT_REASON = "Spark: High Amount"
NO_REASON = "none"


def is_high_amount(amount: Column, threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Strictly above the threshold; NULL amount gives NULL."""
    return amount > F.lit(float(threshold))


def verdict(is_fraud: Column, amount: Column, threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Upstream flag OR high amount, three-valued."""
    return is_fraud | is_high_amount(amount, threshold)


def verdict_reason(is_fraud: Column, fraud_reason: Column, amount: Column,
                   threshold: float = AMOUNT_THRESHOLD) -> Column:
    """Names each side that fired; NULL when a true flag carries no reason.

    Plain ``concat`` is used on purpose: a NULL upstream reason makes the
    whole text NULL, as in the live job.
    """
    high = F.coalesce(is_high_amount(amount, threshold), F.lit(False))
    producer = F.when(
        is_fraud, F.concat(F.lit(PRODUCER_PREFIX), fraud_reason, F.lit(PRODUCER_SEPARATOR))
    ).otherwise(F.lit(""))
    spark_side = F.when(high, F.lit(HIGH_AMOUNT_REASON)).otherwise(F.lit(""))
    return F.when(verdict(is_fraud, amount, threshold), F.concat(producer, spark_side)).otherwise(
        F.lit(NO_REASON)
    )
