"""The producer's labelling rules and the documented card-window rules.

Producer rules, in precedence order: velocity (five or more earlier
transactions of the customer in 60 s), high amount (above 5000), then two
audit samples of otherwise clean transactions.  The two samples read no
location or behaviour: they are seeded coin flips per transaction id, kept
as configurable audit sampling.  Each reason comes with a risk score drawn in
its band.  The card-window rules flag a card whose trailing 5-minute total
exceeds 5000 or whose trailing count reaches 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen import config as C
from payscreen.functions.hashing import banded_score, sampled
from payscreen.functions.verdict import is_high_amount
from payscreen.operators.lookback import earlier_counts

LOCATION_SALT = "suspicious_location"
ANOMALY_SALT = "anomaly_detected"
WINDOW_AMOUNT_REASON = "window_amount_exceeded"
WINDOW_COUNT_REASON = "window_count_exceeded"


def with_customer_counts(df: DataFrame, recent: str | None = "recent_60s", day: str | None = None,
                         key: str = "customer_id") -> DataFrame:
    """Add the customer's earlier-transaction counts over 60 s and/or 24 h."""
    windows = {}
    if recent:
        windows[recent] = C.VELOCITY_WINDOW_MS
    if day:
        windows[day] = C.DAY_WINDOW_MS
    return earlier_counts(df, windows, key=key)


def velocity_flag(recent_60s: Column, min_earlier: int = C.VELOCITY_MIN_EARLIER) -> Column:
    """Five or more earlier transactions in the window; NULL count gives NULL."""
    return recent_60s >= F.lit(min_earlier)


def with_producer_rules(df: DataFrame, threshold: float = C.AMOUNT_THRESHOLD,
                        location_rate: float = C.LOCATION_SAMPLE_RATE,
                        anomaly_rate: float = C.ANOMALY_SAMPLE_RATE, seed: int = C.SAMPLING_SEED,
                        recent_col: str = "recent_60s") -> DataFrame:
    """Add every rule's flag, the cascaded reason and the risk score.

    Expects ``recent_col`` (see :func:`with_customer_counts`).  Adds
    ``high_amount``, ``velocity_flag``, ``suspicious_location``,
    ``anomaly_detected``, ``rule_reason``, ``rule_is_fraud`` and
    ``rule_risk_score``.
    """
    tid = F.col("transaction_id")
    high = is_high_amount(F.col("amount"), threshold)
    velocity = velocity_flag(F.col(recent_col))
    eligible = ~F.coalesce(high, F.lit(False)) & ~F.coalesce(velocity, F.lit(False))
    location = eligible & sampled(tid, location_rate, seed, LOCATION_SALT)
    anomaly = eligible & ~location & sampled(tid, anomaly_rate, seed, ANOMALY_SALT)
    reason = (
        F.when(F.coalesce(velocity, F.lit(False)), F.lit("velocity_check_failed"))
        .when(F.coalesce(high, F.lit(False)), F.lit("unusual_amount"))
        .when(location, F.lit("suspicious_location"))
        .when(anomaly, F.lit("anomaly_detected"))
        .otherwise(F.lit("none"))
    )
    return df.withColumns(
        {
            "high_amount": high,
            "velocity_flag": velocity,
            "suspicious_location": location,
            "anomaly_detected": anomaly,
            "rule_reason": reason,
        }
    ).withColumns(
        {
            "rule_is_fraud": F.col("rule_reason") != F.lit("none"),
            "rule_risk_score": risk_score(F.col("rule_reason"), F.col("high_amount"), tid, seed),
        }
    )


def risk_score(reason: Column, high: Column, tid: Column, seed: int = C.SAMPLING_SEED) -> Column:
    """A two-decimal score drawn in the band of the reason.

    Velocity over a high amount takes the larger of the velocity and the
    amount draws, so it lies in the amount band.
    """
    bands = C.RISK_BANDS
    draws = {name: banded_score(tid, band, seed, f"risk:{name}") for name, band in bands.items()}
    velocity = F.when(F.coalesce(high, F.lit(False)),
                      F.greatest(draws["velocity_check_failed"], draws["unusual_amount"])).otherwise(
        draws["velocity_check_failed"])
    expr = F.when(reason == "velocity_check_failed", velocity)
    for name in ("unusual_amount", "suspicious_location", "anomaly_detected"):
        expr = expr.when(reason == name, draws[name])
    return expr.otherwise(draws["none"])


def window_amount_flag(total: Column, limit: float = C.CARD_WINDOW_AMOUNT_LIMIT) -> Column:
    """Card total strictly above the limit (NaN above every number)."""
    return total > F.lit(float(limit))


def window_count_flag(count: Column, limit: int = C.CARD_WINDOW_COUNT_LIMIT) -> Column:
    """Card count at the limit or above; the count includes the row itself."""
    return count >= F.lit(limit)


def window_reason(total: Column, count: Column) -> Column:
    """The card-window reason, the amount rule winning; 'none' otherwise."""
    return (
        F.when(F.coalesce(window_amount_flag(total), F.lit(False)), F.lit(WINDOW_AMOUNT_REASON))
        .when(F.coalesce(window_count_flag(count), F.lit(False)), F.lit(WINDOW_COUNT_REASON))
        .otherwise(F.lit("none"))
    )
