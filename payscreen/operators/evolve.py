"""Schema evolution on data: upgrade, downgrade and contract checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscreen import schema as S


def upgrade_columns() -> dict[str, Column]:
    """Expressions filling the V2 schema's declared defaults, by column."""
    profile = F.col("customer_profile")
    return {
        "currency": F.coalesce(F.col("currency"), F.lit(S.DEFAULT_CURRENCY)),
        "is_online": F.coalesce(F.col("is_online"), F.lit(S.DEFAULT_IS_ONLINE)),
        "customer_profile": F.when(
            profile.isNotNull(),
            profile.withField(
                "transaction_count_24h",
                F.coalesce(profile["transaction_count_24h"], F.lit(S.DEFAULT_TRANSACTION_COUNT_24H)),
            ),
        ),
        "metadata": F.coalesce(F.col("metadata"), F.create_map().cast("map<string,string>")),
        "is_fraud": F.coalesce(F.col("is_fraud"), F.lit(S.DEFAULT_IS_FRAUD)),
        "fraud_reason": F.coalesce(F.col("fraud_reason"), F.lit(S.DEFAULT_FRAUD_REASON)),
    }


def upgrade_to_v2(df: DataFrame) -> DataFrame:
    """Fill the V2 schema's declared defaults where a value is NULL.

    Fields without a default stay NULL; nothing else changes.  Idempotent.
    """
    return df.withColumns(upgrade_columns())


def downgrade_to_v1(df: DataFrame) -> DataFrame:
    """The 17 V1 columns in V1 order; the fraud fields are dropped."""
    return df.select(*S.V1_COLUMNS)


def _failure(condition: Column, name: str) -> Column:
    return F.when(condition, F.lit(name))


def violation_reasons(parse_ok: Column | None = None) -> Column:
    """Sorted, distinct names of the contract checks a typed row fails.

    A required field without default that is NULL fails under its own name
    (nested fields only when their record is present); a NaN or infinite
    amount fails ``amount``; an enum value that is not exactly one of its
    symbols fails under the field name; a present risk score outside [0, 1]
    fails ``risk_score``.  When ``parse_ok`` is given and false, the row
    fails ``value`` only.  An empty array means the row is valid.
    """
    loc = F.col("location")
    prof = F.col("customer_profile")
    amount = F.col("amount")
    risk = F.col("risk_score")
    checks = [_failure(F.col(c).isNull(), c) for c in S.REQUIRED_TOP_LEVEL]
    checks += [_failure(loc.isNotNull() & loc[c].isNull(), f"location.{c}") for c in S.REQUIRED_LOCATION]
    checks += [
        _failure(prof.isNotNull() & prof[c].isNull(), f"customer_profile.{c}") for c in S.REQUIRED_PROFILE
    ]
    checks += [
        _failure(F.isnan(amount) | (F.abs(amount) == F.lit(float("inf"))), "amount"),
        _failure(~F.col("merchant_category").isin(S.MERCHANT_CATEGORIES), "merchant_category"),
        _failure(~F.col("card_type").isin(S.CARD_TYPES), "card_type"),
        _failure(~F.col("transaction_type").isin(S.TRANSACTION_TYPES), "transaction_type"),
        _failure(risk.isNotNull() & (F.isnan(risk) | (risk < 0) | (risk > 1)), "risk_score"),
    ]
    field_failures = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    if parse_ok is None:
        return field_failures
    return F.when(parse_ok, field_failures).otherwise(F.array(F.lit("value")))


def payload_parses(value: Column) -> Column:
    """True when a binary payload is valid UTF-8 text holding a JSON object."""
    text = value.cast("string")
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull(), F.lit(False))


def with_violations(df: DataFrame, value_col: str | None = "value") -> DataFrame:
    """Add a ``reasons`` array; an empty array marks a valid row."""
    parse_ok = payload_parses(F.col(value_col)) if value_col else None
    return df.withColumn("reasons", violation_reasons(parse_ok))
