"""Event time, processing time and UTC calendar parts.

All dates are computed from epoch arithmetic, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
# Epoch milliseconds Spark can hold as a timestamp (years 0001 to 9999).
_MIN_MS = -62_135_596_800_000
_MAX_MS = 253_402_300_799_999


def event_time(millis: Column) -> Column:
    """Epoch milliseconds as a UTC instant, milliseconds kept; NULL stays NULL."""
    return F.when(millis.between(_MIN_MS, _MAX_MS), F.timestamp_millis(millis))


def utc_date_of_millis(millis: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.when(
        millis.between(_MIN_MS, _MAX_MS),
        F.date_from_unix_date(F.floor(millis / F.lit(MS_PER_DAY)).cast("int")),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(US_PER_DAY)).cast("int"))


def with_time_columns(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add processed_at, processing_date, transaction_time, year, month, day.

    ``processed_at`` defaults to the query's current timestamp, which is the
    same for every row of one batch or micro-batch.
    """
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    day = utc_date_of_millis(F.col("timestamp"))
    return df.withColumns(
        {
            "processed_at": stamp,
            "processing_date": utc_date(stamp),
            "transaction_time": event_time(F.col("timestamp")),
        }
    ).withColumns(
        {
            "year": F.year(day),
            "month": F.month(day),
            "day": F.dayofmonth(day),
        }
    )
