"""Card activity over event-time windows.

Hopping windows are ``[start, start + duration)`` with a start on every
multiple of the slide from the epoch; each row lies in ``duration / slide``
windows.  They are a grouped aggregate with map-side partial aggregation, so
a hot card only adds partial rows per task, never a large group.  Trailing
per-row figures use the exact look-back operator instead of a range frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen import config as C
from payscreen.functions import money
from payscreen.operators.lookback import trailing_totals
from payscreen.operators.rules import WINDOW_AMOUNT_REASON, WINDOW_COUNT_REASON, window_amount_flag, window_count_flag

WINDOW_FIGURES = ["window_total_amount", "window_transaction_count", "window_avg_amount"]


def _window_aggregates(amount: str = "amount"):
    parts = money.amount_parts(F.col(amount))
    sums = {k: F.sum(v) for k, v in parts.items()}
    args = [sums[k] for k in money.PARTS]
    return [
        money.total_from_parts(*args).alias("window_total_amount"),
        F.count(F.lit(1)).alias("window_transaction_count"),
        money.mean_from_parts(*args).alias("window_avg_amount"),
    ]


def hopping_windows(df: DataFrame, keys: Sequence[str] = ("card_last_4",), time_col: str = "transaction_time",
                    duration: str = C.CARD_WINDOW_DURATION, slide: str | None = C.CARD_WINDOW_SLIDE,
                    amount: str = "amount") -> DataFrame:
    """Total, count and mean of amounts per key and window.

    Rows with a NULL key or event time are left out.  One output row per key
    and window holding at least one row.  ``slide=None`` gives tumbling
    windows.
    """
    keys = list(keys)
    kept = df.filter(F.col(time_col).isNotNull())
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    return kept.groupBy(*keys, win.alias("w")).agg(*_window_aggregates(amount)).select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *WINDOW_FIGURES,
    )


def breaching_windows(windows: DataFrame, amount_limit: float = C.CARD_WINDOW_AMOUNT_LIMIT,
                      count_limit: int = C.CARD_WINDOW_COUNT_LIMIT) -> DataFrame:
    """Windows over the amount limit or at the count limit, with the reason."""
    amount_hit = F.coalesce(window_amount_flag(F.col("window_total_amount"), amount_limit), F.lit(False))
    count_hit = F.coalesce(window_count_flag(F.col("window_transaction_count"), count_limit), F.lit(False))
    return windows.filter(amount_hit | count_hit).withColumn(
        "breach_reason", F.when(amount_hit, F.lit(WINDOW_AMOUNT_REASON)).otherwise(F.lit(WINDOW_COUNT_REASON))
    )


def with_trailing_figures(df: DataFrame, row_key: Sequence[str], key: str = "card_last_4",
                          window_ms: int = C.CARD_WINDOW_MS) -> DataFrame:
    """Per row: the card's trailing total, count and mean over ``(t - W, t]``."""
    return trailing_totals(df, row_key, key=key, time="timestamp", window_ms=window_ms)


def with_busiest_window(rows: DataFrame, windows: DataFrame, row_key: Sequence[str], key: str = "card_last_4",
                        time_col: str = "transaction_time", duration_minutes: int = 5,
                        slide_minutes: int = 1) -> DataFrame:
    """Attach to each row the busiest hopping window of its key that contains it.

    Busiest is the highest total (NaN highest), then the earliest start.
    The candidate windows of a row are generated from its own time, joined
    to the window table on (key, start) and reduced per row.  Rows whose key
    or time is NULL get NULL window columns.
    """
    row_key = list(row_key)
    per_row = duration_minutes // slide_minutes
    step = F.expr(f"INTERVAL {slide_minutes} MINUTES")
    first_start = F.window(time_col, f"{slide_minutes} minutes").start
    candidates = rows.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        *row_key, F.col(key).alias("_wk"),
        F.explode(F.sequence(first_start - step * (per_row - 1), first_start, step)).alias("_ws"),
    )
    matched = candidates.join(
        windows.select(F.col(key).alias("_wk"), F.col("window_start").alias("_ws"), "window_total_amount",
                       "window_transaction_count"),
        on=["_wk", "_ws"], how="inner",
    )
    # Highest total first (NaN ranks above numbers in Spark ordering), then earliest start.
    best = matched.groupBy(*[F.col(c).alias(f"_rk_{c}") for c in row_key]).agg(
        F.max_by(F.struct("_ws", "window_total_amount", "window_transaction_count"),
                 F.struct(F.col("window_total_amount"), -F.unix_micros("_ws"))).alias("_best")
    )
    cond = None
    for c in row_key:
        term = F.col(c) == F.col(f"_rk_{c}")
        cond = term if cond is None else cond & term
    return rows.join(best, cond, "left").select(
        *rows.columns,
        F.col("_best._ws").alias("window_start"),
        F.col("_best.window_total_amount").alias("window_total_amount"),
        F.col("_best.window_transaction_count").alias("window_transaction_count"),
    )


