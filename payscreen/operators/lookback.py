"""Exact look-back counts and totals that stay balanced under hot keys.

A trailing window ``(t - W, t]`` per key is usually written as a range frame
over ``Window.partitionBy(key)``.  That puts every row of a key in one task
and re-aggregates the frame for every row, so a customer or card holding a
large share of the data, or a long window such as 24 hours, stops the job.

Here every look-back is a difference of two running totals, each looked up
at a *probe* point in the key's time order:

    total over (p, q]  =  total at or before q  -  total at or before p

Running totals are computed in two levels.  Rows are cut into fine time
buckets (``bucket_ms``); a window sorted inside each (key, bucket) group gives
the total up to a probe within its bucket, and a small table of per-bucket
totals, cumulated per key, adds everything in earlier buckets.  Work per task
is bounded by the rows of one key in one bucket, no frame is buffered, and
sums of amounts are exact decimals, so the result does not depend on the
partitioning.

All rows of a key with the same time share their totals, so probes and totals
carry only the key and the time.  Transaction ids, the widest part of a row,
are shuffled once to count them and once with the row itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscreen.config import LOOKBACK_BUCKET_MS
from payscreen.functions import money
from payscreen.operators.running import totals_before

# Buckets that one task cumulates when there are no keys to spread them by.
BUCKETS_AT_ONCE = 3600

# The probe that is a data row itself; probes back in time are numbered from 1.
ITSELF = 0


def running_at_probes(events: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
                      bucket_ms: int = LOOKBACK_BUCKET_MS, inclusive: bool = True) -> DataFrame:
    """Add to ``events`` the running total of each of ``values`` over their key, in place of the value.

    ``events`` are data rows and probes, which have zeros as values.  The first
    ``order`` column is ``_t``, a time in milliseconds; none of them is NULL.
    Without ``inclusive`` the totals leave out the row itself.
    """
    types = {v: events.schema[v].dataType for v in values}
    events = events.withColumn("_b", F.expr(f"_t div {int(bucket_ms)}"))
    inside = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    ranked = events.withColumns({f"_run{v}": F.sum(v).over(inside) for v in values}).drop(*values)
    bucket_totals = events.groupBy(*keys, "_b").agg(*[F.sum(v).alias(v) for v in values])
    if keys:
        below = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        earlier = {v: F.sum(v).over(below) for v in values}
    else:
        # Without keys one task would see every bucket, so buckets are cumulated within groups of them first.
        bucket_totals = totals_before(bucket_totals, [], ["_b"], values, BUCKETS_AT_ONCE)
        earlier = {v: F.col(f"before_{v}") for v in values}
    bucket_below = bucket_totals.select(*keys, "_b", *[total.alias(f"_below{v}") for v, total in earlier.items()])
    zero = F.lit(0)
    return ranked.join(bucket_below, on=[*keys, "_b"], how="inner").withColumns(
        {v: (F.coalesce(f"_below{v}", zero) + F.coalesce(f"_run{v}", zero)).cast(types[v]) for v in values}
    ).drop("_b", *[f"{part}{v}" for v in values for part in ("_below", "_run")])


def _with_probes(data: DataFrame, keys: Sequence[str], values: Sequence[str], windows: Sequence[int]) -> DataFrame:
    """Each row of ``data`` (``keys``, ``_t`` and ``values``) and, for every window, a probe at its start.

    ``_owner`` is the time of the row that a probe belongs to.  All come from one pass over ``data``.
    """
    names = ["_t", "_probe", *values]
    itself = F.struct("_t", F.lit(ITSELF).alias("_probe"), *values)
    starts = [F.struct((F.col("_t") - F.lit(w)).alias("_t"), F.lit(k).alias("_probe"),
                       *[F.lit(0).cast(data.schema[v].dataType).alias(v) for v in values])
              for k, w in enumerate(windows, ITSELF + 1)]
    return data.select(*keys, F.col("_t").alias("_owner"), F.explode(F.array(itself, *starts)).alias("_e")).select(
        *keys, "_owner", *[f"_e.{c}" for c in names])


def earlier_counts(df: DataFrame, windows: dict[str, int], key: str | Sequence[str] = "customer_id",
                   time: str = "timestamp", tie_id: str = "transaction_id",
                   bucket_ms: int = LOOKBACK_BUCKET_MS) -> DataFrame:
    """Add, per output column, the count of the key's earlier transactions.

    For a row with key ``c``, event time ``t`` (epoch ms) and id ``i``, the
    column for window ``W`` counts distinct ids of rows of ``c`` with event
    time ``s`` where ``t - W < s < t``, or ``s = t`` and the id sorts before
    ``i``.  Copies of a transaction (same key, time and id) count once, and a
    row never counts itself.  Rows with NULL key or time get NULL and count
    for no one; a row with NULL id counts the ids strictly before ``t``.
    ``windows`` maps output column names to ``W`` in milliseconds.  ``key``
    may list several columns (for example customer and card); a row with any
    of them NULL gets NULL.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    keys = [f"_key{k}" for k in range(len(key_cols))]
    ids = df.select(*[F.col(c).alias(k) for c, k in zip(key_cols, keys)], F.col(time).alias("_t"), F.col(tie_id).alias("_id"))
    at_time = ids.dropna(subset=[*keys, "_t"]).groupBy(*keys, "_t").agg(F.count_distinct("_id").alias("_n"))
    # A probe sorts after the rows of its time, so it counts them too.
    totals = running_at_probes(_with_probes(at_time, keys, ["_n"], list(windows.values())), keys, ["_t", "_probe"], ["_n"],
                               bucket_ms, inclusive=False)
    seen = [F.max(F.when(F.col("_probe") == k, F.col("_n"))) for k in range(ITSELF, len(windows) + 1)]
    counts = totals.groupBy(*keys, "_owner").agg(
        *[(seen[ITSELF] - start).alias(f"_in_{name}") for name, start in zip(windows, seen[ITSELF + 1:])])
    same = F.col(time) == F.col("_owner")
    for c, k in zip(key_cols, keys):
        same &= F.col(c) == F.col(k)
    # Among rows of the same time, those with smaller ids are earlier.
    ties = F.dense_rank().over(Window.partitionBy(*key_cols, time).orderBy(F.col(tie_id).asc_nulls_last())) - 1
    joined = df.join(counts, same, "left").withColumn("_ties", F.when(F.col(tie_id).isNull(), F.lit(0)).otherwise(ties))
    return joined.select(*df.columns, *[(F.col(f"_in_{name}") + F.col("_ties")).cast("int").alias(name) for name in windows])


def trailing_totals(df: DataFrame, row_key: Sequence[str], key: str = "card_last_4",
                    time: str = "timestamp", amount: str = "amount", window_ms: int = 300_000,
                    prefix: str = "trailing_", bucket_ms: int = LOOKBACK_BUCKET_MS) -> DataFrame:
    """Add the key's total, count and mean of amounts over ``(t - W, t]``.

    Every row of the same key with event time in the trailing window counts,
    ties, copies and the row itself included.  Totals are exact; a NaN
    amount makes total and mean NaN; the total and mean are NULL when the
    window holds no non-NULL amount.  Rows with NULL key or time get NULL
    figures and count for no one.  ``row_key`` names the columns that identify a
    row; rows of the same key and time share their figures, whatever it is.
    """
    parts = money.amount_parts(F.col(amount))
    values = ["_c", *parts]
    data = df.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_t"), F.lit(1).cast("bigint").alias("_c"),
        *[col.alias(name) for name, col in parts.items()])
    totals = running_at_probes(_with_probes(data, ["_key"], values, [window_ms]), ["_key"], ["_t", "_probe"], values, bucket_ms)
    # Of the rows of one time, the last has the total of them all, and the highest count.
    last = {k: F.max(F.when(F.col("_probe") == k, F.struct(*values))) for k in (ITSELF, ITSELF + 1)}
    per_time = totals.groupBy("_key", "_owner").agg(last[ITSELF].alias("_at"), last[ITSELF + 1].alias("_before")).select(
        "_key", "_owner", *[(F.col(f"_at.{v}") - F.col(f"_before.{v}")).alias(v) for v in values])
    parts_cols = [F.col(v) for v in money.PARTS]
    figures = per_time.select(
        "_key", "_owner",
        money.total_from_parts(*parts_cols).alias(f"{prefix}total_amount"),
        F.col("_c").alias(f"{prefix}transaction_count"),
        money.mean_from_parts(*parts_cols).alias(f"{prefix}avg_amount"),
    )
    return df.join(figures, (F.col(key) == F.col("_key")) & (F.col(time) == F.col("_owner")), "left").drop("_key", "_owner")


def running_totals(df: DataFrame, order_time: Column, tie: Column, values: dict[str, Column],
                   bucket_ms: int = LOOKBACK_BUCKET_MS) -> DataFrame:
    """Add inclusive running totals over the whole table in ``(time, tie)`` order.

    Adds ``_position`` (1-based row number in that order) and one running
    total per entry of ``values``.  Rows with NULL time or tie are not
    supported and must be removed first.
    """
    data = df.select(*df.columns, order_time.alias("_t"), tie.alias("_id"), F.lit(1).cast("bigint").alias("_position"),
                     *[col.cast("bigint").alias(name) for name, col in values.items()])
    return running_at_probes(data, [], ["_t", "_id"], ["_position", *values], bucket_ms).select(
        *df.columns, "_position", *values)
