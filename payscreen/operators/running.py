"""Running totals per key that do not put a whole key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(frame: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], width: int) -> DataFrame:
    """Add for each of ``values`` a column ``before_<value>``: its total over the earlier rows of the same key.

    Rows are in ascending ``order``, NULLs first.  The first order column is an
    integer and cuts a key's rows into slots of ``width``: totals run inside each
    slot, and a small table of slot totals adds what came before it.  The work of a
    task is bounded by the rows of one slot, and by the number of slots of a key.
    ``frame`` is read twice, so it should be a table or cheap to compute.
    """
    slotted = frame.withColumn("_slot", F.floor(F.col(order[0]) / width))
    inside = Window.partitionBy(*keys, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (Window.partitionBy(*keys) if keys else Window).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.groupBy(*keys, "_slot").agg(*[F.sum(v).alias(v) for v in values])
    slots = slots.select(
        *[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_slot").alias("_of_slot"), *[F.sum(v).over(earlier).alias(f"_sum_{v}") for v in values]
    ).where(" or ".join(f"_sum_{v} is not null" for v in values))
    same = F.col("_slot").eqNullSafe(F.col("_of_slot"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    running = slotted.withColumns({f"_run_{v}": F.sum(v).over(inside) for v in values}).join(slots, same, "left")
    zero = F.lit(0)
    return running.select(
        *frame.columns, *[(F.coalesce(f"_run_{v}", zero) + F.coalesce(f"_sum_{v}", zero)).alias(f"before_{v}") for v in values]
    )
