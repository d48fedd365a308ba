"""Each row's predecessor per key, without putting a whole key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscreen.config import DAY_WINDOW_MS

EARTH_RADIUS_KM = 6371.0


def with_previous(rows: DataFrame, key: str, order: Sequence[str], slice_width: int = DAY_WINDOW_MS) -> DataFrame:
    """Add a struct ``previous``: the row before this one of the same ``key``, or NULL for the first.

    The first column of ``order`` is an integer, such as epoch milliseconds, and cuts a key's rows into
    slices.  Predecessors are found inside each slice; the last row of a slice is carried on to the key's next one.
    So a busy key is spread over as many tasks as it has slices.  ``key`` and ``order`` must not be NULL,
    and ``rows`` is read twice.
    """
    order = list(order)
    row = F.struct(*order, *[c for c in rows.columns if c not in order])
    sliced = rows.select(F.col(key).alias("_key"), F.floor(F.col(order[0]) / slice_width).alias("_slice"), row.alias("_row"))
    last = sliced.groupBy("_key", "_slice").agg(F.max("_row").alias("_row"))
    following = F.lead("_slice").over(Window.partitionBy("_key").orderBy("_slice"))
    carried = last.select("_key", following.alias("_slice"), "_row", F.lit(True).alias("_carried")).where("_slice is not null")
    together = sliced.withColumn("_carried", F.lit(False)).unionByName(carried)
    in_order = Window.partitionBy("_key", "_slice").orderBy(*[F.col("_row")[c] for c in order])
    found = together.withColumn("previous", F.lag("_row").over(in_order)).where(~F.col("_carried"))
    return found.select(*[F.col("_row")[c].alias(c) for c in rows.columns], "previous")


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance on a sphere between two places in degrees; exactly 0 between equal coordinates."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(other_longitude - longitude) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))
