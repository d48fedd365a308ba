"""Replay handling: first arrival per transaction, first-written alert documents.

Both are grouped reductions (``min`` of a struct that leads with the
ordering fields), so Spark combines them map-side: a replayed or hot id never
gathers its rows into one sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, id_col: str = "transaction_id",
                  order: Sequence[str] = ("message_time", "partition", "offset")) -> DataFrame:
    """Keep each non-NULL id's first-arriving row; rows with a NULL id are all kept.

    ``order`` lists the arrival-order columns; together they must identify a
    row.  Returns the input columns.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in order]
    named = df.filter(F.col(id_col).isNotNull())
    first = named.groupBy(F.col(id_col).alias("_id")).agg(
        F.min(F.struct(*order, *rest)).alias("_row")
    ).select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])
    return first.unionByName(df.filter(F.col(id_col).isNull()))


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], without_key: Sequence[str] = ()) -> DataFrame:
    """The row with the largest ``order`` tuple per key.

    Rows with a NULL key are told apart by the ``without_key`` columns; with
    none given they form one group.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in order]
    apart = [F.when(F.col(key).isNull(), F.col(c)).alias(f"_key_{c}") for c in without_key]
    return df.groupBy(F.col(key).alias("_key"), *apart).agg(F.max(F.struct(*order, *rest)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in df.columns]
    )


def earliest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (NULL key as one group)."""
    order = list(order)
    rest = [c for c in df.columns if c not in order]
    return df.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(*order, *rest)).alias("_row")).select(
        *[F.col(f"_row.{c}").alias(c) for c in df.columns]
    )
