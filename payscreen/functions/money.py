"""Order-independent totals of double amounts.

Summing doubles gives a result that depends on the order of the rows, so a
total of exactly 5000 could land on either side of a threshold depending on
partitioning.  Finite amounts are therefore summed as decimals, while NaN and
infinities are counted and folded back in at the end with IEEE semantics.
Amounts too large for the decimal are summed as doubles beside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,6)"
#: From here on amounts are summed as doubles; ten billion smaller ones still fit the decimal.
HUGE = 1e22
#: Names of the additive parts, in the order total_from_parts and mean_from_parts take them.
PARTS = ("_n", "_s", "_nan", "_pinf", "_ninf", "_huge", "_n_huge")
_INF = float("inf")


def amount_parts(amount: Column) -> dict[str, Column]:
    """Per-row additive parts of an amount; sum them to aggregate."""
    size = F.abs(amount)
    exact = F.when(size < HUGE, amount).otherwise(F.lit(0.0))
    huge = (size >= HUGE) & (size < _INF)
    return {
        "_n": F.when(amount.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        "_s": exact.cast(EXACT),
        "_nan": F.when(F.isnan(amount), 1).otherwise(0).cast("bigint"),
        "_pinf": F.when(amount == F.lit(_INF), 1).otherwise(0).cast("bigint"),
        "_ninf": F.when(amount == F.lit(-_INF), 1).otherwise(0).cast("bigint"),
        "_huge": F.when(huge, amount).otherwise(F.lit(0.0)),
        "_n_huge": F.when(huge, 1).otherwise(0).cast("bigint"),
    }


def total_from_parts(n: Column, s: Column, nan: Column, pinf: Column, ninf: Column, huge: Column,
                     n_huge: Column) -> Column:
    """Sum of the non-NULL amounts as a double; NULL if there are none."""
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(_INF))
        .when(ninf > 0, F.lit(-_INF))
        .when(n_huge > 0, s.cast("double") + huge)
        .otherwise(s.cast("double"))
    )


def mean_from_parts(n: Column, *parts: Column) -> Column:
    """Mean of the non-NULL amounts; NULL if there are none."""
    return F.when(n > 0, total_from_parts(n, *parts) / n)
