"""Totals and means of ordinary, oversized and infinite amounts."""

import math

import pytest
from pyspark.sql import functions as F

from payscreen.functions import money
from payscreen.operators.lookback import trailing_totals

INF = float("inf")


@pytest.mark.parametrize(
    "amounts, total, mean",
    [
        ([10.0, 0.0, 0.0], 10.0, 10 / 3),
        ([1e33, 5.0, None], 1e33, 5e32),
        ([INF, -INF, 1.0], math.nan, math.nan),
        ([-INF, 1.0], -INF, -INF),
        ([None, None], None, None),
    ],
)
def test_totals_and_means(spark, amounts, total, mean):
    rows = spark.createDataFrame([(a,) for a in amounts], "amount double")
    sums = rows.select(*[v.alias(k) for k, v in money.amount_parts(F.col("amount")).items()]).agg(
        *[F.sum(k).alias(k) for k in money.PARTS])
    parts = [F.col(k) for k in money.PARTS]
    got = sums.select(money.total_from_parts(*parts), money.mean_from_parts(*parts)).first()
    assert [repr(v) for v in got] == [repr(total), repr(mean)]


def test_a_huge_amount_leaves_later_windows_alone(spark):
    rows = [(0, "1", 0, 1e33), (1, "1", 1000, 5.0), (2, "1", 400_000, 10.0), (3, "1", 400_001, 0.0), (4, "1", 400_002, 0.0)]
    table = spark.createDataFrame(rows, "id long, card_last_4 string, timestamp long, amount double")
    got = {r["id"]: (r["trailing_total_amount"], r["trailing_avg_amount"]) for r in trailing_totals(table, ["id"]).collect()}
    assert got[1] == (1e33, 5e32) and got[2] == (10.0, 10.0) and got[4] == (10.0, 10 / 3)
