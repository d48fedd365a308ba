"""Running totals in slots against a plain loop."""

from __future__ import annotations

import random

from payscreen.operators.running import totals_before


def test_totals_before_cross_slots_and_take_nulls_first(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", None]), draw.choice([None, *range(-9, 40)]), i, draw.randint(0, 5)) for i in range(300)]
    frame = spark.createDataFrame(rows, "key string, at long, tie int, n long")
    got = {r["tie"]: r["before_n"] for r in totals_before(frame, ["key"], ["at", "tie"], ["n"], 7).collect()}
    place = {tie: (at is not None, at or 0, tie) for _, at, tie, _ in rows}
    for key, _, tie, _ in rows:
        assert got[tie] == sum(n for k, _, other, n in rows if k == key and place[other] < place[tie])


def test_totals_before_without_keys(spark):
    frame = spark.range(50).selectExpr("id as at", "1L as one", "id as n")
    assert {r["at"]: (r["before_one"], r["before_n"]) for r in totals_before(frame, [], ["at"], ["one", "n"], 8).collect()} == {
        i: (i, i * (i - 1) // 2) for i in range(50)
    }
