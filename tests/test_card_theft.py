"""Merchants where card data was stolen."""

import random

from payscreen.operators.card_theft import compromised_merchants
from payscreen.plans import queries as q

DAY = 86_400_000
COLUMNS = "customer_id string, card_last_4 string, merchant_id string, timestamp long, amount double, is_fraud boolean"


def _by_hand(rows, days=14):
    cards, hits = {}, {}
    by_card = {}
    for row in rows:
        by_card.setdefault(row[:2], []).append(row)
    for card, used in by_card.items():
        frauds = [r for r in used if r[5] or r[4] > 5000]
        for r in used:
            if r in frauds:
                continue
            cards.setdefault(r[2], set()).add(card)
            if any(f[2] != r[2] and 0 < f[3] - r[3] <= days * DAY for f in frauds):
                hits.setdefault(r[2], set()).add(card)
    share = sum(map(len, hits.values())) / max(1, sum(map(len, cards.values())))
    return {m: (len(c), len(hits.get(m, ())), round(len(c) * share, 9)) for m, c in cards.items()}


def _result(frame):
    return {r[0]: (r[1], r[2], round(r[3], 9)) for r in frame.select("merchant_id", "n_cards", "n_hit_cards", "expected_hit_cards").collect()}


def test_bounds_of_the_span(spark):
    def stolen(gap, fraud_merchant="other"):
        rows = [("c", "1", "shop", 5, 10.0, False), ("c", "1", fraud_merchant, 5 + gap, 10.0, True)]
        return _result(compromised_merchants(spark.createDataFrame(rows, COLUMNS)))["shop"][1]

    assert [stolen(g) for g in (-1, 0, 1, DAY, 14 * DAY, 14 * DAY + 1)] == [0, 0, 1, 1, 1, 0]
    assert stolen(DAY, "shop") == 0 and stolen(DAY, "Shop") == 1


def test_equals_every_pair_compared(spark):
    draw = random.Random(3)
    rows = [
        (f"c{draw.randrange(12)}", str(draw.randrange(2)), f"m{draw.randrange(6)}", draw.randrange(80) * DAY // 2 + draw.choice([0, 0, 1]),
         draw.choice([10.0, 5000.0]), draw.random() < 0.06)
        for _ in range(600)
    ]
    expected = _by_hand(rows)
    assert 0 < sum(v[1] for v in expected.values()) < sum(v[0] for v in expected.values())
    assert _result(compromised_merchants(spark.createDataFrame(rows, COLUMNS))) == expected


def test_incomplete_rows_and_an_empty_table(spark):
    rows = [(None, "1", "a", 1, 1.0, False), ("c", "1", None, 2, 1.0, True), ("c", "1", "a", 1, None, None)]
    assert _result(compromised_merchants(spark.createDataFrame(rows, COLUMNS))) == {"a": (1, 0, 0.0)}
    assert compromised_merchants(spark.createDataFrame([], COLUMNS)).count() == 0


def test_on_the_clean_history(spark, sf0001):
    clean = [tuple(r) for r in q.curated_transactions(spark, sf0001).select(
        "customer_id", "card_last_4", "merchant_id", "timestamp", "amount", "is_fraud").collect()]
    assert _result(q.compromised_merchants(spark, sf0001)) == _by_hand(clean)
