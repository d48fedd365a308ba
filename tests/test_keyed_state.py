"""State functions of the streams, called with rows and a state that the tests make up."""

import random
import time

import pandas as pd

from payscreen.streaming import state

MINUTE = 60_000


class KeptState:
    """Stands in for Spark's group state."""

    def __init__(self):
        self.get, self.exists = None, False

    def update(self, value):
        self.get, self.exists = value, True


def _rows(entries):
    rows = pd.DataFrame(entries, columns=["customer_id", "timestamp", "transaction_id"])
    return rows.assign(message_ms=range(len(rows)), partition=0, offset=range(len(rows))).assign(
        message_ms=lambda r: r["message_ms"] + 10**12)


def test_counts_equal_a_search_of_all_earlier_arrivals():
    draw = random.Random(5)
    entries = [
        (f"c{draw.randrange(3)}", 10**9 + draw.randrange(40) * MINUTE // 4, draw.choice([None, *(f"t{i}" for i in range(60))]))
        for _ in range(500)
    ]
    rows, kept = _rows(entries), KeptState()
    update = state.customer_history()
    parts = [update((0,), iter([rows[i : i + 100]]), kept) for i in range(0, 500, 100)]
    found = pd.concat([frame for part in parts for frame in part]).sort_values("offset")
    for i, (customer, t, name) in enumerate(entries):
        for column, width in (("recent_60s", MINUTE), ("count_24h", 1440 * MINUTE)):
            earlier = {n for c, s, n in entries[:i] if c == customer and t - width < s <= t and n not in (None, name)}
            assert found[column].iloc[i] == len(earlier)


def test_time_grows_with_the_rows_of_one_customer():
    def seconds(n):
        rows = _rows([("c", 10**9 + i * 10, f"t{i}") for i in range(n)])
        start = time.perf_counter()
        list(state.customer_history()((0,), iter([rows]), KeptState()))
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 12 * seconds(20_000)
