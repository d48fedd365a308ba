"""Keyed state for the streaming look-backs.

Window functions are not available on streams, so the per-customer history
behind the 60-second and 24-hour counts, and the per-id memory behind replay
de-duplication, are kept in Spark's checkpointed group state.  State is keyed
by a hash bucket of the natural key (customer or transaction id), so a
micro-batch costs one Python call per touched bucket; each call orders its
new rows by arrival (message time, partition, offset) and emits output rows
for them.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from payscreen import config as C

VELOCITY_OUTPUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("recent_60s", T.IntegerType()),
        T.StructField("count_24h", T.IntegerType()),
        T.StructField("velocity_flag", T.BooleanType()),
    ]
)
VELOCITY_STATE = T.StructType(
    [
        T.StructField("customers", T.ArrayType(T.StringType())),
        T.StructField("times", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.StringType())),
        T.StructField("clock_ms", T.LongType()),
    ]
)
# Arrival order: message time (epoch ms), then partition, then offset.
ARRIVAL = ["message_ms", "partition", "offset"]


def _clock(rows: pd.DataFrame, before: int) -> int:
    """The latest event time seen so far, where no event is later than its message.

    State expires by this clock and not by a watermark, because Spark withholds
    rows behind a watermark from the state function, and each row must come out.
    """
    return max(before, int(rows[["timestamp", "message_ms"]].min(axis=1).max()))


class _History:
    """The transactions of one customer by event time; an id counts once in any window."""

    def __init__(self) -> None:
        self.times: list[int] = []
        self.times_of: dict[str, list[int]] = {}
        self.repeated: dict[str, list[int]] = {}

    def add(self, t: int, name: str) -> bool:
        """Remember a transaction; False if it was known with this time."""
        own = self.times_of.setdefault(name, [])
        if t in own:
            return False
        insort(own, t)
        insort(self.times, t)
        if len(own) > 1:
            self.repeated[name] = own
        return True

    def others(self, t: int, width: int, name: str | None) -> int:
        """How many distinct ids other than ``name`` have a time in ``(t - width, t]``."""
        many = _within(self.times, t, width)
        many -= sum(max(0, _within(times, t, width) - 1) for times in self.repeated.values())
        return many - (_within(self.times_of.get(name, []), t, width) > 0)


def _within(times: list[int], t: int, width: int) -> int:
    return bisect_right(times, t) - bisect_right(times, t - width)


def customer_history(recent_ms: int = C.VELOCITY_WINDOW_MS, day_ms: int = C.DAY_WINDOW_MS,
                     lateness_ms: int = C.ALLOWED_LATENESS_MS, min_earlier: int = C.VELOCITY_MIN_EARLIER):
    """State function giving each message its customer's earlier-arrival counts.

    A message with event time ``t`` counts the distinct transaction ids,
    other than its own, of the customer's messages that arrived before it
    with event time in ``(t - W, t]``.  The state key is a hash bucket of the
    customer; the bucket's state holds (customer, event time, id) of recent
    arrivals as parallel arrays.  Entries older than the latest event time
    less 24 hours and the allowed lateness are evicted.
    """
    retention = day_ms + lateness_ms

    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL, kind="stable")
        customers, times, ids, clock = state.get if state.exists else ([], [], [], 0)
        entries = list(zip(customers, times, ids))
        histories = {customer: _History() for customer in rows["customer_id"].unique()}
        for customer, t, name in entries:
            if customer in histories:
                histories[customer].add(t, name)
        recent, day = [], []
        for customer, t, name in zip(rows["customer_id"].tolist(), rows["timestamp"].tolist(), rows["transaction_id"].tolist()):
            name = name if isinstance(name, str) else None
            history = histories[customer]
            recent.append(history.others(t, recent_ms, name))
            day.append(history.others(t, day_ms, name))
            if name is not None and history.add(t, name):
                entries.append((customer, t, name))
        clock = _clock(rows, clock)
        kept = sorted((e for e in entries if e[1] > clock - retention), key=itemgetter(1))
        state.update((*([e[i] for e in kept] for i in range(3)), clock))
        found = rows[["partition", "offset", "transaction_id", "customer_id"]].copy()
        found["recent_60s"] = np.asarray(recent, dtype=np.int32)
        found["count_24h"] = np.asarray(day, dtype=np.int32)
        found["velocity_flag"] = found["recent_60s"] >= min_earlier
        yield found

    return update


REPLAY_OUTPUT = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
    ]
)
REPLAY_STATE = T.StructType(
    [
        T.StructField("ids", T.ArrayType(T.StringType())),
        T.StructField("last_seen_ms", T.ArrayType(T.LongType())),
    ]
)


def replay_memory(memory_ms: int = C.REPLAY_MEMORY_MS):
    """State function dropping a message when an earlier arrival of the same
    id has a message time at most ``memory_ms`` before its own.

    The state key is a hash bucket of the id, and each bucket remembers the
    last arrival time of every id it has seen within the memory window, so a
    micro-batch costs one call per touched bucket rather than one per id.
    Every arrival, kept or dropped, refreshes its id's memory; entries older
    than the latest arrival less ``memory_ms`` are evicted.
    """

    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL, kind="stable")
        memory = dict(zip(state.get[0], state.get[1])) if state.exists else {}
        keep = []
        for tid, ms in zip(rows["transaction_id"].tolist(), rows["message_ms"].tolist()):
            last = memory.get(tid)
            keep.append(last is None or ms - last > memory_ms)
            memory[tid] = ms if last is None else max(ms, last)
        latest = max(memory.values())
        memory = {k: v for k, v in memory.items() if v >= latest - memory_ms}
        state.update((list(memory), list(memory.values())))
        kept = rows[np.asarray(keep, dtype=bool)]
        yield pd.DataFrame(
            {"partition": kept["partition"].to_numpy(), "offset": kept["offset"].to_numpy(),
             "transaction_id": kept["transaction_id"].to_numpy(dtype=object)}
        )

    return update


TRAILING_STATE = T.StructType(
    [
        T.StructField("cards", T.ArrayType(T.StringType())),
        T.StructField("times", T.ArrayType(T.LongType())),
        T.StructField("amounts", T.ArrayType(T.DoubleType())),
        T.StructField("clock_ms", T.LongType()),
    ]
)


def card_trailing(output_schema: T.StructType, window_ms: int = C.CARD_WINDOW_MS,
                  lateness_ms: int = C.ALLOWED_LATENESS_MS):
    """State function giving each message its card's trailing figures.

    For a message with event time ``t``, the trailing set holds the card's
    messages that arrived up to and including it with event time in
    ``(t - W, t]``.  Adds ``window_total_amount`` (sum of non-NULL amounts,
    NaN if any is NaN, NULL if none), ``window_transaction_count`` and
    ``window_avg_amount`` to the input columns, and ``_total_is_nan``.  The
    input carries ``_amount_null``, because NULL and NaN amounts look alike
    in pandas; for the same reason a NaN total travels as the flag.
    Entries older than the latest event time less the window and the
    allowed lateness are evicted.
    """
    retention = window_ms + lateness_ms
    columns = output_schema.fieldNames()

    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL, kind="stable")
        cards, times, amounts, clock = state.get if state.exists else ([], [], [], 0)
        entries = list(zip(cards, times, amounts))
        # Per card, event times in order and the amounts at them.
        spent = {card: ([], []) for card in rows["card_last_4"].unique()}
        for card, t, amount in sorted(entries, key=itemgetter(1)):
            if card in spent:
                spent[card][0].append(t)
                spent[card][1].append(amount)
        totals, counts, means = [], [], []
        for card, t, amount, missing in zip(*(rows[c].tolist() for c in ("card_last_4", "timestamp", "amount", "_amount_null"))):
            amount = None if missing else float(amount)
            card_times, card_amounts = spent[card]
            end = bisect_right(card_times, t)
            card_times.insert(end, t)
            card_amounts.insert(end, amount)
            entries.append((card, t, amount))
            inside = card_amounts[bisect_right(card_times, t - window_ms) : end + 1]
            total, known = _total([a for a in inside if a is not None])
            totals.append(total)
            counts.append(len(inside))
            means.append(total / known if known else None)
        out = rows.copy()
        # NaN would turn into NULL on the way back to Spark, so it travels as a flag.
        out["_total_is_nan"] = [t is not None and t != t for t in totals]
        out["window_total_amount"] = pd.array([None if t is None or t != t else t for t in totals], dtype="Float64")
        out["window_transaction_count"] = np.asarray(counts, dtype=np.int64)
        out["window_avg_amount"] = pd.array([None if m is None or m != m else m for m in means], dtype="Float64")
        clock = _clock(rows, clock)
        kept = [e for e in entries if e[1] > clock - retention]
        state.update((*([e[i] for e in kept] for i in range(3)), clock))
        yield out[columns]

    return update


def _total(amounts: list[float]) -> tuple[float | None, int]:
    """Exact total of the amounts, or None without any, and their number."""
    if not amounts:
        return None, 0
    # fsum refuses infinities of both signs; their plain sum is NaN, as it should be.
    return (math.fsum if all(map(math.isfinite, amounts)) else sum)(amounts), len(amounts)
