"""Look-back counts and trailing totals against hand cases and brute force."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from payscreen.operators.lookback import earlier_counts, trailing_totals
from payscreen.plans import sql_equivalents
from tests.conftest import frames_equal

T0 = 1_772_400_000_000


def _counts(spark, rows, window=60_000, bucket_ms=1_000):
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, timestamp bigint")
    out = earlier_counts(df, {"n": window}, bucket_ms=bucket_ms)
    return sorted((r["transaction_id"], r["n"]) for r in out.collect())


def _burst(offsets, customer="C1"):
    return [(f"T{i}", customer, T0 + o) for i, o in enumerate(offsets)]


def test_velocity_boundaries(spark):
    assert [n for _, n in _counts(spark, _burst([0, 10000, 20000, 30000, 40000, 50000]))] == [0, 1, 2, 3, 4, 5]
    assert [n for _, n in _counts(spark, _burst([0, 10000, 20000, 30000, 40000, 59999]))] == [0, 1, 2, 3, 4, 5]
    assert [n for _, n in _counts(spark, _burst([0, 10000, 20000, 30000, 40000, 60000]))] == [0, 1, 2, 3, 4, 4]
    assert [n for _, n in _counts(spark, _burst([0, 0, 0, 0, 0, 0]))] == [0, 1, 2, 3, 4, 5]


def test_day_boundary_and_copies(spark):
    rows = [("A", "C1", T0), ("B", "C1", T0 + 86_399_999), ("C", "C1", T0 + 86_400_000),
            ("C", "C1", T0 + 86_400_000), ("D", None, T0), ("E", "C1", None), ("F", "C2", T0 + 1)]
    got = _counts(spark, rows, window=86_400_000)
    assert got == [("A", 0), ("B", 1), ("C", 1), ("C", 1), ("D", None), ("E", None), ("F", 0)]


def _brute(rows, window):
    distinct = {(c, t, i) for i, c, t in rows if c is not None and t is not None and i is not None}
    out = []
    for i, c, t in rows:
        if c is None or t is None:
            out.append((i, None))
            continue
        ids = {j for cc, s, j in distinct if cc == c and j != i and (t - window < s < t or (s == t and j < i))}
        out.append((i, len(ids)))
    return sorted(out, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.sampled_from(["C1", "C2", None]), st.integers(0, 200_000)),
                min_size=1, max_size=40))
def test_counts_match_brute_force(spark, raw):
    # Ids repeat with the same customer and time, as copies do.
    first = {}
    rows = []
    for k, c, t in raw:
        i = f"T{k:02d}"
        c, t = first.setdefault(i, (c, T0 + t))
        rows.append((i, c, t))
    for bucket in (7_000, 1_000_000):
        got = sorted(_counts(spark, rows, window=60_000, bucket_ms=bucket), key=lambda x: (x[0], -1 if x[1] is None else x[1]))
        assert got == _brute(rows, 60_000)


def test_hot_key_split_across_buckets(spark):
    rows = [(f"T{i:05d}", "HOT", T0 + (i * 7_919) % 900_000) for i in range(3_000)]
    coarse = _counts(spark, rows, bucket_ms=10_000_000)
    fine = _counts(spark, rows, bucket_ms=500)
    assert coarse == fine


def test_velocity_counts_match_sql(spark, sf001, duck):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    got = earlier_counts(history, {"recent_60s": 60_000}).select(
        "transaction_id", "customer_id", "timestamp", "recent_60s").toPandas()
    expected = duck.execute(sql_equivalents.EARLIER_TRANSACTIONS_60S).df()
    frames_equal(got, expected, ["transaction_id", "timestamp", "recent_60s"])


def _trailing(spark, rows, window=300_000):
    df = spark.createDataFrame(rows, "id int, card string, timestamp bigint, amount double")
    out = trailing_totals(df, ["id"], key="card", window_ms=window)
    return {r["id"]: (r["trailing_total_amount"], r["trailing_transaction_count"], r["trailing_avg_amount"])
            for r in out.collect()}


def test_trailing_worked_example(spark):
    got = _trailing(spark, [(1, "4821", T0, 2000.0), (2, "4821", T0 + 120_000, 2500.0),
                            (3, "4821", T0 + 240_000, 1500.0), (4, "4821", T0 + 539_999, 10.0),
                            (5, None, T0, 1.0), (6, "4821", None, 1.0)])
    assert got[1] == (2000.0, 1, 2000.0)
    assert got[2] == (4500.0, 2, 2250.0)
    assert got[3] == (6000.0, 3, 2000.0)
    assert got[4] == (1510.0, 2, 755.0)
    assert got[5] == (None, None, None) and got[6] == (None, None, None)


def test_trailing_nan_null_and_ties(spark):
    got = _trailing(spark, [(1, "A", T0, None), (2, "A", T0, 5.0), (3, "A", T0 + 1, float("nan")),
                            (4, "A", T0 + 300_001, 1.0)])
    assert got[1] == (5.0, 2, 5.0) and got[2] == (5.0, 2, 5.0)
    assert math.isnan(got[3][0]) and got[3][1] == 3
    assert got[4] == (1.0, 1, 1.0)


def test_trailing_matches_brute_force(spark, sf001):
    from payscreen.operators import decode

    decoded = decode.decode_messages(spark.read.parquet(f"{sf001}/txn_messages.parquet"))
    got = trailing_totals(decoded, ["partition", "offset"]).select(
        "partition", "offset", "trailing_total_amount", "trailing_transaction_count").toPandas()
    pdf = decoded.select("partition", "offset", "card_last_4", "timestamp", "amount").toPandas()
    expected = []
    by_card = {k: g for k, g in pdf.dropna(subset=["card_last_4", "timestamp"]).groupby("card_last_4")}
    for r in pdf.itertuples():
        if r.card_last_4 is None or pd.isna(r.timestamp):
            expected.append((r.partition, r.offset, None, None))
            continue
        g = by_card[r.card_last_4]
        w = g[(g.timestamp > r.timestamp - 300_000) & (g.timestamp <= r.timestamp)]
        total = w.amount.sum(min_count=1) if w.amount.notna().any() else None
        expected.append((r.partition, r.offset, total, len(w)))
    exp = pd.DataFrame(expected, columns=list(got.columns))
    frames_equal(got, exp, ["partition", "offset"], tol=1e-6)


def test_composite_key_counts(spark):
    rows = [("T0", "C1", "1111", T0), ("T1", "C1", "2222", T0 + 1), ("T2", "C1", "1111", T0 + 2),
            ("T3", "C2", "1111", T0 + 3), ("T4", "C1", None, T0 + 4)]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, card_last_4 string, timestamp bigint")
    out = {r["transaction_id"]: r["n"] for r in earlier_counts(df, {"n": 60_000}, key=["customer_id", "card_last_4"]).collect()}
    assert out == {"T0": 0, "T1": 0, "T2": 1, "T3": 0, "T4": None}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 900_000),
                          st.sampled_from([1.5, 2500.0, 3000.25, None, float("nan")])), min_size=1, max_size=30))
def test_trailing_matches_brute_force_on_random_rows(spark, raw):
    rows = [(i, card, T0 + t, amount) for i, (card, t, amount) in enumerate(raw)]
    for bucket in (1_000, 10_000_000):
        df = spark.createDataFrame(rows, "id int, card string, timestamp bigint, amount double")
        got = {r["id"]: (r["trailing_total_amount"], r["trailing_transaction_count"])
               for r in trailing_totals(df, ["id"], key="card", bucket_ms=bucket).collect()}
        for i, card, t, _ in rows:
            if card is None:
                assert got[i] == (None, None)
                continue
            inside = [a for _, c, s, a in rows if c == card and t - 300_000 < s <= t]
            values = [a for a in inside if a is not None]
            total, count = got[i]
            assert count == len(inside)
            if not values:
                assert total is None
            elif any(math.isnan(a) for a in values):
                assert math.isnan(total)
            else:
                assert abs(total - sum(values)) < 1e-9
