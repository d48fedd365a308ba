"""The curated transaction table and the jobs on top of it."""

from __future__ import annotations

import glob
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from payscreen.plans import curated, queries
from payscreen.schema import TRANSACTION_V2
from tests.conftest import message_rows


def payload(transaction_id, timestamp=1_772_400_000_000, **changes):
    """A valid V1 transaction, made up for the test."""
    return {
        "transaction_id": transaction_id, "timestamp": timestamp, "amount": 10.0, "currency": "USD", "merchant_id": "M1",
        "merchant_category": "RETAIL", "customer_id": "C1", "card_type": "CREDIT", "card_last_4": "1111",
        "location": {"country": "US", "city": "X", "latitude": 1.0, "longitude": 2.0}, "transaction_type": "PURCHASE",
        "is_online": False, "customer_profile": {"age": 30, "account_age_days": 5, "average_transaction_amount": 9.0}, "metadata": {},
    } | changes


def archive(spark, payloads):
    return spark.createDataFrame([(json.dumps(p),) for p in payloads], "j string").select(
        F.from_json("j", TRANSACTION_V2).alias("r")).select("r.*")


def test_each_transaction_once_with_the_archive_first(spark, tmp_path):
    history = archive(spark, [payload("a", amount=1.0), payload("a", amount=1.0), payload("bad", card_type="GIFT"), payload("old")])
    sent = [
        payload("a", amount=2.0),                       # the archive has it
        payload("bad", amount=3.0),                     # valid here, rejected there
        payload("b", merchant_id=None), payload("b", amount=4.0), payload("b", amount=5.0),  # the first valid one stands
        payload("c", currency=None, is_fraud=True, fraud_reason="unusual_amount"),
    ]

    def run(name, payloads):
        messages = message_rows(spark, [*map(json.dumps, payloads), "{broken", None])
        clean, rejects = curated.curated_transactions_job(spark, history, messages, f"{tmp_path}/{name}", f"{tmp_path}/{name}-rejects")
        return {r["transaction_id"]: r for r in clean.collect()}, rejects.collect(), clean.count()

    rows, rejects, count = run("once", sent)
    assert count == 5
    assert {i: (r["source"], r["amount"]) for i, r in rows.items()} == {
        "a": ("archive", 1.0), "old": ("archive", 10.0), "bad": ("topic", 3.0), "b": ("topic", 4.0), "c": ("topic", 10.0)}
    assert (rows["c"]["currency"], rows["c"]["is_fraud"], rows["b"]["fraud_reason"]) == ("USD", True, "none")
    assert (rows["a"]["year"], rows["a"]["month"], rows["a"]["day"]) == (2026, 3, 1)
    assert sorted((r["source"], *r["reasons"]) for r in rejects) == [
        ("archive", "card_type"), ("topic", "merchant_id"), ("topic", "value"), ("topic", "value")]
    again, _, count = run("again", sent + [dict(p, amount=99.0) for p in sent])
    assert again == rows and count == 5


def test_only_rejects_are_stored_with_their_payload(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(curated, "new_work_dir", lambda *_: f"{tmp_path}/checked")
    messages = message_rows(spark, [json.dumps(payload("a")), json.dumps(payload("b", card_type="GIFT")), "{broken"])
    _, rejects = curated.curated_transactions_job(spark, archive(spark, [payload("old")]), messages, f"{tmp_path}/clean", f"{tmp_path}/rejects")
    stored = spark.read.parquet(f"{tmp_path}/checked").where("value is not null")
    assert stored.count() == stored.where(F.size("reasons") > 0).count() == rejects.where("value is not null").count() == 2


def distance(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, place)) for place in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_impossible_travel_equals_a_plain_loop(spark):
    draw = random.Random(4)
    places = [(0.0, 0.0), (0.0, 1.0), (48.1, 11.6), (-33.9, 151.2), (91.0, 0.0), (None, 5.0), (float("nan"), 1.0)]
    rows = []
    for i in range(400):
        time = draw.choice([0, 5, draw.randint(0, 3 * 86_400_000), draw.randint(0, 900) * 86_400_000])
        rows.append((f"t{draw.random()}", draw.choice("abc"), time, draw.random() < 0.2, draw.choice(places)))
    frame = spark.createDataFrame(
        rows, "transaction_id string, customer_id string, timestamp long, is_online boolean, location struct<latitude:double,longitude:double>")
    expected = {}
    for customer in "abc":
        own = sorted((t, i, p) for i, c, t, online, p in rows if c == customer and not online and p in places[:4])
        for (t0, i0, p0), (t1, i1, p1) in zip(own, own[1:]):
            if distance(p0, p1) > (t1 - t0) / 4000:
                expected[i1] = (i0, t1 - t0, distance(p0, p1))
    got = {r["transaction_id"]: (r["previous_transaction_id"], r["elapsed_ms"], r["distance_km"]) for r in curated.impossible_travel(frame).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[i][:2] == e[:2] and got[i][2] == pytest.approx(e[2]) for i, e in expected.items())


def test_behaviour_anomalies_equal_a_plain_loop(spark):
    draw = random.Random(12)
    rows = []
    for customer in ("a", "b", "c"):
        for _ in range(150):
            amount = draw.choice([draw.lognormvariate(3, 0.4)] * 40 + [400.0, 900.0, -5.0, 0.0, None])
            rows.append((f"t{draw.random()}", customer, draw.choice([0, draw.randint(0, 20) * 86_400_000, draw.randint(0, 10**9)]), amount))
    rows += [(f"same{i:02}", "d", i, 10.0) for i in range(12)] + [("last", "d", 99, 14.5), ("under", "d", 98, 13.4)]
    expected = {}
    for customer in "abcd":
        logs = []
        for time, i, amount in sorted((t, i, x) for i, c, t, x in rows if c == customer and x and x > 0):
            if len(logs) >= 10:
                mean = sum(logs) / len(logs)
                deviation = max(0.1, math.sqrt(sum((x - mean) ** 2 for x in logs) / len(logs)))
                if amount > math.exp(mean + 3 * deviation):
                    expected[i] = (len(logs), math.exp(mean), math.exp(mean + 3 * deviation))
            logs.append(math.log(amount))
    frame = spark.createDataFrame(rows, "transaction_id string, customer_id string, timestamp long, amount double")
    got = {r["transaction_id"]: (r["n_earlier"], r["typical_amount"], r["limit_amount"]) for r in curated.behaviour_anomalies(frame).collect()}
    assert len(expected) > 5 and "last" in expected and "under" not in expected
    assert got.keys() == expected.keys()
    assert all(got[i] == pytest.approx(expected[i]) for i in expected)
