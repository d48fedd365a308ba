"""Cases of alerts against a plain loop over hand-made alerts."""

from datetime import datetime, timedelta, timezone

from payscreen.plans import alert_jobs

START = datetime(2026, 2, 10, 23, 50, tzinfo=timezone.utc)
STORED = "_id string, transaction_id string, transaction_time timestamp, customer_id string, amount double, " \
    "fraud_reason string, processed_at timestamp"
SENT = "timestamp timestamp, partition int, offset long, transaction_id string, transaction_time timestamp, " \
    "customer_id string, amount double, fraud_reason string"


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_cases_of_both_outputs(spark, tmp_path):
    # Made-up alerts: seconds after the start, customer, amount and reason.
    plain = [(0, "a", 1.0, "x"), (299.999, "a", None, "y"), (599.998, "a", 2.0, "x"), (899.998, "a", 4.0, None),
             (5000, "a", None, None), (10, "b", 3.0, "z"), (10, "b", 3.0, "z"), (310, "b", 5.0, "z")]
    stored = [(f"d{i}", f"t{i}", at(s), c, m, r, START) for i, (s, c, m, r) in enumerate(plain) if i % 2]
    stored += [("later", "t1", at(90_000), "a", 99.0, "late copy", at(1)), ("n", None, at(0), "a", 7.0, "x", START),
               ("o", "t90", None, "a", 7.0, "x", START), ("p", "t91", at(0), None, 7.0, "x", START)]
    sent = [(at(i), 0, i, f"t{i}", at(s), c, m, r) for i, (s, c, m, r) in enumerate(plain)]
    sent += [(at(50), 0, 50 + i, f"t{i}", at(70_000), "a", 50.0, "resent") for i in range(3)]
    sent += [(at(60), 0, 60 + i, None, None, None, None, None) for i in range(2)]
    rest = str(tmp_path / "without_case")
    found = alert_jobs.open_alert_cases(spark.createDataFrame(stored, STORED), spark.createDataFrame(sent, SENT), rest)
    expected = []
    for customer in "ab":
        own, last = sorted((r for r in plain if r[1] == customer), key=lambda r: r[0]), None
        for seconds, _, amount, reason in own:
            if last is None or round(seconds - last, 3) >= 300:
                expected.append([customer, seconds, seconds, 0, None, set()])
            case, last = expected[-1], seconds
            case[2], case[3] = seconds, case[3] + 1
            case[4] = case[4] if amount is None else (case[4] or 0) + amount
            case[5] |= {reason} - {None}
    assert len(expected) == 5
    got = sorted((r["customer_id"], r["case_start"].timestamp(), r["case_end"].timestamp(), *r[3:]) for r in found.collect())
    assert got == [(c, at(s).timestamp(), at(e).timestamp(), n, t, sorted(r)) for c, s, e, n, t, r in expected]
    assert spark.read.parquet(rest).count() == 5


def test_no_alerts(spark, tmp_path):
    empty = spark.createDataFrame([], STORED), spark.createDataFrame([], SENT)
    assert alert_jobs.open_alert_cases(*empty, str(tmp_path / "without_case")).count() == 0
