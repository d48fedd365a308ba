"""Streams replayed from landed files, compared with the batch results."""

import datetime as dt

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from payscreen.operators import alerts, decode, evolve
from payscreen.schema import LAKE_COLUMNS, TOPIC_MESSAGE
from payscreen.session import new_work_dir
from payscreen.sources import lake
from payscreen.sources.topic import read_landed_topic_stream
from payscreen.streaming import jobs

COMPARABLE = [c for c in LAKE_COLUMNS if c not in ("metadata", "processed_at", "processing_date")]


def land_in_chunks(spark, messages, landing, chunks, which=None):
    """Write messages in arrival order as one file per chunk (test staging)."""
    order = Window.orderBy("timestamp", "partition", "offset")
    numbered = messages.withColumn("_chunk", F.ntile(chunks).over(order) - 1)
    for k in (which if which is not None else range(chunks)):
        part = numbered.filter(F.col("_chunk") == k).drop("_chunk")
        part.coalesce(1).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None, query.exception()


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/txn_messages.parquet")


@pytest.fixture(scope="module")
def landed(spark, small):
    work = new_work_dir(spark, "test-stream")
    land_in_chunks(spark, small, f"{work}/landing", 3)
    return work


def _source(spark, landed):
    return read_landed_topic_stream(spark, f"{landed}/landing", max_files_per_trigger=1)


def test_fanout_matches_batch(spark, small, landed):
    work = new_work_dir(spark, "test-fanout")
    running = jobs.start_screening_job(
        spark, _source(spark, landed), f"{work}/lake", f"{work}/store", f"{work}/topic", f"{work}/chk",
        debug_path=f"{work}/console", lake_trigger=None, alert_trigger=None, fan_out="lake")
    running.await_all()
    batch = alerts.score(decode.decode_messages(small, keep=()))
    streamed = lake.read_lake(spark, f"{work}/lake")
    assert streamed.select(*COMPARABLE).exceptAll(batch.select(*COMPARABLE)).count() == 0
    assert batch.select(*COMPARABLE).exceptAll(streamed.select(*COMPARABLE)).count() == 0
    frauds = batch.filter("is_fraud_detected").count()
    assert spark.read.parquet(f"{work}/store").count() == frauds
    assert spark.read.text(f"{work}/topic").count() == frauds
    assert spark.read.parquet(f"{work}/console").count() == small.count()


def test_restart_loses_and_repeats_nothing(spark, small):
    work = new_work_dir(spark, "test-restart")
    landing = f"{work}/landing"
    args = dict(lake_root=f"{work}/lake", alert_store_path=f"{work}/store", alert_topic_path=f"{work}/topic",
                checkpoint_root=f"{work}/chk", lake_trigger=None, alert_trigger=None)
    land_in_chunks(spark, small, landing, 3, which=[0])
    jobs.start_screening_job(spark, read_landed_topic_stream(spark, landing, 1), **args).await_all()
    first = lake.read_lake(spark, f"{work}/lake").count()
    land_in_chunks(spark, small, landing, 3, which=[1, 2])
    jobs.start_screening_job(spark, read_landed_topic_stream(spark, landing, 1), **args).await_all()
    final = lake.read_lake(spark, f"{work}/lake")
    batch = alerts.score(decode.decode_messages(small, keep=()))
    assert 0 < first < small.count()
    assert final.count() == small.count()
    assert final.select(*COMPARABLE).exceptAll(batch.select(*COMPARABLE)).count() == 0


def test_quarantine_partitions_every_message(spark, small, landed):
    work = new_work_dir(spark, "test-quarantine")
    _run(jobs.start_quarantine(_source(spark, landed), f"{work}/out", f"{work}/chk"))
    out = spark.read.parquet(f"{work}/out")
    batch = evolve.with_violations(decode.decode_messages(small, keep=("partition", "offset", "value")))
    rejects = batch.filter(F.size("reasons") > 0).select("partition", "offset", "reasons")
    got = out.filter("status = 'quarantine'").select("partition", "offset", "reasons")
    assert got.exceptAll(rejects).count() == 0 and rejects.exceptAll(got).count() == 0
    assert out.count() == small.count()


def test_card_windows_equal_batch_when_closed(spark, small, landed):
    from payscreen.functions.timecols import event_time
    from payscreen.operators import card_windows as cw

    work = new_work_dir(spark, "test-windows")
    _run(jobs.start_card_windows(_source(spark, landed), f"{work}/out", f"{work}/chk"))
    streamed = spark.read.parquet(f"{work}/out")
    decoded = decode.decode_messages(small).withColumn("transaction_time", event_time(F.col("timestamp")))
    batch = cw.hopping_windows(decoded)
    keys = ["card_last_4", "window_start"]
    joined = streamed.join(batch, keys, "left")
    assert joined.filter(batch["window_transaction_count"].isNull()).count() == 0
    assert streamed.count() > 0
    assert streamed.select(*keys).distinct().count() == streamed.count()


def _messages(spark, rows):
    """Made-up topic rows: (message offset in s, customer, id, event offset in s)."""
    base = dt.datetime(2026, 3, 2, 12, 0)
    t0 = int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    out = []
    for i, (msg_s, customer, tid, event_s) in enumerate(rows):
        payload = ('{"transaction_id": %s, "timestamp": %d, "customer_id": %s, "amount": 1.0}'
                   % ("null" if tid is None else f'"{tid}"', t0 + int(event_s * 1000),
                      "null" if customer is None else f'"{customer}"'))
        out.append(Row(key=None, value=bytearray(payload.encode()), topic="transactions", partition=0, offset=i,
                       timestamp=base + dt.timedelta(seconds=msg_s), timestampType=0))
    return spark.createDataFrame(out, TOPIC_MESSAGE)


def test_stream_velocity_arrival_semantics(spark):
    rows = [(0, "C", "A", 0), (1, "C", "B", 10), (2, "C", "A", 0), (3, "C", "D", 5), (4, "C", "E", 70),
            (5, None, "F", 70), (6, "C", "G", 5)]
    work = new_work_dir(spark, "test-velocity")
    _messages(spark, rows).coalesce(1).write.parquet(f"{work}/landing")
    _run(jobs.start_velocity(read_landed_topic_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/chk"))
    got = {r["offset"]: (r["recent_60s"], r["count_24h"]) for r in spark.read.parquet(f"{work}/out").collect()}
    # B sees A.  The replay of A (event 0 s) sees nothing: B lies ahead of it and A is its own id.
    # D (event 5 s) sees A.  E (event 70 s) sees none in (10 s, 70 s] but A, B and D in 24 h.
    assert got == {0: (0, 0), 1: (1, 1), 2: (0, 0), 3: (1, 1), 4: (0, 3), 5: (None, None), 6: (2, 2)}


def test_stream_replay_memory(spark):
    hour = 3600
    rows = [(0, "C", "A", 0), (hour, "C", "A", 0), (49 * hour, "C", "A", 0), (98 * hour, "C", "A", 0),
            (1, "C", None, 0), (2, "C", None, 0), (3, "C", "B", 0)]
    work = new_work_dir(spark, "test-replay")
    _messages(spark, rows).coalesce(1).write.parquet(f"{work}/landing")
    _run(jobs.start_replay_dedup(read_landed_topic_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/chk"))
    kept = sorted(r["offset"] for r in spark.read.parquet(f"{work}/out").collect())
    assert kept == [0, 3, 4, 5, 6]


def test_card_windows_with_a_late_row(spark):
    # Made-up card payments, each file one micro-batch.
    base = dt.datetime(2026, 3, 2, 10, 0)
    t0 = int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)

    def batch(offset, rows):
        out = []
        for i, (minute, amount) in enumerate(rows):
            payload = '{"transaction_id": "T%d_%d", "timestamp": %d, "card_last_4": "4821", "amount": %s}' % (
                offset, i, t0 + int(minute * 60_000), amount)
            out.append(Row(key=None, value=bytearray(payload.encode()), topic="transactions", partition=0,
                           offset=offset + i, timestamp=base + dt.timedelta(minutes=minute), timestampType=0))
        return spark.createDataFrame(out, TOPIC_MESSAGE)

    work = new_work_dir(spark, "test-late")
    landing = f"{work}/landing"
    batch(0, [(0, 2000.0), (2, 2500.0)]).coalesce(1).write.mode("append").parquet(landing)
    batch(10, [(30, 10.0)]).coalesce(1).write.mode("append").parquet(landing)
    batch(20, [(1, 999.0)]).coalesce(1).write.mode("append").parquet(landing)  # 29 minutes behind: late
    batch(30, [(120, 1.0)]).coalesce(1).write.mode("append").parquet(landing)  # closes earlier windows
    _run(jobs.start_card_windows(read_landed_topic_stream(spark, landing, 1), f"{work}/out", f"{work}/chk"))
    out = {r["window_start"]: (r["window_total_amount"], r["window_transaction_count"])
           for r in spark.read.parquet(f"{work}/out").collect()}
    def at(minute):
        return base + dt.timedelta(minutes=minute)

    # Per window start: (on-time figures, figures with the late row).  Either is allowed.
    bounds = {-3: ((2000.0, 1), (2999.0, 2)), -2: ((4500.0, 2), (5499.0, 3)), -1: ((4500.0, 2), (5499.0, 3)),
              0: ((4500.0, 2), (5499.0, 3)), 1: ((2500.0, 1), (3499.0, 2))}
    for minute, allowed in bounds.items():
        assert out[at(minute)] in allowed
    # Windows without the late row equal the batch figures.
    assert out[at(-4)] == (2000.0, 1) and out[at(2)] == (2500.0, 1) and out[at(30)] == (10.0, 1)
    assert len(out) == len(set(out))


def test_window_enriched_alerts_stream_matches_batch(spark, small, landed):
    from payscreen.functions.timecols import event_time
    from payscreen.operators import card_windows as cw

    work = new_work_dir(spark, "test-enriched")
    _run(jobs.start_window_enriched_alerts(_source(spark, landed), f"{work}/out", f"{work}/chk"))
    streamed = spark.read.parquet(f"{work}/out")
    scored = alerts.score(decode.decode_messages(small))
    documents = alerts.alert_documents(scored, keep=("partition", "offset"))
    windows = cw.hopping_windows(scored.select("card_last_4", "transaction_time", "amount"))
    batch = cw.with_busiest_window(documents, windows, ["partition", "offset"])
    cols = ["partition", "offset", "window_start", "window_total_amount", "window_transaction_count"]
    assert streamed.count() > 0
    # Alerts more than ten minutes behind their event come out without windows, and none of them is missing.
    sent = small.select("partition", "offset", F.col("timestamp").alias("sent"))
    late = batch.join(sent, ["partition", "offset"]).where("sent - INTERVAL 10 MINUTES >= transaction_time")
    late = late.select("partition", "offset")
    assert late.count() > 0
    on_time = streamed.join(late, ["partition", "offset"], "left_anti")
    assert on_time.where("window_start is not null").count() > 0
    assert on_time.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    came_late = streamed.join(late, ["partition", "offset"])
    assert came_late.count() == late.count() == came_late.where("window_start is null").count()
    assert streamed.select("partition", "offset").distinct().count() == streamed.count()


def test_late_alerts_come_out_without_windows(spark):
    # Made-up topic in five micro-batches an hour apart: each has an alert at once and one that is 90 minutes late.
    rows = [(3600 * b + i, "C", f"{b}-{i}", 3600 * b + i - 5400 * i) for b in range(5) for i in range(2)]
    messages = _messages(spark, rows).withColumn("value", F.expr(
        "encode(replace(decode(value, 'UTF-8'), '\"amount\": 1.0', '\"amount\": 9000.0, \"card_last_4\": \"1234\"'), 'UTF-8')"))
    work = new_work_dir(spark, "test-late-alerts")
    for b in range(5):
        messages.where(F.floor(F.col("offset") / 2) == b).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    source = read_landed_topic_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    _run(jobs.start_window_enriched_alerts(source, f"{work}/out", f"{work}/chk"))
    found = sorted((r["offset"], r["window_transaction_count"]) for r in spark.read.parquet(f"{work}/out").collect())
    # The last alert waits for its windows to close.
    assert found == sorted([(2 * b, 1) for b in range(4)] + [(2 * b + 1, None) for b in range(5)])


def test_breaching_windows_stream_subset_of_batch(spark, small, landed):
    from payscreen.functions.timecols import event_time
    from payscreen.operators import card_windows as cw

    work = new_work_dir(spark, "test-breach")
    _run(jobs.start_breaching_windows(_source(spark, landed), f"{work}/out", f"{work}/chk"))
    streamed = spark.read.parquet(f"{work}/out")
    decoded = decode.decode_messages(small).withColumn("transaction_time", event_time(F.col("timestamp")))
    batch = cw.breaching_windows(cw.hopping_windows(decoded)).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0
    assert streamed.count() == streamed.select("card_last_4", "window_start").distinct().count()


def test_windowed_screening_stream_in_arrival_order(spark, small):
    from payscreen.plans.jobs import windowed_scores

    work = new_work_dir(spark, "test-windowed")
    landing = f"{work}/landing"
    # The topic replayed in event-time order, so arrival order and event order agree.
    ordered = decode.decode_messages(small, keep=("key", "value", "topic", "partition", "offset", "timestamp",
                                                  "timestampType"), renames={"timestamp": "message_time"})
    land = small.join(ordered.select("partition", "offset", F.col("timestamp").alias("_event")), ["partition", "offset"])
    land_in_chunks(spark, land.withColumn("timestamp", F.coalesce(F.timestamp_millis("_event"), F.col("timestamp")))
                   .drop("_event"), landing, 3)
    running = jobs.start_windowed_screening(read_landed_topic_stream(spark, landing, 1), f"{work}/lake",
                                            f"{work}/store", f"{work}/chk", trigger=None)
    running.await_all()
    lake_rows = spark.read.parquet(f"{work}/lake")
    assert lake_rows.count() == small.count()
    batch = windowed_scores(decode.decode_messages(small))
    cols = ["partition", "offset", "is_fraud_detected", "fraud_detection_reason", "window_transaction_count"]
    timed = F.col("timestamp").isNotNull() & F.col("card_last_4").isNotNull()
    # Rows sharing card and millisecond see each other in batch but only earlier arrivals on a stream.
    ties = batch.filter(timed).groupBy("card_last_4", "timestamp").count().filter("count > 1").drop("count")
    untied = batch.filter(timed).join(ties, ["card_last_4", "timestamp"], "left_anti").select("partition", "offset")
    got = lake_rows.join(untied, ["partition", "offset"]).select(*cols)
    want = batch.join(untied, ["partition", "offset"]).select(*cols)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    store = spark.read.parquet(f"{work}/store")
    assert store.count() == lake_rows.filter("is_fraud_detected").count()


def test_velocity_history_survives_restart(spark, small):
    whole = new_work_dir(spark, "test-velocity-whole")
    land_in_chunks(spark, small, f"{whole}/landing", 3)
    _run(jobs.start_velocity(read_landed_topic_stream(spark, f"{whole}/landing", 1), f"{whole}/out", f"{whole}/chk"))
    parts = new_work_dir(spark, "test-velocity-restart")
    land_in_chunks(spark, small, f"{parts}/landing", 3, which=[0])
    _run(jobs.start_velocity(read_landed_topic_stream(spark, f"{parts}/landing", 1), f"{parts}/out", f"{parts}/chk"))
    land_in_chunks(spark, small, f"{parts}/landing", 3, which=[1, 2])
    _run(jobs.start_velocity(read_landed_topic_stream(spark, f"{parts}/landing", 1), f"{parts}/out", f"{parts}/chk"))
    a = spark.read.parquet(f"{whole}/out")
    b = spark.read.parquet(f"{parts}/out")
    assert a.count() == small.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_alert_topic_keyed_by_transaction(spark, small, landed):
    from payscreen.streaming import sinks

    work = new_work_dir(spark, "test-keyed-topic")
    scored = jobs.scored_stream(_source(spark, landed))
    _run(sinks.start_alert_topic(scored, f"{work}/topic", f"{work}/chk", None, key_by_transaction=True))
    out = spark.read.parquet(f"{work}/topic")
    assert out.columns == ["key", "value"]
    assert out.filter(F.col("key") != F.get_json_object("value", "$.transaction_id")).count() == 0
    assert out.count() == alerts.score(decode.decode_messages(small, keep=())).filter("is_fraud_detected").count()


def test_late_messages_come_out_of_every_stateful_stream(spark):
    # Five micro-batches an hour apart; in the last three, one message each is two hours behind.
    rows = [(3600 * b + i, "C", f"{b}-{i}", 3600 * b + i) for b in range(5) for i in range(3)]
    rows += [(3600 * b - 7000, "C", f"late-{b}", 3600 * b - 7200) for b in (2, 3, 4)]
    work = new_work_dir(spark, "test-late-state")
    everything = _messages(spark, rows).withColumn("value", F.expr(
        "encode(replace(decode(value, 'UTF-8'), '\"amount\": 1.0', '\"amount\": 9000.0, \"card_last_4\": \"1234\"'), 'UTF-8')"))
    for b in range(5):
        part = everything.where((F.col("offset") >= 3 * b) & (F.col("offset") < 3 * b + 3) | (F.col("offset") == 13 + b) & (b >= 2))
        part.coalesce(1).write.mode("append").parquet(f"{work}/landing")
    source = lambda: read_landed_topic_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    _run(jobs.start_velocity(source(), f"{work}/velocity", f"{work}/c1"))
    _run(jobs.start_replay_dedup(source(), f"{work}/replays", f"{work}/c2"))
    jobs.start_windowed_screening(source(), f"{work}/lake", f"{work}/store", f"{work}/c3", trigger=None).await_all()
    for name in ("velocity", "replays", "lake", "store"):
        found = [r["offset"] for r in spark.read.parquet(f"{work}/{name}").select("offset").collect()]
        assert sorted(found) == list(range(len(rows))), name


def test_debug_view_prints_every_row(spark, capsys):
    work = new_work_dir(spark, "test-debug")
    _messages(spark, [(i, "C", f"id-{i}", i) for i in range(1500)]).coalesce(1).write.parquet(f"{work}/landing")
    scored = jobs.scored_stream(read_landed_topic_stream(spark, f"{work}/landing"))
    from payscreen.streaming import sinks

    _run(sinks.start_debug_view(scored, f"{work}/chk", None, path=f"{work}/shown"))
    shown = spark.read.parquet(f"{work}/shown").drop("batch_id").collect()
    # Executors print in their own processes, so the printing itself is tested here.
    sinks.print_partition(shown)
    printed = capsys.readouterr().out
    assert all(f"id-{i}\t" in printed for i in range(1500)) and len(printed.splitlines()) == 1500
