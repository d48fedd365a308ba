"""The store that holds one document per id."""

import glob

import pytest
from pyspark.sql import functions as F

from payscreen.operators import alerts, decode
from payscreen.operators.dedup import latest_per_key
from payscreen.schema import ALERT_DOCUMENT_COLUMNS
from payscreen.session import new_work_dir
from payscreen.sources import document_store
from payscreen.sources.topic import read_landed_topic, read_landed_topic_stream
from payscreen.streaming import jobs

SCHEMA = "id string, at long, text string"


def _store(spark, path):
    empty = spark.createDataFrame([], SCHEMA)
    return sorted(map(tuple, document_store.read_documents(spark, path, empty.schema).collect()), key=str)


def _upsert(spark, path, rows, **options):
    document_store.upsert_documents(spark, path, spark.createDataFrame(rows, SCHEMA), "id", ["at"], ["at"], **options)


def test_latest_document_stays(spark):
    path = new_work_dir(spark, "test-store")
    assert _store(spark, path) == []
    _upsert(spark, path, [], buckets=4)
    assert _store(spark, path) == []
    first = [("a", 1, "x"), ("a", 3, "y"), ("b", 1, "z"), (None, 1, "p"), (None, 2, "q")]
    _upsert(spark, path, first, buckets=4)
    whole = sorted([("a", 3, "y"), ("b", 1, "z"), (None, 1, "p"), (None, 2, "q")], key=str)
    assert _store(spark, path) == whole
    _upsert(spark, path, first, buckets=9)
    assert _store(spark, path) == whole
    _upsert(spark, path, [("a", 2, "late"), ("b", 5, "new"), ("c", 1, "c")])
    assert _store(spark, path) == sorted([("a", 3, "y"), ("b", 5, "new"), ("c", 1, "c"), (None, 1, "p"), (None, 2, "q")], key=str)


def test_an_upsert_that_stops_half_way_changes_nothing(spark, monkeypatch):
    path = new_work_dir(spark, "test-store-stopped")
    _upsert(spark, path, [("a", 1, "x")])
    newest = document_store._newest
    with monkeypatch.context() as broken:
        # Without a version number the upsert fails after it has written the documents.
        broken.setattr(document_store, "_newest", lambda *given: (None, *newest(*given)[1:]))
        with pytest.raises(TypeError):
            _upsert(spark, path, [("a", 2, "y")])
    assert len(glob.glob(f"{path}/documents/*")) == 2
    assert _store(spark, path) == [("a", 1, "x")]
    _upsert(spark, path, [("a", 2, "y")])
    assert _store(spark, path) == [("a", 2, "y")]


def test_streamed_alerts_with_restart_and_replays(spark, sf0001):
    work = new_work_dir(spark, "test-alert-store")
    messages = read_landed_topic(spark, f"{sf0001}/txn_messages.parquet")

    def run(part):
        part.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        source = read_landed_topic_stream(spark, f"{work}/landing", 1)
        query = jobs.start_alert_upsert(source, f"{work}/store", f"{work}/checkpoint", trigger=None, buckets=8)
        query.awaitTermination()
        assert query.exception() is None

    run(messages.where("offset % 2 = 0"))
    run(messages.where("offset % 2 = 1"))
    run(messages.where("offset % 3 = 0"))
    rows = decode.decode_messages(messages, keep=("timestamp", "partition", "offset"), renames={"timestamp": "message_time"})
    documents = alerts.alert_documents(alerts.score(rows), keep=("message_time", "partition", "offset"))
    columns = [c for c in ALERT_DOCUMENT_COLUMNS if c != "processed_at"]
    expected = latest_per_key(documents, "transaction_id", ["message_time", "partition", "offset"], ["partition", "offset"]).select(*columns)
    stored = jobs.read_upserted(spark, f"{work}/store").select(*columns)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).count() == 0
    assert stored.groupBy("transaction_id").count().where(F.col("transaction_id").isNotNull() & (F.col("count") > 1)).count() == 0
    assert len(glob.glob(f"{work}/store/versions/version=*")) == 3
