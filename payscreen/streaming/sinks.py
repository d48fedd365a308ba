"""Streaming outputs: lake, alert store, alert topic and console.

Each output is its own streaming query with its own checkpoint, so each
resumes from where it stopped.  Offline stand-ins are file sinks (Parquet for
the lake and the alert store, text for the alert topic); the real connectors
are chosen with ``fmt``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payscreen import config as C
from payscreen.functions.encoding import alert_json
from payscreen.operators import alerts
from payscreen.schema import LAKE_COLUMNS, LAKE_PARTITION_COLUMNS


def _trigger(writer, interval: str | None):
    """``None`` processes what is available and stops (backfills, tests)."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def start_lake(scored: DataFrame, lake_root: str, checkpoint: str, interval: str | None = C.LAKE_TRIGGER,
               name: str | None = None) -> StreamingQuery:
    """Append every scored row to the date-partitioned Parquet lake."""
    writer = (
        scored.select(*LAKE_COLUMNS).writeStream.format("parquet").outputMode("append")
        .partitionBy(*LAKE_PARTITION_COLUMNS).option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, interval).start(lake_root)


def start_alert_store(scored: DataFrame, path: str, checkpoint: str, interval: str | None = C.ALERT_TRIGGER,
                      fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Append alert documents of rows with a true verdict to the store."""
    writer = (
        alerts.alert_documents(scored).writeStream.format(fmt).outputMode("append")
        .option("checkpointLocation", checkpoint).options(**(options or {}))
    )
    return _trigger(writer, interval).start(path)


def start_alert_topic(scored: DataFrame, path: str, checkpoint: str, interval: str | None = C.ALERT_TRIGGER,
                      fmt: str = "text", topic: str = "fraud_alerts",
                      options: dict[str, str] | None = None, key_by_transaction: bool = False) -> StreamingQuery:
    """Publish alert messages (JSON ``value``) to the alert topic.

    Messages carry no key by default; ``key_by_transaction`` keys them by
    transaction id, so replays of one alert land in one topic partition and a
    compacted topic keeps one message per transaction; offline, keyed messages
    land as Parquet (key, value) because a text folder holds one column.
    """
    documents = alerts.alert_documents(scored)
    messages = alerts.alert_messages(documents)
    if key_by_transaction:
        messages = documents.select(F.col("transaction_id").alias("key"), alert_json().alias("value"))
        fmt = fmt if fmt == "kafka" else "parquet"
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.options(**(options or {}))
    if fmt == "kafka":
        return _trigger(writer.format("kafka").option("topic", topic), interval).start()
    return _trigger(writer.format(fmt), interval).start(path)


def print_partition(rows: Iterable[Row]) -> None:
    """Print rows tab-separated."""
    for row in rows:
        print(*row, sep="\t", flush=True)


def print_rows(frame: DataFrame) -> None:
    """Print every row where it is, so the rows are found in the output of the executors."""
    frame.foreachPartition(print_partition)


def start_debug_view(scored: DataFrame, checkpoint: str, interval: str | None = C.ALERT_TRIGGER,
                     path: str | None = None) -> StreamingQuery:
    """Print id, customer, amount, verdict and reason of every row, untruncated.

    With ``path`` the rows also land in a Parquet folder per micro-batch, so the
    printed view can be checked afterwards; a repeated micro-batch replaces its own.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        if path is not None:
            batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        print_rows(batch)

    writer = alerts.debug_view(scored).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(show), interval).start()
