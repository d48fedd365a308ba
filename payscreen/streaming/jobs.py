"""Streaming jobs: the live screening job, its fan-out, and stateful streams.

Every job takes a streaming DataFrame of topic messages (Kafka or landed
files) and output locations, starts its queries and returns them.  ``trigger``
of ``None`` processes what is available and stops, for backfills and tests;
otherwise it is a processing-time interval.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from payscreen import config as C
from payscreen.functions import money
from payscreen.functions.timecols import event_time
from payscreen.operators import alerts, card_windows, decode, evolve, reports, rules
from payscreen.operators.lookback import running_totals
from payscreen.schema import ALERT_DOCUMENT_COLUMNS, ALERT_DOCUMENT_SCHEMA, LAKE_COLUMNS, LAKE_PARTITION_COLUMNS, V2_COLUMNS
from payscreen.session import ship_package
from payscreen.sources import document_store
from payscreen.sources.lake import LAKE_SCHEMA
from payscreen.streaming import sinks, state
from payscreen.streaming.state import ARRIVAL


def scored_stream(messages: DataFrame, threshold: float = C.AMOUNT_THRESHOLD) -> DataFrame:
    """Decode and score a message stream; processed_at is the micro-batch time."""
    return alerts.score(decode.decode_messages(messages, keep=()), threshold)


@dataclass
class ScreeningQueries:
    """The running outputs of one screening job."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)

    def await_all(self) -> None:
        """Wait for every query (for triggers that stop on their own)."""
        for q in self.queries.values():
            q.awaitTermination()
        self.raise_failures()

    def raise_failures(self) -> None:
        for name, q in self.queries.items():
            if q.exception() is not None:
                raise RuntimeError(f"output {name} failed: {q.exception()}")

    def watch(self, poll_seconds: float = 5.0) -> None:
        """Block while all outputs run; when any stops, stop the rest and raise.

        Unlike awaiting the lake alone, a stopped alert output is never left
        unnoticed while the job carries on.
        """
        while all(q.isActive for q in self.queries.values()):
            time.sleep(poll_seconds)
        stopped = [n for n, q in self.queries.items() if not q.isActive]
        for q in self.queries.values():
            if q.isActive:
                q.stop()
        self.raise_failures()
        raise RuntimeError(f"screening outputs stopped: {', '.join(stopped)}")

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()


def start_screening_job(spark: SparkSession, messages: DataFrame, lake_root: str, alert_store_path: str,
                        alert_topic_path: str, checkpoint_root: str, debug_path: str | None = None,
                        threshold: float = C.AMOUNT_THRESHOLD, lake_trigger: str | None = C.LAKE_TRIGGER,
                        alert_trigger: str | None = C.ALERT_TRIGGER, fan_out: str = "source",
                        store_format: str = "parquet", store_options: dict[str, str] | None = None,
                        topic_format: str = "text", topic_options: dict[str, str] | None = None) -> ScreeningQueries:
    """Start the four outputs of the live job, each with its own checkpoint.

    ``fan_out="source"``: every output reads and scores the topic itself
    (lowest alert latency).  ``fan_out="lake"``: the topic is decoded and
    scored once into the lake, and the alert and debug outputs stream the
    lake's committed files; each output still resumes on its own.  With
    stopping triggers the lake is finished before the others start.

    The formats and options of the alert store and the alert topic name their
    connectors, such as ``topic_format="kafka"`` with the broker in its options.
    """
    jobs = ScreeningQueries()
    scored = scored_stream(messages, threshold)
    jobs.queries["lake"] = sinks.start_lake(scored, lake_root, f"{checkpoint_root}/lake", lake_trigger)
    if fan_out == "lake":
        if lake_trigger is None:
            jobs.queries["lake"].awaitTermination()
        else:
            _ensure_dir(spark, lake_root)
        downstream = spark.readStream.schema(LAKE_SCHEMA).format("parquet").load(lake_root)
    else:
        downstream = scored
    jobs.queries["alert_documents"] = sinks.start_alert_store(
        downstream, alert_store_path, f"{checkpoint_root}/alert_documents", alert_trigger,
        fmt=store_format, options=store_options)
    jobs.queries["alert_messages"] = sinks.start_alert_topic(
        downstream, alert_topic_path, f"{checkpoint_root}/alert_messages", alert_trigger,
        fmt=topic_format, options=topic_options)
    jobs.queries["console"] = sinks.start_debug_view(
        downstream, f"{checkpoint_root}/console", alert_trigger, path=debug_path)
    return jobs


def _ensure_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def start_decode(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Decode every streamed payload into typed columns (bad rows kept)."""
    decoded = decode.decode_messages(messages)
    writer = decoded.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return sinks._trigger(writer, trigger).start(path)


def start_quarantine(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Check streamed payloads; valid rows (upgraded to V2) and rejects (with
    raw value and reasons) land in one exactly-once file sink, partitioned by
    ``status`` into ``valid`` and ``quarantine``."""
    checked = evolve.with_violations(decode.decode_messages(messages, keep=("partition", "offset", "value")))
    ok = F.size("reasons") == 0
    upgraded = checked.withColumns(
        {c: F.when(ok, expr).otherwise(F.col(c)) for c, expr in evolve.upgrade_columns().items()})
    out = upgraded.select(
        "partition", "offset", *V2_COLUMNS,
        F.when(ok, F.lit(None).cast("binary")).otherwise(F.col("value")).alias("value"),
        "reasons",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"),
    )
    writer = (out.writeStream.format("parquet").outputMode("append").partitionBy("status")
              .option("checkpointLocation", checkpoint))
    return sinks._trigger(writer, trigger).start(path)


def card_window_stream(messages: DataFrame, lateness: str = C.ALLOWED_LATENESS) -> DataFrame:
    """Sliding card windows of a message stream under a watermark (append mode emits each once, when final)."""
    decoded = decode.decode_messages(messages, keep=()).select(
        "card_last_4", "amount", event_time(F.col("timestamp")).alias("transaction_time"))
    kept = decoded.filter(F.col("card_last_4").isNotNull() & F.col("transaction_time").isNotNull())
    parts = money.amount_parts(F.col("amount"))
    windows = kept.withWatermark("transaction_time", lateness).groupBy(
        "card_last_4", F.window("transaction_time", C.CARD_WINDOW_DURATION, C.CARD_WINDOW_SLIDE).alias("w")
    ).agg(*[F.sum(v).alias(k) for k, v in parts.items()], F.count(F.lit(1)).alias("_c"))
    args = [F.col(k) for k in money.PARTS]
    return windows.select(
        "card_last_4", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        money.total_from_parts(*args).alias("window_total_amount"),
        F.col("_c").alias("window_transaction_count"),
        money.mean_from_parts(*args).alias("window_avg_amount"),
    )


def start_card_windows(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                       lateness: str = C.ALLOWED_LATENESS) -> StreamingQuery:
    """Sliding card windows, each emitted once when the watermark closes it."""
    writer = card_window_stream(messages, lateness).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint)
    return sinks._trigger(writer, trigger).start(path)


def start_breaching_windows(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                            lateness: str = C.ALLOWED_LATENESS) -> StreamingQuery:
    """Card-window alerts on the stream: final windows over the amount limit or at the count limit."""
    breaches = card_windows.breaching_windows(card_window_stream(messages, lateness)).select(
        "card_last_4", "window_start", "window_end", "window_total_amount", "window_transaction_count",
        "breach_reason")
    writer = breaches.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return sinks._trigger(writer, trigger).start(path)


def start_window_enriched_alerts(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                                 lateness: str = C.ALLOWED_LATENESS, lag: str = "1 minute",
                                 threshold: float = C.AMOUNT_THRESHOLD) -> StreamingQuery:
    """Alerts carrying the busiest sliding card window they belong to, on the stream.

    Three chained stateful operators under one watermark: the sliding card
    windows (emitted when final), a stream-stream join of each alert's five
    candidate windows with them, and a reduction to the busiest window per
    alert (highest total, earliest start).  An alert is emitted once all its
    windows are final.

    The watermark would drop an alert that comes later than ``lateness`` after
    its event.  Its message time shows that, so such alerts pass by the
    windows, like those without card or event time or with an event after
    their message: they come out at once, with NULL window columns.  Partitions
    may trail each other by up to ``lag`` of message time.
    """
    scored = alerts.score(_arrivals(messages), threshold)
    event, sent = F.col("transaction_time"), F.col("message_time")
    windowed = F.coalesce(F.col("card_last_4").isNotNull() & (event <= sent), F.lit(False))
    on_time = windowed & (event > sent - F.expr(f"INTERVAL {lateness}"))
    timely = scored.filter(windowed).withWatermark("transaction_time", f"{lateness} {lag}")
    parts = money.amount_parts(F.col("amount"))
    windows = timely.groupBy(
        F.col("card_last_4").alias("_w_card"), F.window("transaction_time", C.CARD_WINDOW_DURATION,
                                                         C.CARD_WINDOW_SLIDE).alias("_w")
    ).agg(*[F.sum(v).alias(k) for k, v in parts.items()], F.count(F.lit(1)).alias("_w_count"))
    args = [F.col(k) for k in money.PARTS]
    windows = windows.select("_w_card", "_w", money.total_from_parts(*args).alias("_w_total"), "_w_count")
    documents = alerts.alert_documents(timely.filter(on_time), keep=("partition", "offset"))
    doc_columns = documents.columns
    step = F.expr("INTERVAL 1 MINUTES")
    first = F.date_trunc("minute", "transaction_time")
    candidates = documents.withColumn("_c_start", F.explode(F.sequence(first - step * 4, first, step)))
    joined = candidates.join(
        windows,
        (F.col("card_last_4") == F.col("_w_card")) & (F.col("_c_start") == F.col("_w.start"))
        & (F.col("transaction_time") >= F.col("_w.start")) & (F.col("transaction_time") < F.col("_w.end")),
    )
    best = joined.groupBy("partition", "offset", "transaction_time").agg(
        F.first(F.struct(*[c for c in doc_columns if c not in ("partition", "offset", "transaction_time")])).alias("_d"),
        F.max_by(F.struct(F.col("_w.start").alias("window_start"), F.col("_w_total").alias("window_total_amount"),
                          F.col("_w_count").alias("window_transaction_count")),
                 F.struct("_w_total", -F.unix_micros("_w.start"))).alias("_b"),
    )
    enriched = best.select(
        *[F.col(c) if c in ("partition", "offset", "transaction_time") else F.col(f"_d.{c}").alias(c)
          for c in doc_columns],
        "_b.window_start", "_b.window_total_amount", "_b.window_transaction_count",
    )
    passed_by = alerts.alert_documents(scored.filter(~on_time), keep=("partition", "offset")).select(
        *doc_columns, F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("double").alias("window_total_amount"),
        F.lit(None).cast("bigint").alias("window_transaction_count"),
    )
    writer = enriched.unionByName(passed_by).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint)
    return sinks._trigger(writer, trigger).start(path)


def start_windowed_screening(messages: DataFrame, lake_root: str, alert_store_path: str, checkpoint_root: str,
                             trigger: str | None = C.ALERT_TRIGGER,
                             threshold: float = C.AMOUNT_THRESHOLD, card_buckets: int = 256) -> ScreeningQueries:
    """The documented screening job on the stream: live verdict OR card-window rules.

    Each message gets its card's trailing 5-minute figures over the card's
    messages that arrived up to and including it (keyed state per card hash
    bucket), the window reason (amount rule first) and the combined verdict.
    One query writes every screened row to a date-partitioned lake that also
    carries the window figures (exactly once); a second streams that lake's
    committed files into alert documents with window figures.
    """
    spark = messages.sparkSession
    ship_package(spark)
    rows = alerts.score(_arrivals(messages), threshold).withColumn(
        "_amount_null", F.col("amount").isNull())
    keyed = F.col("card_last_4").isNotNull() & F.col("timestamp").isNotNull()
    carried = ["message_ms", "partition", "offset", *LAKE_COLUMNS]
    input_cols = [*carried, "_amount_null"]
    out_schema = T.StructType(
        [rows.schema[c] for c in carried]
        + [T.StructField("window_total_amount", T.DoubleType()),
           T.StructField("window_transaction_count", T.LongType()),
           T.StructField("window_avg_amount", T.DoubleType()),
           T.StructField("_total_is_nan", T.BooleanType())])
    figured = rows.filter(keyed).select(*input_cols).withColumn(
        "_bucket", F.pmod(F.xxhash64("card_last_4"), F.lit(card_buckets))).groupBy("_bucket").applyInPandasWithState(
        state.card_trailing(out_schema), out_schema, state.TRAILING_STATE, "append", GroupStateTimeout.NoTimeout)
    nan = F.lit(float("nan"))
    figured = figured.withColumns({
        "window_total_amount": F.when(F.col("_total_is_nan"), nan).otherwise(F.col("window_total_amount")),
        "window_avg_amount": F.when(F.col("_total_is_nan"), nan).otherwise(F.col("window_avg_amount")),
    }).drop("_total_is_nan")
    unkeyed = rows.filter(~keyed).select(
        *carried, F.lit(None).cast("double").alias("window_total_amount"),
        F.lit(None).cast("bigint").alias("window_transaction_count"),
        F.lit(None).cast("double").alias("window_avg_amount"))
    reason = rules.window_reason(F.col("window_total_amount"), F.col("window_transaction_count"))
    screened = figured.unionByName(unkeyed).withColumn("_window_reason", reason).withColumns({
        "is_fraud_detected": F.col("is_fraud_detected") | (F.col("_window_reason") != "none"),
        "fraud_detection_reason": F.when(F.col("_window_reason") != "none", F.col("_window_reason")).otherwise(
            F.col("fraud_detection_reason")),
    }).drop("_window_reason")
    jobs = ScreeningQueries()
    writer = (screened.writeStream.format("parquet").outputMode("append").partitionBy(*LAKE_PARTITION_COLUMNS)
              .option("checkpointLocation", f"{checkpoint_root}/lake"))
    jobs.queries["lake"] = sinks._trigger(writer, trigger).start(lake_root)
    if trigger is None:
        jobs.queries["lake"].awaitTermination()
    else:
        _ensure_dir(spark, lake_root)
    lake_rows = spark.readStream.schema(_screened_schema(out_schema)).format("parquet").load(lake_root)
    documents = alerts.alert_documents(lake_rows, keep=("partition", "offset"),
                                       extra=("window_total_amount", "window_transaction_count"))
    store = documents.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{checkpoint_root}/alert_documents")
    jobs.queries["alert_documents"] = sinks._trigger(store, trigger).start(alert_store_path)
    return jobs


def _screened_schema(out_schema: T.StructType) -> T.StructType:
    """The windowed lake's schema as a file source reads it (partition columns last)."""
    fields = [f for f in out_schema.fields if f.name not in (*LAKE_PARTITION_COLUMNS, "_total_is_nan")]
    return T.StructType(fields + [T.StructField(c, T.IntegerType()) for c in LAKE_PARTITION_COLUMNS])


def _arrivals(messages: DataFrame) -> DataFrame:
    return decode.decode_messages(messages, keep=("timestamp", "partition", "offset"),
                                  renames={"timestamp": "message_time"}).withColumn(
        "message_ms", F.unix_millis("message_time"))


def start_velocity(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                   customer_buckets: int = 256) -> StreamingQuery:
    """Per-customer 60-second and 24-hour earlier-arrival counts from checkpointed state.

    Customers are spread over ``customer_buckets`` hash buckets of keyed
    state; size it so one bucket's last day of arrivals stays small.
    """
    ship_package(messages.sparkSession)
    rows = _arrivals(messages)
    keyed = rows.filter(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "message_ms", "partition", "offset", "transaction_id", "customer_id", "timestamp")
    counted = keyed.withColumn("_bucket", F.pmod(F.xxhash64("customer_id"), F.lit(customer_buckets))).groupBy(
        "_bucket").applyInPandasWithState(
        state.customer_history(), state.VELOCITY_OUTPUT, state.VELOCITY_STATE, "append",
        GroupStateTimeout.NoTimeout)
    unkeyed = rows.filter(F.col("customer_id").isNull() | F.col("timestamp").isNull()).select(
        "partition", "offset", "transaction_id", "customer_id", F.lit(None).cast("int").alias("recent_60s"),
        F.lit(None).cast("int").alias("count_24h"), F.lit(None).cast("boolean").alias("velocity_flag"))
    writer = counted.unionByName(unkeyed).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint)
    return sinks._trigger(writer, trigger).start(path)


def start_replay_dedup(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                       memory_ms: int = C.REPLAY_MEMORY_MS, id_buckets: int = 256) -> StreamingQuery:
    """Drop replays of an id seen within ``memory_ms`` of message time; NULL ids pass.

    Seen ids are kept in ``id_buckets`` hash buckets of keyed state; size it
    so that one bucket's ids within the memory window stay in the tens of
    thousands (the window's distinct ids divided by the bucket count).
    """
    ship_package(messages.sparkSession)
    rows = _arrivals(messages).select("message_time", "message_ms", "partition", "offset", "transaction_id")
    named = rows.filter(F.col("transaction_id").isNotNull()).withColumn(
        "_bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(id_buckets)))
    kept = named.groupBy("_bucket").applyInPandasWithState(
        state.replay_memory(memory_ms), state.REPLAY_OUTPUT, state.REPLAY_STATE, "append",
        GroupStateTimeout.NoTimeout)
    passed = kept.unionByName(rows.filter(F.col("transaction_id").isNull()).select(
        "partition", "offset", "transaction_id"))
    writer = passed.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return sinks._trigger(writer, trigger).start(path)


def start_snapshot_log(result: DataFrame, path: str, checkpoint: str, output_mode: str,
                       trigger: str | None = None) -> StreamingQuery:
    """Append each micro-batch's changed aggregate rows, tagged with the batch id.

    The table is an append-only log; the current value of a key is its row
    with the largest ``_batch`` (see :func:`latest_snapshot`).  A retried
    batch only repeats identical rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks._trigger(writer, trigger).start()


def latest_snapshot(spark: SparkSession, path: str, key: list[str] | None = None) -> DataFrame:
    """Current rows of a snapshot log: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    columns = [c for c in log.columns if c != "_batch"]
    if not key:
        top = log.agg(F.max("_batch").alias("_top"))
        return log.join(top, log["_batch"] == top["_top"]).select(*columns).dropDuplicates()
    rest = [c for c in columns if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("_batch")).alias("_row"))
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest])


def start_fraud_summary(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the topic's message, V2 and fraud counts and the V2 fraud rate current."""
    versioned = decode.decode_with_version(messages, keep=())
    return start_snapshot_log(reports.fraud_rate_summary(versioned), path, checkpoint, "complete", trigger)


def start_version_rollout(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep per-event-day V1, V2 and unknown message counts current."""
    versioned = decode.decode_with_version(messages, keep=())
    return start_snapshot_log(reports.version_rollout_daily(versioned), path, checkpoint, "update", trigger)


def start_progress_counts(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str,
                          trigger: str | None = None, every: int = 10) -> StreamingQuery:
    """Report cumulative message and V2-fraud counts after every ``every`` messages.

    Each micro-batch is ordered by arrival and numbered on from the totals of
    the batches before it, which are kept in a small totals log next to the
    report.  Batches must arrive in arrival order, as a topic delivers them.
    """
    totals_path = f"{path}/_totals"
    report_path = f"{path}/report"

    def write(batch: DataFrame, batch_id: int) -> None:
        fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(totals_path)
        fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        sent, frauds = 0, 0
        if fs.exists(fs_path):
            prior = spark.read.parquet(totals_path).filter(F.col("_batch") < batch_id)
            last = prior.orderBy(F.col("_batch").desc()).limit(1).collect()
            if last:
                sent, frauds = last[0]["messages"], last[0]["frauds"]
        versioned = decode.decode_with_version(batch, keep=("timestamp", "partition", "offset"),
                                               renames={"timestamp": "message_time"})
        fraud = F.when((F.col("schema_version") == "V2") & F.coalesce(F.col("is_fraud"), F.lit(False)), 1).otherwise(0)
        slim = versioned.select(
            (F.unix_micros("message_time") / 1000).cast("bigint").alias("_mt"),
            F.struct(F.unix_micros("message_time").alias("u"), "partition", "offset").alias("_tie"),
            fraud.alias("_f")).persist()
        numbered = running_totals(slim, F.col("_mt"), F.col("_tie"), {"frauds": F.col("_f")})
        report = numbered.select((F.col("_position") + F.lit(sent)).alias("messages_sent"),
                                 (F.col("frauds") + F.lit(frauds)).alias("frauds"))
        report.filter(F.col("messages_sent") % every == 0).select(
            F.col("messages_sent").cast("bigint"), F.col("frauds").cast("bigint"),
            F.lit(batch_id).cast("bigint").alias("_batch")).write.mode("append").parquet(report_path)
        batch_totals = slim.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_f"), F.lit(0)).alias("f"))
        batch_totals.select((F.col("n") + F.lit(sent)).cast("bigint").alias("messages"),
                            (F.col("f") + F.lit(frauds)).cast("bigint").alias("frauds"),
                            F.lit(batch_id).cast("bigint").alias("_batch")).write.mode("append").parquet(totals_path)
        slim.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks._trigger(writer, trigger).start()


def read_progress_report(spark: SparkSession, path: str) -> DataFrame:
    """The progress rows reported so far (a retried batch's repeats removed)."""
    return spark.read.parquet(f"{path}/report").select("messages_sent", "frauds").distinct()


def start_alert_upsert(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = C.ALERT_TRIGGER,
                       threshold: float = C.AMOUNT_THRESHOLD, buckets: int = 64) -> StreamingQuery:
    """Keep a store with one alert document per transaction id, the latest-arriving, and every alert without an id.

    A micro-batch writes only the id buckets it touches again, and one that is repeated after a restart changes nothing.
    """
    rows = _arrivals(messages)
    documents = alerts.alert_documents(alerts.score(rows, threshold), keep=tuple(ARRIVAL))

    def write(batch: DataFrame, batch_id: int) -> None:
        document_store.upsert_documents(
            batch.sparkSession, path, batch, "transaction_id", ARRIVAL, ["partition", "offset"], buckets)

    writer = documents.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return sinks._trigger(writer, trigger).start()


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The alert documents of a store that :func:`start_alert_upsert` keeps."""
    arrival = T.StructType().add("message_ms", "long").add("partition", "integer").add("offset", "long")
    schema = T.StructType(arrival.fields + ALERT_DOCUMENT_SCHEMA.fields)
    return document_store.read_documents(spark, path, schema).select(*ALERT_DOCUMENT_COLUMNS)


__all__ = [
    "ScreeningQueries", "card_window_stream", "latest_snapshot", "start_breaching_windows", "read_progress_report", "read_upserted",
    "scored_stream", "start_alert_upsert", "start_card_windows", "start_decode", "start_fraud_summary",
    "start_progress_counts", "start_quarantine", "start_replay_dedup", "start_screening_job",
    "start_snapshot_log", "start_velocity", "start_version_rollout", "start_window_enriched_alerts", "start_windowed_screening",
]
