"""Runnable batch jobs: each reads its inputs, writes its outputs, and
returns a DataFrame over what it wrote.

Jobs that feed several outputs from one scoring pass write the durable
output first (the lake) and derive the others from it, so the topic's JSON is
parsed once; every row of a run carries the same ``processed_at`` stamp,
which also selects the run's rows when the lake already holds older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen import config as C
from payscreen.functions.encoding import keyed_message
from payscreen.operators import alerts, card_windows, decode, evolve, rules
from payscreen.schema import CUSTOMER_PROFILE, LAKE_COLUMNS, V2_COLUMNS
from payscreen.session import written
from payscreen.sources import alert_store, lake
from payscreen.sources.topic import publish_messages, read_landed_topic
from payscreen.streaming.sinks import print_rows


def run_stamp(spark: SparkSession):
    """One processing time, taken from the session clock, for every row of a batch run."""
    return spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]


def screening_batch_job(spark: SparkSession, topic_path: str, lake_root: str, alert_store_path: str,
                        alert_topic_path: str, threshold: float = C.AMOUNT_THRESHOLD,
                        store_format: str = "parquet", store_options: dict[str, str] | None = None,
                        topic_format: str = "text", topic_options: dict[str, str] | None = None) -> DataFrame:
    """The live screening job run once over a landed topic.

    Decodes every message (bad payloads kept as all-NULL rows), stamps time
    columns, scores with the live verdict, appends every row to the lake,
    writes alert documents and alert messages, and prints the debug view.
    The formats and options of the alert store and the alert topic name their
    connectors.  Returns this run's lake rows.
    """
    stamp_value = run_stamp(spark)
    scored = alerts.score(decode.decode_messages(read_landed_topic(spark, topic_path), keep=()),
                          threshold, processed_at=F.lit(stamp_value))
    lake.write_lake(scored, lake_root)
    this_run = lake.read_lake(spark, lake_root).filter(F.col("processed_at") == F.lit(stamp_value))
    documents = alerts.alert_documents(this_run)
    alert_store.append_documents(documents, alert_store_path, fmt=store_format, options=store_options)
    alert_store.publish_messages(
        alerts.alert_messages(documents), alert_topic_path, fmt=topic_format, options=topic_options)
    print_rows(alerts.debug_view(this_run))
    return this_run


def history_backfill_lake(spark: SparkSession, history: DataFrame, lake_root: str,
                          threshold: float = C.AMOUNT_THRESHOLD) -> DataFrame:
    """Score archived transactions with the live verdict and append them to the lake."""
    stamp_value = run_stamp(spark)
    scored = alerts.score(history.select(*V2_COLUMNS), threshold, processed_at=F.lit(stamp_value))
    lake.write_lake(scored, lake_root)
    return lake.read_lake(spark, lake_root).filter(F.col("processed_at") == F.lit(stamp_value))


def validated_ingest_job(spark: SparkSession, messages: DataFrame, valid_path: str,
                         quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Decode, check, quarantine rejects with their reasons, upgrade and store the rest.

    The checked rows are written once for both outputs, so each payload is
    parsed once.  Returns (valid rows, quarantine rows) read back.
    """
    checked = evolve.with_violations(decode.decode_messages(messages, keep=("partition", "offset", "value")))
    checked = written(spark, checked, "checked-messages")
    valid = evolve.upgrade_to_v2(checked.filter(F.size("reasons") == 0)).select("partition", "offset", *V2_COLUMNS)
    valid.write.mode("errorifexists").parquet(valid_path)
    rejects = checked.filter(F.size("reasons") > 0).select("partition", "offset", "transaction_id", "value", "reasons")
    rejects.write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)


def producer_labels(history: DataFrame, threshold: float = C.AMOUNT_THRESHOLD,
                    seed: int = C.SAMPLING_SEED) -> DataFrame:
    """Re-run the producer's labelling over typed transactions.

    Fills ``customer_profile.transaction_count_24h`` with the 24-hour count,
    sets ``risk_score`` from the rule that fired and, for V2 rows (non-NULL
    ``is_fraud``), ``is_fraud`` and ``fraud_reason`` from the rule cascade.
    V1 rows keep NULL fraud fields.
    """
    counted = rules.with_customer_counts(history, recent="_recent", day="_day")
    labelled = rules.with_producer_rules(counted, threshold=threshold, seed=seed, recent_col="_recent")
    v2 = F.col("is_fraud").isNotNull()
    return labelled.withColumns(
        {
            "customer_profile": with_profile_count(F.col("customer_profile"), F.col("_day")),
            "risk_score": F.col("rule_risk_score"),
            "is_fraud": F.when(v2, F.col("rule_is_fraud")),
            "fraud_reason": F.when(v2, F.col("rule_reason")),
        }
    ).select(*V2_COLUMNS)


def with_profile_count(profile: F.Column, count: F.Column) -> F.Column:
    """The profile with ``transaction_count_24h`` replaced; a NULL profile
    becomes one with only that field set."""
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in CUSTOMER_PROFILE.fields])
    return F.coalesce(profile, empty).withField("transaction_count_24h", count.cast("int"))


def producer_labeling_job(spark: SparkSession, history: DataFrame, topic_path: str, fmt: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Label archived transactions and publish them as keyed JSON messages.

    Offline the topic is a Parquet folder with ``key`` and ``value``; with
    ``fmt="kafka"`` the messages go to the transaction topic.  Returns the
    published messages read back from the folder (offline only).
    """
    publish_messages(producer_labels(history).select(*keyed_message()), topic_path, fmt=fmt, options=options)
    return spark.read.parquet(topic_path) if fmt != "kafka" else spark.createDataFrame([], "key binary, value binary")


def windowed_scores(decoded: DataFrame, row_key=("partition", "offset"),
                    threshold: float = C.AMOUNT_THRESHOLD, processed_at: F.Column | None = None) -> DataFrame:
    """Scored rows with the documented card-window rules folded into the verdict.

    The verdict is the live verdict OR a card-window rule; the reason is the
    window reason when one fires, else the live reason.  Trailing card
    figures ride along as ``window_total_amount`` and ``window_transaction_count``.
    """
    scored = alerts.score(decoded, threshold, processed_at)
    trailing = card_windows.with_trailing_figures(scored, row_key)
    reason = rules.window_reason(F.col("trailing_total_amount"), F.col("trailing_transaction_count"))
    fired = reason != F.lit("none")
    return trailing.withColumns(
        {
            "_window_reason": reason,
            "is_fraud_detected": F.col("is_fraud_detected") | fired,
        }
    ).withColumns(
        {
            "fraud_detection_reason": F.when(F.col("_window_reason") != "none", F.col("_window_reason")).otherwise(
                F.col("fraud_detection_reason")),
            "window_total_amount": F.col("trailing_total_amount"),
            "window_transaction_count": F.col("trailing_transaction_count"),
        }
    ).drop("_window_reason")


def windowed_screening_job(spark: SparkSession, topic_path: str, lake_root: str, alert_store_path: str,
                           threshold: float = C.AMOUNT_THRESHOLD) -> DataFrame:
    """The documented screening job: upstream flag, high amount or card-window rules.

    Every scored row goes to the lake; alert documents carry the trailing
    window figures.  Returns the alert documents read back from the store.
    """
    stamp_value = run_stamp(spark)
    # Tables for what is read several times: the look-back's input, and the rows that both outputs take.
    decoded = written(spark, decode.decode_messages(read_landed_topic(spark, topic_path)), "decoded-messages")
    scored = written(spark, windowed_scores(decoded, threshold=threshold, processed_at=F.lit(stamp_value)), "screened-messages")
    lake.write_lake(scored.select(*LAKE_COLUMNS), lake_root)
    docs = alerts.alert_documents(scored, keep=("partition", "offset"),
                                  extra=("window_total_amount", "window_transaction_count"))
    alert_store.append_documents(docs, alert_store_path)
    return spark.read.parquet(alert_store_path)
