"""Named queries over a data folder holding the four screening tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``txn_messages``, ``txn_history``, ``alert_docs`` and ``alert_feed`` as
Parquet, and returns a DataFrame.  Queries that must write (the lake, alert
outputs, Avro files) do so under a fresh folder below the session's
checkpoint root and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen import config as C
from payscreen.config import DAY_WINDOW_MS
from payscreen.functions.encoding import keyed_message
from payscreen.functions.timecols import event_time, with_time_columns
from payscreen.functions.verdict import is_high_amount
from payscreen.operators import alerts, card_theft, decode, dedup, evolve, rules
from payscreen.operators import card_windows as cw
from payscreen.operators.lookback import earlier_counts
from payscreen.plans import alert_jobs, curated, jobs, risk_model
from payscreen.schema import V2_COLUMNS
from payscreen.sources import lake
from payscreen.sources import avro_topic as avro_messages
from payscreen.sources.topic import read_landed_topic
from payscreen.session import new_work_dir, table_path, written


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_topic(spark, table_path(data_dir, "txn_messages"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "txn_history"))


def _alert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "alert_docs"))


def _alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_topic(spark, table_path(data_dir, "alert_feed"))


def scored_messages(spark: SparkSession, data_dir: str, keep=("partition", "offset")) -> DataFrame:
    """Every message decoded, time-stamped and given the live verdict."""
    return alerts.score(decode.decode_messages(_messages(spark, data_dir), keep=keep))


# --- Messages and versions -------------------------------------------------

def keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived transactions encoded as keyed JSON topic messages."""
    return _history(spark, data_dir).select(*keyed_message())


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message payload decoded permissively into typed columns."""
    return decode.decode_messages(_messages(spark, data_dir))


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages with processing time and date, event time and lake date parts."""
    decoded = decode.decode_messages(_messages(spark, data_dir))
    return with_time_columns(decoded).select(
        "partition", "offset", "transaction_id", "timestamp", "processed_at", "processing_date",
        "transaction_time", "year", "month", "day",
    )


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message tagged with the schema version of its payload."""
    return decode.decode_with_version(_messages(spark, data_dir)).select(
        "partition", "offset", "transaction_id", "schema_version"
    )


def upgrade_to_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived transactions with the V2 declared defaults filled in."""
    return evolve.upgrade_to_v2(_history(spark, data_dir))


def downgrade_to_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived transactions in the V1 shape."""
    return evolve.downgrade_to_v1(_history(spark, data_dir))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that break the schema contract, with the names of the failed checks."""
    decoded = decode.decode_messages(_messages(spark, data_dir), keep=("partition", "offset", "value"))
    checked = evolve.with_violations(decoded)
    return checked.filter(F.size("reasons") > 0).select("partition", "offset", "transaction_id", "reasons")


# --- Live verdict and alert shapes -----------------------------------------

def fraud_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded message with the live verdict and reason text."""
    decoded = decode.decode_messages(_messages(spark, data_dir))
    return alerts.with_verdict(decoded).select(
        "partition", "offset", "transaction_id", "is_fraud", "fraud_reason", "amount",
        "is_fraud_detected", "fraud_detection_reason",
    )


def alert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat alert documents for messages with a true verdict."""
    return alerts.alert_documents(scored_messages(spark, data_dir))


def debug_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, customer, amount, verdict and reason of every scored message."""
    return alerts.debug_view(scored_messages(spark, data_dir))


# --- Schema evolution on stored data --------------------------------------

def read_mixed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows stored as V1 and V2 tables, read back as one V2 table."""
    from payscreen.sources import versioned

    work = new_work_dir(spark, "mixed-versions")
    history = _history(spark, data_dir)
    versioned.write_versioned(history.filter(F.col("is_fraud").isNull()), f"{work}/v1", "V1")
    versioned.write_versioned(history.filter(F.col("is_fraud").isNotNull()), f"{work}/v2", "V2")
    return versioned.read_mixed_versions(spark, [f"{work}/v1", f"{work}/v2"])


def avro_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid archive rows stored as V1/V2 Avro and read back under the V2 reader schema."""
    from payscreen.sources import avro

    work = new_work_dir(spark, "avro-evolution")
    valid = _history(spark, data_dir).filter(F.size(evolve.violation_reasons()) == 0)
    avro.write_avro(valid.filter(F.col("is_fraud").isNull()), f"{work}/v1", "V1")
    avro.write_avro(valid.filter(F.col("is_fraud").isNotNull()), f"{work}/v2", "V2")
    return avro.read_avro(spark, [f"{work}/v1", f"{work}/v2"], "V2")


def validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages upgraded to V2 and stored; rejects quarantined with reasons."""
    work = new_work_dir(spark, "validated-ingest")
    valid, _ = jobs.validated_ingest_job(spark, _messages(spark, data_dir), f"{work}/valid", f"{work}/quarantine")
    return valid


def replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id kept once, at its first arrival; NULL ids all kept."""
    decoded = decode.decode_messages(_messages(spark, data_dir), keep=("timestamp", "partition", "offset"),
                                     renames={"timestamp": "message_time"})
    slim = decoded.select("message_time", "partition", "offset", "transaction_id")
    return dedup.first_arrival(slim).select("partition", "offset", "transaction_id")


# --- Topic summaries --------------------------------------------------------


# --- Lake ---------------------------------------------------------------------

def build_lake(spark: SparkSession, data_dir: str, name: str = "lake") -> str:
    """Score every message and append it to a fresh lake; returns the lake root."""
    root = f"{new_work_dir(spark, name)}/lake"
    stamp = jobs.run_stamp(spark)
    scored = alerts.score(decode.decode_messages(_messages(spark, data_dir), keep=()), processed_at=F.lit(stamp))
    lake.write_lake(scored, root)
    return root


def lake_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored message appended to the date-partitioned lake and read back."""
    return lake.read_lake(spark, build_lake(spark, data_dir))


def screening_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job run once: lake, alert store, alert topic and debug print; returns the lake rows."""
    work = new_work_dir(spark, "screening-batch")
    return jobs.screening_batch_job(spark, table_path(data_dir, "txn_messages"), f"{work}/lake",
                                    f"{work}/alert_store", f"{work}/alert_topic")


def history_backfill_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived transactions scored with the live verdict and appended to the lake."""
    root = f"{new_work_dir(spark, 'history-backfill')}/lake"
    return jobs.history_backfill_lake(spark, _history(spark, data_dir), root)


def lake_date_slice(spark: SparkSession, data_dir: str, date: str = "2026-03-05") -> DataFrame:
    """One event day read back from the lake, touching only its partition."""
    year, month, day = (int(p) for p in date.split("-"))
    return lake.read_lake_day(spark, build_lake(spark, data_dir), year, month, day)


def lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake's partitions with rows, data files and bytes."""
    return lake.lake_partitions(spark, build_lake(spark, data_dir))


# --- Alert stores ---------------------------------------------------------------


def alert_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert document per transaction: the first one written."""
    docs = _alert_docs(spark, data_dir)
    return dedup.earliest_per_key(docs, "transaction_id", ["processed_at", "_id"])


def alert_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert store merged with a new screening run's alerts, keyed by transaction id."""
    store = f"{new_work_dir(spark, 'alert-upsert')}/alert_store"
    decoded = decode.decode_messages(_messages(spark, data_dir), keep=("timestamp", "partition", "offset"),
                                     renames={"timestamp": "message_time"})
    new_alerts = alerts.alert_documents(alerts.score(decoded), keep=("message_time", "partition", "offset"))
    merged = alert_jobs.upsert_alerts(_alert_docs(spark, data_dir), new_alerts)
    merged.write.mode("errorifexists").parquet(store)
    return spark.read.parquet(store).drop("_id")


# --- Producer rules ----------------------------------------------------------------

def high_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived transactions flagged when the amount is above 5000."""
    return _history(spark, data_dir).select(
        "transaction_id", "amount", is_high_amount(F.col("amount")).alias("high_amount"))


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's count of the customer's earlier transactions in 60 s."""
    return rules.with_customer_counts(_history(spark, data_dir)).select(
        "transaction_id", "customer_id", "timestamp", "recent_60s")


def count_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with transaction_count_24h set to the customer's earlier 24-hour count."""
    counted = rules.with_customer_counts(_history(spark, data_dir), recent=None, day="_day")
    return counted.withColumn(
        "customer_profile", jobs.with_profile_count(F.col("customer_profile"), F.col("_day"))
    ).select(*V2_COLUMNS)


def count_24h_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live message's 24-hour customer count, history seeded with the archive."""
    decoded = decode.decode_messages(_messages(spark, data_dir)).select(
        "partition", "offset", "transaction_id", "customer_id", "timestamp")
    archive = _history(spark, data_dir).select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        "transaction_id", "customer_id", "timestamp")
    # One table of both, because the look-back reads its input several times.
    together = written(spark, decoded.unionByName(archive), "customer-payments")
    counted = earlier_counts(together, {"count_24h": DAY_WINDOW_MS})
    return counted.filter(F.col("offset").isNotNull()).select(
        "partition", "offset", "transaction_id", "customer_id", "count_24h")


def _labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.with_producer_rules(rules.with_customer_counts(_history(spark, data_dir)))


def velocity_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions flagged after five or more of the customer's transactions in 60 s."""
    counted = rules.with_customer_counts(_history(spark, data_dir))
    return counted.select("transaction_id", "customer_id", "timestamp",
                          rules.velocity_flag(F.col("recent_60s")).alias("velocity_flag"))


def location_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 5% audit sample of otherwise unflagged transactions."""
    return _labelled_history(spark, data_dir).select("transaction_id", "suspicious_location")


def anomaly_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A second, independent 5% audit sample of the still unflagged transactions."""
    return _labelled_history(spark, data_dir).select("transaction_id", "anomaly_detected")


def rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's four rules combined into one flag and reason, in precedence order."""
    return _labelled_history(spark, data_dir).select(
        "transaction_id", F.col("rule_is_fraud").alias("is_fraud"), F.col("rule_reason").alias("fraud_reason"))


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A risk score drawn in the band of the rule that fired."""
    return _labelled_history(spark, data_dir).select(
        "transaction_id", F.col("rule_reason").alias("fraud_reason"), F.col("rule_risk_score").alias("risk_score"))


def producer_labeling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived transactions relabelled by the producer's rules and published as keyed JSON."""
    topic = f"{new_work_dir(spark, 'producer-labels')}/transactions"
    return jobs.producer_labeling_job(spark, _history(spark, data_dir), topic)


# --- Card windows ----------------------------------------------------------------

def _decoded_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode.decode_messages(_messages(spark, data_dir))
    return decoded.withColumn("transaction_time", event_time(F.col("timestamp")))


def card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount total, count and mean per card over 5-minute windows sliding by 1 minute."""
    return cw.hopping_windows(_decoded_with_time(spark, data_dir))


def customer_card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card windows keyed by customer and card together."""
    return cw.hopping_windows(_decoded_with_time(spark, data_dir), keys=("customer_id", "card_last_4"))


def tumbling_card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card totals over fixed, non-overlapping 5-minute windows."""
    return cw.hopping_windows(_decoded_with_time(spark, data_dir), slide=None)


def breaching_card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding card windows over 5000 in total or with five or more transactions."""
    return cw.breaching_windows(cw.hopping_windows(_decoded_with_time(spark, data_dir))).select(
        "card_last_4", "window_start", "window_end", "window_total_amount", "window_transaction_count",
        "breach_reason")


def _trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    # The look-back reads its input several times; a table of these few columns spares it the parsing.
    slim = _decoded_with_time(spark, data_dir).select(
        "partition", "offset", "transaction_id", "card_last_4", "timestamp", "transaction_time", "amount")
    return cw.with_trailing_figures(written(spark, slim, "card-payments"), ["partition", "offset"])


def card_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's card total, count and mean over the trailing 5 minutes."""
    return _trailing(spark, data_dir).select(
        "partition", "offset", "transaction_id", "card_last_4", "transaction_time",
        "trailing_total_amount", "trailing_transaction_count", "trailing_avg_amount")


def window_amount_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose card spent more than 5000 in the trailing 5 minutes."""
    return _trailing(spark, data_dir).select(
        "partition", "offset", "transaction_id", "trailing_total_amount",
        rules.window_amount_flag(F.col("trailing_total_amount")).alias("window_amount_flag"))


def window_count_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that are at least the fifth on their card within 5 minutes."""
    return _trailing(spark, data_dir).select(
        "partition", "offset", "transaction_id", "trailing_transaction_count",
        rules.window_count_flag(F.col("trailing_transaction_count")).alias("window_count_flag"))


def window_rule_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card-window reason per transaction, the amount rule winning."""
    return _trailing(spark, data_dir).select(
        "partition", "offset", "transaction_id",
        rules.window_reason(F.col("trailing_total_amount"), F.col("trailing_transaction_count")).alias(
            "window_reason"))


def window_enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts carrying the busiest sliding card window they belong to."""
    scored = alerts.score(decode.decode_messages(_messages(spark, data_dir)))
    documents = alerts.alert_documents(scored, keep=("partition", "offset"))
    windows = cw.hopping_windows(scored.select("card_last_4", "transaction_time", "amount"))
    return cw.with_busiest_window(documents, windows, ["partition", "offset"])


def windowed_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented screening job with card-window rules; returns its alert documents."""
    work = new_work_dir(spark, "windowed-screening")
    return jobs.windowed_screening_job(spark, table_path(data_dir, "txn_messages"), f"{work}/lake",
                                       f"{work}/alert_store")


# --- Operational profiles -----------------------------------------------------------


def customer_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The velocity rule keyed by customer and card together, over the archive."""
    counted = earlier_counts(_history(spark, data_dir), {"recent_60s": C.VELOCITY_WINDOW_MS},
                             key=["customer_id", "card_last_4"])
    return counted.select("transaction_id", "customer_id", "card_last_4", "timestamp", "recent_60s",
                          rules.velocity_flag(F.col("recent_60s")).alias("velocity_flag"))


# --- One clean history --------------------------------------------------------

def curated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and topic as one clean table: checked, each transaction once, in the V2 shape."""
    work = new_work_dir(spark, "curated")
    clean, _ = curated.curated_transactions_job(
        spark, _history(spark, data_dir), _messages(spark, data_dir), f"{work}/clean", f"{work}/quarantine")
    return clean


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-person transactions that the customer cannot have reached from the one before."""
    return curated.impossible_travel(curated_transactions(spark, data_dir))


def avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic moved to Avro messages with schema ids, read back by a V2 consumer."""
    path = new_work_dir(spark, "avro-topic")
    avro_messages.avro_topic_job(spark, _messages(spark, data_dir), path)
    return avro_messages.read_avro_topic(spark, spark.read.parquet(path))


def learned_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores of the live messages by a model learned from the labelled archive."""
    path, history = new_work_dir(spark, "risk-model"), _history(spark, data_dir)
    risk_model.train_risk_model(history, path)
    return risk_model.score_messages(spark, history, _messages(spark, data_dir), path)


def behaviour_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far above what the customer has spent before."""
    return curated.behaviour_anomalies(curated_transactions(spark, data_dir))


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with the cards used there, and how many of them had a fraud elsewhere soon afterwards."""
    return card_theft.compromised_merchants(curated_transactions(spark, data_dir))
