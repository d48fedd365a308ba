"""Repairs and merges across the alert outputs.

The alert store and the alert topic are written by independent queries and
each misses what the other holds after an outage.  These jobs rebuild or
republish the difference, and merge a new run's alerts into the store with
one document per transaction id.  All of them are anti-joins or grouped
reductions on the transaction id, so their work is spread by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscreen.functions.encoding import alert_json
from payscreen.operators import alerts, dedup
from payscreen.schema import ALERT_DOCUMENT_COLUMNS

STORE_COLUMNS = ["_id"] + ALERT_DOCUMENT_COLUMNS + ["window_total_amount", "window_transaction_count"]


def missing_alerts_from_lake(lake_rows: DataFrame, store: DataFrame) -> DataFrame:
    """Alert documents of lake rows with a true verdict whose id the store lacks.

    One document per such lake row, replays included.  A NULL id never
    matches the store, so its row is rebuilt too.
    """
    documents = alerts.alert_documents(lake_rows)
    known = store.select("transaction_id").filter(F.col("transaction_id").isNotNull()).distinct()
    return documents.join(known, on="transaction_id", how="left_anti").select(*ALERT_DOCUMENT_COLUMNS)


def missing_feed_messages(store: DataFrame, feed_ids: DataFrame) -> DataFrame:
    """Alert messages for stored alerts whose id the topic lacks.

    Uses each id's latest stored document (by processed_at, then _id) and
    encodes it as on the alert topic.  Returns ``transaction_id`` and
    ``value``.
    """
    known = feed_ids.filter(F.col("transaction_id").isNotNull()).distinct()
    missing = store.filter(F.col("transaction_id").isNotNull()).join(known, on="transaction_id", how="left_anti")
    latest = dedup.latest_per_key(missing, "transaction_id", ["processed_at", "_id"])
    return latest.select("transaction_id", alert_json().alias("value"))


def upsert_alerts(store: DataFrame, new_alerts: DataFrame) -> DataFrame:
    """Merge new alert documents into the store, one row per non-NULL transaction id.

    ``new_alerts`` carries ``message_time``, ``partition`` and ``offset``:
    among new alerts of one id the latest-arriving wins.  A new alert
    replaces the stored document (its window columns are NULL); otherwise
    the stored document with the latest processed_at (then largest _id) is
    kept with its window columns.  Alerts without a transaction id are all
    kept; their ``_id`` is the place of the message in the topic.  Merging the
    same alerts again changes nothing.  One grouped reduction, combined map-side.
    """
    rank = F.struct(
        F.lit(1).alias("src"), F.col("message_time").alias("t"), F.col("partition").cast("int").alias("p"),
        F.col("offset").cast("bigint").alias("o"), F.lit(None).cast("string").alias("d"))
    fresh = new_alerts.select(
        rank.alias("_rank"),
        F.coalesce("transaction_id", F.concat_ws("-", "partition", "offset")).alias("_id"),
        *[F.col(c) for c in ALERT_DOCUMENT_COLUMNS],
        F.lit(None).cast("double").alias("window_total_amount"),
        F.lit(None).cast("int").alias("window_transaction_count"),
    )
    old_rank = F.struct(
        F.lit(0).alias("src"), F.col("processed_at").alias("t"), F.lit(None).cast("int").alias("p"),
        F.lit(None).cast("bigint").alias("o"), F.col("_id").alias("d"))
    existing = store.select(old_rank.alias("_rank"), *[F.col(c) for c in STORE_COLUMNS])
    return dedup.latest_per_key(
        fresh.unionByName(existing), "transaction_id", ["_rank"], without_key=["_id"]).select(*STORE_COLUMNS)


def alerts_of_both_outputs(store: DataFrame, feed: DataFrame) -> DataFrame:
    """One alert per transaction id: the first stored document, else the first message on the topic.

    ``feed`` is decoded and carries ``timestamp``, ``partition`` and ``offset``.  Alerts on
    the topic without an id are all kept.
    """
    columns = ["transaction_id", "transaction_time", "customer_id", "amount", "fraud_reason"]
    stored = dedup.earliest_per_key(store, "transaction_id", ["processed_at", "_id"])
    only_sent = feed.join(store.select("transaction_id").distinct(), on="transaction_id", how="left_anti")
    sent = dedup.first_arrival(only_sent, order=("timestamp", "partition", "offset"))
    return stored.select(*columns).unionByName(sent.select(*columns))


def alert_cases(found: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Bursts of alerts per customer: an alert less than ``gap_seconds`` after the last one joins its case.

    Alerts in one time slot as long as the gap always share a case, so they are first
    combined per slot, map-side; only one row per customer and slot is then put in order.
    """
    gap, time = gap_seconds * 1_000_000, F.unix_micros("transaction_time")
    slots = found.groupBy("customer_id", (time - F.pmod(time, F.lit(gap))).alias("slot")).agg(
        F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last"),
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.collect_set("fraud_reason").alias("texts"))
    in_order = Window.partitionBy("customer_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begun = slots.withColumn("begins", F.coalesce(pause >= gap, F.lit(True)).cast("int"))
    numbered = begun.withColumn("case", F.sum("begins").over(in_order))
    return numbered.groupBy("customer_id", "case").agg(
        F.min("first").alias("case_start"), F.max("last").alias("case_end"), F.sum("n").alias("n_alerts"),
        F.sum("amount").alias("total_amount"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("texts")))).alias("reasons")).drop("case")


def open_alert_cases(store: DataFrame, feed: DataFrame, without_case: str) -> DataFrame:
    """Cases over both alert outputs; alerts without id, customer or time are written to ``without_case``."""
    found = alerts_of_both_outputs(store, feed)
    placed = F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull()
    found.filter(~placed).write.mode("errorifexists").parquet(without_case)
    return alert_cases(found.filter(placed))
