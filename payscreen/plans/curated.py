"""One clean transaction table from archive and live topic, and the jobs that rest on it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen import config as C
from payscreen.functions.encoding import alert_json
from payscreen.functions.timecols import event_time, utc_date_of_millis
from payscreen.functions.verdict import is_high_amount
from payscreen.operators import card_windows, decode, evolve, rules
from payscreen.operators.previous import great_circle_km, with_previous
from payscreen.operators.running import totals_before
from payscreen.schema import LAKE_PARTITION_COLUMNS, V2_COLUMNS
from payscreen.session import new_work_dir, path_exists
from payscreen.sources import alert_store

ARCHIVE, TOPIC = "archive", "topic"
#: Nobody travels faster, in kilometres per hour.
TRAVEL_LIMIT_KMH = 900


def curated_transactions_job(
    spark: SparkSession, history: DataFrame, messages: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Merge archive and topic into one table that holds each valid transaction once, in the V2 shape.

    Both sources pass the same contract checks.  Rejects go to ``quarantine_path`` with their reasons and never stand
    for a transaction.  Of the valid rows of an id the archive's wins, else the message that arrived first, so
    messages that are sent again later change nothing.  The table is stored by event day.  Returns (clean, quarantine),
    read back.
    """
    arrival = ["message_time", "partition", "offset"]
    topic = decode.decode_messages(messages, keep=("timestamp", "partition", "offset", "value"), renames={"timestamp": "message_time"})
    archive = evolve.with_violations(history.select(*V2_COLUMNS), value_col=None).withColumn("source", F.lit(ARCHIVE))
    checked = archive.unionByName(evolve.with_violations(topic).withColumn("source", F.lit(TOPIC)), allowMissingColumns=True)
    # Only rejects keep their payload; the fields of the others say it all.
    checked = checked.withColumn("value", F.when(F.size("reasons") > 0, F.col("value")))
    # Written once to shared storage, so each payload is parsed once for both outputs.
    staged = new_work_dir(spark, "checked-transactions")
    checked.write.parquet(staged)
    checked = spark.read.schema(checked.schema).parquet(staged)

    rejects = checked.where(F.size("reasons") > 0)
    rejects = rejects.select("source", *arrival, "transaction_id", "value", F.when(F.col("source") == ARCHIVE, F.struct(*V2_COLUMNS)).alias("record"), "reasons")
    rejects.write.mode("errorifexists").parquet(quarantine_path)

    # Copies in the archive are identical; the hash settles which one stands if they ever are not.
    content = F.xxhash64(*[c for c in V2_COLUMNS if c != "metadata"])
    precedence = F.struct(F.col("source") != ARCHIVE, *arrival, content)
    valid = checked.where(F.size("reasons") == 0)
    first = valid.groupBy("transaction_id").agg(F.min_by(F.struct(*V2_COLUMNS, "source"), precedence).alias("row")).select("row.*")
    day = utc_date_of_millis(F.col("timestamp"))
    clean = evolve.upgrade_to_v2(first).select(
        *V2_COLUMNS, "source", F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day")
    )
    by_day = clean.hint("rebalance", *LAKE_PARTITION_COLUMNS)
    by_day.write.mode("errorifexists").partitionBy(*LAKE_PARTITION_COLUMNS).parquet(clean_path)
    return spark.read.schema(clean.schema).parquet(clean_path).select(*clean.columns), spark.read.schema(rejects.schema).parquet(quarantine_path)


def impossible_travel(transactions: DataFrame, limit_kmh: float = TRAVEL_LIMIT_KMH) -> DataFrame:
    """In-person transactions too far from the customer's previous one to get there in time.

    Only rows with a usable place take part.  The previous one is the last in order of time and id, flagged or not.
    """
    here = F.col("location")
    placed = transactions.where(
        ~F.col("is_online") & here["latitude"].between(-90, 90) & here["longitude"].between(-180, 180)
    ).select("customer_id", "timestamp", "transaction_id", here["latitude"].alias("latitude"), here["longitude"].alias("longitude"))
    before = F.col("previous")
    moved = with_previous(placed, "customer_id", ["timestamp", "transaction_id"]).where(before.isNotNull()).select(
        "transaction_id",
        "customer_id",
        "timestamp",
        before["transaction_id"].alias("previous_transaction_id"),
        great_circle_km(before["latitude"], before["longitude"], F.col("latitude"), F.col("longitude")).alias("distance_km"),
        (F.col("timestamp") - before["timestamp"]).alias("elapsed_ms"),
    )
    return moved.where(F.col("distance_km") > F.col("elapsed_ms") * (limit_kmh / 3_600_000))


def rescreened(transactions: DataFrame) -> DataFrame:
    """Transactions on which any rule fires, with the sorted names of those rules in ``reasons``.

    The rules look at the whole history: the upstream flag, a high amount, the customer's velocity
    and the trailing totals and counts of the card.
    """
    slim = transactions.select(
        "transaction_id", "timestamp", "customer_id", "card_last_4", "amount", "merchant_id", "merchant_category",
        F.col("location.country").alias("country"), F.col("location.city").alias("city"), "risk_score", "is_fraud",
    )
    counted = card_windows.with_trailing_figures(rules.with_customer_counts(slim), ["transaction_id"])
    fired = {
        "upstream_flag": F.col("is_fraud"),
        "unusual_amount": is_high_amount(F.col("amount")),
        "velocity_check_failed": rules.velocity_flag(F.col("recent_60s")),
        rules.WINDOW_AMOUNT_REASON: F.col("trailing_total_amount") > C.CARD_WINDOW_AMOUNT_LIMIT,
        rules.WINDOW_COUNT_REASON: F.col("trailing_transaction_count") >= C.CARD_WINDOW_COUNT_LIMIT,
    }
    reasons = F.array_compact(F.array(*[F.when(fired[name], F.lit(name)) for name in sorted(fired)]))
    return counted.withColumn("reasons", reasons).where(F.size("reasons") > 0).select(
        "transaction_id", event_time(F.col("timestamp")).alias("transaction_time"), "customer_id", "card_last_4", "amount",
        "merchant_id", "merchant_category", "country", "city", "risk_score", "reasons",
    )


@dataclass
class AlertOutput:
    """Where alerts go, and how to see which it already holds.

    ``delivered`` returns the transaction ids (one column) of the alerts that are there now.
    """

    path: str
    delivered: Callable[[], DataFrame]
    format: str
    options: dict[str, str] = field(default_factory=dict)


def missed_alerts_job(
    spark: SparkSession, transactions: DataFrame, outbox_path: str, store: AlertOutput, topic: AlertOutput
) -> DataFrame:
    """Deliver the alerts that neither output holds to both of them; returns what this run found.

    New finds go to the outbox first.  Then each output gets the alerts of the outbox that it lacks.  So a
    run that stopped between the outputs is completed by the next one, and a run after a whole delivery finds nothing.
    The outbox is a folder that keeps all alerts ever found this way.
    """
    found = rescreened(transactions)
    for output in (store, topic):
        found = found.join(output.delivered().toDF("transaction_id"), "transaction_id", "left_anti")
    earlier = _outbox(spark, outbox_path, found)
    if earlier is not None:
        found = found.join(earlier.select("transaction_id"), "transaction_id", "left_anti")
    run = F.lit(new_work_dir(spark, "run").rsplit("-", 1)[1])
    found = found.withColumn("run", run)
    found.write.mode("append").partitionBy("run").parquet(outbox_path)
    waiting = spark.read.schema(found.schema).parquet(outbox_path)

    documents = waiting.withColumns(
        {"is_fraud": F.lit(True), "fraud_reason": F.array_join("reasons", " | "), "processed_at": F.current_timestamp()}
    ).drop("reasons", "run")
    missing = documents.join(store.delivered().toDF("transaction_id"), "transaction_id", "left_anti")
    alert_store.append_documents(missing, store.path, fmt=store.format, options=store.options)
    missing = documents.join(topic.delivered().toDF("transaction_id"), "transaction_id", "left_anti")
    alert_store.publish_messages(missing.select(alert_json().alias("value")), topic.path, fmt=topic.format, options=topic.options)
    return waiting.where(F.col("run") == run).drop("run")


def _outbox(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """The alerts of earlier runs, or None before the first."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(like.schema).parquet(path)


def behaviour_anomalies(
    transactions: DataFrame, least_earlier: int = 10, deviations: float = 3.0, least_deviation: float = 0.1
) -> DataFrame:
    """Transactions far above what the customer has spent before.

    The measure is the mean and standard deviation of the logarithms of all earlier positive amounts, in order of
    time and id.  Logarithms are summed as decimals, so the result does not depend on how rows are spread.
    ``transactions`` is read several times and should be a table.
    """
    log = F.ln("amount")
    spent = transactions.where("amount > 0").select(
        "transaction_id", "customer_id", "timestamp", "amount", F.lit(1).cast("long").alias("n"),
        log.cast("decimal(20,14)").alias("log"), (log * log).cast("decimal(20,14)").alias("square"),
    )
    running = totals_before(spent, ["customer_id"], ["timestamp", "transaction_id"], ["n", "log", "square"], C.DAY_WINDOW_MS)
    mean = F.col("before_log").cast("double") / F.col("before_n")
    running = running.where(F.col("before_n") >= least_earlier).withColumn("mean", mean)
    variance = F.col("before_square").cast("double") / F.col("before_n") - F.col("mean") ** 2
    deviation = F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), F.lit(least_deviation))
    limits = running.withColumn("limit_amount", F.exp(F.col("mean") + deviations * deviation))
    return limits.where("amount > limit_amount").select(
        "transaction_id", "customer_id", "timestamp", "amount", F.col("before_n").cast("long").alias("n_earlier"),
        F.exp("mean").alias("typical_amount"), "limit_amount",
    )
