"""A learned risk score: trained on the labelled archive, saved, and applied to live messages.

All features of a transaction are known when it happens: its own fields, and how many
transactions the customer made in the minute and the day before it.  The stored risk score and the fraud
fields are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.operators import decode, evolve, rules
from payscreen.session import new_work_dir, written

_ID = ["customer_id", "timestamp", "transaction_id"]
_OWN = ["amount", "amount_ratio", "is_online", "account_age_days", "hour"]
FEATURES = ["recent_60s", "recent_24h", *_OWN]
# Tells the classifier that there are two classes, even if the labels hold one.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "vals": ["clean", "fraud"]}}


def _own_features(rows: DataFrame, *keep: str) -> DataFrame:
    """Features from a transaction's own fields; a missing or endless number counts as 0."""
    profile = F.col("customer_profile")
    hour = F.pmod(F.floor(F.col("timestamp") / 3_600_000), F.lit(24))
    values = {
        "amount": F.col("amount"),
        "amount_ratio": F.col("amount") / F.greatest(profile["average_transaction_amount"], F.lit(1.0)),
        "is_online": F.col("is_online").cast("double"),
        "account_age_days": profile["account_age_days"],
        "hour": hour,
    }
    usable = {name: F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double")) for name, value in values.items()}
    return rows.select(*_ID, *keep, *[F.coalesce(value, F.lit(0.0)).alias(name) for name, value in usable.items()])


def _with_counts(rows: DataFrame) -> DataFrame:
    counted = rules.with_customer_counts(rows, recent="recent_60s", day="recent_24h")
    return counted.fillna(0, ["recent_60s", "recent_24h"])


def train_risk_model(history: DataFrame, model_path: str, trees: int = 30, depth: int = 5, seed: int = 42) -> None:
    """Learn from the archived transactions with a known ``is_fraud`` and save the model at ``model_path``.

    Rows without a label still count as the customer's earlier transactions.
    """
    label = F.col("is_fraud").cast("double")
    rows = _with_counts(_own_features(history, "is_fraud")).where("is_fraud is not null")
    # Training reads its rows several times; a table spares it the look-backs.
    rows = written(history.sparkSession, rows.select("is_fraud", *FEATURES), "risk-training")
    rows = rows.select(*FEATURES, label.alias("label", metadata=_TWO_CLASSES))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, featureSubsetStrategy="all", subsamplingRate=0.7, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)
    model.write().save(model_path)


def score_messages(spark: SparkSession, history: DataFrame, messages: DataFrame, model_path: str) -> DataFrame:
    """The saved model's risk score of every message that meets the contract, replays included.

    ``history`` supplies the customers' transactions from before the messages.  Columns: partition,
    offset, transaction_id, risk_score.
    """
    checked = evolve.with_violations(decode.decode_messages(messages, keep=("partition", "offset", "value")))
    live = checked.withColumn("valid", F.size("reasons") == 0)
    live = _own_features(live, "partition", "offset", "valid")
    # The look-back reads its input several times; a table spares it the parsing.
    staged = new_work_dir(spark, "risk-features")
    live.unionByName(history.select(*_ID), allowMissingColumns=True).write.parquet(staged)
    counted = _with_counts(spark.read.parquet(staged)).where("valid")
    scored = PipelineModel.load(model_path).transform(counted)
    return scored.select("partition", "offset", "transaction_id", vector_to_array("probability")[1].alias("risk_score"))
