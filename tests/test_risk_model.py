"""The learned risk score: quality, and what may influence it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from payscreen.operators import decode
from payscreen.plans import risk_model


def test_scores_find_frauds_and_look_only_backwards(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    history, messages = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("txn_history", "txn_messages"))
    path = str(tmp_path / "model")
    risk_model.train_risk_model(history, path)

    def scores(rows):
        return risk_model.score_messages(spark, history, rows, path).toPandas().set_index(["partition", "offset"])["risk_score"]

    found = scores(messages)
    assert found.between(0, 1).all() and found.index.is_unique
    decoded = decode.decode_messages(messages, keep=("partition", "offset", "value"))
    known = decoded.select("partition", "offset", "timestamp", "is_fraud", F.md5("value").alias("content")).toPandas().set_index(["partition", "offset"])
    known["score"] = found
    known = known.dropna(subset=["score"])
    labelled = known.dropna(subset=["is_fraud"]).sort_index().sort_values("score", ascending=False, kind="stable")
    assert len(labelled) >= 10_000
    is_fraud = labelled["is_fraud"].astype(bool)
    assert is_fraud.head(len(labelled) // 50).mean() >= min(0.6, 5 * is_fraud.mean())
    assert (known.groupby("content")["score"].nunique() == 1).all() and known["content"].duplicated().any()

    # Without the later half of the messages the earlier ones score the same.
    half = int(known["timestamp"].median())
    earlier = messages.join(decoded.where(F.col("timestamp") <= half).select("partition", "offset"), ["partition", "offset"], "left_semi")
    before = scores(earlier)
    assert len(before) > 1000 and (before == found.loc[before.index]).all()
