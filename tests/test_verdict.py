"""The live verdict and its reason text, three-valued."""

from pyspark.sql import functions as F

from payscreen.operators.alerts import with_verdict

# (is_fraud, fraud_reason, amount) -> (verdict, reason)
CASES = [
    (None, None, 100.0, None, "none"),
    (None, None, 5000.0, None, "none"),
    (None, None, 5000.01, True, "Spark: High Amount"),
    (False, "none", 5000.0, False, "none"),
    (False, "none", 6000.0, True, "Spark: High Amount"),
    (False, "none", None, None, "none"),
    (None, None, None, None, "none"),
    (True, "anomaly_detected", 100.0, True, "Producer: anomaly_detected | "),
    (True, "anomaly_detected", None, True, "Producer: anomaly_detected | "),
    (True, "unusual_amount", 6000.0, True, "Producer: unusual_amount | Spark: High Amount"),
    (True, None, 6000.0, True, None),
    (False, "none", float("nan"), True, "Spark: High Amount"),
]


def test_truth_table(spark):
    df = spark.createDataFrame([(i, c[0], c[1], c[2]) for i, c in enumerate(CASES)],
                               "i int, is_fraud boolean, fraud_reason string, amount double")
    out = {r["i"]: r for r in with_verdict(df).collect()}
    for i, case in enumerate(CASES):
        assert out[i]["is_fraud_detected"] == case[3], case
        assert out[i]["fraud_detection_reason"] == case[4], case


def test_threshold_is_a_parameter(spark):
    df = spark.createDataFrame([(False, "none", 1500.0)], "is_fraud boolean, fraud_reason string, amount double")
    row = with_verdict(df, threshold=1000).select("is_fraud_detected").first()
    assert row[0] is True
    row = with_verdict(df, threshold=2000).select(F.col("is_fraud_detected")).first()
    assert row[0] is False
