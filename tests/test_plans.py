"""Physical plans: what runs where, and what is pruned."""

import re

from pyspark.sql import functions as F

from payscreen.operators import alerts, decode
from payscreen.operators.lookback import earlier_counts, trailing_totals
from payscreen.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_live_scoring_has_no_shuffle_and_no_python(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    plan = _plan(alerts.alert_documents(alerts.score(decode.decode_messages(messages))))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_payload_is_parsed_once(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    plan = _plan(q.contract_violations(spark, sf001))
    assert plan.count("from_json") == 1
    plan = _plan(alerts.alert_documents(alerts.score(decode.decode_messages(messages))))
    assert plan.count("from_json") == 1


def test_look_backs_do_not_parse_payloads_again(spark, sf0001):
    for query in (q.card_trailing, q.count_24h_with_archive):
        assert "from_json" not in _plan(query(spark, sf0001))


def test_scans_read_only_needed_columns(spark, sf001):
    formatted = _formatted(q.high_amount_rule(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string,amount:double>" in formatted
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    counted = earlier_counts(history, {"n": 60_000}).select("transaction_id", "n")
    for line in _formatted(counted).splitlines():
        if line.startswith("ReadSchema"):
            assert "location" not in line and "metadata" not in line
    assert not any(node in _plan(counted) for node in PYTHON_NODES)


def test_look_backs_shuffle_probes_without_transaction_ids(spark, sf001):
    history = spark.read.parquet(f"{sf001}/txn_history.parquet")
    for looked_back in (earlier_counts(history, {"n": 60_000, "day": 86_400_000}), trailing_totals(history, ["transaction_id"])):
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", _formatted(looked_back))
        probes = [columns for columns in shuffled if "_probe#" in columns]
        assert probes and not any(re.search(r"\b(_id|transaction_id)#", columns) for columns in probes)


def test_lake_day_read_prunes_partitions(spark, sf001):
    from payscreen.sources import lake

    root = q.build_lake(spark, sf001, "test-prune")
    day = lake.read_lake_day(spark, root, 2026, 3, 5)
    formatted = _formatted(day)
    assert "PartitionFilters: [isnotnull(year" in formatted
    assert day.select(F.input_file_name().alias("f")).filter(~F.col("f").contains("day=5")).count() == 0


def test_run_rows_are_selected_in_the_scan(spark, sf001):
    from payscreen.sources import lake

    root = q.build_lake(spark, sf001, "test-pushdown")
    stamp = spark.read.parquet(root).select("processed_at").first()[0]
    run_alerts = lake.read_lake(spark, root).filter(F.col("processed_at") == F.lit(stamp)).filter("is_fraud_detected")
    pushed = [line for line in _formatted(run_alerts).splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(processed_at" in pushed[0] and "EqualTo(is_fraud_detected,true)" in pushed[0]
