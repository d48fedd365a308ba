"""The Parquet lake: round trip, partitions, date slices and compaction."""

from pyspark.sql import functions as F

from payscreen.operators import alerts, decode
from payscreen.plans.jobs import run_stamp, screening_batch_job
from payscreen.schema import LAKE_COLUMNS
from payscreen.session import new_work_dir
from payscreen.sources import lake

COMPARABLE = [c for c in LAKE_COLUMNS if c not in ("metadata", "processed_at", "processing_date")]


def _scored(spark, sf001, stamp):
    messages = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    return alerts.score(decode.decode_messages(messages, keep=()), processed_at=F.lit(stamp))


def test_round_trip_and_partitions(spark, sf001):
    root = f"{new_work_dir(spark, 'test-lake')}/lake"
    stamp = run_stamp(spark)
    scored = _scored(spark, sf001, stamp)
    lake.write_lake(scored, root)
    back = lake.read_lake(spark, root)
    assert back.columns == LAKE_COLUMNS
    assert back.select(*COMPARABLE).exceptAll(scored.select(*COMPARABLE)).count() == 0
    assert scored.select(*COMPARABLE).exceptAll(back.select(*COMPARABLE)).count() == 0
    assert back.filter(F.col("processing_date") != F.to_date("processed_at")).count() == 0
    parts = lake.lake_partitions(spark, root)
    assert parts.agg(F.sum("n_rows")).first()[0] == scored.count()
    assert parts.filter((F.col("n_files") < 1) | (F.col("n_bytes") <= 0)).count() == 0
    assert parts.filter(F.col("year").isNull()).count() == 1

    day = lake.read_lake_day(spark, root, 2026, 3, 5)
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    assert day.count() == back.filter("year = 2026 AND month = 3 AND day = 5").count() > 0
    assert day.filter("year != 2026 OR month != 3 OR day != 5").count() == 0


def test_many_tasks_write_few_files_per_day(spark, sf001):
    root = f"{new_work_dir(spark, 'test-lake')}/lake"
    lake.write_lake(_scored(spark, sf001, run_stamp(spark)).repartition(40), root)
    assert lake.lake_partitions(spark, root).agg(F.max("n_files")).first()[0] <= 2


def test_compaction_laws(spark, sf001):
    root = f"{new_work_dir(spark, 'test-compact')}/lake"
    stamp = run_stamp(spark)
    scored = _scored(spark, sf001, stamp)
    for part in scored.randomSplit([0.3, 0.3, 0.4], seed=7):
        lake.write_lake(part.repartition(3), root)
    target = f"{new_work_dir(spark, 'test-compact')}/compacted"
    report = lake.compact_lake(spark, root, target).collect()
    assert all(r["n_files_after"] <= r["n_files_before"] for r in report)
    assert all(r["n_files_after"] == 1 for r in report)
    before = lake.read_lake(spark, root).select(*COMPARABLE)
    after = lake.read_lake(spark, target).select(*COMPARABLE)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_screening_batch_job_outputs(spark, sf001):
    work = new_work_dir(spark, "test-screening")
    rows = screening_batch_job(spark, f"{sf001}/txn_messages.parquet", f"{work}/lake", f"{work}/store",
                               f"{work}/topic")
    total = rows.count()
    assert total == spark.read.parquet(f"{sf001}/txn_messages.parquet").count()
    frauds = rows.filter("is_fraud_detected").count()
    assert spark.read.parquet(f"{work}/store").count() == frauds
    assert spark.read.text(f"{work}/topic").count() == frauds
    assert rows.select("processed_at").distinct().count() == 1
