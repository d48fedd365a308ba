"""Repair of a lake that lacks messages of the topic, for example after lost checkpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscreen.operators import alerts, decode
from payscreen.plans.jobs import run_stamp
from payscreen.schema import V2_COLUMNS
from payscreen.sources import alert_store, lake


def _content() -> list[Column]:
    """The transaction's fields in a form that can be grouped: maps as sorted entries."""
    return [F.array_sort(F.map_entries("metadata")).alias(c) if c == "metadata" else F.col(c) for c in V2_COLUMNS]


def missing_rows(decoded: DataFrame, held: DataFrame) -> DataFrame:
    """Rows of ``decoded`` that ``held`` lacks, by their 19 fields; copies count one by one.

    Both sides are counted per content in one grouped aggregate, so copies merge before the shuffle.
    """
    both = decoded.select(*_content(), F.lit(1).alias("copies")).unionByName(held.select(*_content(), F.lit(-1).alias("copies")))
    lacking = both.groupBy(*V2_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = lacking.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.withColumn("metadata", F.map_from_entries("metadata")).select(*V2_COLUMNS)


def lake_recovery_job(
    spark: SparkSession, messages: DataFrame, lake_root: str, store_path: str, topic_path: str,
    store_format: str = "parquet", store_options: dict[str, str] | None = None,
    topic_format: str = "text", topic_options: dict[str, str] | None = None,
) -> DataFrame:
    """Append to the lake what it lacks of the whole topic, and raise the alerts that were never sent.

    The lake keeps no offsets, so rows are matched by their content.  A second run restores nothing.  Returns the
    restored rows.
    """
    stamp = run_stamp(spark)
    missing = missing_rows(decode.decode_messages(messages, keep=()), lake.read_lake(spark, lake_root))
    lake.write_lake(alerts.score(missing, processed_at=F.lit(stamp)), lake_root)
    restored = lake.read_lake(spark, lake_root).where(F.col("processed_at") == F.lit(stamp))
    documents = alerts.alert_documents(restored)
    alert_store.append_documents(documents, store_path, fmt=store_format, options=store_options)
    alert_store.publish_messages(alerts.alert_messages(documents), topic_path, fmt=topic_format, options=topic_options)
    return restored
