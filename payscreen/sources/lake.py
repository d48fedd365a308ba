"""The date-partitioned Parquet lake of scored transactions.

Layout: ``<root>/year=Y/month=M/day=D/part-*.parquet``; rows whose event time
is NULL land in the NULL partition (``year=__HIVE_DEFAULT_PARTITION__``).
Rows are only ever appended; a compaction writes a new, compacted copy and
leaves the source untouched, so readers of either copy stay consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscreen.schema import LAKE_COLUMNS, LAKE_PARTITION_COLUMNS, TRANSACTION_V2

LAKE_SCHEMA = T.StructType(
    TRANSACTION_V2.fields
    + [
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("transaction_time", T.TimestampType()),
        T.StructField("is_fraud_detected", T.BooleanType()),
        T.StructField("fraud_detection_reason", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

# Files above this size are left as they are by compaction.
COMPACT_TARGET_BYTES = 128 * 1024 * 1024


def write_lake(scored: DataFrame, root: str, mode: str = "append") -> None:
    """Append scored rows to the lake, partitioned by event year, month and day.

    Rows are first gathered by day, so a day gets a few files and not one per
    task.  Adaptive execution splits large days and joins small ones.
    """
    by_day = scored.select(*LAKE_COLUMNS).hint("rebalance", *LAKE_PARTITION_COLUMNS)
    by_day.write.mode(mode).partitionBy(*LAKE_PARTITION_COLUMNS).parquet(root)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """All lake rows with the lake schema; partition columns read as int."""
    return spark.read.schema(LAKE_SCHEMA).parquet(root).select(*LAKE_COLUMNS)


def read_lake_day(spark: SparkSession, root: str, year: int, month: int, day: int) -> DataFrame:
    """One event day of the lake; the filter prunes every other partition."""
    lake = read_lake(spark, root)
    return lake.filter((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows per data file of the lake, with its partition and size."""
    lake = spark.read.schema(LAKE_SCHEMA).parquet(root)
    return lake.select(
        "year", "month", "day", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
    ).groupBy("year", "month", "day", "file_path", "file_size").agg(F.count(F.lit(1)).alias("n_rows"))


def lake_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: rows, data files and their total size."""
    return lake_files(spark, root).groupBy("year", "month", "day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("file_size").cast("bigint").alias("n_bytes"),
    )


def compact_lake(spark: SparkSession, source_root: str, target_root: str,
                 target_bytes: int = COMPACT_TARGET_BYTES) -> DataFrame:
    """Rewrite every partition of a lake into few files of about ``target_bytes``.

    The compacted lake is written to ``target_root``; the source is never
    modified, so readers of it are never disturbed, and switching readers to
    the new root is a single pointer change.  Each output partition gets
    ``ceil(bytes / target_bytes)`` files (never more than it had): the rows are spread over that many
    tasks by a hash of each row's place in its file, so one large day never
    lands in a single task.  Returns per partition the rows and file counts before and
    after.
    """
    before = lake_partitions(spark, source_root)
    slots = before.select(
        F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("day").alias("_d"),
        F.least(F.col("n_files"), F.greatest(F.lit(1), F.ceil(F.col("n_bytes") / F.lit(target_bytes))))
        .cast("int").alias("_slots"),
    )
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    lake = spark.read.schema(LAKE_SCHEMA).parquet(source_root).select(*LAKE_COLUMNS, *place)
    same_day = (F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m"))
                & F.col("day").eqNullSafe(F.col("_d")))
    keyed = lake.join(slots, on=same_day, how="inner").withColumn(
        "_slot", F.pmod(F.xxhash64("_file", "_row"), F.col("_slots")))
    keyed.repartition("year", "month", "day", "_slot").select(*LAKE_COLUMNS).write.mode(
        "errorifexists").partitionBy(*LAKE_PARTITION_COLUMNS).parquet(target_root)
    after = lake_partitions(spark, target_root)
    on = [before[c].eqNullSafe(after[c]) for c in ("year", "month", "day")]
    return before.join(after, on=on[0] & on[1] & on[2], how="left").select(
        before["year"], before["month"], before["day"], before["n_rows"],
        before["n_files"].alias("n_files_before"), after["n_files"].alias("n_files_after"),
    )
