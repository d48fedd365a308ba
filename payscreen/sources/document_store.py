"""A store of documents in Parquet files that holds one document per id.

Documents are spread over buckets by id.  An upsert writes the buckets it touches again, into new files, and then a new
version of a small table that names the current files of every bucket.  That table is written last and as one file, so a
reader sees an upsert whole or not at all, and one that stopped half-way leaves the store as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payscreen.operators.dedup import latest_per_key
from payscreen.session import path_exists, written

VERSIONS_SCHEMA = "buckets int, bucket int, folder string, version long"


def upsert_documents(
    spark: SparkSession, path: str, documents: DataFrame, key: str, order: Sequence[str], without_key: Sequence[str], buckets: int = 64
) -> None:
    """Put ``documents`` into the store; of those with the same ``key`` the one with the largest ``order`` stays.

    Documents without a key are told apart by ``without_key``.  Giving the same documents again changes nothing.
    The first upsert fixes the number of buckets: choose it so that one bucket is quick to write.  One writer at a time
    may use a store.  Files that the newest version does not name are no longer needed once their readers have finished.
    """
    version, buckets, current = _newest(spark, path, buckets)
    apart = [F.when(F.col(key).isNull(), F.col(c)) for c in without_key]
    # Written once, so that finding the touched buckets does not compute the documents a second time.
    bucket = F.pmod(F.xxhash64(key, *apart), F.lit(buckets)).cast("int")
    changed = written(spark, documents.withColumn("bucket", bucket), "upsert")
    touched = [row[0] for row in changed.select("bucket").distinct().collect()]
    if not touched:
        return
    earlier = [f"{path}/{current[b]}" for b in touched if b in current]
    if earlier:
        stored = spark.read.schema(documents.schema).parquet(*earlier)
        changed = changed.unionByName(stored.withColumn("bucket", bucket))
    folder = f"documents/{uuid.uuid4().hex}"
    merged = latest_per_key(changed, key, order, without_key)
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/{folder}")

    current |= {b: f"{folder}/bucket={b}" for b in touched}
    files = spark.createDataFrame([(buckets, b, f, version + 1) for b, f in current.items()], VERSIONS_SCHEMA)
    files.coalesce(1).write.mode("append").partitionBy("version").parquet(f"{path}/versions")


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The documents of the store's newest version; none if nothing was stored yet."""
    current = _newest(spark, path, 0)[2]
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{folder}" for folder in current.values()])


def _newest(spark: SparkSession, path: str, buckets: int) -> tuple[int, int, dict[int, str]]:
    """Number of the newest version, number of buckets, and the folder of each bucket that has documents."""
    if not path_exists(spark, f"{path}/versions"):
        return 0, buckets, {}
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{path}/versions")
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        return 0, buckets, {}
    rows = versions.where(F.col("version") == newest).collect()
    return newest, rows[0]["buckets"], {row["bucket"]: row["folder"] for row in rows}
