"""Stored transaction tables written under different schema versions.

Old V1 tables lack the two fraud columns.  Reading V1 and V2 tables together
under the V2 schema gives one table where V1 rows have NULL fraud fields; no
footer merging is needed because the reader schema is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscreen import schema as S


def write_versioned(df: DataFrame, path: str, version: str, mode: str = "errorifexists") -> None:
    """Write transactions in the V1 (17 columns) or V2 (19 columns) shape."""
    columns = S.V1_COLUMNS if version == "V1" else S.V2_COLUMNS
    df.select(*columns).write.mode(mode).parquet(path)


def read_mixed_versions(spark: SparkSession, paths: list[str]) -> DataFrame:
    """V1 and V2 Parquet tables read as one V2 table; missing fields are NULL."""
    return spark.read.schema(S.TRANSACTION_V2).parquet(*paths).select(*S.V2_COLUMNS)
