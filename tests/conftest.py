"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from payscreen.session import build_session

TABLES = ["txn_messages", "txn_history", "alert_docs", "alert_feed"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="payscreen-tests-")
    session = build_session(
        "local[4]",
        app_name="payscreen-tests",
        extra={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": scratch},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], tol: float = 1e-6) -> None:
    """Assert two frames hold the same rows (order ignored), floats within ``tol``."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected)
    a = actual.sort_values(keys, na_position="last").reset_index(drop=True)
    b = expected[list(actual.columns)].sort_values(keys, na_position="last").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xf, yf = x.astype(float), y.astype(float)
            same = ((xf - yf).abs() <= tol) | (xf.isna() & yf.isna())
        elif pd.api.types.is_datetime64_any_dtype(x) or pd.api.types.is_datetime64_any_dtype(y):
            same = (pd.to_datetime(x, utc=True) == pd.to_datetime(y, utc=True)) | (x.isna() & y.isna())
        else:
            same = (x.astype(object).where(x.notna(), None).astype(str)
                    == y.astype(object).where(y.notna(), None).astype(str))
        assert same.all(), f"column {c}: {int((~same).sum())} rows differ"


def message_rows(spark, payloads: list, start_ms: int = 1_772_400_000_000):
    """A landed-topic DataFrame from JSON payload strings (None for a NULL value)."""
    from pyspark.sql import Row
    import datetime as dt

    rows = []
    for i, p in enumerate(payloads):
        ts = dt.datetime.fromtimestamp((start_ms + i * 1000) / 1000, tz=dt.timezone.utc).replace(tzinfo=None)
        rows.append(Row(key=None, value=None if p is None else bytearray(p.encode("utf-8")), topic="transactions",
                        partition=0, offset=i, timestamp=ts, timestampType=0))
    from payscreen.schema import TOPIC_MESSAGE

    return spark.createDataFrame(rows, TOPIC_MESSAGE)
