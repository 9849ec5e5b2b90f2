"""Shared fixtures: a small local session and builders for topic records."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

UTC = dt.timezone.utc


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("latelabel-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="latelabel-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def records(spark, rows):
    """A topic capture from (key, value, partition, offset, timestamp) tuples.

    ``key`` and ``value`` may be str (encoded as UTF-8), bytes or None; a dict
    value is written as JSON.
    """
    def enc(v):
        if v is None or isinstance(v, bytes):
            return v
        if isinstance(v, dict):
            v = json.dumps(v)
        return v.encode("utf-8")

    data = [(enc(k), enc(v), p, o, t) for k, v, p, o, t in rows]
    return spark.createDataFrame(
        data, "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
