"""Shared fixtures: one local Spark session with its own work folder, the
data folders named by TEST_DATA_DIR, and a result comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1; there is no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="pricewise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("pricewise.work.dir", work)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):  # numpy scalars
        return _norm(v.item(), digits)
    return v


def normalise(rows, json_columns=(), digits: int = 6):
    out = []
    for row in rows:
        vals = []
        for i, v in enumerate(row):
            if i in json_columns and v is not None:
                obj = json.loads(v)
                v = json.dumps({k: _norm(x, digits) for k, x in obj.items()}, sort_keys=True, default=str)
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return out


def assert_same_rows(spark_df, expected_rows, expected_columns=None, json_columns=(), digits: int = 6):
    """The Spark result equals the expected rows as a multiset (floats to
    ``digits`` places, NaN equal to NULL)."""
    if expected_columns is not None:
        assert spark_df.columns == list(expected_columns)
    got = Counter(normalise(spark_df.collect(), json_columns, digits))
    want = Counter(normalise(expected_rows, json_columns, digits))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
