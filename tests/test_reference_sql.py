"""Each job with a reference statement returns exactly what DuckDB computes
from the same raw tables."""

from __future__ import annotations

import duckdb
import pytest

from pricewise.plans import jobs
from pricewise.plans.reference_sql import ORACLES
from pricewise.sources.schemas import RAW_TABLES
from tests.conftest import assert_same_rows

# sf0.01, and the small copy with extra nulls, repeated rows and repeated keys.
SCALES = ("sf0.01", "odd")
JSON_COLUMNS = {"live_feed_records": (1,)}


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for scale in SCALES:
        con = duckdb.connect()
        for name in RAW_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{name}.parquet')")
        cons[scale] = con
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, duck, data_dir, name, scale):
    result = getattr(jobs, name)(spark, f"{data_dir}/{scale}")
    rel = duck[scale].execute(ORACLES[name])
    columns = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert_same_rows(result, expected, columns, JSON_COLUMNS.get(name, ()))
