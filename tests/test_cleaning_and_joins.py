"""Cleaning, joins and features on small hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from pricewise.operators import cleaning, joins
from pricewise.operators.features import build_features, build_master
from pricewise.sources.schemas import PRICE_ELASTICITY, PRODUCT_CATALOG, SALES_TRANSACTIONS

NAN = float("nan")
T0 = dt.datetime(2024, 1, 7, 3, 0, 0, 123456)


# Every row below is made up for the tests, damaged values included.
def sale(sale_id, date="2024-01-06", product_id=1, name="Tea", dept="Drinks", store=1, base=10.0,
         current=9.0, cost=5.0, inventory=30, units=60, revenue=540.0, profit=240.0):
    return (sale_id, date, product_id, name, dept, store, base, current, cost, inventory, units, revenue, profit, T0)


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(
        [
            (1, "Tea", "Drinks", 1, "A1", 11.0, 6.0),
            (2, "Cake", None, 1, None, 0.0, 1.0),
            (3, "Jam", "Food", 1, "A3", 4.0, 2.0),
            (3, "Jam", "Food", 1, "A3b", 4.4, 2.0),
        ],
        PRODUCT_CATALOG,
    )


@pytest.fixture()
def elasticity(spark):
    return spark.createDataFrame(
        [(1, -2.5, 10, dt.date(2025, 1, 1)), (3, -0.5, 10, dt.date(2025, 1, 1)), (3, NAN, 12, dt.date(2025, 2, 1))],
        PRICE_ELASTICITY,
    )


def test_clean_sales_dedupes_parses_and_drops(spark):
    rows = [
        sale(1),
        sale(1),  # an exact re-sent copy
        sale(2, date="2024-01-06 13:45:00"),
        sale(3, current=NAN),
        sale(4, dept=None),
        sale(5, cost=NAN),
        sale(6, date=None),
    ]
    out = cleaning.clean_sales(spark.createDataFrame(rows, SALES_TRANSACTIONS)).collect()
    assert sorted(r["sale_id"] for r in out) == [1, 2]
    assert all(r["date"] == dt.date(2024, 1, 6) for r in out)


def test_clean_sales_fails_on_unparseable_date(spark):
    df = spark.createDataFrame([sale(1, date="not-a-date")], SALES_TRANSACTIONS)
    with pytest.raises((PySparkException, Py4JJavaError)):
        cleaning.clean_sales(df).collect()


def test_quarantine_accounts_for_every_row(spark):
    rows = [sale(1), sale(1), sale(1), sale(2, units=None), sale(3, current=NAN), sale(3, current=NAN), sale(4)]
    df = spark.createDataFrame(rows, SALES_TRANSACTIONS)
    accepted, rejected = cleaning.quarantine_sales(df)
    reasons = sorted((r["sale_id"], r["reason"]) for r in rejected.collect())
    assert reasons == [
        (1, "repeat"), (1, "repeat"), (2, "missing:units_sold"), (3, "missing:current_price"), (3, "repeat"),
    ]
    assert sorted(r["sale_id"] for r in accepted.collect()) == [1, 4]
    assert sorted(r["sale_id"] for r in cleaning.clean_sales(df).collect()) == [1, 4]


def test_clean_catalog_fills_after_distinct(spark, catalog):
    df = catalog.unionByName(catalog.limit(1)).unionByName(
        spark.createDataFrame([(2, "Cake", None, 1, "Unknown", 0.0, 1.0)], PRODUCT_CATALOG)
    )
    out = cleaning.clean_catalog(df).where("product_id = 2").collect()
    # NULL and 'Unknown' aisles were distinct rows before the fill: both stay.
    assert len(out) == 2 and all(r["department"] == "Unknown" and r["aisle"] == "Unknown" for r in out)
    assert cleaning.clean_catalog(df).where("product_id = 1").count() == 1


def test_clean_elasticity_and_fill_missing(spark, elasticity):
    out = sorted(r["avg_price_elasticity"] for r in cleaning.clean_elasticity(elasticity).collect())
    assert out == [-2.5, -0.5, 0.0]
    df = spark.createDataFrame([(None, None, None)], "a double, b string, c date")
    row = cleaning.fill_missing(df).first()
    assert (row["a"], row["b"], row["c"]) == (0.0, "0", None)


def test_master_joins_null_safe_and_fans_out(spark, catalog, elasticity):
    rows = [
        sale(1),
        sale(2, product_id=2, name="Cake", dept=None),  # NULL department matches NULL
        sale(3, product_id=3, name="Jam", dept="Food"),  # two catalog rows, two elasticity rows
        sale(4, name="tea"),  # case differs: no catalog match
        sale(5, store=999),
    ]
    master = build_master(spark.createDataFrame(rows, SALES_TRANSACTIONS), catalog, elasticity)
    got = {}
    for r in master.collect():
        got.setdefault(r["sale_id"], []).append(r)
    assert len(got[1]) == 1 and got[1][0]["base_price"] == 11.0 and got[1][0]["profit_margin"] == 3.0
    assert got[2][0]["aisle"] is None and got[2][0]["base_price"] == 0.0 and got[2][0]["avg_price_elasticity"] is None
    assert len(got[3]) == 4
    assert sorted(x["avg_price_elasticity"] is None for x in got[3]) == [False, False, True, True]
    assert got[4][0]["base_price"] is None and got[4][0]["avg_price_elasticity"] == -2.5
    assert got[5][0]["cost_price"] is None and got[5][0]["profit_margin"] is None


def test_features_calendar_and_divisions(spark, catalog, elasticity):
    rows = [sale(1), sale(2, product_id=2, name="Cake", dept=None, inventory=-1), sale(3, date=None)]
    feats = {r["sale_id"]: r for r in build_features(spark.createDataFrame(rows, SALES_TRANSACTIONS), catalog, elasticity).collect()}
    sat = feats[1]
    assert (sat["day_of_week"], sat["weekend"], sat["day"], sat["month"]) == (5, 1, 6, 1)
    assert sat["discount"] == 2.0 and sat["discount_pct"] == pytest.approx(2.0 / 11.0 * 100)
    assert sat["high_elasticity"] == 1 and sat["inventory_ratio"] == 60 / 31
    cake = feats[2]
    assert cake["discount_pct"] is None and cake["inventory_ratio"] is None  # base 0; stock -1
    assert feats[3]["day_of_week"] is None and feats[3]["weekend"] == 0


def test_match_counts_and_key_conflicts(spark, catalog, elasticity):
    rows = [sale(1), sale(3, product_id=3, name="Jam", dept="Food"), sale(4, product_id=4, name="X")]
    report = {r["sale_id"]: r for r in joins.unmatched_sales(spark.createDataFrame(rows, SALES_TRANSACTIONS), catalog, elasticity).collect()}
    assert 1 not in report
    assert (report[3]["catalog_matches"], report[3]["elasticity_matches"]) == (2, 2)
    assert (report[4]["catalog_matches"], report[4]["elasticity_matches"]) == (0, 0)
    conflicts = {(r["table_name"], r["product_id"]): r for r in joins.join_key_conflicts(catalog, elasticity).collect()}
    assert conflicts[("product_catalog", 3)]["row_count"] == 2 and conflicts[("product_catalog", 3)]["distinct_rows"] == 2
    assert conflicts[("price_elasticity", 3)]["store_id"] is None


def test_product_dimension_defaults(spark, catalog, elasticity):
    dim = joins.product_dimension(catalog, elasticity).collect()
    by = sorted((r["product_id"], r["aisle"] or "", r["avg_price_elasticity"]) for r in dim)
    assert by == [(1, "A1", -2.5), (2, "", -1.0), (3, "A3", -1.0), (3, "A3", -0.5), (3, "A3b", -1.0), (3, "A3b", -0.5)]


def test_key_conflicts_count_nan_rows_as_equal(spark):
    catalog = spark.createDataFrame([], PRODUCT_CATALOG)
    elasticity = spark.createDataFrame(
        [(5, NAN, 3, None), (5, NAN, 3, None), (5, -1.0, 3, None), (6, None, 1, None)], PRICE_ELASTICITY
    )
    rows = {r["product_id"]: (r["row_count"], r["distinct_rows"]) for r in joins.join_key_conflicts(catalog, elasticity).collect()}
    assert rows == {5: (3, 2)}
