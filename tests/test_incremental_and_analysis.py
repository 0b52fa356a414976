"""Incremental feature refresh, forecasts and price analysis."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from pricewise.operators import analysis, forecasts
from pricewise.operators.features import build_features
from pricewise.plans import incremental
from pricewise.sources.schemas import DEMAND_FORECAST, FEATURE_DATASET
from pricewise.sources.tables import read_raw


def _rows(df):
    return Counter(tuple(r) for r in df.select(*FEATURE_DATASET.fieldNames()).collect())


def test_incremental_refresh_with_restart_equals_full_build(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="pricewise-incr-")
    table, progress = f"{work}/features", f"{work}/progress"
    first = incremental.refresh_features(spark, root, table, progress, unit="quarter", max_loads=3)
    assert first == 3
    rest = incremental.refresh_features(spark, root, table, progress, unit="quarter", loads_per_commit=2)
    assert rest > 0
    assert incremental.refresh_features(spark, root, table, progress, unit="quarter") == 0
    sales = read_raw(spark, root, "sales_transactions").dropDuplicates(["sale_id"])
    full = build_features(sales, read_raw(spark, root, "product_catalog"), read_raw(spark, root, "price_elasticity"))
    assert _rows(incremental.read_features(spark, table)) == _rows(full)


def test_forecast_merge_keeps_latest_issue_even_when_missing(spark):
    t = dt.datetime(2025, 12, 1)
    wk = dt.date(2026, 1, 5)
    issued = spark.createDataFrame(
        [(1, 1, wk, 10.0, "v1", t), (1, 1, wk, None, "v2", t + dt.timedelta(days=1)), (1, 1, wk, 10.0, "v1", t)],
        DEMAND_FORECAST,
    )
    first = forecasts.merge_forecasts(None, issued.limit(1))
    merged = forecasts.merge_forecasts(first, issued).collect()
    assert len(merged) == 1 and merged[0]["predicted_units"] is None and merged[0]["model_version"] == "v2"


def test_revenue_maximizing_price_matches_brute_force(spark):
    # Made-up sales of two products: one with falling demand, one sold at a single price.
    rows = [(1, p, q) for p, q in [(2.0, 90), (3.0, 70), (4.0, 52), (5.0, 30), (6.0, 11)]] + [(2, 9.99, 5), (2, 9.99, 7)]
    sales = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "sale_id long, product_id long, current_price double, units_sold long")
    out = {r["product_id"]: r for r in analysis.revenue_maximizing_prices(sales).collect()}
    # Brute force over a fine grid of the sold price range with the same fit.
    n = 5
    ps, qs = [r[1] for r in rows[:5]], [r[2] for r in rows[:5]]
    mp, mq = sum(ps) / n, sum(qs) / n
    b = sum((p - mp) * (q - mq) for p, q in zip(ps, qs)) / sum((p - mp) ** 2 for p in ps)
    a = mq - b * mp
    grid = [2.0 + i * 0.0001 for i in range(40001)]
    best = max(grid, key=lambda p: p * max(a + b * p, 0))
    assert abs(out[1]["optimal_price"] - round(best, 2)) <= 0.01
    assert out[2]["optimal_price"] == 9.99 and out[2]["method"] == "single_price"


def test_current_forecast_upsert_is_idempotent(spark, data_dir):
    from pricewise.plans import jobs

    root = f"{data_dir}/odd"
    first = Counter(map(tuple, jobs.latest_demand_forecasts(spark, root).collect()))
    second = Counter(map(tuple, jobs.latest_demand_forecasts(spark, root).collect()))
    assert first == second and sum(first.values()) > 0


def test_incremental_refresh_on_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    work = tempfile.mkdtemp(prefix="pricewise-incr-odd-")
    table, progress = f"{work}/features", f"{work}/progress"
    incremental.refresh_features(spark, root, table, progress, unit="month", loads_per_commit=12)
    sales = read_raw(spark, root, "sales_transactions").dropDuplicates(["sale_id"])
    full = build_features(sales, read_raw(spark, root, "product_catalog"), read_raw(spark, root, "price_elasticity"))
    assert _rows(incremental.read_features(spark, table)) == _rows(full)


def test_latest_stock_takes_the_latest_dated_row(spark):
    # Sales rows made up for the test.
    sales = spark.createDataFrame(
        [
            (1, "2025-01-05", 7, 1, 40),
            (2, "2025-01-09 08:00:00", 7, 1, None),  # latest date, missing stock: stays missing
            (3, None, 7, 1, 99),  # no date: ignored
            (4, "2025-01-03", 8, 1, 10),
            (6, "2025-01-03", 8, 1, 12),  # same date: the higher sale_id wins
        ],
        "sale_id long, date string, product_id long, store_id long, inventory_level long",
    )
    got = {r["product_id"]: r["inventory_level"] for r in forecasts.latest_stock(sales).collect()}
    assert got == {7: None, 8: 12}


def test_rows_that_reach_a_processed_month_are_picked_up(spark, data_dir, tmp_path):
    source, root = f"{data_dir}/sf0.001", str(tmp_path / "data")
    for name in ("product_catalog", "price_elasticity"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    sales = spark.read.parquet(f"{source}/sales_transactions.parquet")
    early = F.dayofmonth("loaded_at") <= 12
    table, progress = str(tmp_path / "features"), str(tmp_path / "progress")
    sales.where(early).write.parquet(f"{root}/sales_transactions.parquet")
    incremental.refresh_features(spark, root, table, progress, unit="month", loads_per_commit=12)
    sales.where(~early).write.mode("append").parquet(f"{root}/sales_transactions.parquet")
    incremental.refresh_features(spark, root, table, progress, unit="month", loads_per_commit=12)
    ids = {r[0] for r in incremental.read_features(spark, table).select("sale_id").collect()}
    assert ids == {r[0] for r in sales.select("sale_id").collect()}


def test_price_curve_keeps_its_slope_among_large_prices(spark):
    rows = spark.range(100_000).selectExpr(
        "id as sale_id", "1L as product_id", "1000 + (id % 100) / 1000 as current_price",
        "cast(2000000 - 1000 * (1000 + (id % 100) / 1000) as double) as units_sold",
    )
    assert abs(analysis.revenue_maximizing_prices(rows).first()["slope"] + 1000) < 0.01
