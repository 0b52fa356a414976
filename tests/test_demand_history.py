"""Weekly demand, forecasts, competitor prices, drift and refreshed dimensions, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricewise.operators import competition, demand_history
from pricewise.operators.features import build_features
from pricewise.plans import incremental, jobs
from pricewise.sources.schemas import FEATURE_DATASET, PRICE_ELASTICITY
from pricewise.sources.tables import read_raw, read_table, table_path
from pricewise.sources.workspace import workspace_for

SALES = "sale_id long, product_id long, store_id long, date string, units_sold long, current_price double"
MONDAY = dt.date(2025, 1, 6)


def _sales(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SALES)


def test_a_later_sale_never_changes_the_backtest(spark):
    rng = random.Random(1)
    rows = [(p, s, str(MONDAY + dt.timedelta(days=rng.randrange(200))), p * 10 + rng.randrange(9), 1.0) for p in range(8) for s in (1, 2) for _ in range(20)]
    rows.append((1, 1, str(MONDAY + dt.timedelta(days=204)), 3, 1.0))
    sales, last = _sales(spark, rows), MONDAY + dt.timedelta(weeks=29)
    assert demand_history.latest_week(sales) == last
    cut = last - dt.timedelta(weeks=8)
    changed = sales.withColumn("units_sold", F.when(F.to_date("date") > F.lit(cut + dt.timedelta(days=6)), F.col("units_sold") * 50).otherwise(F.col("units_sold")))
    key = lambda r: (r["product_id"], r["store_id"], r["week_start"])
    first, second = ({key(r): r for r in demand_history.weekly_forecasts(demand_history.weekly_demand(s), last).collect()} for s in (sales, changed))
    assert len(first) == 8 * 2 * 16 and set(first) == set(second)
    assert all(first[k]["predicted_units"] == second[k]["predicted_units"] for k in first if k[2] <= last)
    assert any(first[k]["predicted_units"] != second[k]["predicted_units"] for k in first if k[2] > last)
    assert all(r["actual_units"] is None for k, r in first.items() if k[2] > last) and all(r["predicted_units"] >= 0 for r in first.values())
    known = [r["units_sold"] for r in sales.where(F.to_date("date") < F.lit(cut + dt.timedelta(days=7))).collect()]
    mean, tested = sum(known) / len(known), [r for r in first.values() if r["actual_units"] is not None]
    assert sum(abs(r["actual_units"] - r["predicted_units"]) for r in tested) < sum(abs(r["actual_units"] - mean) for r in tested)


def test_forecasts_are_issued_and_the_backtest_is_reported(spark, data_dir):
    root = f"{data_dir}/odd"
    made, ws = jobs.issue_weekly_demand_forecasts(spark, root), workspace_for(spark, root)
    report = read_table(spark, ws.table("forecast_backtest")).first()
    assert report["mae"] < report["baseline_mae"] and made.where("predicted_units is null or isnan(predicted_units) or predicted_units < 0").isEmpty()
    issued = read_table(spark, ws.table("issued_forecasts"))
    assert issued.count() == made.where("actual_units is null").join(issued.select("week_start").distinct(), "week_start", "left_semi").count() > 0
    assert not issued.where("model_version is null or issued_at is null").count()


def test_history_of_a_pair_starts_with_its_first_sale(spark):
    day = lambda week, extra=0: str(MONDAY + dt.timedelta(days=7 * week + extra))
    rows = [(1, 1, day(0), 5, 2.0), (1, 1, day(0, 6), 1, float("nan")), (1, 1, day(5), 7, None), (2, 1, day(53), 1, 1.0), (3, 1, None, 9, 1.0), (3, 1, day(60), None, 1.0)]
    sales = _sales(spark, rows)
    got = {(r["product_id"], r["week_start"]): tuple(r)[3:] for r in demand_history.demand_features(sales.union(sales)).collect()}
    assert len(got) == 55
    assert got[1, MONDAY] == (2, 6, 2.0, None, None, None)
    assert got[1, MONDAY + dt.timedelta(weeks=4)] == (0, 0, None, 0, 1.5, None)
    assert got[1, MONDAY + dt.timedelta(weeks=52)] == (0, 0, None, 0, 0.0, 6)
    assert demand_history.demand_features(sales.limit(0)).count() == 0


def test_pricing_reads_the_estimated_elasticity(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    estimated = jobs.estimate_price_elasticity(spark, root)
    written = read_table(spark, table_path(workspace_for(spark, root).table("estimated"), "price_elasticity"), PRICE_ELASTICITY)
    assert written.schema == PRICE_ELASTICITY and written.count() == estimated.count() > 0
    features = build_features(read_raw(spark, root, "sales_transactions"), read_raw(spark, root, "product_catalog"), written)
    assert features.where("avg_price_elasticity < 0").count() > 0


def test_latest_competitor_price_before_each_sale(spark):
    rng, start = random.Random(3), dt.datetime(2025, 3, 1)
    seen = [
        (rng.choice((1, 2)), rng.choice("ab"), start + dt.timedelta(hours=rng.randrange(0, 900, 6)), rng.choice((None, float("nan"), float("inf"), 0.0, -1.0, 2.0, 3.0, 4.5)))
        for _ in range(400)
    ]
    sales = [(i, rng.choice((1, 1, 1, 2, 9)), (start + dt.timedelta(days=rng.randrange(-2, 45))).date() if i % 10 else None, rng.choice((None, 1.0, 2.05, 9.0))) for i in range(300)]
    priced = spark.createDataFrame(sales, "sale_id long, product_id long, date date, recommended_price double")
    observations = spark.createDataFrame(seen + seen[:50], "product_id long, competitor string, observed_at timestamp_ntz, price double")
    got = {r["sale_id"]: r for r in competition.adjust_to_competition(priced, observations).collect()}
    assert len(got) == 300
    for sale_id, product, date, price in sales:
        earlier = [(at, -p, c) for q, c, at, p in seen if q == product and date and at.date() < date and p and 0 < p < 99]
        latest = max(((at, low) for at, low, _ in earlier), default=(None, None))
        row = got[sale_id]
        assert (row["observed_at"], row["competitor_price"]) == (latest[0], -latest[1] if latest[0] else None)
        assert row["competitor"] == min((c for at, low, c in earlier if (at, low) == latest), default=None)
        if price is None or latest[0] is None:
            assert (row["adjusted_price"], row["adjustment"]) == (price, "no_competitor")
        else:
            assert row["adjusted_price"] == pytest.approx(min(max(price, -latest[1] * 0.95), -latest[1] * 1.05), abs=0.0051)


def test_refresh_follows_changed_catalog_and_elasticity(spark, data_dir, tmp_path):
    source, root, work = f"{data_dir}/sf0.001", str(tmp_path / "data"), str(tmp_path)
    tables = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in ("sales_transactions", "product_catalog", "price_elasticity")}
    for name, rows in tables.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    refresh = lambda **more: incremental.refresh_features(spark, root, f"{work}/features", f"{work}/progress", unit="quarter", loads_per_commit=4, **more)
    refresh(max_loads=4)
    odd = F.col("product_id") % 2 == 1
    tables["product_catalog"].withColumn("base_price", F.when(odd, F.col("base_price") * 2).otherwise(F.col("base_price"))).write.mode("overwrite").parquet(f"{root}/product_catalog.parquet")
    tables["price_elasticity"].where("product_id % 3 != 0").write.mode("overwrite").parquet(f"{root}/price_elasticity.parquet")
    refresh()
    assert refresh() == 0
    sales, catalog, elasticity = (read_raw(spark, root, name) for name in tables)
    full = build_features(sales.dropDuplicates(["sale_id"]), catalog, elasticity)
    rows = lambda df: Counter(tuple(r) for r in df.select(*FEATURE_DATASET.fieldNames()).collect())
    assert rows(incremental.read_features(spark, f"{work}/features")) == rows(full)
