"""Issued demand forecasts: the current issue per product, store and week,
and prices for the forecast weeks.

A forecast key (product, store, week) may be issued several times; the issue
with the latest ``issued_at`` is current.  "Latest" is a ``max`` over a struct
led by ``issued_at``, an aggregate that combines map-side, so merging new
issues into the current table is associative: the current table after a merge
equals the latest issue over everything seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.calendar import parse_sale_date
from pricewise.functions.columns import nan_to_null
from pricewise.functions.pricing import recommended_price

FORECAST_KEY = ("product_id", "store_id", "week_start")


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per forecast key: the latest issue's predicted_units,
    model_version and issued_at.  A latest issue with no predicted_units stays
    missing; an older value is not used."""
    latest = forecasts.groupBy(*FORECAST_KEY).agg(
        F.max(F.struct("issued_at", "predicted_units", "model_version")).alias("__f")
    )
    return latest.select(
        *FORECAST_KEY,
        F.col("__f.predicted_units").alias("predicted_units"),
        F.col("__f.model_version").alias("model_version"),
        F.col("__f.issued_at").alias("issued_at"),
    )


def merge_forecasts(current: DataFrame | None, issued: DataFrame) -> DataFrame:
    """Upsert newly issued forecasts into a current-forecast table."""
    cols = [*FORECAST_KEY, "predicted_units", "model_version", "issued_at"]
    both = issued.select(*cols) if current is None else current.select(*cols).unionByName(issued.select(*cols))
    return latest_forecasts(both)


def latest_stock(sales: DataFrame) -> DataFrame:
    """Per product and store, the inventory_level of the sales row with the
    latest non-missing date (ties: highest sale_id); that level may itself be
    missing."""
    dated = sales.select(
        "product_id", "store_id", "sale_id", "inventory_level", parse_sale_date("date").alias("__d")
    ).where(F.col("__d").isNotNull())
    latest = dated.groupBy("product_id", "store_id").agg(
        F.max(F.struct("__d", "sale_id", "inventory_level")).alias("__s")
    )
    return latest.select("product_id", "store_id", F.col("__s.inventory_level").alias("inventory_level"))


def forecast_prices(current: DataFrame, catalog: DataFrame, elasticity: DataFrame, sales: DataFrame) -> DataFrame:
    """Price each catalog product and store for each forecast week.

    Inner join to catalog rows on (product_id, store_id) (repeats fan out),
    left join to elasticity rows on product_id, left join to the latest stock.
    The price starts from the catalog base price, with forecast units as demand.
    """
    cat = catalog.select(
        F.col("product_id").alias("__c_pid"),
        F.col("store_id").alias("__c_sid"),
        nan_to_null("base_price").alias("current_price"),
    )
    ela = elasticity.select(
        F.col("product_id").alias("__e_pid"),
        nan_to_null("avg_price_elasticity").alias("avg_price_elasticity"),
    )
    stock = latest_stock(sales).select(
        F.col("product_id").alias("__s_pid"), F.col("store_id").alias("__s_sid"), "inventory_level"
    )
    out = current.join(cat, (current["product_id"] == cat["__c_pid"]) & (current["store_id"] == cat["__c_sid"]), "inner")
    out = out.join(ela, out["product_id"] == ela["__e_pid"], "left")
    out = out.join(stock, (out["product_id"] == stock["__s_pid"]) & (out["store_id"] == stock["__s_sid"]), "left")
    out = out.select(
        "product_id",
        "store_id",
        "week_start",
        "current_price",
        nan_to_null("predicted_units").alias("predicted_units"),
        "inventory_level",
        "avg_price_elasticity",
    )
    return recommended_price(out, demand="predicted_units")
