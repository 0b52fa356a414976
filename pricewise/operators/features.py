"""The master and feature tables.

Master: sales rows joined to the catalog (four keys) and to elasticity
(product), keeping the catalog's base and cost price, plus the profit margin
and two flags.  Features: the master row plus calendar, discount, stock,
ratio and elasticity features.  Both are one lazy plan: two joins and
narrow projections that whole-stage code generation fuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.calendar import day_of_week, parse_sale_date, weekend
from pricewise.functions.columns import flag, nan_to_null, safe_divide
from pricewise.operators.cleaning import clean_catalog, clean_elasticity, clean_sales
from pricewise.operators.joins import join_catalog, join_elasticity

# Thresholds of the stock and demand flags.
LOW_STOCK_THRESHOLD = 20
HIGH_DEMAND_THRESHOLD = 100
HIGH_ELASTICITY_THRESHOLD = -1


def profit_margin() -> Column:
    """current_price - cost_price: an amount per unit, not a ratio."""
    return F.col("current_price") - F.col("cost_price")


def inventory_risk(threshold: int = LOW_STOCK_THRESHOLD) -> Column:
    return flag(F.col("inventory_level") < threshold)


def high_demand(threshold: int = HIGH_DEMAND_THRESHOLD) -> Column:
    return flag(F.col("units_sold") > threshold)


def discount() -> Column:
    """base_price - current_price; negative for a mark-up."""
    return F.col("base_price") - F.col("current_price")


def discount_pct() -> Column:
    """discount / base_price * 100, unrounded; NULL when base_price is 0."""
    return safe_divide(discount(), F.col("base_price")) * F.lit(100.0)


def inventory_ratio() -> Column:
    """units_sold / (inventory_level + 1); NULL when the divisor is 0."""
    return safe_divide(F.col("units_sold"), F.col("inventory_level") + F.lit(1))


def high_elasticity(threshold: float = HIGH_ELASTICITY_THRESHOLD) -> Column:
    return flag(F.col("avg_price_elasticity") < threshold)


def build_master(sales: DataFrame, catalog: DataFrame, elasticity: DataFrame, clean: bool = False) -> DataFrame:
    """The master table: one row per sales row and matching catalog and
    elasticity row (or once when unmatched).

    With ``clean=True`` the three inputs are cleaned first.  NaN counts as
    missing throughout.
    """
    if clean:
        sales, catalog, elasticity = clean_sales(sales), clean_catalog(catalog), clean_elasticity(elasticity)
    types = dict(sales.dtypes)
    sales_cols = [
        nan_to_null(c).alias(c) if types[c] == "double" else F.col(c)
        for c in sales.columns
        if c not in ("base_price", "cost_price")
    ]
    master = join_elasticity(join_catalog(sales.select(*sales_cols), catalog), elasticity)
    return master.withColumns(
        {
            "profit_margin": profit_margin(),
            "inventory_risk": inventory_risk(),
            "high_demand": high_demand(),
        }
    )


def add_features(master: DataFrame) -> DataFrame:
    """Feature columns for every master row; the date becomes a DATE."""
    with_date = master.withColumn("date", parse_sale_date("date"))
    return with_date.withColumns(
        {
            "day": F.dayofmonth("date"),
            "month": F.month("date"),
            "day_of_week": day_of_week("date"),
        }
    ).withColumns(
        {
            "weekend": weekend("day_of_week"),
            "discount": discount(),
            "discount_pct": discount_pct(),
            "low_stock": F.col("inventory_risk"),
            "inventory_ratio": inventory_ratio(),
            "profit_per_unit": F.col("profit_margin"),
            "high_elasticity": high_elasticity(),
            "high_sales": high_demand(),
        }
    )


def build_features(sales: DataFrame, catalog: DataFrame, elasticity: DataFrame, clean: bool = False) -> DataFrame:
    """Master table and features in one plan."""
    return add_features(build_master(sales, catalog, elasticity, clean=clean))
