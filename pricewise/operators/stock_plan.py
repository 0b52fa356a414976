"""Prices for stock that isn't replaced: what to ask each week, given how much is left.

Looking back from the last forecast week, the best price for every remaining stock follows from what the stock left
after the week is worth. Demand in a week is Poisson distributed around its forecast; it reacts to the price by the product's
elasticity, and what exceeds the stock is lost. Each product and store is planned by itself, within one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.calendar import parse_sale_date
from pricewise.functions.columns import nan_to_null
from pricewise.functions.rounding import round_cents_exact
from pricewise.operators.forecasts import latest_forecasts, latest_stock

FACTORS = (0.9, 1.0, 1.1, 1.15)
PAIR = ("product_id", "store_id")


def current_elasticity(elasticity: DataFrame) -> DataFrame:
    """(product_id, elasticity): the latest finite estimate, of several the one over most weeks, then the lowest."""
    value = nan_to_null("avg_price_elasticity")
    known = elasticity.where(F.abs(value) < float("inf"))
    latest = known.groupBy("product_id").agg(F.max(F.struct("estimated_on", "n_weeks", (-value).alias("low"))).alias("e"))
    return latest.select("product_id", (-F.col("e.low")).alias("elasticity"))


def _week_value(mean: float, price: float, later: np.ndarray) -> np.ndarray:
    """Expected revenue from one week on for every stock, at a price and mean demand; ``later`` is that from the next week on."""
    units = np.arange(len(later))
    if mean <= 0:
        return later.copy()
    chance = np.exp(units * np.log(mean) - mean - np.concatenate([[0.0], np.cumsum(np.log(units[1:]))]))
    sold = np.concatenate([[0.0], np.cumsum(np.maximum(1 - np.cumsum(chance), 0))[:-1]])
    likely = np.flatnonzero(chance > 1e-300)  # none if demand is far beyond every stock
    reach = int(likely[-1]) + 1 if len(likely) else 1
    return price * sold + np.convolve(chance[:reach], later)[: len(later)]


def best_plan(stock: int, demand: list[float], prices: list[float], response: list[float]) -> tuple[list[np.ndarray], float, float]:
    """Best price for every week and remaining stock, and the expected revenue of that plan and of the second price throughout.

    ``demand`` has each week's mean at the usual price, ``response`` what each of the ``prices`` makes of it. Of prices that are
    equally good the highest counts.
    """
    value = fixed = np.zeros(stock + 1)
    plan = []
    for mean in reversed(demand):
        options = np.stack([_week_value(mean * r, p, value) for p, r in zip(prices, response)])
        value, fixed = options.max(0), _week_value(mean, prices[1], fixed)
        plan.append(np.where(options >= value * (1 - 1e-9), np.array(prices)[:, None], -np.inf).max(0))
    return plan[::-1], float(value[stock]), float(fixed[stock])


def planning_inputs(forecasts: DataFrame, catalog: DataFrame, elasticity: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per product and store with a forecast, a base price and stock: stock, the weeks' mean demand, prices and responses."""
    price = nan_to_null("base_price")
    base = catalog.where((price > 0) & (price < float("inf"))).groupBy(*PAIR).agg(F.min("base_price").alias("base_price"))
    dated = sales.select("sale_id", *PAIR, parse_sale_date("date").alias("sold_on")).where("sold_on is not null")
    last = dated.agg(F.max("sold_on")).first()[0]
    recent = dated.where(F.col("sold_on") > F.date_sub(F.lit(last).cast("date"), 364)).dropDuplicates(["sale_id"])
    lines = recent.groupBy(*PAIR).agg((F.count("*") / 52).alias("lines"))
    units = nan_to_null("predicted_units")
    units = F.when((units > 0) & (units < float("inf")), units).otherwise(F.lit(0.0))
    weeks = latest_forecasts(forecasts).groupBy(*PAIR).agg(F.sort_array(F.collect_list(F.struct("week_start", units.alias("units")))).alias("weeks"))
    rows = weeks.join(base, [*PAIR]).join(latest_stock(sales).where("inventory_level > 0"), [*PAIR]).join(lines, [*PAIR], "left").join(current_elasticity(elasticity), "product_id", "left")
    rows = rows.withColumns({f"raw_{i}": F.col("base_price") * factor for i, factor in enumerate(FACTORS)})
    e, rate = F.coalesce("elasticity", F.lit(0.0)), F.coalesce("lines", F.lit(0.0))
    return rows.select(
        *PAIR, F.col("inventory_level").alias("stock"), F.col("weeks.week_start").alias("weeks"), F.transform("weeks.units", lambda u: u * rate).alias("demand"),
        F.array(*(round_cents_exact(f"raw_{i}") for i in range(len(FACTORS)))).alias("prices"), F.array(*(F.pow(F.lit(f), e) for f in FACTORS)).alias("response"),
    )


def stock_price_plan(inputs: DataFrame) -> DataFrame:
    """The plan of each row of ``planning_inputs``: stock, first_price, expected_revenue, fixed_revenue, and per week the price for
    a remaining stock of 1, 2 and so on."""

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                plan, best, fixed = best_plan(int(row.stock), list(row.demand), list(row.prices), list(row.response))
                rows.append((row.product_id, row.store_id, row.stock, plan[0][-1], best, fixed, [{"week_start": w, "prices": p[1:].tolist()} for w, p in zip(row.weeks, plan)]))
            yield pd.DataFrame(rows, columns=["product_id", "store_id", "stock", "first_price", "expected_revenue", "fixed_revenue", "plan"])

    return inputs.mapInPandas(solve, "product_id long, store_id long, stock long, first_price double, expected_revenue double, fixed_revenue double, plan array<struct<week_start: date, prices: array<double>>>")


def rule_revenue_impact(sales: DataFrame, elasticity: DataFrame) -> DataFrame:
    """Revenue and profit of past sales per department and month, as they were and as the price rule's prices would have made them.

    Units react to the rule's price by the product's elasticity. Each sale counts once; those without a date, units, a finite cost or a finite price above 0 are
    left out, and so are those that the rule would price at 0.
    """
    from pricewise.functions.pricing import recommended_price

    price, cost = nan_to_null("current_price"), nan_to_null("cost_price")
    rows = sales.where(F.col("date").isNotNull() & F.col("units_sold").isNotNull() & (price > 0) & (price < float("inf")) & (F.abs(cost) < float("inf")))
    rows = rows.dropDuplicates(["sale_id"]).join(current_elasticity(elasticity), "product_id", "left").fillna({"elasticity": 0.0})
    rows = recommended_price(rows, demand="units_sold", elasticity="elasticity", output="new_price").where("new_price != 0")
    units = F.col("units_sold") * F.pow(F.col("new_price") / F.col("current_price"), "elasticity")
    return rows.withColumn("new_units", units).groupBy("department", F.trunc(parse_sale_date("date"), "month").alias("month")).agg(
        F.count("*").alias("n_sales"), F.sum(F.expr("current_price * units_sold")).alias("revenue"), F.sum(F.expr("new_price * new_units")).alias("new_revenue"),
        F.sum(F.expr("(current_price - cost_price) * units_sold")).alias("profit"), F.sum(F.expr("(new_price - cost_price) * new_units")).alias("new_profit"),
    )
