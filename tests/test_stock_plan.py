"""The price plan for limited stock against a search of all plans, on small made-up cases."""

from __future__ import annotations

import math
import random
from functools import cache

import pytest

from pricewise.operators import stock_plan
from pricewise.plans import jobs
from pricewise.sources.tables import read_table
from pricewise.sources.workspace import workspace_for


def _revenue(stock: int, demand: list[float], prices: list[float], response: list[float]) -> tuple[float, list[float]]:
    """Best expected revenue and that of each first price, by trying every price for every stock and outcome."""

    @cache
    def value(week: int, left: int) -> float:
        return max(options(week, left)) if week < len(demand) and left else 0.0

    def options(week: int, left: int) -> list[float]:
        out = []
        for price, r in zip(prices, response):
            mean, total, rest = demand[week] * r, 0.0, 1.0
            for sold in range(left):
                chance = math.exp(-mean) * mean**sold / math.factorial(sold)
                total, rest = total + chance * (price * sold + value(week + 1, left - sold)), rest - chance
            out.append(total + rest * price * left)
        return out

    return value(0, stock), options(0, stock)


def test_plan_equals_exhaustive_search():
    rng = random.Random(9)
    for _ in range(60):
        stock, prices = rng.randint(1, 12), [9.0, 10.0, 11.0, 11.5]
        demand = [rng.choice((0.0, rng.random() * 6)) for _ in range(rng.randint(1, 5))]
        response = [f ** rng.uniform(-4, 1) for f in stock_plan.FACTORS]
        response[1] = 1.0
        plan, best, fixed = stock_plan.best_plan(stock, demand, prices, response)
        want, first = _revenue(stock, demand, prices, response)
        assert best == pytest.approx(want, abs=1e-9) and best >= fixed == pytest.approx(_revenue(stock, demand, [10.0], [1.0])[0], abs=1e-9)
        assert plan[0][stock] == max(p for p, r in zip(prices, first) if r >= want * (1 - 1e-9) - 1e-12)


def test_large_demand_sells_everything():
    plan, best, _ = stock_plan.best_plan(300, [5000.0], [9.0, 10.0, 11.0, 11.5], [1.0] * 4)
    assert best == pytest.approx(300 * 11.5) and plan[0][300] == 11.5
    for mean in (690.0, 720.0, 745.0, 800.0):  # the chance of selling less than the stock ends up around the smallest number above 0
        plan, best, fixed = stock_plan.best_plan(1, [mean, 1.0], [9.0, 10.0, 11.0, 11.5], [1.0] * 4)
        assert best == pytest.approx(11.5) and fixed == pytest.approx(10.0) and plan[0][1] == 11.5


def test_plan_is_written_for_every_week_and_stock(spark, data_dir):
    root = f"{data_dir}/odd"
    result = jobs.limited_stock_price_plan(spark, root)
    assert result.count() == result.select("product_id", "store_id").distinct().count() > 0
    assert result.where("expected_revenue < fixed_revenue * (1 - 1e-12) or first_price is null").isEmpty()
    plan = read_table(spark, workspace_for(spark, root).table("stock_price_plan"))
    assert plan.where("exists(plan, week -> size(week.prices) != stock)").isEmpty()
