"""The price rule and cent rounding."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pricewise.functions.rounding import round_cents_exact, round_cents_rint

NAN = float("nan")

# (price, demand, inventory, elasticity, expected recommendation)
RULE_CASES = [
    (100.0, 151.0, 20, -2.0, 115.00),  # top tier; 20 and -2 do not trigger
    (100.0, 150.0, 20, -1.0, 110.00),  # 150 is in the second tier
    (100.0, 100.004, 20, -1.0, 110.00),  # the rule sees unrounded demand
    (100.0, 100.0, 20, -1.0, 100.00),  # neutral, upper edge
    (100.0, 50.0, 20, -1.0, 100.00),  # neutral, lower edge
    (100.0, 49.99, 20, -1.0, 90.00),  # low demand
    (100.0, 75.0, 19, -1.0, 105.00),  # low stock
    (100.0, 75.0, 20, -2.01, 95.00),  # elastic
    (100.0, 151.0, 19, -3.0, 114.71),  # all three steps
    (100.0, 151.0, 19, -1.0, 120.75),  # largest factor
    (100.0, 49.0, 20, -3.0, 85.50),  # smallest factor
    (100.0, None, None, None, 100.00),  # missing inputs skip their steps
    (100.0, NAN, 20, -1.0, 100.00),  # NaN is not high demand
    (100.0, 75.0, 20, NAN, 100.00),  # NaN is not elastic
    (None, 151.0, 19, -3.0, None),  # missing price
    (NAN, 151.0, 19, -3.0, None),  # NaN price counts as missing
    (2.675, 75.0, 20, -1.0, 2.67),  # just below a tie in binary
    (0.125, 75.0, 20, -1.0, 0.12),  # an exact tie goes to even
]


def python_rule(price, demand, inventory, elasticity):
    """The rule as plain Python, multiplying one factor at a time."""
    p = price
    if demand is not None and not math.isnan(demand):
        if demand > 150:
            p = p * 1.15
        elif demand > 100:
            p = p * 1.10
        elif demand < 50:
            p = p * 0.90
    if inventory is not None and inventory < 20:
        p = p * 1.05
    if elasticity is not None and not math.isnan(elasticity) and elasticity < -2:
        p = p * 0.95
    return round(p, 2)


cents = st.integers(min_value=1, max_value=2_000_000).map(lambda c: c / 100.0)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_exact_cent_rounding_equals_python_round(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r["i"]: r["y"] for r in df.select("i", round_cents_exact("x").alias("y")).collect()}
    for i, v in enumerate(values):
        assert got[i] == round(v, 2), (v, got[i])


def test_half_cent_products_round_like_python(spark):
    # Two-decimal prices times the rule's factors often land on half a cent.
    values = [p / 100.0 * f for p in range(1, 4001) for f in (1.15, 1.10, 0.90, 1.05, 0.95)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = dict(df.select("i", round_cents_exact("x").alias("y")).collect())
    assert all(got[i] == round(v, 2) for i, v in enumerate(values))


def test_rint_rounding_is_numpy_style(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.135,)], "x double")
    got = [r[0] for r in df.select(round_cents_rint("x")).collect()]
    assert got == [round(2.675 * 100) / 100, 0.12, round(0.135 * 100) / 100]
