"""Message decoding, stream restarts, event publishing and live figures."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from pricewise.sources.schemas import TRANSACTION_MESSAGES

T0 = dt.datetime(2025, 10, 1, 12, 0, 0)

GOOD = (
    '{"product_id": 7, "product_name": "Cr\\u00e8me", "cost_price": 1.5, "base_price": 2, '
    '"current_price": 1.9, "discount_pct": 5, "inventory_level": 12, "avg_price_elasticity": -1.0, '
    '"day_of_week": 2, "month": 10, "timestamp": "2025-10-01T08:00:01.000123"}'
)


def _variant(**changes):
    obj = json.loads(GOOD)
    for k, v in changes.items():
        if v is _MISSING:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


_MISSING = object()

# Payloads made up for the test: valid ones, and malformed ones of each cause.
PAYLOADS = [
    (GOOD, "ok", None),
    (GOOD.replace('"cost_price": 1.5', '"cost_price": NaN'), "ok", None),
    (GOOD[:-1] + ', "promo_code": "P1"}', "ok", None),
    (_variant(timestamp="2025-10-01T08:00:01"), "ok", None),
    (GOOD[:60], "rejected", "not_json"),
    ("", "rejected", "not_json"),
    ("<html><body>502</body></html>", "rejected", "not_json"),
    ("[1, 2]", "rejected", "not_json"),
    (GOOD + " trailing", "rejected", "not_json"),
    (_variant(month=_MISSING), "rejected", "missing_field"),
    (_variant(current_price=None), "rejected", "null_value"),
    (_variant(product_id="7"), "rejected", "wrong_type"),
    (_variant(inventory_level=12.5), "rejected", "wrong_type"),
    (_variant(product_name=5), "rejected", "wrong_type"),
    (_variant(timestamp="yesterday"), "rejected", "wrong_type"),
]


def _messages(spark, payloads):
    return spark.createDataFrame(
        [("transactions", 0, i, T0 + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)],
        TRANSACTION_MESSAGES,
    )


def test_sales_observations_round_discount_half_away_from_zero(spark):
    from pricewise.sources.schemas import SALES_TRANSACTIONS
    from pricewise.streaming.events import sales_observations

    # Sales rows made up for the test.
    def row(sale_id, base, current, date="2025-03-04", stock=9):
        return (sale_id, date, 7, "Tea", "Drinks", 1, base, current, 1.0, stock, 1, 1.0, 1.0, dt.datetime(2025, 3, 5))

    rows = [row(1, 10.0, 9.75), row(2, 10.0, 10.25), row(3, 10.0, None), row(4, 0.0, 1.0), row(5, 10.0, 9.0, date=None), row(6, 10.0, 9.0, stock=None), row(6, 10.0, 9.0, stock=None)]
    got = sorted((r["discount_pct"], r["time"]) for r in sales_observations(spark.createDataFrame(rows, SALES_TRANSACTIONS)).collect())
    noon = dt.datetime(2025, 3, 4, 12, 0)
    assert got == [(-3.0, noon), (0.0, noon), (3.0, noon)]


# Payloads made up for the test: one object, then text that isn't exactly one object.
GOOD = (
    '{"product_id": 1, "product_name": "a\\nb", "cost_price": 1.0, "base_price": 2.0, "current_price": 2.0, "discount_pct": 0, '
    '"inventory_level": 5, "avg_price_elasticity": -1.0, "day_of_week": 1, "month": 2, "timestamp": "2025-10-01T10:00:00"}'
)
