"""Declared schemas of the raw tables and of the tables the jobs write.

Raw tables are read with these types; columns a file carries beyond them pass
through unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in spec.split(","):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


PRODUCT_CATALOG = _schema(
    "product_id bigint, product_name string, department string, store_id bigint,"
    " aisle string, base_price double, cost_price double"
)
PRICE_ELASTICITY = _schema(
    "product_id bigint, avg_price_elasticity double, n_weeks int, estimated_on date"
)
DEMAND_FORECAST = _schema(
    "product_id bigint, store_id bigint, week_start date, predicted_units double,"
    " model_version string, issued_at timestamp_ntz"
)
SALES_TRANSACTIONS = _schema(
    "sale_id bigint, date string, product_id bigint, product_name string, department string,"
    " store_id bigint, base_price double, current_price double, cost_price double,"
    " inventory_level bigint, units_sold bigint, revenue double, profit double,"
    " loaded_at timestamp_ntz"
)
TRANSACTION_MESSAGES = _schema(
    "topic string, topic_partition int, message_offset bigint, received_at timestamp_ntz,"
    " payload string"
)
LIVE_PRICE_LOG = _schema(
    "line_no bigint, product_id bigint, product_name string, current_price double,"
    " predicted_demand double, recommended_price double, avg_price_elasticity double,"
    " inventory_risk bigint, timestamp string"
)
#: Read only by the price comparison, so not one of the raw tables of the repricing jobs.
COMPETITOR_PRICES = _schema("product_id bigint, competitor string, observed_at timestamp_ntz, price double")

RAW_TABLES: dict[str, T.StructType] = {
    "product_catalog": PRODUCT_CATALOG,
    "price_elasticity": PRICE_ELASTICITY,
    "demand_forecast": DEMAND_FORECAST,
    "sales_transactions": SALES_TRANSACTIONS,
    "transaction_messages": TRANSACTION_MESSAGES,
    "live_price_log": LIVE_PRICE_LOG,
}

# Columns the master table adds to the sales columns (sales keep neither
# base_price nor cost_price: the catalog's replace them).
MASTER_ADDED = _schema(
    "aisle string, base_price double, cost_price double, avg_price_elasticity double,"
    " profit_margin double, inventory_risk int, high_demand int"
)
FEATURE_ADDED = _schema(
    "day int, month int, day_of_week int, weekend int, discount double, discount_pct double,"
    " low_stock int, inventory_ratio double, profit_per_unit double, high_elasticity int,"
    " high_sales int"
)
PRICING_ADDED = _schema("predicted_demand double, recommended_price double")

SALES_FOR_MASTER = [
    f for f in SALES_TRANSACTIONS.fields if f.name not in ("base_price", "cost_price")
]


def _with_date_type(fields):
    return [
        T.StructField("date", T.DateType(), True) if f.name == "date" else f for f in fields
    ]


MASTER_DATASET = T.StructType(SALES_FOR_MASTER + MASTER_ADDED.fields)
FEATURE_DATASET = T.StructType(_with_date_type(MASTER_DATASET.fields) + FEATURE_ADDED.fields)
OPTIMIZED_PRICES = T.StructType(FEATURE_DATASET.fields + PRICING_ADDED.fields)

# The eleven fields of a live transaction event, in message order.
TRANSACTION_EVENT = _schema(
    "product_id bigint, product_name string, cost_price double, base_price double,"
    " current_price double, discount_pct double, inventory_level bigint,"
    " avg_price_elasticity double, day_of_week int, month int, timestamp timestamp_ntz"
)

# A line of the live price log as the stream scorer writes it, with the
# message key it came from.
SCORED_EVENT = _schema(
    "topic_partition int, message_offset bigint, product_id bigint, product_name string,"
    " current_price double, predicted_demand double, recommended_price double,"
    " avg_price_elasticity double, inventory_risk int, timestamp timestamp_ntz"
)
