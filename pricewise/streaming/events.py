"""Building transaction events from observed sales.

An observation is (product, store, discount, stock, time).  Each observation
takes the product's event attributes (catalog row with elasticity, see
``operators.joins.product_dimension``) and becomes one event per matching
catalog row, in the eleven-field message layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.calendar import day_of_week, parse_sale_date
from pricewise.functions.columns import nan_to_null
from pricewise.functions.rounding import round_cents_rint
from pricewise.sources.schemas import TRANSACTION_EVENT
from pricewise.sources.tables import TIMESTAMP_NTZ_FORMAT

EVENT_FIELDS = tuple(f.name for f in TRANSACTION_EVENT.fields)


def sales_observations(sales: DataFrame) -> DataFrame:
    """One observation per distinct sales row with a date, a stock level and a
    positive base price: the sale's discount in whole percent (half away from
    zero; 0 without a current price) and the sale date at noon."""
    base, current = nan_to_null("base_price"), nan_to_null("current_price")
    d = parse_sale_date("date")
    rows = sales.dropDuplicates().select(
        "product_id",
        "store_id",
        "inventory_level",
        F.coalesce(F.round(F.lit(100.0) * (base - current) / base, 0), F.lit(0.0)).alias("discount_pct"),
        F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(12), F.lit(0), F.lit(0)).alias("time"),
        base.alias("__base"),
    )
    return rows.where(
        F.col("time").isNotNull() & F.col("inventory_level").isNotNull() & (F.col("__base") > 0)
    ).drop("__base")


def observations_to_events(observations: DataFrame, dimension: DataFrame) -> DataFrame:
    """One event per observation and matching dimension row (same product and
    store); unmatched observations give no event."""
    dim = dimension.select(
        F.col("product_id").alias("__d_pid"),
        F.col("store_id").alias("__d_sid"),
        "product_name",
        "cost_price",
        "base_price",
        "avg_price_elasticity",
    )
    cond = (observations["product_id"] == dim["__d_pid"]) & (observations["store_id"] == dim["__d_sid"])
    joined = observations.join(dim, cond, "inner")
    price = round_cents_rint(
        F.col("base_price") * (F.lit(1.0) - F.col("discount_pct") / F.lit(100.0))
    )
    return joined.select(
        "product_id",
        "product_name",
        "cost_price",
        "base_price",
        price.alias("current_price"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        "inventory_level",
        "avg_price_elasticity",
        day_of_week("time").alias("day_of_week"),
        F.month("time").alias("month"),
        F.col("time").alias("timestamp"),
    )


def read_published(published: DataFrame, value: str = "value") -> DataFrame:
    """Events back from their JSON messages (the inverse of ``encode_events``)."""
    parsed = published.select(
        F.from_json(value, TRANSACTION_EVENT, {"timestampNTZFormat": TIMESTAMP_NTZ_FORMAT}).alias("e")
    )
    return parsed.select(*[F.col(f"e.{f}").alias(f) for f in EVENT_FIELDS])
