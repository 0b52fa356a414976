"""How late data arrives: sales loads after their sale date, and live
messages after their event time.

Both reports size the operational windows of the pipeline: how far back an
incremental feature load reaches (which date partitions it rewrites), and
how much event-time lateness a live consumer must tolerate.  Both are single
aggregations that combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricewise.functions.calendar import parse_sale_date

# Upper bounds, in hours, of the lateness classes of live messages.
LAG_CLASSES_HOURS = ((0.0, "on_time"), (1.0, "under_1h"), (6.0, "1h_to_6h"), (24.0, "6h_to_24h"), (48.0, "24h_to_48h"))


def _lag_class(hours: Column) -> Column:
    out = F.when(hours.isNull(), F.lit("unknown")).when(hours < 0, F.lit("ahead"))
    for bound, label in LAG_CLASSES_HOURS:
        out = out.when(hours <= bound, F.lit(label))
    return out.otherwise(F.lit("over_48h"))


def message_delivery_lag(decoded: DataFrame) -> DataFrame:
    """Valid messages per delivery-lag class (broker time minus event time)
    with their count, share of valid messages and largest lag in hours."""
    ok = decoded.where(F.col("status") == "ok")
    # Both times are zoneless local times: difference them without a time zone.
    hours = F.expr("timestampdiff(MICROSECOND, `timestamp`, received_at)") / F.lit(3.6e9)
    classed = ok.select(_lag_class(hours).alias("lag_class"), hours.alias("__h"))
    counts = classed.groupBy("lag_class").agg(
        F.count(F.lit(1)).alias("message_count"), F.max("__h").alias("max_lag_hours")
    )
    # The window spans the per-class result (a handful of rows), not the messages.
    total = F.sum("message_count").over(Window.partitionBy())
    return counts.select("lag_class", "message_count", (F.col("message_count") / total).alias("share"), "max_lag_hours")


def late_sales_loads(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per load month: rows loaded, rows loaded more than ``late_after_days``
    days after their sale date, the largest delay in days, and the earliest
    sale date the month's loads touch."""
    d = parse_sale_date("date")
    delay = F.datediff(F.to_date(F.col("loaded_at")), d)
    rows = sales.select(F.trunc(F.to_date(F.col("loaded_at")), "month").alias("load_month"), d.alias("__d"), delay.alias("__delay"))
    return rows.groupBy("load_month").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.count(F.when(F.col("__delay") > late_after_days, F.lit(1))).alias("late_rows"),
        F.max("__delay").alias("max_delay_days"),
        F.min("__d").alias("earliest_sale_date"),
    )
