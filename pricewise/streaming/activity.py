"""Hourly activity of each product, kept current from the live topic.

A message may be delivered several times, late or out of order. Deliveries with the same payload are one event, which
counts if one of them reached the broker within ``LATEST_HOURS`` of the event's own time.

Later deliveries are dropped as they are read. Of the others the stream remembers a digest until no further one can count: broker
time must have passed the first delivery by the time allowed for lateness and for disorder in the stream. State so holds some days of events, however long
the stream runs. Each micro-batch adds up its new events by product and hour in a folder of its own, replaced if the
batch is repeated after a stop; the result is the sum over the folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.streaming.messages import decode_messages

LATEST_HOURS = 72
#: By how much broker times may run backwards in the order in which messages are read.
DISORDER_HOURS = 96

PARTIAL = "product_id bigint, hour_start timestamp_ntz, event_count bigint, price_sum double, price_count bigint, lowest_inventory_level bigint"


def counted_events(messages: DataFrame) -> DataFrame:
    """Each event that counts, once, from a stream or a table of messages."""
    events = decode_messages(messages).where("status = 'ok'")
    events = events.where(F.col("received_at") <= F.col("timestamp") + F.expr(f"interval {LATEST_HOURS} hours"))
    events = events.select(F.unhex(F.sha2("payload", 256)).alias("event"), F.col("received_at").cast("timestamp").alias("seen_at"), "product_id", "timestamp", "current_price", "inventory_level")
    if not events.isStreaming:
        return events.dropDuplicates(["event"])
    return events.withWatermark("seen_at", f"{LATEST_HOURS + DISORDER_HOURS} hours").dropDuplicatesWithinWatermark(["event"])


def partial_activity(events: DataFrame) -> DataFrame:
    """Sums by product and hour that can be added up further."""
    return events.groupBy("product_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count("*").alias("event_count"), F.sum("current_price").alias("price_sum"), F.count("current_price").alias("price_count"),
        F.min("inventory_level").cast("long").alias("lowest_inventory_level"),
    )


def hourly_activity(partial: DataFrame) -> DataFrame:
    """product_id, hour_start, event_count, avg_current_price and lowest_inventory_level from such sums."""
    return partial.groupBy("product_id", "hour_start").agg(
        F.sum("event_count").alias("event_count"), F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias("avg_current_price"),
        F.min("lowest_inventory_level").alias("lowest_inventory_level"),
    )
