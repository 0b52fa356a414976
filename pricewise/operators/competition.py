"""Recommended prices held against what competitors ask.

A sale is compared with the latest shelf price seen at a competitor before the sale's day. The search for it runs over
products and days, of which there are few; sales then meet it on product and day, so that a product with a
third of all sales is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import nan_to_null
from pricewise.functions.rounding import round_cents_exact


def competitor_price_by_day(days: DataFrame, observations: DataFrame) -> DataFrame:
    """(product_id, date, competitor_price, competitor, observed_at) for each distinct product and date of ``days``.

    The latest observation of the product before that date counts, whoever it was seen at. Prices that are null, NaN, infinite or not
    above 0 are no observation. Of several prices seen at the same moment the lowest counts, then the first competitor by name. All are null
    where nothing was seen before.
    """
    price = nan_to_null("price")
    seen = observations.select("product_id", F.to_date("observed_at").alias("date"), "observed_at", price.alias("price"), "competitor")
    first = F.min(F.struct(F.expr("timestampdiff(MICROSECOND, observed_at, timestamp_ntz'3000-01-01')"), F.col("price").alias("competitor_price"), "competitor", "observed_at"))
    last = seen.where((price > 0) & (price < float("inf"))).groupBy("product_id", "date").agg(first.alias("seen"))
    asked = days.where("product_id is not null and date is not null").select("product_id", "date", F.lit(True).alias("asked")).distinct()
    before = Window.partitionBy("product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    both = asked.join(last, ["product_id", "date"], "full").withColumn("latest", F.last("seen", ignorenulls=True).over(before))
    return both.where("asked").select("product_id", "date", "latest.competitor_price", "latest.competitor", "latest.observed_at")


def adjust_to_competition(priced: DataFrame, observations: DataFrame, band: float = 0.05) -> DataFrame:
    """Keep each recommendation within ``band`` of the competing price, rounded to cents.

    ``priced`` needs product_id, date and recommended_price. A recommendation above ``competitor_price * (1 + band)`` is lowered to it and one below
    ``competitor_price * (1 - band)`` raised to it; without a competing price it stays. Adds competitor_price, competitor, observed_at, adjusted_price and adjustment.
    """
    out = priced.join(competitor_price_by_day(priced, observations), ["product_id", "date"], "left")
    price, competing = F.col("recommended_price"), F.col("competitor_price")
    upper, lower = competing * (1.0 + band), competing * (1.0 - band)
    out = out.withColumn("__held", F.least(F.greatest(price, lower), upper))
    known = price.isNotNull() & competing.isNotNull()
    return out.withColumns({
        "adjusted_price": F.when(known, round_cents_exact("__held")).otherwise(price),
        "adjustment": F.when(~known, "no_competitor").when(price > upper, "lowered").when(price < lower, "raised").otherwise("within_band"),
    }).drop("__held")
