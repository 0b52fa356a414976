"""Weekly demand learned from past sales: the demand feature table, forecasts with an honest backtest,
and price elasticities.

A sale counts once however often it was sent again, and only with a date and its units. Weeks start on Monday.
Sales are summed by product, store and week first, so that later steps see one row per week, also of a product
that has a third of all sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.calendar import parse_sale_date
from pricewise.functions.columns import nan_to_null

PAIR = ("product_id", "store_id")

#: Sales lose half their weight in so many weeks; a product's own mean weighs as much as so many sales of the pair, and the
#: mean of all products as much as so many sales of the product.
HALF_LIFE_WEEKS = 26
PAIR_PRIOR = 4.0
PRODUCT_PRIOR = 4.0


def week_of(date: Column) -> Column:
    """The Monday of a date's week."""
    return F.trunc(date, "week")


def used_sales(sales: DataFrame) -> DataFrame:
    """Each dated sale with units once: sale_id, product_id, store_id, sold_on, week_start, units_sold and current_price (NaN as null)."""
    dated = sales.select("sale_id", *PAIR, parse_sale_date("date").alias("sold_on"), "units_sold", nan_to_null("current_price").alias("current_price"))
    dated = dated.where(F.col("sold_on").isNotNull() & F.col("units_sold").isNotNull()).dropDuplicates(["sale_id"])
    return dated.withColumn("week_start", week_of(F.col("sold_on")))


def latest_week(sales: DataFrame) -> dt.date | None:
    """The last week with a used sale; copies can't change it, so none are removed for it."""
    dated = sales.where(F.col("units_sold").isNotNull())
    return dated.agg(F.max(week_of(parse_sale_date("date")))).first()[0]


def weekly_demand(sales: DataFrame) -> DataFrame:
    """One row per product, store and week with a used sale: n_sales, units and avg_price."""
    return used_sales(sales).groupBy(*PAIR, "week_start").agg(
        F.count("*").alias("n_sales"), F.sum("units_sold").alias("units"), F.avg("current_price").alias("avg_price")
    )


def demand_features(sales: DataFrame) -> DataFrame:
    """The weekly history of each product and store up to the table's last week, weeks without sales included.

    Beside each week stand the units of the week before, of the same week a year (52 weeks) earlier and the
    mean of the four weeks before; each is null where it would reach back before the pair's first week.
    """
    weekly, last = weekly_demand(sales), latest_week(sales)
    weeks = F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 7 days"))).alias("week_start")
    calendar = weekly.groupBy(*PAIR).agg(F.min("week_start").alias("first")).select(*PAIR, weeks)
    filled = calendar.join(weekly, [*PAIR, "week_start"], "left").na.fill(0, ["n_sales", "units"])
    history = Window.partitionBy(*PAIR).orderBy("week_start")
    four = history.rowsBetween(-4, -1)
    return filled.select(
        *PAIR, "week_start", "n_sales", "units", "avg_price",
        F.lag("units", 1).over(history).alias("units_last_week"),
        F.when(F.count("*").over(four) == 4, F.avg("units").over(four)).alias("units_avg_4_weeks"),
        F.lag("units", 52).over(history).alias("units_last_year"),
    )


def _levels(weekly: DataFrame, upto: dt.date) -> DataFrame:
    """Expected units per sale of every product and store of ``weekly``, learned from weeks up to ``upto`` alone."""
    age = F.datediff(F.lit(upto).cast("date"), "week_start") / 7
    weight = F.when(F.col("week_start") <= F.lit(upto).cast("date"), F.pow(F.lit(0.5), age / HALF_LIFE_WEEKS)).otherwise(F.lit(0.0))
    sums = weekly.groupBy(*PAIR).agg(F.sum(weight * F.col("n_sales")).alias("n"), F.sum(weight * F.col("units")).alias("units"))
    products = sums.groupBy("product_id").agg(F.sum("n").alias("all_n"), F.sum("units").alias("all_units"))
    mean = F.coalesce(F.try_divide(F.sum("units"), F.sum("n")), F.lit(0.0))
    overall = sums.agg(mean).first()[0] or 0.0
    product = (F.col("all_units") + PRODUCT_PRIOR * overall) / (F.col("all_n") + PRODUCT_PRIOR)
    level = (F.col("units") + PAIR_PRIOR * product) / (F.col("n") + PAIR_PRIOR)
    return sums.join(products, "product_id").select(*PAIR, F.greatest(level, F.lit(0.0)).alias("predicted_units"))


def weekly_forecasts(weekly: DataFrame, last: dt.date, horizon: int = 8) -> DataFrame:
    """Expected units per sale of each product and store: for the last ``horizon`` weeks as a backtest, and for the next ones.

    ``weekly`` is the result of ``weekly_demand`` and ``last`` its last week. The backtest learns only from the
    weeks before it, the forecast from all. actual_units is the backtest week's mean, null without a sale.
    """
    week = dt.timedelta(days=7)

    def issue(upto: dt.date) -> DataFrame:
        days = [F.lit(upto + i * week).cast("date") for i in range(1, horizon + 1)]
        return _levels(weekly, upto).withColumn("week_start", F.explode(F.array(*days)))

    actual = weekly.select(*PAIR, "week_start", (F.col("units") / F.col("n_sales")).alias("actual_units"))
    issued = issue(last - horizon * week).union(issue(last))
    return issued.join(actual, [*PAIR, "week_start"], "left").select(*PAIR, "week_start", "actual_units", "predicted_units")


def estimated_elasticity(sales: DataFrame) -> DataFrame:
    """Price elasticity of each product sold at two prices or more: the slope of log units on log price over its sales.

    Sales of all stores count alike; those without units or without a finite price above 0 are left out. The columns are those of the elasticity table.
    """
    price = F.col("current_price")
    rows = used_sales(sales).where((F.col("units_sold") > 0) & (price > 0) & (price < float("inf")))
    by_product = rows.groupBy("product_id").agg(
        F.regr_slope(F.log("units_sold"), F.log("current_price")).alias("slope"), F.min("current_price").alias("low"), F.max("current_price").alias("high"),
        F.size(F.collect_set("week_start")).alias("n_weeks"), F.max("sold_on").alias("last"),
    )
    latest = by_product.agg(F.max("last").alias("estimated_on"))
    return by_product.where("low < high").join(F.broadcast(latest)).select("product_id", F.round("slope", 4).alias("avg_price_elasticity"), "n_weeks", "estimated_on")
