"""Price analysis over priced sale rows: the rule with observed demand, how
often each branch fires, recommendations below cost, and the
revenue-maximising price per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import nan_to_null
from pricewise.functions.pricing import DEFAULT_POLICY, PricePolicy, recommended_price
from pricewise.functions.rounding import round_cents_exact

OBSERVED_PRICE_COLUMNS = (
    "sale_id",
    "product_id",
    "store_id",
    "current_price",
    "units_sold",
    "inventory_level",
    "avg_price_elasticity",
    "cost_price",
    "recommended_price",
)


def price_with_observed_demand(features: DataFrame, policy: PricePolicy = DEFAULT_POLICY) -> DataFrame:
    """The price rule on every feature row with units_sold as the demand."""
    priced = recommended_price(features, demand="units_sold", policy=policy)
    return priced.select(*OBSERVED_PRICE_COLUMNS)


def branch_summary(priced: DataFrame, demand: str = "units_sold", policy: PricePolicy = DEFAULT_POLICY) -> DataFrame:
    """Rows and mean price factor per (demand tier, low stock, elastic) branch."""
    d = nan_to_null(F.col(demand).cast("double"))
    tier = (
        F.when(d > policy.high_demand, "high")
        .when(d > policy.raised_demand, "raised")
        .when(d < policy.low_demand, "low")
        .otherwise("neutral")
    )
    low_stock = F.coalesce(F.col("inventory_level") < policy.low_stock, F.lit(False))
    elastic = F.coalesce(nan_to_null("avg_price_elasticity") < policy.elastic, F.lit(False))
    factor = F.when(F.col("current_price") > 0, F.col("recommended_price") / F.col("current_price"))
    return (
        priced.select(tier.alias("demand_tier"), low_stock.alias("low_stock"), elastic.alias("elastic"), factor.alias("__factor"))
        .groupBy("demand_tier", "low_stock", "elastic")
        .agg(F.count(F.lit(1)).alias("row_count"), F.avg("__factor").alias("avg_factor"))
    )


def below_cost(priced: DataFrame) -> DataFrame:
    """Priced rows whose recommendation is below the catalog cost price.

    The priced rows pass an observation point first (it counts them as the
    ``priced_rows`` metric).  Filters are not pushed below it, so the filter
    reads the rounded price column instead of repeating the whole price rule
    inside its condition.
    """
    observed = priced.observe("priced_rows", F.count(F.lit(1)).alias("rows"))
    hit = observed.where(
        F.col("recommended_price").isNotNull()
        & F.col("cost_price").isNotNull()
        & (F.col("recommended_price") < F.col("cost_price"))
    )
    return hit.select(
        "sale_id",
        "product_id",
        "store_id",
        "recommended_price",
        "cost_price",
        (F.col("cost_price") - F.col("recommended_price")).alias("gap"),
    )


def revenue_maximizing_prices(sales: DataFrame) -> DataFrame:
    """The price that maximises expected revenue per product, from a linear
    demand curve fitted to the product's own sales.

    Per product, least squares of units_sold on current_price over its sales,
    each counted once, gives ``units = a + b * price``.  Expected revenue
    ``price * (a + b * price)`` peaks at ``-a / (2 b)`` when demand falls with
    price; the choice is confined to the prices the product was actually sold
    at, and the best of that peak and the two ends of the range is taken.
    Products sold at a single price keep that price.
    """
    p = nan_to_null("current_price")
    q = F.col("units_sold").cast("double")
    rows = sales.dropDuplicates(["sale_id"]).select("product_id", p.alias("p"), q.alias("q")).where(
        F.col("p").isNotNull() & (F.col("p") > 0) & F.col("q").isNotNull()
    )
    stats = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.sum("p").alias("sp"),
        F.sum("q").alias("sq"),
        F.regr_slope("q", "p").alias("slope"),
        F.regr_intercept("q", "p").alias("intercept"),
        F.min("p").alias("price_min"),
        F.max("p").alias("price_max"),
    )
    n = F.col("n_obs").cast("double")
    several = F.col("price_min") < F.col("price_max")
    fitted = stats.withColumn("slope", F.when(several, F.col("slope"))).withColumn(
        "intercept", F.coalesce(F.when(several, F.col("intercept")), F.col("sq") / n)
    )
    a, b = F.col("intercept"), F.coalesce(F.col("slope"), F.lit(0.0))

    def revenue(price):
        return price * F.greatest(a + b * price, F.lit(0.0))

    peak = F.when(b < 0, F.least(F.greatest(-a / (F.lit(2.0) * b), F.col("price_min")), F.col("price_max")))
    lo, hi = F.col("price_min"), F.col("price_max")
    candidates = F.array(
        F.struct(revenue(lo).alias("r"), lo.alias("p"), F.lit("range_low").alias("m")),
        F.struct(revenue(hi).alias("r"), hi.alias("p"), F.lit("range_high").alias("m")),
        F.struct(F.coalesce(revenue(peak), F.lit(-1.0)).alias("r"), F.coalesce(peak, lo).alias("p"), F.lit("demand_peak").alias("m")),
    )
    best = F.array_max(candidates)
    chosen = fitted.withColumn("__best", best)
    return chosen.select(
        "product_id",
        "n_obs",
        "price_min",
        "price_max",
        (F.col("sp") / n).alias("avg_price"),
        F.col("slope"),
        F.col("intercept"),
        round_cents_exact(F.col("__best.p")).alias("optimal_price"),
        F.greatest(a + b * F.col("__best.p"), F.lit(0.0)).alias("expected_units"),
        F.col("__best.r").alias("expected_revenue"),
        F.when(F.col("slope").isNull(), F.lit("single_price")).otherwise(F.col("__best.m")).alias("method"),
    )
