"""Substitutes: how a product's weekly sales react to the prices of others in its department.

Every pair of products in a department needs a regression over the weeks they share. The sums for it are matrix
products: products are dealt into blocks, and a task takes two blocks of one department and gets the sums of all
their pairs at once. Weeks are never joined pair by pair, and no task holds more than two blocks, however large a
department is. A product's series has one entry per calendar week.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.calendar import parse_sale_date
from pricewise.functions.columns import nan_to_null

BLOCK = 200  # products, on average
MIN_WEEKS = 26
MIN_PRICE_RANGE = 1.01
MAX_SQUARED_CORRELATION = 0.99


def weekly_series(sales: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """product_id, departments, and by week its units and mean price, for products sold in at least ``min_weeks`` weeks."""
    price = nan_to_null("current_price")
    used = sales.select("sale_id", "product_id", "department", F.trunc(parse_sale_date("date"), "week").alias("week"), "units_sold", price.alias("price"))
    used = used.where("week is not null and units_sold is not null and price > 0 and price < double('inf')").dropDuplicates(["sale_id"])
    weekly = used.groupBy("product_id", "week").agg(F.sum("units_sold").alias("units"), F.avg("price").alias("price"), F.collect_set("department").alias("departments"))
    sold = F.col("units") > 0
    return (
        weekly.groupBy("product_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("departments"))).alias("departments"),
            F.collect_list(F.when(sold, F.datediff("week", F.lit("1970-01-05")) / 7).cast("int")).alias("weeks"),
            F.collect_list(F.when(sold, F.col("units").cast("double"))).alias("units"),
            F.collect_list(F.when(sold, F.col("price"))).alias("prices"),
        )
        .where(F.size("weeks") >= min_weeks)
    )


def _matrices(rows: pd.DataFrame, weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By week and product: whether sold, log units, log price (both less the product's mean, 0 if not sold) and price."""
    sold, units, logs, prices = (np.zeros((len(weeks), len(rows))) for _ in range(4))
    for j, (at, n, price) in enumerate(zip(rows.weeks, rows.units, rows.prices)):
        i = np.searchsorted(weeks, at)
        sold[i, j], prices[i, j] = 1, price
        units[i, j], logs[i, j] = np.log(n) - np.log(n).mean(), np.log(price) - np.log(price).mean()
    return sold, units, logs, prices


def _steady(sold: np.ndarray, prices: np.ndarray, other_sold: np.ndarray) -> np.ndarray:
    """Whether each product's price hardly moves in the weeks that it shares with each other product."""
    out = np.zeros((sold.shape[1], other_sold.shape[1]), bool)
    for j in range(other_sold.shape[1]):
        shared = (sold > 0) & (other_sold[:, j : j + 1] > 0)
        out[:, j] = np.where(shared, prices, -np.inf).max(0) < MIN_PRICE_RANGE * np.where(shared, prices, np.inf).min(0)
    return out


def cross_effects(left: pd.DataFrame, right: pd.DataFrame, department: str, min_weeks: int) -> pd.DataFrame:
    """Regressions of each left product's units on its own and each right product's price.

    A pair that shares several departments is given for the first of them only.
    """
    weeks = np.unique(np.concatenate([*left.weeks, *right.weeks]))
    (m, u, x, p), (k, _, y, q) = _matrices(left, weeks), _matrices(right, weeks)
    n = m.T @ k
    seen = np.maximum(n, 1)
    sx, sy, su = x.T @ k, m.T @ y, u.T @ k
    xx, yy, xy = (x * x).T @ k - sx * sx / seen, m.T @ (y * y) - sy * sy / seen, x.T @ y - sx * sy / seen
    ux, uy = (u * x).T @ k - su * sx / seen, u.T @ y - su * sy / seen
    keep = (n >= min_weeks) & (left.product_id.to_numpy()[:, None] != right.product_id.to_numpy())
    keep &= ~_steady(m, p, k) & ~_steady(k, q, m).T & (xy * xy <= MAX_SQUARED_CORRELATION * xx * yy)
    for earlier in {d for found in left.departments for d in found if d < department}:
        has = [np.array([earlier in found for found in side.departments]) for side in (left, right)]
        keep &= ~np.outer(*has)
    i, j = np.nonzero(keep)
    xx, yy, xy, ux, uy = (part[i, j] for part in (xx, yy, xy, ux, uy))
    spread = xx * yy - xy * xy
    return pd.DataFrame({
        "product_id": left.product_id.to_numpy()[i], "other_product_id": right.product_id.to_numpy()[j], "n_weeks": n[i, j].astype(np.int64),
        "own_elasticity": (ux * yy - uy * xy) / spread, "cross_elasticity": (uy * xx - ux * xy) / spread,
    })


def substitutes(sales: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """One row per ordered pair of products of a department with at least ``min_weeks`` weeks in common.

    ``own_elasticity`` and ``cross_elasticity`` are the least-squares effects of the product's own and the other's log price on
    its log weekly units; above 0, the latter suggests a substitute. Pairs whose prices hardly move, or move together, are left out.
    """
    series = weekly_series(sales, min_weeks)
    member = series.withColumn("department", F.explode("departments"))
    blocks = member.groupBy("department").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("blocks"))
    member = member.join(blocks, "department").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    meeting = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = meeting.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        department, low, high = key
        one, two = rows[rows.block == low], rows[rows.block == high]
        found = [cross_effects(one, two, department, min_weeks)] if len(one) and len(two) else []
        if found and low != high:
            found.append(cross_effects(two, one, department, min_weeks))
        return pd.concat(found) if found else pd.DataFrame(columns=["product_id", "other_product_id", "n_weeks", "own_elasticity", "cross_elasticity"])

    pairs = meeting.groupBy("department", "low", "high").applyInPandas(
        compare, "product_id long, other_product_id long, n_weeks long, own_elasticity double, cross_elasticity double"
    )
    return pairs.withColumns({c: F.round(c, 4) for c in ("own_elasticity", "cross_elasticity")})
