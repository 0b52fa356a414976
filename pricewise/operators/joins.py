"""Dimension joins of sales rows, and diagnostics of their keys.

The catalog join matches on product_id, product_name, department and
store_id; the elasticity join on product_id.  Keys compare exactly (case,
white space and Unicode matter) and NULL matches NULL, as a dataframe merge
does.  Neither dimension is required to be unique: a sales row appears once
per matching dimension row, so duplicate keys fan out.

Physical strategy is left to Spark: a dimension whose estimated size is under
the broadcast threshold is broadcast (Spark checks the size), otherwise both
sides shuffle on the join keys and adaptive execution splits skewed
partitions (one product may carry a large share of sales).  Null-safe keys
still plan as hash or sort-merge equi-joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import nan_to_null

CATALOG_KEYS = ("product_id", "product_name", "department", "store_id")


def join_catalog(sales: DataFrame, catalog: DataFrame, columns=("aisle", "base_price", "cost_price")) -> DataFrame:
    """Left-join catalog ``columns`` onto sales rows on the four catalog keys."""
    right = catalog.select(
        *[F.col(k).alias(f"__c_{k}") for k in CATALOG_KEYS],
        *[nan_to_null(c).alias(c) if c in ("base_price", "cost_price") else F.col(c) for c in columns],
    )
    cond = reduce(
        lambda a, b: a & b,
        [sales[k].eqNullSafe(right[f"__c_{k}"]) for k in CATALOG_KEYS],
    )
    return sales.join(right, cond, "left").drop(*[f"__c_{k}" for k in CATALOG_KEYS])


def join_elasticity(df: DataFrame, elasticity: DataFrame) -> DataFrame:
    """Left-join ``avg_price_elasticity`` on product_id; unmatched stays NULL."""
    right = elasticity.select(
        F.col("product_id").alias("__e_product_id"),
        nan_to_null("avg_price_elasticity").alias("avg_price_elasticity"),
    )
    return df.join(right, df["product_id"].eqNullSafe(right["__e_product_id"]), "left").drop(
        "__e_product_id"
    )


def product_dimension(catalog: DataFrame, elasticity: DataFrame, default: float = -1.0) -> DataFrame:
    """Catalog rows with their elasticity, as live events carry them.

    A catalog row with k elasticity rows appears k times; with none, once.  A
    missing or NaN elasticity becomes ``default``.
    """
    right = elasticity.select(
        F.col("product_id").alias("__e_product_id"),
        F.col("avg_price_elasticity").alias("__e"),
    )
    joined = catalog.join(right, catalog["product_id"].eqNullSafe(right["__e_product_id"]), "left")
    return joined.select(
        *[F.col(c) for c in catalog.columns],
        F.coalesce(nan_to_null("__e"), F.lit(default)).alias("avg_price_elasticity"),
    )


def match_counts(sales: DataFrame, catalog: DataFrame, elasticity: DataFrame) -> DataFrame:
    """Each sales row with ``catalog_matches`` and ``elasticity_matches``.

    The dimensions are counted per key first, so the joins are one-to-one and
    a duplicated key can never multiply sales rows here.
    """
    cat = catalog.groupBy(*CATALOG_KEYS).agg(F.count(F.lit(1)).alias("catalog_matches"))
    cat = cat.select(*[F.col(k).alias(f"__c_{k}") for k in CATALOG_KEYS], "catalog_matches")
    ela = elasticity.groupBy("product_id").agg(F.count(F.lit(1)).alias("elasticity_matches"))
    ela = ela.withColumnRenamed("product_id", "__e_product_id")
    cond = reduce(lambda a, b: a & b, [sales[k].eqNullSafe(cat[f"__c_{k}"]) for k in CATALOG_KEYS])
    out = sales.join(cat, cond, "left")
    out = out.join(ela, out["product_id"].eqNullSafe(ela["__e_product_id"]), "left")
    return out.select(
        *[F.col(c) for c in sales.columns],
        F.coalesce("catalog_matches", F.lit(0)).alias("catalog_matches"),
        F.coalesce("elasticity_matches", F.lit(0)).alias("elasticity_matches"),
    )


def unmatched_sales(sales: DataFrame, catalog: DataFrame, elasticity: DataFrame) -> DataFrame:
    """Sales rows that match no or several catalog rows, or no or several
    elasticity rows (copies of a sale counted separately)."""
    counted = match_counts(sales, catalog, elasticity)
    return counted.where(
        (F.col("catalog_matches") != 1) | (F.col("elasticity_matches") != 1)
    ).select("sale_id", "product_id", "store_id", "catalog_matches", "elasticity_matches")


def _key_conflicts(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    # Two aggregations: distinct whole rows with their multiplicity, then per
    # key.  Both combine map-side, and NULL and NaN group as equal values.
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    store = F.col("store_id") if "store_id" in keys else F.lit(None).cast("bigint")
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.col("product_id"),
        store.alias("store_id"),
        F.col("row_count"),
        F.col("distinct_rows"),
    )


def join_key_conflicts(catalog: DataFrame, elasticity: DataFrame) -> DataFrame:
    """Catalog (product_id, store_id) pairs and elasticity products stored in
    more than one row, with how many of those rows are distinct."""
    return _key_conflicts(catalog, "product_catalog", ["product_id", "store_id"]).unionByName(
        _key_conflicts(elasticity, "price_elasticity", ["product_id"])
    )
