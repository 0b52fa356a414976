"""Cleaning of the raw sales, catalog, elasticity and feature tables.

Every operator here is a narrow projection or one hash aggregation, so it
scales with the data: repeated-row removal groups by the whole row, which the
partial (map-side) aggregation collapses before the shuffle, and a hot product
spread over many distinct rows cannot concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.functions.calendar import parse_sale_date
from pricewise.functions.columns import is_missing, nan_to_null

# Sales columns made numeric by the cleaning (cost_price is not among them).
SALES_NUMERIC = ("base_price", "current_price", "inventory_level", "units_sold", "revenue", "profit")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def coerce_numeric(df: DataFrame, columns=SALES_NUMERIC) -> DataFrame:
    """NaN in the given floating columns becomes NULL."""
    types = dict(df.dtypes)
    return df.withColumns(
        {c: nan_to_null(c) for c in columns if c in types and types[c] in ("double", "float")}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.dropna(how="any")


def clean_sales(sales: DataFrame) -> DataFrame:
    """Distinct rows, parsed dates, numeric prices and counts, complete rows only.

    The date is the DATE named by the first 10 characters of the text; text
    that names no valid date fails the job.  Rows that become equal only after
    these steps all survive, because the distinct runs first.
    """
    return (
        sales.transform(drop_duplicate_rows)
        .withColumn("date", parse_sale_date("date"))
        .transform(coerce_numeric)
        .transform(drop_incomplete)
    )


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Distinct rows, then a missing department or aisle becomes 'Unknown'."""
    return catalog.transform(drop_duplicate_rows).withColumns(
        {c: F.coalesce(F.col(c), F.lit("Unknown")) for c in ("department", "aisle")}
    )


def clean_elasticity(elasticity: DataFrame) -> DataFrame:
    """A missing (NULL or NaN) elasticity becomes 0; every row is kept."""
    return elasticity.withColumn(
        "avg_price_elasticity",
        F.coalesce(nan_to_null("avg_price_elasticity"), F.lit(0.0)),
    )


def fill_missing(df: DataFrame) -> DataFrame:
    """Every missing number becomes 0 and every missing text '0'; dates and
    timestamps stay as they are."""
    out = {}
    for field in df.schema.fields:
        t = field.dataType
        if isinstance(t, T.NumericType):
            value = nan_to_null(field.name) if isinstance(t, (T.DoubleType, T.FloatType)) else F.col(field.name)
            out[field.name] = F.coalesce(value, F.lit(0).cast(t))
        elif isinstance(t, T.StringType):
            out[field.name] = F.coalesce(F.col(field.name), F.lit("0"))
    return df.withColumns(out)


def _first_missing(df: DataFrame) -> Column:
    """'missing:<column>' for the first column, in table order, that is NULL or NaN."""
    types = dict(df.dtypes)
    return F.coalesce(
        *[F.when(is_missing(c, types[c]), F.lit(f"missing:{c}")) for c in df.columns]
    )


def judge_sales(sales: DataFrame) -> DataFrame:
    """Every raw sales row with ``reason``: why the cleaning drops it, null if it stays.

    Within each group of exactly equal rows one copy is kept and every further
    copy is rejected as 'repeat'; a kept copy with a NULL or NaN is rejected as
    'missing:<first such column>'.

    Copies are counted by one aggregation over the whole row, and a group's
    n - 1 rejected copies are regenerated from its count, so no group is ever
    gathered into one task.
    """
    columns = sales.columns
    grouped = sales.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    grouped = grouped.select(*columns, "__copies")
    repeats = grouped.where(F.col("__copies") > 1).select(
        *columns,
        F.explode(F.sequence(F.lit(1), F.col("__copies") - 1)).alias("__copy"),
    ).select(*columns, F.lit("repeat").alias("reason"))
    kept = grouped.select(*columns, _first_missing(sales).alias("reason"))
    return repeats.unionByName(kept)


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split judged sales into (accepted, rejected): the rows of ``clean_sales``, and all others as stored with their reason."""
    accepted = judged.where(F.col("reason").isNull()).withColumn("date", parse_sale_date("date")).drop("reason")
    return accepted, judged.where(F.col("reason").isNotNull())


def quarantine_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge raw sales and split them into (accepted, rejected); together they have as many rows as the input."""
    return split_judged(judge_sales(sales))
