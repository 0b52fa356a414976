"""Repair of sales rows whose product name or department is written differently from the catalog's.

The catalog's rows of each product and store are few, so they are gathered into one array and sales are joined once, on
those two keys. Both the exact match and the search for a like name then look at that array only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space in the sense of Unicode.
SPACE = r"[\p{Z}\x09-\x0D\x85]+"


def like_name(name: str | Column) -> Column:
    """The name in lower case, with each run of white space as one space and none at the ends."""
    return F.lower(F.trim(F.regexp_replace(name, SPACE, " ")))


def repair_catalog_keys(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every sales row with ``status``, and with the catalog's name and department where it can be repaired.

    'matched' rows equal a catalog row in product, name, department and store (null equals null). 'repaired' rows have
    a like name in the catalog for their product and store; of several, the lowest name and then the lowest department is
    taken, null last. All others are 'unmatched'. Matched and unmatched rows keep their text.
    """
    entry = F.struct(F.col("product_name").alias("name"), F.col("department").isNull().alias("no_department"), "department", like_name("product_name").alias("like"))
    known = catalog.groupBy(F.col("product_id").alias("__product"), F.col("store_id").alias("__store")).agg(F.collect_set(entry).alias("__known"))
    joined = sales.join(known, (F.col("product_id") == F.col("__product")) & (F.col("store_id") == F.col("__store")), "left")
    matched = F.exists("__known", lambda e: (e["name"] == F.col("product_name")) & e["department"].eqNullSafe(F.col("department")))
    best = F.array_min(F.filter("__known", lambda e: e["like"] == F.col("__like")))
    judged = joined.withColumn("__like", like_name("product_name")).withColumns({"__matched": F.coalesce(matched, F.lit(False)), "__best": best})
    repaired = ~F.col("__matched") & F.col("__best").isNotNull()
    text = {"product_name": F.col("__best.name"), "department": F.col("__best.department")}
    return judged.select(
        *(F.when(repaired, text[c]).otherwise(F.col(c)).alias(c) if c in text else F.col(f"`{c}`") for c in sales.columns),
        F.when(F.col("__matched"), "matched").when(repaired, "repaired").otherwise("unmatched").alias("status"),
    )
