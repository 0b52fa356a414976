"""Keeping the feature table current as sales loads arrive.

Sales rows reach the warehouse in loads, marked by ``loaded_at``.  Each run
processes the loads that are new or have grown, one load at a time (a load
is every row whose ``loaded_at`` falls in one period, a calendar month by
default), against the current catalog and elasticity, and upserts the
resulting feature rows by ``sale_id``:

- The feature table is partitioned by the month of the sale date.  A load
  touches the months of its sales (mostly recent ones; late rows reach back
  weeks).
- For the touched months only, the merged partition content is the existing
  rows whose sale_id is not in the load plus the load's rows; dynamic
  partition overwrite replaces just those months.  The merged rows are
  checkpointed to the shared checkpoint folder first, which cuts their lineage
  from the table being overwritten.
- After an upsert is committed, its periods are appended to a progress table
  with their row count and newest ``loaded_at``.  A later run skips a period only
  while both are unchanged, so rows that reach a period already processed
  are picked up.  Repeating an upsert yields the same rows.

Catalog and elasticity change between runs. A digest per product of both tables is kept, and each run first builds anew the
processed sales of every product whose digest is no longer the same.

Copies of one sale_id are identical, so a re-sent sale replaces itself
instead of adding rows, and all join copies of a sale stay together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.operators.features import build_features
from pricewise.sources.schemas import FEATURE_DATASET
from pricewise.sources.tables import path_exists, read_raw, table_written

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("load_start", T.TimestampNTZType()),
        T.StructField("load_end", T.TimestampNTZType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("newest", T.TimestampNTZType()),
    ]
)


def _load_periods(sales: DataFrame, unit: str) -> list:
    """(start, row count, newest ``loaded_at``) of every period that holds loaded
    rows, oldest first.  One row per period reaches the driver."""
    start = F.date_trunc(unit, F.col("loaded_at").cast("timestamp")).cast("timestamp_ntz")
    periods = (
        sales.where(F.col("loaded_at").isNotNull())
        .groupBy(start.alias("p"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("loaded_at").alias("newest"))
        .orderBy("p")
        .collect()
    )
    return [tuple(r) for r in periods]


def _next_start(start: dt.datetime, unit: str) -> dt.datetime:
    """Start of the period after the one starting at ``start``."""
    if unit == "day":
        return start + dt.timedelta(days=1)
    if unit == "week":
        return start + dt.timedelta(days=7)
    months = {"month": 1, "quarter": 3, "year": 12}[unit]
    index = start.year * 12 + (start.month - 1) + months
    return start.replace(year=index // 12, month=index % 12 + 1)


def recorded_loads(spark: SparkSession, progress_path: str) -> set:
    if not path_exists(spark, progress_path):
        return set()
    rows = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path).collect()
    return {(r["load_start"], r["n_rows"], r["newest"]) for r in rows}


PARTITION = "sale_month"
TABLE_SCHEMA = T.StructType(FEATURE_DATASET.fields + [T.StructField(PARTITION, T.DateType())])


def _with_partition(rows: DataFrame) -> DataFrame:
    return rows.select(
        *FEATURE_DATASET.fieldNames(), F.trunc("date", "month").alias(PARTITION)
    )


def upsert_features(spark: SparkSession, table_path: str, rows: DataFrame) -> None:
    """Replace, in the month partitions ``rows`` touches, every existing row of
    the sale ids in ``rows`` by ``rows``."""
    rows = _with_partition(rows).persist()
    try:
        _merge_into(spark, table_path, rows)
    finally:
        rows.unpersist()


def _merge_into(spark: SparkSession, table_path: str, rows: DataFrame) -> None:
    if not table_written(spark, table_path):
        rows.write.mode("overwrite").partitionBy(PARTITION).parquet(table_path)
        return
    existing = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    months = [r[PARTITION] for r in rows.select(PARTITION).distinct().collect()]
    touched = F.col(PARTITION).isin([m for m in months if m is not None])  # literals, so that other months aren't read
    if None in months:
        touched = touched | F.col(PARTITION).isNull()
    keys = rows.select("sale_id").distinct()
    kept = existing.where(touched).join(keys, "sale_id", "left_anti")
    merged = kept.select(*TABLE_SCHEMA.fieldNames()).unionByName(rows)
    # Cut the lineage from the table that is about to be overwritten.
    merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table_path)
    )


def _dimension_digests(catalog: DataFrame, elasticity: DataFrame) -> DataFrame:
    """(product_id, digest) over all catalog and elasticity rows of each product, in any order."""
    rows = catalog.select("product_id", F.xxhash64(F.lit("catalog"), *catalog.columns).alias("h"))
    rows = rows.union(elasticity.select("product_id", F.xxhash64(F.lit("elasticity"), *elasticity.columns)))
    return rows.groupBy("product_id").agg(F.sum(F.col("h").cast("decimal(20,0)")).cast("string").alias("digest"))


def _redo_changed_products(spark: SparkSession, table_path: str, digests_path: str, done: set, unit: str, sales, catalog, elasticity) -> None:
    """Build the processed sales anew for products whose catalog or elasticity rows have changed, and note the present ones."""
    now = _dimension_digests(catalog, elasticity)
    if done:
        before = spark.read.parquet(digests_path) if table_written(spark, digests_path) else now.limit(0)
        changed = now.alias("now").join(before.alias("before"), "product_id", "full").where(~F.col("now.digest").eqNullSafe(F.col("before.digest")))
        changed = changed.select("product_id").checkpoint(eager=True)
        if not changed.isEmpty():
            start = F.date_trunc(unit, F.col("loaded_at").cast("timestamp")).cast("timestamp_ntz")
            stale = sales.where(start.isin([load[0] for load in done])).join(changed, "product_id", "left_semi").dropDuplicates(["sale_id"])
            upsert_features(spark, table_path, build_features(stale, catalog, elasticity).select(*FEATURE_DATASET.fieldNames()))
    now.checkpoint(eager=True).write.mode("overwrite").parquet(digests_path)


def refresh_features(
    spark: SparkSession,
    root: str,
    table_path: str,
    progress_path: str,
    unit: str = "month",
    loads_per_commit: int = 1,
    max_loads: int | None = None,
) -> int:
    """Bring products with changed catalog or elasticity rows up to date, then process every
    new or grown load into the feature table; return how many loads were processed.

    Pending loads are taken oldest first, ``loads_per_commit`` of them per
    upsert (a catch-up after a long stop commits several loads at once; in
    steady state each run finds one).  ``max_loads`` stops after that many.
    """
    sales = read_raw(spark, root, "sales_transactions")
    catalog = read_raw(spark, root, "product_catalog")
    elasticity = read_raw(spark, root, "price_elasticity")
    done = recorded_loads(spark, progress_path)
    _redo_changed_products(spark, table_path, f"{progress_path}_dimensions", done, unit, sales, catalog, elasticity)
    pending = [p for p in _load_periods(sales, unit) if p not in done]
    if max_loads is not None:
        pending = pending[:max_loads]
    for i in range(0, len(pending), max(1, loads_per_commit)):
        group = pending[i:i + max(1, loads_per_commit)]
        bounds = [(start, _next_start(start, unit), *figures) for start, *figures in group]
        in_group = None
        for start, end, *_ in bounds:
            cond = (F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end))
            in_group = cond if in_group is None else in_group | cond
        # Copies of a sale_id are identical: one per sale, then every join copy.
        load = sales.where(in_group).dropDuplicates(["sale_id"])
        rows = build_features(load, catalog, elasticity).select(*FEATURE_DATASET.fieldNames())
        upsert_features(spark, table_path, rows)
        spark.createDataFrame(bounds, PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)
    return len(pending)


def read_features(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*FEATURE_DATASET.fieldNames())
