"""Reading and writing tables.

Raw tables are Parquet (the warehouse export) or CSV with a header row.  Each
is read with its declared schema: declared columns are cast by name and any
other columns pass through.  Stage outputs are written as Parquet, except the
optimized price table and the live log, which their consumers read as CSV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewise.sources.schemas import RAW_TABLES

# Text that pandas-style CSV readers take as a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A", "n/a")

# Timestamps in CSV keep microseconds; Spark's default pattern keeps only millis.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # Keep leading and trailing spaces of text (the writer trims by default).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def table_written(spark: SparkSession, path: str) -> bool:
    """True when a complete table was written at ``path`` (Spark leaves a
    ``_SUCCESS`` marker only after every task committed)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their declared types, keep the rest as they are."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table lacks declared columns: {missing}")
    declared = {f.name: f.dataType for f in schema.fields}
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def _coerce_text(c: str, dtype: T.DataType) -> Column:
    """Typed value of a CSV text column: missing-value tokens become NULL and
    unparseable numbers become NULL, like a lenient dataframe reader."""
    text = F.when(F.trim(F.col(c)).isin(*MISSING_TOKENS), None).otherwise(F.col(c))
    if isinstance(dtype, T.StringType):
        return text.alias(c)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        # '12.0' is a whole number; go through double so it is not lost.
        as_double = text.try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double)
        return F.coalesce(text.try_cast(dtype), whole.try_cast(dtype)).alias(c)
    return text.try_cast(dtype).alias(c)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scan one table with its declared schema.

    Parquet columns are cast by name.  CSV is read as text and coerced per
    declared column, so bad numbers become NULL instead of failing the scan;
    without a schema, CSV types are inferred.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return conform(df, schema) if schema is not None else df
    if fmt == "csv":
        reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")  # quoted text may hold line ends
        if schema is None:
            return reader.option("inferSchema", "true").csv(path)
        raw = reader.option("inferSchema", "false").csv(path)
        declared = {f.name for f in schema.fields}
        cols = [_coerce_text(f.name, f.dataType) for f in schema.fields if f.name in raw.columns]
        cols += [F.col(c) for c in raw.columns if c not in declared]
        return conform(raw.select(*cols), schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of a data folder, with its declared schema."""
    return read_table(spark, table_path(root, name), RAW_TABLES[name])


def load_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six raw tables of a data folder, as lazy scans keyed by name."""
    return {name: read_raw(spark, root, name) for name in RAW_TABLES}


def read_or(
    spark: SparkSession,
    path: str,
    fallback: DataFrame,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scan ``path`` if it exists, else return ``fallback`` (a missing input is
    not an error for reports)."""
    if not path_exists(spark, path):
        return fallback
    return read_table(spark, path, schema, fmt)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a DataFrame that arrives in fewer partitions than the cluster has
    cores over that many partitions, ahead of CPU-heavy per-row work (JSON
    decoding, tree scoring).  A small file may hold a single row group and so
    scan as one task; a large table already arrives in many partitions and is
    passed through untouched, without a shuffle."""
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV table at ``path``: header row, RFC 4180 quoting,
    timestamps with microseconds."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def to_records(df: DataFrame, output: str = "record", keep: tuple[str, ...] = ()) -> DataFrame:
    """Render each row as a JSON object text, NULLs written as ``null``."""
    body = [c for c in df.columns if c not in keep]
    record = F.to_json(
        F.struct(*[F.col(c) for c in body]),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT},
    )
    return df.select(*[F.col(k) for k in keep], record.alias(output))
