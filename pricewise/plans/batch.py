"""The batch repricing stages and the shared state between them.

raw tables -> master table -> feature table -> fitted model (+ holdout
report) -> optimized price table.  Each stage writes its output to the
workspace and the next stage reads what was written, which also cuts the
lineage between stages: a lost executor recomputes from the last written
table, not from the raw inputs.  A failing stage leaves the earlier outputs in
place; rerunning replaces every output.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.pricing import recommended_price
from pricewise.operators import model as demand
from pricewise.operators.features import add_features, build_master
from pricewise.sources.schemas import FEATURE_DATASET, MASTER_DATASET, OPTIMIZED_PRICES
from pricewise.sources.tables import (
    read_raw,
    read_table,
    spread,
    table_path,
    table_written,
    write_csv,
    write_parquet,
)
from pricewise.sources.workspace import Workspace, workspace_for

MASTER = "master_dataset"
MASTER_CLEANED = "master_dataset_cleaned"
FEATURES = "feature_dataset"
OPTIMIZED = "optimized_prices"
HOLDOUT = "holdout_report"
MODEL_FULL = "demand_model"
MODEL_WITHOUT_LEAK = "demand_model_without_leak"

# Models fitted or loaded in this process, by saved location.
_MODELS: dict[str, PipelineModel] = {}
# Of these, the ones fitted here.
_FITTED: set[str] = set()
_LOCK = threading.RLock()


def raw_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_raw(spark, root, "sales_transactions"),
        read_raw(spark, root, "product_catalog"),
        read_raw(spark, root, "price_elasticity"),
    )


def write_master(spark: SparkSession, root: str, ws: Workspace, clean: bool = False) -> str:
    """Build the master table from the raw tables and replace the written one."""
    sales, catalog, elasticity = raw_inputs(spark, root)
    path = ws.table(MASTER_CLEANED if clean else MASTER)
    write_parquet(build_master(spread(sales), catalog, elasticity, clean=clean), path)
    return path


def write_features(spark: SparkSession, ws: Workspace, master_path: str | None = None) -> str:
    """Derive the feature table from the written master table."""
    master = read_table(spark, master_path or ws.table(MASTER))
    path = ws.table(FEATURES)
    write_parquet(add_features(master), path)
    return path


def raw_files(spark: SparkSession, root: str) -> str:
    """Fingerprint of the raw sales, catalog and elasticity files: names, sizes and modification times."""
    found = []
    for name in ("sales_transactions", "product_catalog", "price_elasticity"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def note_files(spark: SparkSession, ws: Workspace, name: str, files: str) -> None:
    """Record which raw files the written table ``name`` was built from."""
    write_parquet(spark.range(1).select(F.lit(files).alias("files")), ws.table(f"{name}_built_from"))


def is_current(spark: SparkSession, root: str, ws: Workspace, name: str) -> bool:
    """Whether table ``name`` is written and was built from the raw files as they are now."""
    noted = ws.table(f"{name}_built_from")
    if not (table_written(spark, ws.table(name)) and table_written(spark, noted)):
        return False
    return read_table(spark, noted).first()["files"] == raw_files(spark, root)


def feature_table(spark: SparkSession, root: str, refresh: bool = True) -> DataFrame:
    """The written feature table, rebuilt from the raw tables unless
    ``refresh`` is False and the written one was built from the present files."""
    ws = workspace_for(spark, root)
    path = ws.table(FEATURES)
    if refresh or not is_current(spark, root, ws, FEATURES):
        files = raw_files(spark, root)
        write_features(spark, ws, write_master(spark, root, ws))
        note_files(spark, ws, FEATURES, files)
    return read_table(spark, path, FEATURE_DATASET)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, MASTER_DATASET)


def split_rows(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) labelled feature rows."""
    split = demand.with_split(demand.labelled(features))
    return split.where(F.col("subset") == "train"), split.where(F.col("subset") == "test")


def train_and_save(
    spark: SparkSession,
    features: DataFrame,
    model_path: str,
    inputs=demand.DEMAND_FEATURES,
    params: demand.DemandModelParams = demand.DemandModelParams(),
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, save scaler and trees together, and return the
    model with its one-row holdout report."""
    train, test = split_rows(features)
    model = demand.fit_demand_model(train, inputs, params)
    demand.save_model(model, model_path)
    write_parquet(spark.range(1), f"{model_path}_complete")
    with _LOCK:
        _MODELS[model_path] = model
        _FITTED.add(model_path)
    report = demand.holdout_report(model, train, test)
    return model, report


def demand_model(spark: SparkSession, root: str, inputs=demand.DEMAND_FEATURES, name: str = MODEL_FULL) -> PipelineModel:
    """The demand model of a data folder: in memory if already fitted or
    loaded here, else the saved one, else fitted now on the feature table and
    saved."""
    ws = workspace_for(spark, root)
    path = ws.model(name)
    with _LOCK:
        if path in _MODELS:
            return _MODELS[path]
        if table_written(spark, f"{path}_complete"):
            _MODELS[path] = demand.load_model(path)
            return _MODELS[path]
        features = feature_table(spark, root, refresh=False)
        model, _ = train_and_save(spark, features, path, inputs)
        return model


def fitted_model(spark: SparkSession, root: str) -> PipelineModel:
    """The demand model as fitted in this process, fitted now if it was only loaded."""
    path = workspace_for(spark, root).model(MODEL_FULL)
    if path not in _FITTED:
        train_and_save(spark, feature_table(spark, root, refresh=False), path)
    return _MODELS[path]


def price_rows(features: DataFrame, model) -> DataFrame:
    """Predicted demand and recommended price for every feature row."""
    predicted = demand.predict_demand(spread(features), model)
    return recommended_price(predicted, demand="predicted_demand")


def write_optimized_prices(spark: SparkSession, ws: Workspace, model, features_path: str | None = None) -> str:
    """Score the written feature table and replace the optimized price table.

    The table is Parquet; ``<table>_csv`` holds the same rows as CSV with a header.
    """
    features = read_table(spark, features_path or ws.table(FEATURES), FEATURE_DATASET)
    path = ws.table(OPTIMIZED)
    write_parquet(price_rows(features, model).select(*OPTIMIZED_PRICES.fieldNames()), path)
    write_csv(read_optimized_prices(spark, path), f"{path}_csv")
    return path


def read_optimized_prices(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, OPTIMIZED_PRICES)


def optimized_prices(spark: SparkSession, root: str) -> DataFrame:
    """The optimized price table of the present raw files, produced first if it isn't written."""
    ws = workspace_for(spark, root)
    path = ws.table(OPTIMIZED)
    if not is_current(spark, root, ws, OPTIMIZED):
        model, files = demand_model(spark, root), raw_files(spark, root)
        feature_table(spark, root, refresh=False)
        write_optimized_prices(spark, ws, model)
        note_files(spark, ws, OPTIMIZED, files)
    return read_optimized_prices(spark, path)
