"""Jobs over a data folder.

Every job takes ``(spark, root)``: ``root`` is a folder holding the raw
tables as ``<root>/<table>.parquet``.  A job reads the tables, writes the
outputs its step calls for to the workspace of that folder (see
``pricewise.sources.workspace``) and returns its result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.pricing import recommended_price
from pricewise.operators import analysis, cleaning, competition, demand_history, forecasts, freshness, joins, reports, stock_plan
from pricewise.operators import model as demand
from pricewise.operators.drift import feature_drift
from pricewise.operators.features import build_features, build_master
from pricewise.operators.key_repair import repair_catalog_keys
from pricewise.operators.substitution import substitutes
from pricewise.plans import batch, incremental, streams
from pricewise.sources.schemas import COMPETITOR_PRICES, FEATURE_DATASET, LIVE_PRICE_LOG, PRICE_ELASTICITY
from pricewise.sources.tables import (
    load_raw_tables,
    read_or,
    read_raw,
    read_table,
    spread,
    table_path,
    table_written,
    to_records,
    write_parquet,
)
from pricewise.sources.workspace import workspace_for
from pricewise.streaming.events import observations_to_events, read_published, sales_observations
from pricewise.streaming.messages import decode_messages, publish_events, reject_summary
from pricewise.streaming.scoring import ENRICHED_COLUMNS, enrich_events, inventory_ratio_profile

LOG = logging.getLogger("pricewise")

# ---------------------------------------------------------------- loading


def raw_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each of the six raw tables, nothing cleaned or dropped."""
    return reports.table_row_counts(spark, load_raw_tables(spark, root))


# ---------------------------------------------------------------- batch stages


def build_master_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the master table from the raw tables as stored."""
    ws = workspace_for(spark, root)
    return batch.read_master(spark, batch.write_master(spark, root, ws))


def build_master_dataset_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the master table built from cleaned inputs."""
    ws = workspace_for(spark, root)
    path = batch.write_master(spark, root, ws, clean=True)
    return read_table(spark, path)


def build_feature_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write the master table, then derive, write and return the feature table."""
    return batch.feature_table(spark, root, refresh=True)


def _report_holdout(spark: SparkSession, report: DataFrame, path: str, model_name: str) -> DataFrame:
    """Write the one-row holdout report, log it, and return the written table."""
    write_parquet(report, path)
    written = read_table(spark, path)
    row = written.first()
    LOG.info(
        "%s: holdout MAE %.4f (training-mean baseline %.4f) on %d test rows, %d training rows",
        model_name, row["mae"], row["baseline_mae"], row["n_test"], row["n_train"],
    )
    return written


def train_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the 11-input demand model on an 80/20 split of the feature table,
    save it, and return its holdout report."""
    ws = workspace_for(spark, root)
    features = batch.feature_table(spark, root, refresh=True)
    _, report = batch.train_and_save(spark, features, ws.model(batch.MODEL_FULL))
    return _report_holdout(spark, report, ws.table(batch.HOLDOUT), batch.MODEL_FULL)


def train_demand_model_without_leak(spark: SparkSession, root: str) -> DataFrame:
    """The same model without inventory_ratio, which is computed from the label."""
    ws = workspace_for(spark, root)
    features = batch.feature_table(spark, root, refresh=False)
    _, report = batch.train_and_save(
        spark, features, ws.model(batch.MODEL_WITHOUT_LEAK), demand.DEMAND_FEATURES_WITHOUT_LEAK
    )
    return _report_holdout(spark, report, ws.table(batch.HOLDOUT + "_without_leak"), batch.MODEL_WITHOUT_LEAK)


def recommend_batch_prices(spark: SparkSession, root: str) -> DataFrame:
    """Score every feature row with the saved model, price it, and write the
    optimized price table."""
    ws = workspace_for(spark, root)
    model, files = batch.demand_model(spark, root), batch.raw_files(spark, root)
    batch.feature_table(spark, root, refresh=False)
    path = batch.write_optimized_prices(spark, ws, model)
    batch.note_files(spark, ws, batch.OPTIMIZED, files)
    return batch.read_optimized_prices(spark, path)


def end_to_end_batch_repricing(spark: SparkSession, root: str) -> DataFrame:
    """Master, features, fitted model with holdout report, and optimized
    prices, each stage reading what the previous one wrote."""
    ws = workspace_for(spark, root)
    master_path = batch.write_master(spark, root, ws)
    features_path = batch.write_features(spark, ws, master_path)
    features = read_table(spark, features_path, FEATURE_DATASET)
    model, report = batch.train_and_save(spark, features, ws.model(batch.MODEL_FULL))
    _report_holdout(spark, report, ws.table(batch.HOLDOUT), batch.MODEL_FULL)
    return batch.read_optimized_prices(spark, batch.write_optimized_prices(spark, ws, model, features_path))


def incremental_feature_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the incrementally maintained feature table up to date with every
    sales load and return it."""
    ws = workspace_for(spark, root)
    table = ws.table("feature_dataset_incremental")
    incremental.refresh_features(
        spark, root, table, ws.table("feature_dataset_incremental_progress"), unit="month", loads_per_commit=12
    )
    return incremental.read_features(spark, table)


def predict_demand_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Whole predicted units for every distinct combination of the 11 model
    inputs found among the feature rows."""
    model = batch.demand_model(spark, root)
    features = batch.feature_table(spark, root, refresh=False)
    scenarios = features.select(*demand.DEMAND_FEATURES).dropDuplicates()
    return demand.predict_units(scenarios, model)


# ---------------------------------------------------------------- cleaning


def clean_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sales(read_raw(spark, root, "sales_transactions"))


def quarantine_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted rows as the clean sales table and rejected rows, with
    their reason, to the quarantine table; return (sale_id, reason)."""
    ws = workspace_for(spark, root)
    write_parquet(cleaning.judge_sales(read_raw(spark, root, "sales_transactions")), ws.table("sales_judged"))
    accepted, rejected = cleaning.split_judged(read_table(spark, ws.table("sales_judged")))
    write_parquet(accepted, ws.table("sales_clean"))
    write_parquet(rejected, ws.table("sales_quarantine"))
    return read_table(spark, ws.table("sales_quarantine")).select("sale_id", "reason")


def clean_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_catalog(read_raw(spark, root, "product_catalog"))


def clean_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_elasticity(read_raw(spark, root, "price_elasticity"))


def fill_missing_features(spark: SparkSession, root: str) -> DataFrame:
    sales, catalog, elasticity = batch.raw_inputs(spark, root)
    return cleaning.fill_missing(build_features(sales, catalog, elasticity))


# ---------------------------------------------------------------- join diagnostics


def unmatched_sales_report(spark: SparkSession, root: str) -> DataFrame:
    sales, catalog, elasticity = batch.raw_inputs(spark, root)
    return joins.unmatched_sales(sales, catalog, elasticity)


def repair_sales_catalog_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales with the catalog's names and departments where only their spelling differs, as a table that the master
    job can read, and return each row's keys and status."""
    ws, sales = workspace_for(spark, root), read_raw(spark, root, "sales_transactions")
    write_parquet(repair_catalog_keys(sales, read_raw(spark, root, "product_catalog")), ws.table("sales_key_status"))
    judged = read_table(spark, ws.table("sales_key_status"))
    write_parquet(judged.drop("status"), table_path(ws.table("repaired"), "sales_transactions"))
    return judged.select("sale_id", "product_id", "store_id", "product_name", "department", "status")


def join_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return joins.join_key_conflicts(read_raw(spark, root, "product_catalog"), read_raw(spark, root, "price_elasticity"))


def product_event_dimension(spark: SparkSession, root: str) -> DataFrame:
    return joins.product_dimension(read_raw(spark, root, "product_catalog"), read_raw(spark, root, "price_elasticity"))


def _features(spark: SparkSession, root: str) -> DataFrame:
    sales, catalog, elasticity = batch.raw_inputs(spark, root)
    return build_features(sales, catalog, elasticity)


def product_inventory_ratio_profile(spark: SparkSession, root: str) -> DataFrame:
    """Write the inventory ratio profile the stream scorer loads, and return it."""
    ws = workspace_for(spark, root)
    path = ws.table("inventory_ratio_profile")
    write_parquet(inventory_ratio_profile(_features(spark, root)), path)
    return read_table(spark, path)


# ---------------------------------------------------------------- forecasts


def latest_demand_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the issued forecasts into the current-forecast table and return it."""
    ws = workspace_for(spark, root)
    path = ws.table("current_forecasts")
    issued = read_raw(spark, root, "demand_forecast")
    current = read_table(spark, path) if table_written(spark, path) else None
    merged = forecasts.merge_forecasts(current, issued)
    if current is not None:
        merged = merged.checkpoint(eager=True)
    write_parquet(merged, path)
    return read_table(spark, path)


def forecast_price_recommendations(spark: SparkSession, root: str) -> DataFrame:
    current = forecasts.latest_forecasts(read_raw(spark, root, "demand_forecast"))
    return forecasts.forecast_prices(
        current,
        read_raw(spark, root, "product_catalog"),
        read_raw(spark, root, "price_elasticity"),
        read_raw(spark, root, "sales_transactions"),
    )


def build_demand_features(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the weekly demand history of every product and store."""
    path = workspace_for(spark, root).table("demand_features")
    write_parquet(demand_history.demand_features(read_raw(spark, root, "sales_transactions")), path)
    return read_table(spark, path)


def issue_weekly_demand_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Backtest weekly demand on the last eight weeks, issue forecasts for the next eight and return both.

    The forecasts are added to the issued ones with their version and time; the backtest's mean absolute error is logged and
    written beside that of always predicting the mean.
    """
    ws, sales = workspace_for(spark, root), read_raw(spark, root, "sales_transactions")
    write_parquet(demand_history.weekly_demand(sales), ws.table("weekly_demand"))
    weekly, last = read_table(spark, ws.table("weekly_demand")), demand_history.latest_week(sales)
    if last is None:
        return spark.createDataFrame([], "product_id long, store_id long, week_start date, actual_units double, predicted_units double")
    path = ws.table("weekly_forecasts")
    write_parquet(demand_history.weekly_forecasts(weekly, last), path)
    forecasts_made = read_table(spark, path)
    known = weekly.where(F.col("week_start") <= F.lit(last - dt.timedelta(weeks=8)))
    mean = known.agg(F.try_divide(F.sum("units"), F.sum("n_sales"))).first()[0]
    error = lambda guess: F.avg(F.abs(F.col("actual_units") - guess))
    write_parquet(forecasts_made.agg(error(F.col("predicted_units")).alias("mae"), error(F.lit(mean).cast("double")).alias("baseline_mae")), ws.table("forecast_backtest"))
    report = read_table(spark, ws.table("forecast_backtest")).first()
    LOG.info("weekly demand: backtest MAE %s, %s for the mean of earlier sales", report["mae"], report["baseline_mae"])
    issued = forecasts_made.where(F.col("week_start") > F.lit(last)).select(
        "product_id", "store_id", "week_start", "predicted_units", F.lit("weekly-demand-1").alias("model_version"), F.localtimestamp().alias("issued_at")
    )
    issued.write.mode("append").parquet(ws.table("issued_forecasts"))
    return forecasts_made


def estimate_price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """Estimate every product's price elasticity and write it as an elasticity table, which the pricing jobs read."""
    path = table_path(workspace_for(spark, root).table("estimated"), "price_elasticity")
    write_parquet(demand_history.estimated_elasticity(read_raw(spark, root, "sales_transactions")), path)
    return read_table(spark, path, PRICE_ELASTICITY)


# ---------------------------------------------------------------- price analysis


def price_with_observed_demand(spark: SparkSession, root: str) -> DataFrame:
    return analysis.price_with_observed_demand(_features(spark, root))


def price_rule_branch_summary(spark: SparkSession, root: str) -> DataFrame:
    return analysis.branch_summary(price_with_observed_demand(spark, root))


def below_cost_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return analysis.below_cost(price_with_observed_demand(spark, root))


def competitor_price_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Observed-demand recommendations kept within 5% of the latest price seen at a competitor before the sale."""
    priced = recommended_price(_features(spark, root), demand="units_sold")
    observations = read_table(spark, table_path(root, "competitor_prices"), COMPETITOR_PRICES)
    return competition.adjust_to_competition(priced, observations).select(
        "sale_id", "product_id", "store_id", "date", "current_price", "recommended_price",
        "competitor", "observed_at", "competitor_price", "adjusted_price", "adjustment",
    )


def limited_stock_price_plan(spark: SparkSession, root: str) -> DataFrame:
    """Plan prices over the forecast weeks for the stock at hand, write the best price for every week and remaining stock, and
    return each product and store's first price and expected revenue."""
    raw = [read_raw(spark, root, name) for name in ("demand_forecast", "product_catalog", "price_elasticity", "sales_transactions")]
    path = workspace_for(spark, root).table("stock_price_plan")
    write_parquet(stock_plan.stock_price_plan(spread(stock_plan.planning_inputs(*raw))), path)
    return read_table(spark, path).drop("plan")


def price_rule_revenue_impact(spark: SparkSession, root: str) -> DataFrame:
    """What past sales would have brought at the price rule's prices, per department and month."""
    return stock_plan.rule_revenue_impact(read_raw(spark, root, "sales_transactions"), read_raw(spark, root, "price_elasticity"))


def substitute_products(spark: SparkSession, root: str) -> DataFrame:
    """How each product's weekly sales react to its own price and to that of every other product in its department."""
    return substitutes(read_raw(spark, root, "sales_transactions"))


def revenue_maximizing_price(spark: SparkSession, root: str) -> DataFrame:
    return analysis.revenue_maximizing_prices(read_raw(spark, root, "sales_transactions"))


# ---------------------------------------------------------------- model checks


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    features = batch.feature_table(spark, root, refresh=False)
    return demand.with_split(demand.labelled(features)).select("sale_id", "subset")


def fit_feature_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Means and deviations of the model's inputs over the training rows, stored beside the demand model."""
    train, _ = batch.split_rows(batch.feature_table(spark, root, refresh=False))
    path = f"{workspace_for(spark, root).model(batch.MODEL_FULL)}_scaler"
    write_parquet(demand.scaler_table(spark, demand.scaler_statistics(train)), path)
    return read_table(spark, path)


def model_reload_check(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted model, load it back and compare predictions on the test rows."""
    ws = workspace_for(spark, root)
    fitted = batch.fitted_model(spark, root)
    path = ws.model("demand_model_reload_check")
    demand.save_model(fitted, path)
    reloaded = demand.load_model(path)
    _, test = batch.split_rows(batch.feature_table(spark, root, refresh=False))
    test = spread(test)
    before = demand.predict_demand(test, fitted, "prediction_before")
    both = demand.predict_demand(before, reloaded, "prediction_after")
    return both.select("sale_id", "prediction_before", "prediction_after")


# ---------------------------------------------------------------- reports


def _live_log(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "live_price_log")


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures.  The priced rows are the optimized price table if it is
    current, else the feature rows it would carry (same product ids); a
    missing live log falls back to the priced rows."""
    ws = workspace_for(spark, root)
    if batch.is_current(spark, root, ws, batch.OPTIMIZED):
        priced = batch.read_optimized_prices(spark, ws.table(batch.OPTIMIZED))
    else:
        priced = _features(spark, root)
    live = read_or(spark, table_path(root, "live_price_log"), priced, LIVE_PRICE_LOG)
    return reports.dashboard_kpis(priced, live)


def live_feed_records(spark: SparkSession, root: str) -> DataFrame:
    latest = reports.latest_lines(_live_log(spark, root), 10)
    return to_records(latest.select("line_no", *reports.LOG_FIELDS), keep=("line_no",))


def dashboard_live_table(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_lines(_live_log(spark, root), 20)


def demand_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend(_live_log(spark, root), "predicted_demand")


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.trend(_live_log(spark, root), "recommended_price")


def _master(spark: SparkSession, root: str) -> DataFrame:
    sales, catalog, elasticity = batch.raw_inputs(spark, root)
    return build_master(sales, catalog, elasticity)


def elasticity_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.elasticity_histogram(_master(spark, root), 0.25)


def inventory_risk_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_risk_breakdown(_master(spark, root))


def product_listing(spark: SparkSession, root: str) -> DataFrame:
    return reports.list_products(read_raw(spark, root, "product_catalog"))


def recommended_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Price requests for every catalog product id plus the unknown id -1."""
    prices = batch.optimized_prices(spark, root)
    requests = reports.request_ids(read_raw(spark, root, "product_catalog"))
    return reports.recommended_price_for(prices, requests)


def price_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview(batch.optimized_prices(spark, root))


def live_vs_batch_price_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each live product's latest live recommendation against its batch one."""
    return reports.live_vs_batch_gap(_live_log(spark, root), batch.optimized_prices(spark, root))


def dedupe_live_price_log(spark: SparkSession, root: str) -> DataFrame:
    return reports.dedupe_log(_live_log(spark, root))


def latest_live_price_per_product(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_per_product(_live_log(spark, root))


# ---------------------------------------------------------------- live events


def decode_transaction_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode the topic as a checkpointed stream; return every decoded message."""
    ws = workspace_for(spark, root)
    decoded_dir, rejects_dir = ws.stream("decoded_messages"), ws.stream("rejected_messages")
    streams.run_decode(streams.message_stream(spark, root), decoded_dir, rejects_dir, ws.checkpoint("decode_messages"))
    return streams.read_batches(spark, decoded_dir, streams.DECODED_MESSAGE)


def message_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    messages = spread(read_raw(spark, root, "transaction_messages"))
    return reject_summary(decode_messages(messages))


def stored_ratio_profile(spark: SparkSession, root: str) -> tuple[DataFrame, float | None]:
    """The ratio profile of the present raw files (written first if need be) and its global mean."""
    ws = workspace_for(spark, root)
    path = ws.table("inventory_ratio_profile")
    if not batch.is_current(spark, root, ws, "inventory_ratio_profile"):
        files = batch.raw_files(spark, root)
        write_parquet(inventory_ratio_profile(_features(spark, root)), path)
        batch.note_files(spark, ws, "inventory_ratio_profile", files)
    profile = read_table(spark, path)
    row = profile.where(F.col("product_id").isNull()).select("avg_inventory_ratio").first()
    return profile, (row["avg_inventory_ratio"] if row else None)


def event_feature_enrichment(spark: SparkSession, root: str) -> DataFrame:
    profile, global_ratio = stored_ratio_profile(spark, root)
    events = decode_messages(spread(read_raw(spark, root, "transaction_messages"))).where(F.col("status") == "ok")
    return enrich_events(events, profile, global_ratio).select(*ENRICHED_COLUMNS)


def score_transaction_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the topic as a checkpointed stream into the live log; return the log."""
    ws = workspace_for(spark, root)
    model = batch.demand_model(spark, root)
    profile, global_ratio = stored_ratio_profile(spark, root)
    live_dir = ws.stream("live_price_log")
    streams.run_scoring(
        streams.message_stream(spark, root), model, profile, global_ratio, live_dir,
        ws.stream("scoring_rejects"), ws.checkpoint("score_transactions"), echo=True,
    )
    return streams.read_live_log(spark, live_dir)


def publish_sales_as_events(spark: SparkSession, root: str) -> DataFrame:
    """Turn observed sales into transaction events, publish them as JSON
    messages into the workspace, and return the published events."""
    ws = workspace_for(spark, root)
    sales = read_raw(spark, root, "sales_transactions")
    dimension = joins.product_dimension(read_raw(spark, root, "product_catalog"), read_raw(spark, root, "price_elasticity"))
    events = observations_to_events(sales_observations(sales), dimension)
    path = ws.stream("published_transactions")
    publish_events(events, path)
    return read_published(spark.read.text(path))


def live_hourly_product_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, average price and lowest stock per product and hour, kept current from the topic as a checkpointed stream."""
    ws = workspace_for(spark, root)
    out = ws.stream("hourly_activity")
    streams.run_hourly_activity(streams.message_stream(spark, root), out, ws.checkpoint("hourly_activity"))
    return streams.read_hourly_activity(spark, out)


def live_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each product's price changes, published from the live price log as a checkpointed stream."""
    ws = workspace_for(spark, root)
    out = ws.stream("price_changes")
    log = streams.read_stream(spark, table_path(root, "live_price_log"), LIVE_PRICE_LOG)
    streams.run_price_changes(log, out, ws.stream("price_changes_state"), ws.checkpoint("price_changes"))
    return streams.read_price_changes(spark, out)


def live_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the distribution of each model input in live events lies from that in the training data."""
    return feature_drift(demand.labelled(_features(spark, root)), event_feature_enrichment(spark, root), demand.DEMAND_FEATURES)


def message_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Valid live messages by how long after their event time they reached the broker."""
    messages = spread(read_raw(spark, root, "transaction_messages"))
    return freshness.message_delivery_lag(decode_messages(messages))


def late_sales_loads(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows per load month, with how many arrived late and how far back they reach."""
    return freshness.late_sales_loads(read_raw(spark, root, "sales_transactions"))


def live_kpis_streaming(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace_for(spark, root)
    out = ws.stream("live_kpis")
    streams.run_live_kpis(spark, root, out, ws.checkpoint("live_kpis"))
    return read_table(spark, out)
