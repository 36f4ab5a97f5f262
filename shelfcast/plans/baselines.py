"""Baseline reports that need no trained model and serve as benchmarks for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import baselines, metrics
from shelfcast.operators.datasets import Dataset
from shelfcast.operators.enrich import with_attributes, with_family, with_holidays
from shelfcast.operators.features import with_date_features
from shelfcast.operators.history import online_history, tree_history
from shelfcast.operators.outlook import HORIZON_DAYS, forecast_with_rolling_mean
from shelfcast.operators.splits import arrival_split, series_split
from shelfcast.sources.folders import resolve_output_path
from shelfcast.sources.formats import publish_json
from shelfcast.sources.tables import DAILY_SALES, HOLIDAY_EVENTS, PRODUCTS, STORES


def naive_backtest_online(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the last-value forecast on the linear models' holdout and publish a JSON report."""
    dataset = Dataset.build(
        DAILY_SALES.read(spark, data_dir), online_history, arrival_split
    )
    forecast = col("lag_1")
    report = dataset.holdout.agg(
        *dataset.split.size_columns(),
        metrics.mae(forecast).alias("mae"),
        metrics.rmsle(forecast).alias("rmsle"),
        metrics.bias(forecast).alias("bias"),
    )
    return publish_json(
        report, resolve_output_path(spark, output_dir, "naive_online_backtest")
    )


def naive_backtest_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the three naive forecasts on the tree models' holdout and publish a JSON report."""
    dataset = Dataset.build(
        DAILY_SALES.read(spark, data_dir), tree_history, series_split
    )
    scores = baselines.naive_forecast_scores(dataset.holdout)
    report = scores.select(
        "baseline", *dataset.split.size_columns(), "scored_rows", "mae", "rmsle"
    )
    return publish_json(
        report, resolve_output_path(spark, output_dir, "naive_tree_backtest")
    )


def pressure_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three rule-based stock pressure baselines on the tree models' holdout."""
    dataset = Dataset.build(
        DAILY_SALES.read(spark, data_dir), tree_history, series_split
    )
    return baselines.pressure_rule_scores(dataset.holdout)


def baseline_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down naive forecast errors by family, location, promotion and weekday."""
    history = tree_history(DAILY_SALES.read(spark, data_dir))
    enriched = with_attributes(
        history, PRODUCTS.read(spark, data_dir), STORES.read(spark, data_dir)
    )
    return baselines.errors_by_segment(with_date_features(enriched))


def best_baseline_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the naive forecast with the lowest historical error for each store and item."""
    return baselines.best_baselines(tree_history(DAILY_SALES.read(spark, data_dir)))


def pressure_rates_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track demand spikes by store and week."""
    return baselines.weekly_pressure(tree_history(DAILY_SALES.read(spark, data_dir)))


def observed_driver_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product family's sales lift for promotions, holidays, paydays and weekends."""
    history = tree_history(DAILY_SALES.read(spark, data_dir))
    enriched = with_family(history, PRODUCTS.read(spark, data_dir))
    enriched = with_holidays(enriched, HOLIDAY_EVENTS.read(spark, data_dir))
    return baselines.observed_lifts(with_date_features(enriched))


def series_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each store and item a risk tier based on the frequency of recent sales spikes."""
    return baselines.recent_risk_tiers(
        online_history(DAILY_SALES.read(spark, data_dir))
    )


def recursive_baseline_forecast(
    spark: SparkSession, data_dir: str, days: int = HORIZON_DAYS
) -> DataFrame:
    """Recursively forecast each series ``days`` days ahead using its seven-row rolling mean."""
    return forecast_with_rolling_mean(DAILY_SALES.read(spark, data_dir), days)
