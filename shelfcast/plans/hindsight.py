"""Evaluation of forecasts and reorder policies against actual sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.stock import DEFAULT_POLICY, StockPolicy
from shelfcast.models.releases import TreeRelease
from shelfcast.operators.forecast_audit import evaluate_forecasts, summarize_by_horizon
from shelfcast.operators.inventory import (
    STARTING_STOCK,
    summarize_ledger,
    build_stock_ledger,
)
from shelfcast.plans.deliveries import upsert_sales_deliveries
from shelfcast.plans.forecasting import forecast_tree
from shelfcast.plans.tree_training import fit_trees
from shelfcast.session import run_in_parallel
from shelfcast.sources.folders import resolve_output_folder, create_scratch_folder
from shelfcast.sources.formats import publish_json, publish_table
from shelfcast.sources.stored import MonthlyTable
from shelfcast.sources.tables import DAILY_SALES, RetailTables


def simulate_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StockPolicy = DEFAULT_POLICY,
    starting_stock: float = STARTING_STOCK,
) -> DataFrame:
    """Simulate the reorder policy on past sales and return stock-outs and lost sales per series.

    Overwrites the daily ``ledger`` and the ``summary`` tables in ``output_dir``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "inventory")
    daily_stock_df = build_stock_ledger(
        DAILY_SALES.read(spark, data_dir), policy, starting_stock
    )
    ledger_df = publish_table(daily_stock_df, f"{output_dir}/ledger")
    return publish_table(summarize_ledger(ledger_df), f"{output_dir}/summary")


def audit_forecasts(
    spark: SparkSession,
    model_dir: str,
    forecast_dir: str,
    sales_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare saved forecasts with later sales to measure errors and shortage detection.

    The input folders are the outputs of tree training, ``forecast_tree`` and
    ``upsert_sales_deliveries``. Overwrites the ``audited`` forecasts and the ``horizon`` report
    in ``output_dir``. Does not run training or scoring.
    """
    release = TreeRelease.load(spark, model_dir)
    forecasts_df = spark.read.parquet(f"{forecast_dir}/answers")
    sales_table = MonthlyTable(spark, sales_dir)
    audited_df = evaluate_forecasts(
        forecasts_df, release.profiles, sales_table.read(), release.next_date
    )
    output_dir = resolve_output_folder(spark, output_dir, "forecast-audit")
    published_df = publish_table(audited_df, f"{output_dir}/audited")
    publish_json(summarize_by_horizon(published_df), f"{output_dir}/horizon")
    return published_df


def train_forecast_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train compact tree models, score requests and audit the forecasts against delivered sales."""
    scratch_dir = create_scratch_folder(spark, "audit")
    model_dir = f"{scratch_dir}/models"
    forecast_dir = f"{scratch_dir}/forecast"
    sales_dir = f"{scratch_dir}/sales"

    def train_and_forecast() -> None:
        release, _ = fit_trees(RetailTables.read(spark, data_dir))
        release.save(model_dir)
        forecast_tree(spark, model_dir, data_dir, forecast_dir)

    run_in_parallel(
        spark,
        train_and_forecast,
        lambda: upsert_sales_deliveries(spark, data_dir, sales_dir),
    )
    return audit_forecasts(spark, model_dir, forecast_dir, sales_dir)
