"""Forecast requests, demand drivers, and order plans that use recent sales as the forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfcast.columns import INPUT_COLUMNS, SERIES_KEY
from shelfcast.functions.stock import DEFAULT_POLICY, StockPolicy
from shelfcast.operators import (
    explanations,
    policy_checks,
    profiles,
    replenishment,
    requests,
)
from shelfcast.operators.catalog import distinct_series
from shelfcast.operators.enrich import with_filled_oil_price, with_traffic
from shelfcast.operators.history import online_history, tree_history
from shelfcast.operators.replenishment import STOCK_LEVELS, WHOLE_UNIT_PLAN
from shelfcast.operators.sales import get_latest_date, next_date
from shelfcast.sources.folders import resolve_output_path
from shelfcast.sources.formats import publish_table
from shelfcast.sources.tables import (
    DAILY_SALES,
    FORECAST_REQUESTS,
    OIL_PRICES,
    PRODUCTS,
    STORE_TRAFFIC,
    RetailTables,
)

REQUEST_INPUTS = ["request_id", "date", *INPUT_COLUMNS, "current_inventory"]


def _load_validated_requests(
    spark: SparkSession, data_dir: str, known_series: DataFrame
) -> DataFrame:
    return requests.validate(FORECAST_REQUESTS.read(spark, data_dir), known_series)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the requests and validate them against the known series and allowed ranges."""
    known_series = distinct_series(DAILY_SALES.read(spark, data_dir))
    return requests.select_statuses(
        _load_validated_requests(spark, data_dir, known_series)
    )


def unmatched_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write requests with no matching linear scorer profile to a rejects table."""
    unmatched_df = requests.diagnose_unmatched(
        FORECAST_REQUESTS.read(spark, data_dir), DAILY_SALES.read(spark, data_dir)
    )
    return publish_table(
        unmatched_df, resolve_output_path(spark, output_dir, "unmatched_requests")
    )


def request_features_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear scorer's features for each request that has a profile."""
    profiles_df = profiles.build_online_profiles(RetailTables.read(spark, data_dir))
    matched_df = requests.filter_matched(
        _load_validated_requests(spark, data_dir, profiles_df)
    )
    return requests.with_linear_request_features(matched_df).select(REQUEST_INPUTS)


def request_features_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree scorer's features for each valid request."""
    profiles_df = profiles.build_tree_profiles(RetailTables.read(spark, data_dir))
    valid_df = requests.filter_valid(
        _load_validated_requests(spark, data_dir, profiles_df)
    )
    return requests.with_tree_request_features(valid_df).select(REQUEST_INPUTS)


def default_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default next-day scenario for every store and item."""
    sales = DAILY_SALES.read(spark, data_dir)
    # The scenario uses no lag or window features, so an aggregation can replace the full profile.
    stats_df = profiles.compute_demand_statistics(
        with_traffic(sales, STORE_TRAFFIC.read(spark, data_dir)),
        avg("transactions").alias("avg_transactions"),
        F.max("date").alias("date"),
    )
    enriched_df = with_filled_oil_price(
        stats_df, sales, OIL_PRICES.read(spark, data_dir)
    )
    scenarios_df = requests.with_default_scenario(enriched_df, next_date(sales))
    return scenarios_df.select(*SERIES_KEY, *requests.SCENARIO_COLUMNS)


def _load_requests_to_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = DAILY_SALES.read(spark, data_dir)
    traffic = STORE_TRAFFIC.read(spark, data_dir)
    summaries_df = profiles.build_tree_summaries(sales, traffic)
    return requests.filter_valid(
        _load_validated_requests(spark, data_dir, summaries_df)
    )


def driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion, traffic, weekday, holiday and momentum effects for each valid request."""
    return explanations.all_effects(_load_requests_to_explain(spark, data_dir))


def top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three demand drivers of each valid request, with descriptions for planners."""
    return explanations.top_effects(_load_requests_to_explain(spark, data_dir))


def reorder_points(
    spark: SparkSession, data_dir: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the safety stock and reorder point for every store and item."""
    stats_df = profiles.compute_demand_statistics(DAILY_SALES.read(spark, data_dir))
    return replenishment.with_stock_levels(stats_df, policy).select(
        *SERIES_KEY, *STOCK_LEVELS
    )


def default_order_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the reorder quantity for each store and item, assuming the default inventory."""
    summaries_df = profiles.build_tree_summaries(DAILY_SALES.read(spark, data_dir))
    orders_df = replenishment.default_order_plan(summaries_df, policy)
    return publish_table(
        orders_df, resolve_output_path(spark, output_dir, "default_order_plan")
    )


def store_family_orders(
    spark: SparkSession, data_dir: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate the default order plan by store and product family, for purchasing."""
    summaries_df = profiles.build_tree_summaries(DAILY_SALES.read(spark, data_dir))
    orders_df = replenishment.default_order_plan(summaries_df, policy)
    return replenishment.orders_by_family(orders_df, PRODUCTS.read(spark, data_dir))


def order_plan_fractional(
    spark: SparkSession, data_dir: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the linear scorer's order rules to matched requests, using rolling mean demand."""
    summaries_df = profiles.build_online_summaries(
        online_history(DAILY_SALES.read(spark, data_dir))
    )
    matched_df = requests.filter_matched(
        _load_validated_requests(spark, data_dir, summaries_df)
    )
    return replenishment.with_fractional_order(
        matched_df, col("rolling_mean_7"), policy
    ).select(
        "request_id",
        *SERIES_KEY,
        "current_inventory",
        *STOCK_LEVELS,
        "predicted_unit_sales",
        "recommended_order_qty",
        "projected_inventory_gap",
    )


def _compute_whole_unit_orders(
    spark: SparkSession, data_dir: str, policy: StockPolicy
) -> DataFrame:
    summaries_df = profiles.build_tree_summaries(DAILY_SALES.read(spark, data_dir))
    valid_df = requests.filter_valid(
        _load_validated_requests(spark, data_dir, summaries_df)
    )
    return replenishment.with_whole_unit_order(valid_df, col("rolling_mean_7"), policy)


def order_plan_whole_units(
    spark: SparkSession, data_dir: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply the tree scorer's order rules to valid requests, using rolling mean demand."""
    orders_df = _compute_whole_unit_orders(spark, data_dir, policy)
    return orders_df.select("request_id", *SERIES_KEY, *WHOLE_UNIT_PLAN)


def urgent_restock_list(
    spark: SparkSession,
    data_dir: str,
    per_store: int = replenishment.URGENT_ITEMS,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """List each store's most urgent items to restock, using the latest valid request per item."""
    return replenishment.urgent_items(
        _compute_whole_unit_orders(spark, data_dir, policy), per_store
    )


def reorder_service_levels(
    spark: SparkSession,
    data_dir: str,
    periods: int = policy_checks.TEST_PERIODS,
    policy: StockPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest how often the reorder points would have covered lead-time demand, per family."""
    sales = DAILY_SALES.read(spark, data_dir)
    products = PRODUCTS.read(spark, data_dir)
    return policy_checks.compute_service_levels(
        sales, products, get_latest_date(sales), periods, policy
    )


def demand_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often sales fell within the fixed interval around the rolling mean."""
    history_df = tree_history(DAILY_SALES.read(spark, data_dir))
    return policy_checks.compute_interval_coverage(
        history_df, forecast="rolling_mean_7"
    )
