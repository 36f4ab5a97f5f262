"""Model input encoding, and the statistics used for hashing, scaling and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from shelfcast.columns import (
    INPUT_COLUMNS,
    LABEL_COLUMN,
    MEASURE_COLUMNS,
    NUMERIC_INPUT_COLUMNS,
    STRING_COLUMNS,
)
from shelfcast.functions.numeric import to_log_units
from shelfcast.functions.tokens import NUM_HASH_SLOTS, tokens
from shelfcast.models.encoder import NULLABLE_INPUTS, TreeEncoder
from shelfcast.models.hashing import hashed_vectors
from shelfcast.operators import bags, imputation
from shelfcast.operators.datasets import build_online_dataset, build_tree_dataset
from shelfcast.operators.enrich import with_family, with_online_attributes
from shelfcast.operators.features import build_online_features, with_date_features
from shelfcast.operators.sales import filter_known_sales
from shelfcast.sources.folders import stage
from shelfcast.sources.tables import DAILY_SALES, PRODUCTS, STORES, RetailTables


def _build_token_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the online features needed for tokens, which use no history features."""
    sales = filter_known_sales(DAILY_SALES.read(spark, data_dir))
    products = PRODUCTS.read(spark, data_dir)
    stores = STORES.read(spark, data_dir)
    return with_date_features(with_online_attributes(sales, products, stores))


def feature_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's categorical features and crosses as the linear models' 15 tokens."""
    return _build_token_inputs(spark, data_dir).select(
        "id", array(*tokens()).alias("tokens")
    )


def feature_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's linear model input before hashing, as a map of 43 named features."""
    return bags.feature_bags(build_online_features(RetailTables.read(spark, data_dir)))


def approx_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each token type, to size the hash space before training."""
    return bags.estimated_token_counts(_build_token_inputs(spark, data_dir))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature names that collide at several hash widths, to choose the width."""
    return bags.hash_collisions(_build_token_inputs(spark, data_dir))


def hashed_features(
    spark: SparkSession, data_dir: str, hash_width: int = NUM_HASH_SLOTS
) -> DataFrame:
    """Hash each row's features into a fixed-width sparse vector."""
    return hashed_vectors(
        build_online_features(RetailTables.read(spark, data_dir)), hash_width
    )


def feature_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and scale of every feature in the training set."""
    train_df = build_online_dataset(RetailTables.read(spark, data_dir)).train
    return bags.feature_scales(train_df).drop("first_id")


def scaled_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each numeric feature by its maximum absolute value in the training set."""
    dataset = build_online_dataset(RetailTables.read(spark, data_dir))
    return bags.scale_measures(dataset.rows, dataset.train).select(
        "id", "split_name", *MEASURE_COLUMNS
    )


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree feature's imputation value: the training median, or mode for strings."""
    train_df = build_tree_dataset(RetailTables.read(spark, data_dir)).train
    return imputation.compute_fill_values(
        stage(train_df.select(INPUT_COLUMNS), "tree-inputs"),
        NUMERIC_INPUT_COLUMNS,
        STRING_COLUMNS,
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians of the numeric tree features in a single pass."""
    train_df = build_tree_dataset(RetailTables.read(spark, data_dir)).train
    return imputation.estimate_medians(train_df, NUMERIC_INPUT_COLUMNS)


def approx_unit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of unit sales, overall and per family."""
    sales = filter_known_sales(DAILY_SALES.read(spark, data_dir))
    enriched_df = with_family(sales, PRODUCTS.read(spark, data_dir))
    return imputation.estimate_quantiles(enriched_df, "unit_sales", by="family")


def encoded_tree_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric tree feature matrix, fitting imputation and encoding on training data."""
    dataset = build_tree_dataset(RetailTables.read(spark, data_dir))
    encoded_df = TreeEncoder.fit(dataset.train, NULLABLE_INPUTS).encode(dataset.rows)
    target = to_log_units("unit_sales").alias("log_units")
    return encoded_df.select("id", "split_name", *INPUT_COLUMNS, target, LABEL_COLUMN)
