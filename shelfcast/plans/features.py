"""Feature tables, series profiles and training splits."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import LABEL_COLUMN, ROW_KEY
from shelfcast.operators import features, profiles, splits
from shelfcast.operators.datasets import build_numbered_history
from shelfcast.sources.folders import resolve_output_path, stage
from shelfcast.sources.formats import publish_json, write_csv
from shelfcast.sources.tables import DAILY_SALES, RetailTables


def features_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree model features and the stock-pressure label for every sales row."""
    return features.build_tree_features(RetailTables.read(spark, data_dir))


def features_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model features and the label from each series in arrival order."""
    return features.build_online_features(RetailTables.read(spark, data_dir))


def features_basic(
    spark: SparkSession, data_dir: str, training: bool = True
) -> DataFrame:
    """Build the basic feature set, including the label only if ``training`` is true."""
    return features.build_basic_features(RetailTables.read(spark, data_dir), training)


def feature_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first online feature rows to one CSV file and return them with row numbers."""
    preview_df = stage(
        features.build_feature_preview(RetailTables.read(spark, data_dir)), "preview"
    )
    write_csv(
        features.format_preview(preview_df),
        resolve_output_path(spark, output_dir, "feature_preview"),
    )
    return preview_df


def profiles_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tree scorer's profile of every store and item as JSON."""
    profiles_df = profiles.build_tree_profiles(RetailTables.read(spark, data_dir))
    return publish_json(
        profiles_df, resolve_output_path(spark, output_dir, "tree_profiles")
    )


def profiles_online(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the linear scorer's profile of every store and item as JSON."""
    profiles_df = profiles.build_online_profiles(RetailTables.read(spark, data_dir))
    return publish_json(
        profiles_df, resolve_output_path(spark, output_dir, "online_profiles")
    )


def split_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 10% of sales with known units, in arrival order, for the linear models."""
    split = splits.arrival_split(DAILY_SALES.read(spark, data_dir))
    return split.numbered().select(*ROW_KEY, "row_position", "split_name")


def split_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of sales, ordered by store, item and date, for the tree models."""
    split = splits.series_split(DAILY_SALES.read(spark, data_dir))
    return split.numbered().select(*ROW_KEY, "row_position", "split_name")


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of sales by date, to test the tree models on unseen days."""
    split = splits.date_split(DAILY_SALES.read(spark, data_dir))
    return split.numbered().select(*ROW_KEY, "row_position", "split_name")


def balanced_weights(
    spark: SparkSession, data_dir: str, chunk_size: int = splits.CHUNK_SIZE
) -> DataFrame:
    """Compute training sample weights that balance the two classes within each chunk."""
    history_df, _ = build_numbered_history(DAILY_SALES.read(spark, data_dir))
    labels_df = stage(
        history_df.select("id", LABEL_COLUMN, "row_position", "split_name"), "labels"
    )
    weighted_df = splits.with_balanced_weights(labels_df, chunk_size)
    return weighted_df.select("id", "chunk", LABEL_COLUMN, "weight")
