"""Feature tables with their train/holdout splits."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import FEATURE_COLUMNS, SERIES_KEY
from shelfcast.operators.features import with_online_features, with_tree_features
from shelfcast.operators.history import online_history, tree_history_exprs, with_history
from shelfcast.operators.memory import Timeline
from shelfcast.operators.sales import clean_sales, median_units
from shelfcast.operators.segments import BY_DATE, Segments
from shelfcast.operators.splits import (
    Split,
    arrival_split,
    series_split,
    split_label,
    with_balanced_weights,
)
from shelfcast.session import run_in_parallel
from shelfcast.sources.folders import stage
from shelfcast.sources.tables import RetailTables

Splitter = Callable[[DataFrame], Split]


@dataclass(frozen=True)
class Dataset:
    """Rows tagged with ``split_name``. Training and evaluation exclude null ``unit_sales``."""

    rows: DataFrame
    split: Split

    @classmethod
    def build(
        cls,
        sales: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        splitter: Splitter,
    ) -> "Dataset":
        """Apply ``transform`` to all of ``sales`` so that holdout rows keep their full history."""
        df, (split, is_train) = run_in_parallel(
            sales.sparkSession,
            lambda: transform(sales),
            lambda: _apply_splitter(sales, splitter),
        )
        return cls(df.withColumn("split_name", split_label(is_train)), split)

    @property
    def train(self) -> DataFrame:
        return self._part("train")

    @property
    def holdout(self) -> DataFrame:
        return self._part("holdout")

    def staged(self) -> "Dataset":
        """Materialize the rows to avoid recomputation in jobs that read them repeatedly."""
        return replace(self, rows=stage(self.rows, "features", compression="zstd"))

    def _part(self, name: str) -> DataFrame:
        return self.rows.filter(
            (col("split_name") == name) & col("unit_sales").isNotNull()
        )


def _apply_splitter(sales: DataFrame, splitter: Splitter) -> tuple[Split, Column]:
    split = splitter(sales)
    return split, split.is_train()


def build_tree_dataset(
    tables: RetailTables, splitter: Splitter = series_split
) -> Dataset:
    """Build the tree feature dataset, holding out the highest-numbered stores by default."""
    sales = tables.sales
    median, (split, is_train) = run_in_parallel(
        sales.sparkSession,
        lambda: median_units(sales),
        lambda: _apply_splitter(sales, splitter),
    )
    boundaries = split.cuts_by([*SERIES_KEY, *BY_DATE])
    segments = Segments(clean_sales(sales), BY_DATE, split.total_rows, boundaries)
    history = with_history(Timeline(segments), tree_history_exprs(median), by_item=True)
    features = with_tree_features(history, tables).select(
        *FEATURE_COLUMNS, "ends_segment"
    )
    return Dataset(features.withColumn("split_name", split_label(is_train)), split)


def build_online_dataset(tables: RetailTables) -> Dataset:
    """Build the online feature dataset, holding out the last 10% of rows in arrival order."""
    dataset = Dataset.build(tables.sales, online_history, arrival_split)
    return replace(
        dataset,
        rows=with_online_features(dataset.rows, tables).select(
            *FEATURE_COLUMNS, "split_name"
        ),
    )


def build_numbered_history(sales: DataFrame) -> tuple[DataFrame, Split]:
    """Return the online history with ``row_position`` and ``split_name``, and the arrival split."""
    split, history = run_in_parallel(
        sales.sparkSession, lambda: arrival_split(sales), lambda: online_history(sales)
    )
    return split.numbered(history.drop("previous_risk", "ends_segment")), split


@dataclass(frozen=True)
class WeightedDataset:
    """Online features for the train and holdout sets, with a class ``weight`` on training rows.

    Both sets are views of the materialized ``history``. Row numbers and weights are computed before
    the lookup joins widen the rows.
    """

    history: DataFrame
    train: DataFrame
    holdout: DataFrame
    split: Split

    @classmethod
    def build(cls, tables: RetailTables) -> "WeightedDataset":
        numbered_history, split = build_numbered_history(tables.sales)
        history = stage(numbered_history, "history")
        subsets = with_balanced_weights(history), history.filter(
            col("split_name") == "holdout"
        )
        return cls(
            history,
            *(with_online_features(subset, tables) for subset in subsets),
            split
        )
