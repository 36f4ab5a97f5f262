"""Training and holdout splits, and class weights for the training rows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, try_divide, when

from shelfcast.columns import LABEL_COLUMN, SERIES_KEY
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import Ranking
from shelfcast.operators.sales import filter_known_sales
from shelfcast.operators.segments import BY_ARRIVAL, BY_DATE
from shelfcast.sources.folders import stage

ARRIVAL_HOLDOUT = 0.1
SERIES_HOLDOUT = 0.2
CHUNK_SIZE = 100_000


def training_size(total_rows: int, holdout_share: float) -> int:
    """Return the number of training rows out of ``total_rows``, rounded down."""
    if not 0 <= holdout_share <= 1:
        raise ValueError(
            f"The holdout share must lie between 0 and 1, not {holdout_share}"
        )
    # Floating-point error in 1 - holdout_share can put the split point one row too early.
    return int(total_rows * (1 - Fraction(str(holdout_share))))


class Split:
    """An ordered split at an exact row position: training rows first, then the holdout."""

    def __init__(self, rows: DataFrame, order: list[str], holdout_share: float):
        self._ranking = Ranking(rows, order)
        self._order = order
        self.total_rows = self._ranking.total
        self.train_rows = training_size(self.total_rows, holdout_share)
        self.holdout_rows = self.total_rows - self.train_rows

    def is_train(self) -> Column:
        """Return a predicate for training rows, valid on any table with the ordering columns."""
        return self._ranking.among_first(self.train_rows)

    def cuts_by(self, order: list[str]) -> list[Row] | None:
        """Return the sampled range bounds if this split is ordered by ``order``, otherwise None."""
        return self._ranking.cuts if order == self._order else None

    def size_columns(self) -> list[Column]:
        """Return the ``rows_used`` and ``holdout_rows`` report columns."""
        return [
            lit(self.total_rows).cast("bigint").alias("rows_used"),
            lit(self.holdout_rows).cast("bigint").alias("holdout_rows"),
        ]

    def numbered(self, rows: DataFrame | None = None) -> DataFrame:
        """Add ``row_position`` and ``split_name`` to the split rows, or to their feature rows."""
        label = split_label(col("row_position") <= self.train_rows)
        return self._ranking.numbered(rows).withColumn("split_name", label)


def split_label(is_train: Column) -> Column:
    """Label each row as 'train' or 'holdout'."""
    return when(is_train, "train").otherwise("holdout")


def arrival_split(sales: DataFrame, holdout_share: float = ARRIVAL_HOLDOUT) -> Split:
    """Hold out the last rows to arrive, among those with known units."""
    return Split(filter_known_sales(sales), BY_ARRIVAL, holdout_share)


def series_split(sales: DataFrame, holdout_share: float = SERIES_HOLDOUT) -> Split:
    """Hold out the highest-numbered stores to evaluate a model on unseen stores."""
    return Split(sales, [*SERIES_KEY, *BY_DATE], holdout_share)


def date_split(sales: DataFrame, holdout_share: float = SERIES_HOLDOUT) -> Split:
    """Hold out the latest dates to evaluate a model on unseen days."""
    return Split(sales, BY_DATE, holdout_share)


def chunk_number(chunk_size: int = CHUNK_SIZE) -> Column:
    """Return the zero-based chunk index of each ``row_position``."""
    return floor((col("row_position") - 1) / chunk_size)


def class_weight(rows: Column, positive_count: Column) -> Column:
    """Return a row's balanced class weight among ``rows`` rows, or 1 if only one class occurs."""
    class_count = when(col(LABEL_COLUMN) == 1, positive_count).otherwise(
        rows - positive_count
    )
    return when(class_count == rows, 1.0).otherwise(try_divide(rows, class_count * 2))


def with_balanced_weights(
    split_df: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return a numbered split's training rows with their ``chunk`` and per-chunk class ``weight``.

    The input is read twice, so it should be materialized. The counts are staged so that Spark
    knows whether they are small enough to broadcast.
    """
    train = split_df.filter(col("split_name") == "train")
    train = train.withColumn("chunk", chunk_number(chunk_size))
    chunk_counts = train.groupBy("chunk").agg(
        count("*").alias("chunk_rows"), F.sum(LABEL_COLUMN).alias("chunk_pressure_rows")
    )
    return (
        join_lookup(train, stage(chunk_counts, "chunk-counts"), ["chunk"])
        .withColumn(
            "weight", class_weight(col("chunk_rows"), col("chunk_pressure_rows"))
        )
        .drop("chunk_rows", "chunk_pressure_rows")
    )
