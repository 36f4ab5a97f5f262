"""Skew handling that splits long series into segments of bounded size.

A window over a whole series runs in one task, which does not scale if one series holds a large
share of all rows. Such a series is split into consecutive segments, even within one date, and
windows are partitioned by segment. Every other series is a single segment.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, col, get, lit, struct, when

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.ordering import (
    compute_range_bounds,
    key_array_literal,
    compute_num_ranges,
    with_range_id,
)
from shelfcast.session import get_parallelism, create_small_df

BY_DATE = ["date", "id"]
BY_ARRIVAL = ["id"]

# Sorts compare their first column fastest, and items have far higher cardinality than stores.
SEGMENT_KEY = ["item_nbr", "store_nbr", "segment"]
# Windows keep up to three sorts of a task's rows active at once, about 600 bytes per row in total.
MAX_WINDOW_ROWS = 400_000


class Segments:
    """Sales ``rows`` with a ``segment`` id that starts at 0 per series and increases with ``order``.

    Pass ``n_rows`` or ``bounds`` (from ``compute_range_bounds`` on the series key and ``order``)
    if they are already known.
    """

    def __init__(
        self,
        sales: DataFrame,
        order: list[str],
        n_rows: int | None = None,
        bounds: list[Row] | None = None,
    ):
        self.order = order
        self.n_rows = sales.count() if n_rows is None else n_rows
        sort_key = [*SERIES_KEY, *order]
        bounds = (
            compute_range_bounds(sales, sort_key, self.n_rows)
            if bounds is None
            else bounds
        )
        # Only split series that span at least one full range.
        bounds_per_series = Counter(bound[: len(SERIES_KEY)] for bound in bounds)
        self.long_series = {
            series for series, count in bounds_per_series.items() if count > 1
        }
        if bounds := [
            bound for bound in bounds if bound[: len(SERIES_KEY)] in self.long_series
        ]:
            lower_bound_series = get(
                key_array_literal(sales, SERIES_KEY, bounds), col("segment") - 1
            )
            segment = when(
                lower_bound_series == struct(*SERIES_KEY), col("segment")
            ).otherwise(0)
            self.rows = with_range_id(sales, "segment", sort_key, bounds).withColumn(
                "segment", segment
            )
        else:
            self.rows = sales.withColumn("segment", lit(0))
        self._cuts = bounds

    def is_last(self) -> Column:
        """Return whether a row is in the last segment of its series."""
        if not self._cuts:
            return lit(True)
        last_segments = {
            bound[: len(SERIES_KEY)]: segment
            for segment, bound in enumerate(self._cuts, 1)
        }.values()
        long_series = key_array_literal(
            self.rows,
            SERIES_KEY,
            [self._cuts[segment - 1] for segment in last_segments],
        )
        is_unsplit = (col("segment") == 0) & ~array_contains(
            long_series, struct(*SERIES_KEY)
        )
        return is_unsplit | col("segment").isin(*last_segments)

    def dealt(self, rows: DataFrame, by_item: bool = False) -> DataFrame:
        """Repartition ``rows`` by segment if the default parallelism would make tasks too large.

        With ``by_item``, partition by item instead, unless any item is too large for one task.
        """
        by_item = by_item and self.items_are_small()
        # Spark drops a constant segment from window keys, so including it would add a shuffle.
        partition_key = (
            ["item_nbr"] if by_item else SEGMENT_KEY if self.long_series else SERIES_KEY
        )
        num_tasks = math.ceil(self.n_rows / MAX_WINDOW_ROWS)
        if num_tasks > get_parallelism(rows.sparkSession):
            return rows.repartition(num_tasks, *partition_key)
        # A window adds its own shuffle by segment, which is pruned if the window is unused.
        return rows.repartition(*partition_key) if by_item else rows

    def items_are_small(self) -> bool:
        """Return whether each item's rows, across all stores, fit in one range."""
        if self.long_series:
            return False
        item_counts = self.rows.groupBy("item_nbr").count()
        total, max_count = item_counts.agg(F.sum("count"), F.max("count")).first()
        return (
            bool(total)
            and max_count * compute_num_ranges(item_counts.sparkSession, total) <= total
        )

    def in_long_series(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to series that were split."""
        return self._join_long_series(rows, "semi")

    def in_short_series(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to series that were not split."""
        return self._join_long_series(rows, "anti")

    def _join_long_series(self, rows: DataFrame, how: str) -> DataFrame:
        # Safe to broadcast: there are fewer long series than range bounds, whose count is capped.
        schema = "store_nbr bigint, item_nbr bigint"
        long_series_keys = create_small_df(rows.sparkSession, self.long_series, schema)
        return rows.join(broadcast(long_series_keys), SERIES_KEY, how)


def segment_window() -> WindowSpec:
    """Return the per-series window for a table with one row per segment."""
    return Window.partitionBy(*SERIES_KEY).orderBy("segment")
