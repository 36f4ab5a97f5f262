"""Exact global row numbers without moving all rows to a single partition.

Rows are partitioned into ranges of roughly equal size. The range bounds are sampled, which affects
only load balancing: every row belongs to exactly one range, and the bounds are literals in the
query plan, so recomputing a partition yields the same rows.
"""

import json
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from shelfcast.session import get_parallelism

# Session config key for the minimum number of rows per range.
MIN_RANGE_ROWS_SETTING = "spark.shelfcast.minRangeRows"
DEFAULT_MIN_RANGE_ROWS = 10_000

RANGES_PER_TASK = 4
# Together these cap the collected sample at about a million keys, regardless of input size.
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32


def compute_range_bounds(
    rows: DataFrame, order: list[str], n_rows: int | None = None
) -> list[Row]:
    """Return sorted bounds that split ``rows`` into enough balanced ranges to use the whole cluster."""
    total_rows = rows.count() if n_rows is None else n_rows
    return sample_range_bounds(
        rows, order, compute_num_ranges(rows.sparkSession, total_rows), total_rows
    )


def compute_num_ranges(spark: SparkSession, n_rows: int) -> int:
    """Return a range count suited to the cluster's parallelism, or 0 if ``n_rows`` is too small."""
    min_rows = int(spark.conf.get(MIN_RANGE_ROWS_SETTING, str(DEFAULT_MIN_RANGE_ROWS)))
    return min(n_rows // min_rows, RANGES_PER_TASK * get_parallelism(spark), MAX_RANGES)


def sample_range_bounds(
    rows: DataFrame, order: list[str], n_ranges: int, total_rows: int
) -> list[Row]:
    """Sample up to ``n_ranges`` - 1 bounds that split ``rows`` into ranges of similar size."""
    if n_ranges < 2 or total_rows < 2:
        return []
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / total_rows)
    keys = sorted(rows.select(order).sample(fraction, seed=0).collect())
    return sorted({keys[len(keys) * index // n_ranges] for index in range(1, n_ranges)})


def with_range_id(
    rows: DataFrame, output_column: str, order: list[str], bounds: list[Row]
) -> DataFrame:
    """Add the range ID as ``output_column``: the number of ``bounds`` at or below the row's sort key.

    Uses a binary search with one projection per step, so it stays in Spark's generated code.
    """
    sort_key = struct(*order)
    bounds_array = key_array_literal(rows, order, bounds)
    rows = rows.withColumn(output_column, lit(0))
    for power in reversed(range(len(bounds).bit_length())):
        candidate_id = col(output_column) + 2**power
        is_at_or_above = try_element_at(bounds_array, candidate_id) <= sort_key
        rows = rows.withColumn(
            output_column,
            when(is_at_or_above, candidate_id).otherwise(col(output_column)),
        )
    return rows


def key_array_literal(rows: DataFrame, order: list[str], keys: list[Row]) -> Column:
    """Encode any number of ``keys`` as a single array literal."""
    keys_json = json.dumps(
        [key.asDict() for key in keys], default=lambda date: date.isoformat()
    )
    return from_json(
        lit(keys_json), ArrayType(rows.select(order).schema), {"mode": "FAILFAST"}
    )


def filter_key_range(
    rows: DataFrame, order: list[str], start: Row | None, stop: Row | None
) -> DataFrame:
    """Filter to rows whose sort key is in [``start``, ``stop``). None leaves that end unbounded.

    The predicates on the leading column are logically redundant but enable predicate pushdown.
    """
    sort_key = struct(*order)
    leading_column = col(order[0])
    if start is not None:
        bound = key_array_literal(rows, order, [start])[0]
        rows = rows.filter((leading_column >= bound[order[0]]) & (sort_key >= bound))
    if stop is not None:
        bound = key_array_literal(rows, order, [stop])[0]
        rows = rows.filter((leading_column <= bound[order[0]]) & (sort_key < bound))
    return rows


class Ranking:
    """Global 1-based row numbering. The ``order`` columns must form a unique, non-null key."""

    def __init__(self, rows: DataFrame, order: list[str], n_rows: int | None = None):
        self._rows, self._order = rows, order
        self.total = rows.count() if n_rows is None else n_rows
        self.cuts = compute_range_bounds(rows, order, self.total)
        counts_df = (
            with_range_id(rows, "range", order, self.cuts).groupBy("range").count()
        )
        range_sizes = dict(counts_df.collect()) if self.cuts else {}
        ordered_sizes = (
            range_sizes.get(range_id, 0) for range_id in range(len(self.cuts))
        )
        self._offsets = list(accumulate(ordered_sizes, initial=0))

    def numbered(self, rows: DataFrame | None = None) -> DataFrame:
        """Add ``row_position`` to the ranked rows, or to ``rows`` derived one-to-one from them."""
        ranged_df = with_range_id(
            self._rows if rows is None else rows, "range", self._order, self.cuts
        )
        offsets = from_json(lit(json.dumps(self._offsets)), "array<bigint>")
        local_position = row_number().over(
            Window.partitionBy("range").orderBy(*self._order)
        )
        position = get(offsets, "range") + local_position
        return ranged_df.withColumn("row_position", position).drop("range")

    def head(self, count: int) -> DataFrame:
        """Return the first ``count`` rows with their ``row_position``, without sorting later ranges."""
        _, stop = self._range_around(count)
        candidates_df = filter_key_range(self._rows, self._order, None, stop)
        return self.numbered(candidates_df).filter(col("row_position") <= count)

    def key_at(self, position: int) -> Row:
        """Return the sort key of the row at ``position``, sorting only the range that contains it."""
        candidates_df = filter_key_range(
            self._rows, self._order, *self._range_around(position)
        )
        matched_df = self.numbered(candidates_df).filter(
            col("row_position") == position
        )
        return matched_df.select(self._order).collect()[0]

    def among_first(self, count: int) -> Column:
        """Return a predicate matching the first ``count`` rows. Applying it requires no shuffle."""
        if count <= 0 or count >= self.total:
            return lit(count > 0)
        last_key = key_array_literal(self._rows, self._order, [self.key_at(count)])[0]
        return struct(*self._order) <= last_key

    def _range_around(self, position: int) -> tuple[Row | None, Row | None]:
        range_id = max(bisect_left(self._offsets, position) - 1, 0)
        bounds = [None, *self.cuts, None]
        return bounds[range_id], bounds[range_id + 1]
