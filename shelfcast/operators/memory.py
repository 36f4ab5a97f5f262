"""Fixed-size per-series state for resuming window computations.

The state (``memory``) holds ``n_rows``, the ``recent`` units (newest first), and the sum and count
of non-null units per weekday in ``weekday_units`` and ``weekday_rows`` (Monday first). Prepending
it to later rows as a few placeholder rows gives exactly the same window results as the full
history. This carries state across the segments of a long series and across the micro-batches of a
stream.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    reverse,
    row_number,
    sequence,
    size,
    try_element_at,
    weekday,
    when,
)

from shelfcast.columns import LAGS, ROLLING_MEAN_WINDOWS
from shelfcast.functions.numeric import to_flag
from shelfcast.operators.segments import SEGMENT_KEY, Segments, segment_window

RECENT_ROWS = max(*LAGS, *ROLLING_MEAN_WINDOWS)
WEEKDAYS = range(7)
WEEKDAY_TOTALS = ("weekday_units", "weekday_rows")


@dataclass(frozen=True)
class Timeline:
    """Segments of cleaned sales, with optional initial state per series in ``memory``.

    Sales rows have ``age`` 0 and contribute only their own values. The placeholder row with age n
    holds the units at lag n. The first seven placeholders also hold the totals for one weekday
    each, and the first holds the number of earlier rows.
    """

    segments: Segments
    memory: DataFrame | None = None

    def order(self) -> list[Column]:
        """Return the sort order within a segment: placeholders (oldest first), then sales rows."""
        return [desc("age"), *map(asc, self.segments.order)]

    def rows(self) -> DataFrame:
        """Return each segment's sales rows plus placeholder rows for its preceding history."""
        if not self.segments.long_series:
            return self._continued
        state_df = self._memories(self.segments.in_long_series(self._continued))
        prior_state_df = _accumulate_state(state_df, up_to=-1).filter(
            col("n_rows").isNotNull()
        )
        return self._continued.unionByName(
            _build_placeholder_rows(prior_state_df), allowMissingColumns=True
        )

    def memory_after(self) -> DataFrame:
        """Return the state of each series after its last row."""
        state_df = self._memories(self.segments.dealt(self._continued))
        if self.segments.long_series:
            is_last = lead("segment").over(segment_window()).isNull()
            running_state_df = _accumulate_state(state_df, up_to=Window.currentRow)
            state_df = running_state_df.withColumn("is_last", is_last).filter("is_last")
        return state_df.drop("segment", "is_last")

    @cached_property
    def _continued(self) -> DataFrame:
        """The sales rows, plus placeholders for the initial state in each series' first segment."""
        sales_df = self.segments.rows.withColumns(
            {
                "age": lit(0),
                "n_rows": lit(1),
                "weekday": weekday("date"),
                "weekday_units": col("unit_sales"),
                "weekday_rows": to_flag(col("unit_sales").isNotNull()),
            }
        )
        if self.memory is None:
            return sales_df
        placeholder_df = _build_placeholder_rows(
            self.memory.withColumn("segment", lit(0))
        )
        return sales_df.unionByName(placeholder_df, allowMissingColumns=True)

    def _memories(self, df: DataFrame) -> DataFrame:
        """Compute the state of each segment in ``df`` independently."""
        descending = map(desc, self.segments.order)
        recency_window = Window.partitionBy(*SEGMENT_KEY).orderBy("age", *descending)
        units = col("unit_sales")
        rows_back = col("rows_back")
        recent_units = [
            F.max(when(rows_back == index + 1, units)) for index in range(RECENT_ROWS)
        ]
        length = least(F.max(rows_back), lit(RECENT_ROWS))
        weekday_conditions = [col("weekday") == day for day in WEEKDAYS]
        return (
            df.withColumn("rows_back", row_number().over(recency_window))
            .groupBy(SEGMENT_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.slice(array(*recent_units), 1, length).alias("recent"),
                *(
                    array(
                        *(
                            F.sum(when(condition, col(name)))
                            for condition in weekday_conditions
                        )
                    ).alias(name)
                    for name in WEEKDAY_TOTALS
                ),
            )
        )


def _accumulate_state(state_df: DataFrame, up_to: int) -> DataFrame:
    """Merge each series' segment states, from its first segment through the frame offset ``up_to``."""
    running_frame = segment_window().rowsBetween(Window.unboundedPreceding, up_to)
    # Segments are never empty, so looking back RECENT_ROWS segments covers all the recent rows.
    recent_arrays = collect_list("recent").over(
        segment_window().rowsBetween(-RECENT_ROWS, up_to)
    )
    return state_df.select(
        *SEGMENT_KEY,
        F.sum("n_rows").over(running_frame).alias("n_rows"),
        F.slice(flatten(reverse(recent_arrays)), 1, RECENT_ROWS).alias("recent"),
        *(
            array(
                *(F.sum(get(name, day)).over(running_frame) for day in WEEKDAYS)
            ).alias(name)
            for name in WEEKDAY_TOTALS
        ),
    )


def _build_placeholder_rows(state_df: DataFrame) -> DataFrame:
    ages = sequence(lit(1), greatest(size("recent"), lit(len(WEEKDAYS))))
    return state_df.select("*", posexplode(ages).alias("weekday", "age")).select(
        *SEGMENT_KEY,
        "age",
        try_element_at("recent", "age").alias("unit_sales"),
        when(col("age") == 1, col("n_rows")).alias("n_rows"),
        "weekday",
        *(get(name, "weekday").alias(name) for name in WEEKDAY_TOTALS),
    )
