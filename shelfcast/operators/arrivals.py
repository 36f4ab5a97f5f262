"""Detection of out-of-order sales, which the online history treats as the most recent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, datediff, lit, when

from shelfcast.columns import ROW_KEY, SERIES_KEY
from shelfcast.operators.segments import SEGMENT_KEY, Segments, segment_window

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def get_latest_dates(
    sales: DataFrame, previous_dates: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``date`` per series, incrementally updating ``previous_dates`` if given."""
    dates = sales.select(*SERIES_KEY, "date")
    if previous_dates is not None:
        dates = dates.unionByName(previous_dates)
    return dates.groupBy(SERIES_KEY).agg(F.max("date").alias("date"))


def find_late_arrivals(
    segments: Segments, previous_dates: DataFrame | None = None
) -> DataFrame:
    """Return rows dated on or before the latest date already seen in their series.

    ``previous_dates`` is the ``get_latest_dates`` result for rows that arrived before ``segments``.
    """
    # Seed each segment with earlier dates as rows with a null id, which sort first.
    df = segments.rows
    if previous_dates is not None:
        df = df.unionByName(
            previous_dates.withColumn("segment", lit(0)), allowMissingColumns=True
        )
    if segments.long_series:
        max_dates = (
            segments.in_long_series(df)
            .groupBy(SEGMENT_KEY)
            .agg(F.max("date").alias("date"))
        )
        preceding_segments = segment_window().rowsBetween(*_PRECEDING_ROWS)
        seed_dates = max_dates.withColumn(
            "date", F.max("date").over(preceding_segments)
        )
        df = df.unionByName(seed_dates, allowMissingColumns=True)
    arrival_window = Window.partitionBy(*SEGMENT_KEY).orderBy(asc_nulls_first("id"))
    days_behind = datediff("newest_date", "date")
    return (
        df.withColumn(
            "newest_date",
            F.max("date").over(arrival_window.rowsBetween(*_PRECEDING_ROWS)),
        )
        .filter(col("id").isNotNull() & (days_behind >= 0))
        .select(
            *ROW_KEY,
            "newest_date",
            days_behind.alias("days_behind"),
            when(days_behind == 0, "same_day").otherwise("late").alias("arrival_kind"),
        )
    )
