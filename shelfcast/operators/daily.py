"""Oil price and holiday lookup tables with one row per date.

Their size depends on the date range, not on sales volume (a century is 36,525 rows), so they are
safe to broadcast and to sort in an unpartitioned window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    first,
    last,
    lit,
    struct,
    when,
)

from shelfcast.functions.numeric import to_flag, nan_to_null

# Event types that mark a date as a holiday, and the geographic scopes used for event counts.
HOLIDAY_TYPES = ("Holiday", "Additional", "Bridge", "Event")
LOCALES = ("Local", "Regional", "National")


def daily_holidays(events: DataFrame) -> DataFrame:
    """Aggregate six holiday features per date. Local and transferred events apply to all stores."""
    return events.groupBy("date").agg(
        F.max(to_flag(col("type").isin(*HOLIDAY_TYPES))).alias("holiday_flag"),
        F.max(to_flag(col("transferred"))).alias("transferred_holiday"),
        count_if(col("description") != "").cast("int").alias("holiday_event_count"),
        *(
            count_if(col("locale") == name)
            .cast("int")
            .alias(f"{name.lower()}_holiday_count")
            for name in LOCALES
        ),
    )


def fill_oil_prices(oil: DataFrame) -> DataFrame:
    """Forward-fill missing oil prices, then backward-fill any leading gap.

    ``price_date`` records the date each price was taken from.
    """
    return _forward_backward_fill_prices(
        oil, nan_to_null("dcoilwtico").isNotNull(), "price_date"
    )


def fill_oil_prices_on_sales_dates(sales: DataFrame, oil: DataFrame) -> DataFrame:
    """Forward-fill, then backward-fill prices across sales dates, recording the ``source_date``.

    This is not an as-of join: only quotes on dates with sales are propagated.
    """
    quotes = fill_oil_prices(oil).withColumn("quoted", lit(True))
    dates = join_by_date(sales.select("date").distinct(), quotes)
    return _forward_backward_fill_prices(dates, col("quoted"), "source_date")


def _forward_backward_fill_prices(
    df: DataFrame, is_source: Column, source_date_col: str
) -> DataFrame:
    """Forward- then backward-fill from ``is_source`` rows; ``source_date_col`` gets their date."""
    quote = when(is_source, struct("dcoilwtico", col("date").alias(source_date_col)))
    date_window = Window.orderBy("date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_quote = coalesce(
        last(quote, ignorenulls=True).over(running_window),
        first(quote, ignorenulls=True).over(full_window),
    )
    return df.select("date", filled_quote.alias("quote")).select("date", "quote.*")


def join_by_date(df: DataFrame, daily_lookup: DataFrame) -> DataFrame:
    """Broadcast and left-join a table with one row per date; unmatched rows get nulls."""
    return df.join(broadcast(daily_lookup), "date", "left")
