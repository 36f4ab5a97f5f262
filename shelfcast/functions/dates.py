"""Calendar features for the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, dayofmonth, last_day, month, weekofyear

from shelfcast.functions.numeric import to_flag

SATURDAY = 5
MID_MONTH_PAYDAY = 15


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Return the eight calendar features by name. Monday is weekday 0; weeks are ISO weeks."""
    weekday = F.weekday(date_col)
    day = dayofmonth(date_col)
    is_month_end = col(date_col) == last_day(date_col)
    return {
        "day_of_week": weekday,
        "week_of_year": weekofyear(date_col),
        "month": month(date_col),
        "day_of_month": day,
        "is_month_start": to_flag(day == 1),
        "is_month_end": to_flag(is_month_end),
        "is_weekend": to_flag(weekday >= SATURDAY),
        "is_payday": to_flag((day == MID_MONTH_PAYDAY) | is_month_end),
    }


def week_start(date_col: str = "date") -> Column:
    """Return the Monday on or before ``date_col``."""
    return date_sub(date_col, F.weekday(date_col))
