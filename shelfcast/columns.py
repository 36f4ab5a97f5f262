"""Column groups shared by the feature tables, profiles and models."""

# A series is the sales of one item in one store.
SERIES_KEY = ["store_nbr", "item_nbr"]
ROW_KEY = ["id", "date", *SERIES_KEY]
SALES_COLUMNS = [*ROW_KEY, "unit_sales", "onpromotion"]

ATTRIBUTE_COLUMNS = [
    "family",
    "class",
    "perishable",
    "city",
    "state",
    "store_type",
    "cluster",
]
STRING_COLUMNS = ["family", "city", "state", "store_type"]
LOCALE_COUNT_COLUMNS = [
    "local_holiday_count",
    "regional_holiday_count",
    "national_holiday_count",
]
HOLIDAY_COLUMNS = [
    "holiday_flag",
    "transferred_holiday",
    "holiday_event_count",
    *LOCALE_COUNT_COLUMNS,
]
EXOGENOUS_COLUMNS = ["dcoilwtico", "transactions", *HOLIDAY_COLUMNS]
CALENDAR_COLUMNS = [
    "day_of_week",
    "week_of_year",
    "month",
    "day_of_month",
    "is_month_start",
    "is_month_end",
    "is_weekend",
    "is_payday",
]

LAGS = (1, 7, 14, 28)
ROLLING_MEAN_WINDOWS = (7, 14, 28)
HISTORY_COLUMNS = [
    *(f"lag_{lag}" for lag in LAGS),
    "diff_lag_1_7",
    *(f"rolling_mean_{window_size}" for window_size in ROLLING_MEAN_WINDOWS),
    "rolling_std_7",
    "weekday_avg_sales",
    "relative_momentum",
]
LIFETIME_STAT_COLUMNS = [
    "avg_daily_units",
    "demand_std",
    "promo_rate",
    "avg_transactions",
]

# The 37 model features: nine store and item identifiers and attributes, and 28 numeric measures.
IDENTITY_COLUMNS = [*SERIES_KEY, *ATTRIBUTE_COLUMNS]
MEASURE_COLUMNS = [
    *EXOGENOUS_COLUMNS,
    "promo_flag",
    *CALENDAR_COLUMNS,
    *HISTORY_COLUMNS,
]
INPUT_COLUMNS = [*IDENTITY_COLUMNS, *MEASURE_COLUMNS]
NUMERIC_INPUT_COLUMNS = [name for name in INPUT_COLUMNS if name not in STRING_COLUMNS]
LABEL_COLUMN = "stockout_risk"

MERGED_COLUMNS = [*SALES_COLUMNS, *ATTRIBUTE_COLUMNS, *EXOGENOUS_COLUMNS]
ENRICHED_COLUMNS = [
    *ROW_KEY,
    "unit_sales",
    "promo_flag",
    *ATTRIBUTE_COLUMNS,
    *EXOGENOUS_COLUMNS,
]
FEATURE_COLUMNS = [*ENRICHED_COLUMNS, *CALENDAR_COLUMNS, *HISTORY_COLUMNS, LABEL_COLUMN]
PROFILE_COLUMNS = [
    *IDENTITY_COLUMNS,
    *HISTORY_COLUMNS,
    "dcoilwtico",
    *LIFETIME_STAT_COLUMNS,
]
SCORE_COLUMNS = ["forecast", "stockout_probability", "predicted_risk"]
