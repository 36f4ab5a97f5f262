"""Validation and feature preparation for forecast requests."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, when

from shelfcast.columns import HOLIDAY_COLUMNS, LOCALE_COUNT_COLUMNS, SERIES_KEY
from shelfcast.functions.numeric import clamp, nan_to_null, fill_null
from shelfcast.operators.features import with_date_features
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.reshape import alias_columns

OK = "ok"
NO_PROFILE = "no_profile"

SCENARIO_COLUMNS = [
    "date",
    "onpromotion",
    "transactions",
    "dcoilwtico",
    "holiday_flag",
    "transferred_holiday",
    "holiday_event_count",
    "current_inventory",
]

# Default scenario: the ranges that a series' values are clamped to, and the fallback oil price.
DEFAULT_TRAFFIC_RANGE = (800.0, 1200.0)
DEFAULT_OIL_RANGE = (60.0, 80.0)
DEFAULT_INVENTORY_RANGE = (50.0, 150.0)
DEFAULT_OIL_PRICE = 70.0
DEFAULT_DAYS_OF_STOCK = 2


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Add ``request_day`` and fill in the defaults that do not depend on a profile."""
    request_day = col("requested_at").cast("date")
    return requests.withColumns(
        {
            "request_day": request_day,
            "date": coalesce("date", request_day),
            "onpromotion": fill_null("onpromotion", False),
            "transactions": nan_to_null("transactions"),
            "dcoilwtico": nan_to_null("dcoilwtico"),
            "current_inventory": fill_null(nan_to_null("current_inventory"), 0.0),
            **{name: fill_null(name, 0) for name in HOLIDAY_COLUMNS},
        }
    )


def validate(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Deduplicate retried requests, which are identical rows, then apply ``validate_distinct``."""
    return validate_distinct(requests.dropDuplicates(["request_id"]), profiles)


def validate_distinct(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalise requests, join their profiles and add the validation result as ``request_status``.

    ``profiles`` may be any table with one row per series. Its oil price becomes ``profile_oil_price``.
    """
    profile_lookup = (
        profiles.drop("date")
        .withColumnRenamed("dcoilwtico", "profile_oil_price")
        .withColumn("has_profile", lit(True))
    )
    valid_flags = col("holiday_flag").isin(0, 1) & col("transferred_holiday").isin(0, 1)
    min_value = least(
        "transactions", "dcoilwtico", "holiday_event_count", "current_inventory"
    )
    status = (
        when(col("has_profile").isNull(), NO_PROFILE)
        .when(~valid_flags, "bad_flag")
        .when(min_value < 0, "negative_value")
        .otherwise(OK)
    )
    joined = join_lookup(normalise_requests(requests), profile_lookup, SERIES_KEY)
    return joined.withColumn("request_status", status).drop("has_profile")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return requests with a matching profile and valid values, as the tree scorer requires."""
    return validated.filter(col("request_status") == OK)


def filter_matched(validated: DataFrame) -> DataFrame:
    """Return requests with a matching profile; the linear scorer accepts any values."""
    return validated.filter(col("request_status") != NO_PROFILE)


def select_statuses(validated: DataFrame) -> DataFrame:
    """Select each normalised request with its validation ``status``."""
    return validated.select(
        "request_id",
        *SERIES_KEY,
        *SCENARIO_COLUMNS,
        col("request_status").alias("status"),
    )


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the requests that the tree scorer rejects, with their ``status``."""
    return select_statuses(validated).filter(col("status") != OK)


def expected_traffic() -> Column:
    """Return the request's transaction count, falling back to the series average."""
    return coalesce("transactions", "avg_transactions")


def with_linear_request_features(requests: DataFrame) -> DataFrame:
    """Complete the 37 input features for requests already joined to their profiles."""
    return with_date_features(requests).withColumns(
        {
            "transactions": expected_traffic(),
            "dcoilwtico": coalesce("dcoilwtico", "profile_oil_price", lit(0.0)),
        }
    )


def with_tree_request_features(requests: DataFrame) -> DataFrame:
    """Like ``with_linear_request_features``, but zero the locale holiday counts for the tree scorer."""
    return with_linear_request_features(requests).withColumns(
        dict.fromkeys(LOCALE_COUNT_COLUMNS, lit(0))
    )


def default_inventory() -> Column:
    """Return the assumed on-hand inventory when no stock count is available."""
    return clamp(
        col("avg_daily_units") * DEFAULT_DAYS_OF_STOCK, *DEFAULT_INVENTORY_RANGE
    )


def with_default_scenario(profiles: DataFrame, date: dt.date | None) -> DataFrame:
    """Convert each profile to a default request for ``date``, with no promotion or holiday."""
    scenario = {
        "date": lit(date).cast("date"),
        "onpromotion": lit(False),
        "transactions": clamp("avg_transactions", *DEFAULT_TRAFFIC_RANGE),
        "dcoilwtico": clamp(
            fill_null("profile_oil_price", DEFAULT_OIL_PRICE), *DEFAULT_OIL_RANGE
        ),
        **dict.fromkeys(HOLIDAY_COLUMNS, lit(0)),
        "current_inventory": default_inventory(),
    }
    renamed = profiles.drop("date").withColumnRenamed("dcoilwtico", "profile_oil_price")
    return renamed.select("*", *alias_columns(scenario))


def diagnose_unmatched(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Return requests whose series has no known units, with the most general applicable reason."""
    has_units = bool_or(nan_to_null("unit_sales").isNotNull()).alias("has_units")
    series = sales.groupBy(SERIES_KEY).agg(has_units)
    joined = join_lookup(requests.select("request_id", *SERIES_KEY), series, SERIES_KEY)
    unmatched = joined.filter(~fill_null("has_units", False)).distinct()
    for key in SERIES_KEY:
        # Reading ``has_units`` here too lets all three lookups share one scan of the sales.
        key_lookup = series.groupBy(key).agg(
            bool_or("has_units").alias(f"{key}_has_units")
        )
        unmatched = join_lookup(unmatched, key_lookup, [key])
    reason = (
        when(col("store_nbr_has_units").isNull(), "store_never_sold")
        .when(col("item_nbr_has_units").isNull(), "item_never_sold")
        .when(col("has_units").isNull(), "not_in_assortment")
        .otherwise("no_known_units")
    )
    return unmatched.select("request_id", *SERIES_KEY, reason.alias("reason"))
