"""The tree, basic and online feature tables.

History features are computed on the narrow sales rows before the lookup joins, which keeps the
lookup columns out of the shuffle by series.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import (
    CALENDAR_COLUMNS,
    ENRICHED_COLUMNS,
    FEATURE_COLUMNS,
    INPUT_COLUMNS,
    LABEL_COLUMN,
)
from shelfcast.functions.dates import calendar_columns
from shelfcast.operators.enrich import enrich_batch, enrich_online
from shelfcast.operators.history import (
    build_basic_history,
    online_history,
    tree_history,
)
from shelfcast.operators.sales import take_first_rows, filter_known_sales, promo_flag
from shelfcast.sources.folders import stage
from shelfcast.sources.tables import RetailTables

BASIC_FEATURES = [
    *ENRICHED_COLUMNS,
    *(name for name in CALENDAR_COLUMNS if name != "is_payday"),
    "lag_1",
    "lag_7",
    "rolling_mean_7",
    "rolling_std_7",
]
PREVIEW = [*INPUT_COLUMNS, "unit_sales", LABEL_COLUMN]
PREVIEW_ROWS = 2000


def with_date_features(df: DataFrame) -> DataFrame:
    """Add the features derived only from ``date`` and ``onpromotion``."""
    return df.withColumns({"promo_flag": promo_flag(), **calendar_columns()})


def build_tree_features(tables: RetailTables, median: float | None = None) -> DataFrame:
    """Build the tree models' 37 features and the label for every sales row.

    Missing history is imputed with the median units of the whole table, including the holdout.
    Pass ``median`` to override this value.
    """
    return with_tree_features(tree_history(tables.sales, median), tables).select(
        FEATURE_COLUMNS
    )


def with_tree_features(history: DataFrame, tables: RetailTables) -> DataFrame:
    """Add lookup and date features to rows whose history was computed in date order."""
    return with_date_features(enrich_batch(history, tables))


def build_basic_features(tables: RetailTables, include_label: bool = True) -> DataFrame:
    """Build the basic feature set, optionally including the label."""
    features = with_tree_features(build_basic_history(tables.sales), tables)
    return features.select(
        [*BASIC_FEATURES, LABEL_COLUMN] if include_label else BASIC_FEATURES
    )


def build_online_features(tables: RetailTables) -> DataFrame:
    """Build the linear models' 37 features and the label, with no lookahead to later rows."""
    return with_online_features(
        online_history(tables.sales, by_item=True), tables
    ).select(FEATURE_COLUMNS)


def with_online_features(history: DataFrame, tables: RetailTables) -> DataFrame:
    """Add lookup and date features to rows that already have online history features."""
    return enrich_online(history, tables).withColumns(calendar_columns())


def build_feature_preview(
    tables: RetailTables, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Build and number the first ``n_rows`` online feature rows; history needs only those rows."""
    first_sales = stage(
        take_first_rows(filter_known_sales(tables.sales), n_rows), "first-sales"
    )
    features = with_online_features(online_history(first_sales), tables)
    return features.select(col("row_position").cast("int"), *PREVIEW)


def format_preview(numbered_features: DataFrame) -> DataFrame:
    """Format a small sample for inspection: features and targets in a single sorted partition."""
    return (
        numbered_features.repartition(1)
        .sortWithinPartitions("row_position")
        .select(PREVIEW)
    )
