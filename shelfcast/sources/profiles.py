"""Reader for the series profiles saved during training and used for scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from shelfcast.columns import HISTORY_COLUMNS, LIFETIME_STAT_COLUMNS
from shelfcast.functions.numeric import nan_to_null
from shelfcast.session import create_small_df
from shelfcast.sources.folders import SharedPath
from shelfcast.sources.formats import read_json

_NUMERIC_COLUMNS = [*HISTORY_COLUMNS, "dcoilwtico", *LIFETIME_STAT_COLUMNS]
PROFILE_SCHEMA = (
    "store_nbr bigint, item_nbr bigint, family string, class int, perishable int, city string, "
    "state string, store_type string, cluster int, "
) + ", ".join(f"{name} double" for name in _NUMERIC_COLUMNS)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON profiles, returning an empty DataFrame if ``path`` does not exist.

    External profiles may lack history features, which then fall back to the lifetime statistics.
    """
    if not SharedPath(spark, path).exists():
        return create_small_df(spark, [], PROFILE_SCHEMA)
    fallbacks = dict.fromkeys(HISTORY_COLUMNS, col("avg_daily_units")) | {
        "diff_lag_1_7": zeroifnull(col("lag_1") - col("lag_7")),
        "rolling_std_7": col("demand_std"),
        "relative_momentum": lit(1.0),
    }
    return (
        read_json(spark, path, PROFILE_SCHEMA)
        .withColumns({name: nan_to_null(name) for name in _NUMERIC_COLUMNS})
        .fillna(0.0, LIFETIME_STAT_COLUMNS)
        .withColumns(
            {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
        )
    )
