"""Exact and approximate column statistics for imputing missing values."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    min_by,
    struct,
    when,
)

from shelfcast.columns import CALENDAR_COLUMNS, EXOGENOUS_COLUMNS
from shelfcast.operators.medians import exact_medians
from shelfcast.operators.reshape import alias_columns, explode_entries
from shelfcast.session import cached, run_in_parallel

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
SKETCH_SIZE = 8000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Low-cardinality feature groups: the store/day grain and the item/promotion grain.
COARSE_GRAINS = (
    ["store_nbr", "cluster", *EXOGENOUS_COLUMNS, *CALENDAR_COLUMNS],
    ["item_nbr", "class", "perishable", "promo_flag"],
)


def compute_feature_medians(
    rows: DataFrame, numeric_columns: list[str]
) -> dict[str, float | None]:
    """Compute exact medians, pre-aggregating coarse-grain columns and using raw rows for the rest."""

    def compute_weighted_medians(columns: list[str]) -> dict[str, float | None]:
        with cached(rows.groupBy(columns).count()) as counts_df:
            return exact_medians(counts_df, columns, "count")

    grains = [
        [name for name in grain if name in numeric_columns] for grain in COARSE_GRAINS
    ]
    row_level_columns = [
        name for name in numeric_columns if not any(name in grain for grain in grains)
    ]
    grain_jobs = (partial(compute_weighted_medians, grain) for grain in grains if grain)
    results = run_in_parallel(
        rows.sparkSession, lambda: exact_medians(rows, row_level_columns), *grain_jobs
    )
    return {name: median for result in results for name, median in result.items()}


def count_by_grain(rows: DataFrame, grains: list[list[str]]) -> DataFrame:
    """Count each grain's value combinations in a single pass. Columns of other grains are null."""
    return rows.groupingSets(
        grains, *(name for grain in grains for name in grain)
    ).count()


def count_categories(
    rows: DataFrame, columns: list[str], weight_column: str | None = None
) -> DataFrame:
    """Count each non-null category (``text``) per ``feature`` in ``columns``.

    ``weight_column`` optionally names a column of frequency weights.
    """
    combination_counts = rows.groupBy(columns).agg(
        F.sum(weight_column or lit(1)).alias("count")
    )
    unpivoted_df = combination_counts.unpivot(
        "count", columns, "feature", "text"
    ).dropna()
    return unpivoted_df.groupBy("feature", "text").agg(F.sum("count").alias("count"))


def mode_expr() -> Column:
    """Return the mode aggregate for ``count_categories`` output, breaking ties by smallest value."""
    return min_by("text", struct(-col("count"), "text"))


def compute_fill_values(
    rows: DataFrame, numeric_columns: list[str], categorical_columns: list[str]
) -> DataFrame:
    """Compute each column's null count and its exact median (numeric) or mode (categorical).

    ``rows`` is scanned several times, so it should be materialized or cached.
    """
    medians = compute_feature_medians(rows, numeric_columns)
    modes = (
        count_categories(rows, categorical_columns)
        .groupBy("feature")
        .agg(mode_expr().alias("mode_value"))
    )
    column_statistics = {
        name: {
            "median_value": lit(medians.get(name)).cast("double"),
            "missing_rows": count("*") - count(name),
        }
        for name in (*numeric_columns, *categorical_columns)
    }
    return (
        rows.agg(explode_entries("feature", column_statistics))
        .join(modes, "feature", "left")
        .select("feature", "median_value", "mode_value", "missing_rows")
    )


def _approx_quantile(name: str, probability: float) -> Column:
    """Estimate a quantile with a KLL sketch. Returns an observed value, or null if there are none."""
    sketch = kll_sketch_agg_double(col(name).cast("double"), SKETCH_SIZE)
    return kll_sketch_get_quantile_double(
        when(count(name) > 0, sketch), lit(probability)
    )


def estimate_medians(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Estimate the median of each column in a single pass."""
    estimates = {
        name: {"n_values": count(name), "approx_median": _approx_quantile(name, 0.5)}
        for name in columns
    }
    return rows.agg(explode_entries("feature", estimates))


def estimate_quantiles(rows: DataFrame, value: str, by: str) -> DataFrame:
    """Estimate quantiles of ``value``, both overall and grouped by the column ``by``."""
    quantiles = {
        name: _approx_quantile(value, probability)
        for name, probability in QUANTILES.items()
    }
    agg_exprs = alias_columns({"n_values": count(value)} | quantiles)
    overall_df = rows.agg(
        lit("all").alias("scope"), lit("all").alias("segment"), *agg_exprs
    )
    per_segment_df = rows.groupBy(col(by).alias("segment")).agg(
        lit(by).alias("scope"), *agg_exprs
    )
    return overall_df.unionByName(per_segment_df)
