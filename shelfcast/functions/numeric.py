"""Null handling, clipping, rounding and the log transform for demand."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expm1,
    format_string,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    raise_error,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

# Smaller differences are floating-point noise and are ignored in threshold checks and rounding.
TOLERANCE = 1e-9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Both mean missing, but NaN would sort above every number."""
    return nanvl(value, lit(None))


def fill_null(value: Column | str, default: float | bool | str | None) -> Column:
    """Replace nulls in ``value`` with the constant ``default``."""
    return coalesce(value, lit(default))


def to_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def clip_lower(value: Column | str, lower: float) -> Column:
    """Clip ``value`` to a minimum of ``lower``; null becomes ``lower``."""
    return greatest(value, lit(lower))


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range [``lower``, ``upper``]."""
    return least(clip_lower(value, lower), lit(upper))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def argsort_by_magnitude(values: Column | str) -> Column:
    """Return zero-based array indices by descending absolute value, lowest index first on ties."""
    keyed = transform(
        values, lambda value, index: struct(-F.abs(value), index.alias("index"))
    )
    return sort_array(keyed)["index"]


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than the floating-point tolerance."""
    return value - threshold > TOLERANCE


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimal places using half-even (banker's) rounding.

    Values within ``TOLERANCE`` of a midpoint are treated as ties, so the result does not depend on
    summation order. Negative zero is normalized to zero.
    """
    scale = 10.0**digits
    scaled = value * scale
    nearest_half = rint(scaled * 2) / 2
    snapped = when(F.abs(scaled - nearest_half) <= TOLERANCE * scale, nearest_half)
    return rint(snapped.otherwise(scaled)) / scale + 0.0


def round_to_units(value: Column) -> Column:
    """Round to a whole number of units using half-even rounding."""
    return round_half_even(value, 0).cast("bigint")


def to_log_units(units: Column | str) -> Column:
    """Convert units to the demand models' target, ln(1 + units)."""
    return log1p(units)


def from_log_units(log_units: Column | str) -> Column:
    """Convert a log-scale prediction back to units, which can be as low as -1. Preserves nulls.

    Fails the job if the prediction or the converted value is not finite.
    """
    log_units = col(log_units) if isinstance(log_units, str) else log_units
    # Spark orders NaN above infinity, so one comparison catches both.
    is_non_finite = greatest(F.abs(log_units), expm1(log_units)) >= math.inf
    error = raise_error(
        format_string("The model output %s gives no finite forecast", log_units)
    )
    return when(is_non_finite, error).otherwise(expm1(log_units))
