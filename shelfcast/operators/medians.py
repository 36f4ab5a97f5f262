"""Exact medians in bounded memory.

Spark's ``median`` collects every distinct value in one task. This module instead builds a
fixed-size histogram on each pass and narrows the search to the bin containing the median, until
the exact value is found. Only per-bin aggregates are shuffled or collected.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, floor, get, lit, posexplode, when

from shelfcast.functions.numeric import clamp

HISTOGRAM_BINS = 4096


@dataclass(frozen=True)
class _Bracket:
    """The search interval [``low``, ``high``] and the ranks of the two middle values within it."""

    low: float
    high: float
    ranks: tuple[int, int]


def exact_medians(
    rows: DataFrame, columns: list[str], repeats: str | None = None
) -> dict[str, float | None]:
    """Return the median of each column's non-null values, or None if there are none.

    Values must be finite. A small integer median takes one pass over ``rows``; others usually take
    two or three. ``repeats`` optionally names a column of frequency weights.
    """
    rows = rows.select(*columns, (col(repeats) if repeats else lit(1)).alias("repeats"))
    medians = dict.fromkeys(columns)
    pending: dict[str, _Bracket | None] = dict.fromkeys(columns)
    while pending:
        histograms = _compute_histograms(rows, pending)
        results = {
            name: _narrow_bracket(bins, pending[name])
            for name, bins in histograms.items()
        }
        pending = {
            name: result
            for name, result in results.items()
            if isinstance(result, _Bracket)
        }
        medians |= {
            name: result for name, result in results.items() if name not in pending
        }
    return medians


def _compute_histograms(
    rows: DataFrame, brackets: dict[str, _Bracket | None]
) -> dict[str, list[Row]]:
    """Return the count, minimum and maximum of each column's non-empty bins, in ascending order."""
    names = list(brackets)
    value_array = array(*names).cast("array<double>")
    values_df = rows.select("repeats", posexplode(value_array).alias("column", "value"))
    bins_df = (
        values_df.withColumn("cell", _bin_index(list(brackets.values())))
        .dropna()
        .groupBy("column", "cell")
        .agg(
            F.sum("repeats").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms = defaultdict(list)
    for bin_row in sorted(bins_df.collect()):
        histograms[names[bin_row.column]].append(bin_row)
    return histograms


def _bin_index(brackets: list[_Bracket | None]) -> Column:
    """Return a bin index that is non-decreasing in ``value``, or null outside the column's bracket."""
    value = col("value")
    if not any(brackets):
        # The first pass uses one bin per small integer and one per open interval between them.
        clamped = clamp(value, -HISTOGRAM_BINS, HISTOGRAM_BINS)
        return floor(clamped) + ceil(clamped)
    low = get(lit([bracket.low for bracket in brackets]), "column")
    high = get(lit([bracket.high for bracket in brackets]), "column")
    return when(
        value.between(low, high), floor((value - low) / (high - low) * HISTOGRAM_BINS)
    )


def _narrow_bracket(bins: list[Row], bracket: _Bracket | None) -> float | _Bracket:
    """Return the median if ``bins`` determine it, otherwise the bracket to search on the next pass."""
    cumulative_counts = list(accumulate(bin_row.size for bin_row in bins))
    low_rank, high_rank = (
        bracket.ranks
        if bracket
        else ((cumulative_counts[-1] + 1) // 2, cumulative_counts[-1] // 2 + 1)
    )
    index = bisect_left(cumulative_counts, low_rank)
    median_bin = bins[index]
    if high_rank > cumulative_counts[index]:
        return median_bin.high / 2 + bins[index + 1].low / 2
    if median_bin.low == median_bin.high:
        return median_bin.low
    if not math.isfinite(median_bin.high - median_bin.low):
        raise ValueError("The median lies among values that are not all finite")
    rank_offset = cumulative_counts[index] - median_bin.size
    return _Bracket(
        median_bin.low,
        median_bin.high,
        (low_rank - rank_offset, high_rank - rank_offset),
    )
