"""Tests for row numbering, splits and medians, using Python's sorting as the reference."""

import statistics

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from shelfcast.operators.medians import exact_medians
from shelfcast.operators.ordering import Ranking
from shelfcast.operators.sales import limit_by_id
from shelfcast.operators.splits import date_split, training_size, with_balanced_weights
from shelfcast.plans.preparation import first_sales_rows
from shelfcast.session import create_small_df
from shelfcast.sources.tables import DAILY_SALES
from tests.helpers import column

BIGINTS = st.integers(-(2**63), 2**63 - 1)

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)


@few_examples
@given(
    st.sets(st.tuples(st.text('aBé "\\😀', max_size=2), BIGINTS), min_size=9),
    st.integers(0, 12),
)
@example(set(), 3)
def test_row_numbers_follow_sort_order(spark, tiny_ranges, keys, limit):
    df = create_small_df(spark, keys, "name string, number bigint")
    ranking = Ranking(df, ["name", "number"])
    expected = [(*key, position) for position, key in enumerate(sorted(keys), start=1)]
    assert sorted(ranking.numbered().collect()) == expected
    assert sorted(ranking.head(limit).collect()) == expected[:limit]
    assert (
        sorted(df.filter(ranking.among_first(limit)).collect()) == sorted(keys)[:limit]
    )


@few_examples
@given(
    st.lists(st.none() | st.floats(allow_nan=False, allow_infinity=False), max_size=40)
)
@example([None])
@example([1.0, 2.0])
@example([0.1, 0.1 + 1e-15, 0.1 + 2e-15, 0.9, -3.0])
@example([-1e300, 5e6, 5e6 + 1, 1e300])
def test_medians_are_exact(spark, values):
    non_null_values = [value for value in values if value is not None]
    df = create_small_df(spark, enumerate(values), "place int, value double")
    assert exact_medians(df, ["value", "place"]) == {
        "value": statistics.median(non_null_values) if non_null_values else None,
        "place": (len(values) - 1) / 2 if values else None,
    }


def test_median_search_raises_on_infinite_values(spark):
    df = create_small_df(spark, zip([1e6, 2e6, float("inf")]), "value double")
    with pytest.raises(ValueError, match="not all finite"):
        exact_medians(df, ["value"])


def test_row_limit_returns_prefix_in_id_order(spark, awkward_dir, tiny_ranges):
    sales = DAILY_SALES.read(spark, awkward_dir)
    ids = column(sales, "id")
    for limit in (0, 1, 500, len(ids) + 1):
        limited_df = first_sales_rows(spark, awkward_dir, limit)
        assert column(limited_df, "id", order="row_position") == ids[:limit]
        assert column(limit_by_id(sales, limit), "id") == ids[:limit]


def test_training_size_avoids_float_rounding_error():
    assert int(10 * (1 - 0.9)) == 0
    assert training_size(10, 0.9) == 1
    with pytest.raises(ValueError, match="between 0 and 1"):
        training_size(10, 1.5)


def test_date_split_holds_out_latest_dates(spark, awkward_dir, tiny_ranges):
    sales = DAILY_SALES.read(spark, awkward_dir)
    split = date_split(sales)
    train = sales.filter(split.is_train())
    holdout = sales.filter(~split.is_train())
    assert train.count() == sales.count() * 4 // 5
    assert max(column(train, "date")) <= min(column(holdout, "date"))


def test_class_weights_balance_each_chunk(spark):
    labels = [0, 0, 0, 1, 1, 1, 0]
    rows = zip(range(1, 8), labels, ["train"] * 6 + ["holdout"], strict=True)
    numbered_df = create_small_df(
        spark, rows, "row_position bigint, stockout_risk int, split_name string"
    )
    weights = column(
        with_balanced_weights(numbered_df, chunk_size=4), "weight", order="row_position"
    )
    assert weights == pytest.approx([2 / 3, 2 / 3, 2 / 3, 2, 1, 1])
