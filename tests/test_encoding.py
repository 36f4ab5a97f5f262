"""Test feature hashing and approximate aggregates against brute-force references."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfcast.columns import MEASURE_COLUMNS
from shelfcast.functions.tokens import hash_slot
from shelfcast.plans import encoding
from shelfcast.session import create_small_df
from tests.helpers import run_named_sql
from tests.samples import write_tables


def build_feature_dicts(data_dir) -> dict[int, dict[str, float]]:
    tokens_by_id = {
        row["id"]: row["tokens"]
        for row in run_named_sql("feature_tokens", data_dir).to_pylist()
    }
    return {
        row["id"]: dict.fromkeys(tokens_by_id[row["id"]], 1.0)
        | {name: row[name] for name in MEASURE_COLUMNS}
        for row in run_named_sql("features_online", data_dir).to_pylist()
    }


def compute_hash_slots(spark, names, width) -> dict[str, int]:
    names_df = create_small_df(spark, zip(names), "name string")
    return dict(names_df.select("name", hash_slot("name", width)).collect())


def test_feature_bags_contain_tokens_and_measures(spark, awkward_dir):
    actual = dict(encoding.feature_bags(spark, awkward_dir).collect())
    expected = build_feature_dicts(awkward_dir)
    assert actual == {
        row_id: pytest.approx(features) for row_id, features in expected.items()
    }


@pytest.mark.parametrize("width", [64, 2**20])
def test_colliding_feature_values_are_summed(spark, awkward_dir, width):
    features_by_id = build_feature_dicts(awkward_dir)
    slots = compute_hash_slots(spark, set().union(*features_by_id.values()), width)
    vectors = encoding.hashed_features(spark, awkward_dir, width).collect()
    assert sorted(vector.id for vector in vectors) == sorted(features_by_id)
    for vector in vectors:
        expected = defaultdict(float)
        for name, value in features_by_id[vector.id].items():
            expected[slots[name]] += value
        actual = dict(zip(vector.slots, vector.slot_values, strict=True))
        assert vector.slots == sorted(actual) and 0 not in vector.slot_values
        assert dict.fromkeys(expected, 0.0) | actual == pytest.approx(
            expected, abs=1e-9
        )
        assert vector.value_sum == pytest.approx(sum(expected.values()))


def test_collision_counts_are_exact_and_hashing_is_uniform(spark, small_dir):
    names = set().union(*build_feature_dicts(small_dir).values())
    report = encoding.hash_collisions(spark, small_dir).collect()
    assert len(report) == 5
    for width, *counts in report:
        slot_sizes = Counter(compute_hash_slots(spark, names, width).values()).values()
        n_colliding = sum(size for size in slot_sizes if size > 1)
        assert counts == [len(names), len(slot_sizes), n_colliding, max(slot_sizes)]
        assert len(slot_sizes) == pytest.approx(
            width * (1 - (1 - 1 / width) ** len(names)), rel=0.05
        )


def test_approx_token_counts_are_within_five_percent(spark, medium_dir):
    tokens = run_named_sql("feature_tokens", medium_dir)["tokens"].combine_chunks()
    exact_counts = Counter(
        token.split("=")[0] for token in tokens.flatten().unique().to_pylist()
    )
    estimates = encoding.approx_token_counts(spark, medium_dir).collect()
    assert {row.n_rows for row in estimates} == {len(tokens)}
    assert {row[0]: row.approx_tokens for row in estimates} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def assert_quantile(estimate, values, probability):
    lowest_rank = np.sum(values < estimate - 1e-9) + 1
    highest_rank = np.sum(values <= estimate + 1e-9)
    tolerance = 0.001 * len(values) + 1
    assert lowest_rank <= highest_rank
    assert (
        lowest_rank - tolerance <= probability * len(values) <= highest_rank + tolerance
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir):
    sales = (
        run_named_sql("merged_sales", medium_dir)
        .to_pandas()
        .dropna(subset="unit_sales")
    )
    units = {
        ("family", name): group.unit_sales for name, group in sales.groupby("family")
    }
    units["all", "all"] = sales.unit_sales
    estimates = encoding.approx_unit_quantiles(spark, medium_dir).collect()
    assert {row[:2]: row.n_values for row in estimates} == {
        key: len(units[key]) for key in units
    }
    for row in estimates:
        for estimate, probability in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_quantile(estimate, units[row[:2]], probability)


def test_estimates_on_empty_input_are_null_or_zero(spark, tmp_path):
    empty_data_dir = write_tables(tmp_path)
    quantiles = encoding.approx_unit_quantiles(spark, empty_data_dir).collect()
    assert quantiles == [("all", "all", 0, None, None, None)]
    token_counts = encoding.approx_token_counts(spark, empty_data_dir).collect()
    assert [row[1:] for row in token_counts] == [(0, 0)] * 15
    fill_values = encoding.imputation_values(spark, empty_data_dir).collect()
    assert [row[1:] for row in fill_values] == [(None, None, 0)] * 37
