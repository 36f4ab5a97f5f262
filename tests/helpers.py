"""Test helpers for comparing tables, running SQL statements and simulating job failures."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelfcast.operators.ordering import MIN_RANGE_ROWS_SETTING
from shelfcast.plans.statements import load_statement
from shelfcast.sources.stored import CommitLog

# Splits even a few rows into many ranges, so small inputs exercise the large-input code paths.
TINY_RANGE_CONF = {MIN_RANGE_ROWS_SETTING: "3"}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_before_commit(path_suffix: str | tuple[str, ...], commit_index: int):
    """Patch ``CommitLog`` to crash just before the given commit on paths with ``path_suffix``."""
    original_add = CommitLog.add

    def add_or_crash(
        commit_log: CommitLog, metadata: dict, version: int | None = None
    ) -> None:
        if (
            commit_log.path.endswith(path_suffix)
            and len(commit_log.numbers()) == commit_index
        ):
            raise SimulatedCrash("stopped for the test")
        original_add(commit_log, metadata, version)

    return patch.object(CommitLog, "add", add_or_crash)


def run_cases(
    request: pytest.FixtureRequest, func: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``func(name)`` for each selected test that uses the calling fixture.

    Jobs on small inputs leave most cores idle, so several run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}


def run_sql(query: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over a folder's Parquet tables, replacing those named in ``overrides``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in overrides:
                connection.register(file.stem, overrides[file.stem])
            else:
                connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(query))


def run_named_sql(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run one of the library's SQL statements by name."""
    return run_sql(load_statement(name), data_dir, **overrides)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        left, right = actual[name], expected[name]
        assert _type_name(left.type) == _type_name(right.type), name
        if pa.types.is_floating(right.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left, right, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert left.equals(right) or left.to_pylist() == right.to_pylist(), name


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def column(df: DataFrame, name: str, order: str = "id") -> list:
    """Collect the values of one column, sorted by the ``order`` column."""
    return [row[name] for row in df.orderBy(order).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows returned by the Parquet scans of ``df`` after predicate pushdown."""
    with settings(
        df.sparkSession, {"spark.sql.parquet.enableVectorizedReader": "false"}
    ):
        leaves = df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = (leaves.apply(index) for index in range(leaves.size()))
        return sum(
            scan.execute().count() for scan in scans if "parquet" in scan.nodeName()
        )
