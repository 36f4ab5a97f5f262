"""Tests for file formats and stored tables. Synthetic edge-case strings exercise quoting."""

import pytest
from pyspark.sql.functions import assert_true, col

from shelfcast.plans.features import feature_preview
from shelfcast.plans.preparation import merge_dataset
from shelfcast.session import create_small_df
from shelfcast.sources import stored
from shelfcast.sources.formats import InputError, publish_json, read_csv, write_csv
from shelfcast.sources.profiles import read_profiles
from shelfcast.sources.stored import AppendTable, CommitLog, KeyedTable, MonthlyTable
from shelfcast.sources.tables import FORECAST_REQUESTS, OIL_PRICES, RETAIL_TABLES
from tests.helpers import (
    assert_same_rows,
    column,
    count_scanned_rows,
    settings,
    run_named_sql,
)
from tests.samples import day, timestamp_at, write_tables

EDGE_CASE_TEXTS = [
    " padded ",
    'a "b", c',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "É😀",
    None,
]


def test_csv_and_json_round_trip_preserves_values(spark, tmp_path):
    values = [
        (index, text, 0.1 * index if index else None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_small_df(spark, values, "id int, text string, amount double")
    assert write_csv(df, f"{tmp_path}/csv") == len(values)
    assert sorted(read_csv(spark, f"{tmp_path}/csv", df.schema).collect()) == values
    assert sorted(publish_json(df, f"{tmp_path}/json").collect()) == values
    assert any(
        '"text":null' in file.read_text() for file in tmp_path.glob("json/*.json")
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "oil.csv").write_text(
        "source,dcoilwtico,date\nx,61.5,2020-01-06\ny,,2020-01-07\n"
    )
    assert OIL_PRICES.read(spark, str(tmp_path)).collect() == [
        (day(0), 61.5),
        (day(1), None),
    ]


def test_missing_column_or_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="oil_prices"):
        OIL_PRICES.read(spark, str(tmp_path))
    (tmp_path / "oil_prices.csv").write_text("date\n2020-01-06\n")
    with pytest.raises(InputError, match="dcoilwtico"):
        OIL_PRICES.read(spark, str(tmp_path))


def test_parquet_schema_is_validated_and_widened(spark, tmp_path):
    minimal_df = create_small_df(
        spark,
        [(1, timestamp_at(0), 2, 3)],
        "request_id int, requested_at timestamp_ntz, store_nbr smallint, item_nbr int",
    )
    minimal_df.write.parquet(f"{tmp_path}/forecast_requests.parquet")
    minimal_df.write.parquet(f"{tmp_path}/oil_prices.parquet")
    expected_df = create_small_df(
        spark, [(1, timestamp_at(0), 2, 3, *[None] * 11)], FORECAST_REQUESTS.schema
    )
    assert_same_rows(FORECAST_REQUESTS.read(spark, tmp_path), expected_df)
    with pytest.raises(InputError, match="date, dcoilwtico"):
        OIL_PRICES.read(spark, tmp_path)


def test_merge_reads_csv_and_overwrites_with_sorted_output(
    spark, awkward_dir, tmp_path, caplog
):
    for table in RETAIL_TABLES:
        df = table.read(spark, awkward_dir)
        write_csv(df.select(df.columns[::-1]), f"{tmp_path}/in/{table.name}.csv")
    assert (
        merge_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/out", max_rows=10).count()
        == 10
    )
    with caplog.at_level("INFO", "shelfcast"):
        merged_df = merge_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(merged_df, run_named_sql("merged_sales", awkward_dir), tolerance=0)
    assert f"Wrote {merged_df.count()} merged rows" in caplog.text
    written_keys = [
        (row.date, row.store_nbr, row.item_nbr)
        for file in sorted(tmp_path.glob("out/merged_sales/*.csv"))
        for row in read_csv(spark, str(file), merged_df.schema).collect()
    ]
    assert written_keys == sorted(written_keys)


def test_merge_rejects_duplicate_product_keys(spark, tmp_path):
    input_dir = write_tables(tmp_path, products=[(10, "A", 1, 0), (10, "B", 1, 0)])
    with pytest.raises(InputError, match="item_nbr 10"):
        merge_dataset(spark, input_dir)


def test_preview_writes_single_file_and_preserves_other_files(
    spark, small_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    feature_preview(spark, small_dir, tmp_path)
    assert (tmp_path / "notes.txt").exists()
    (file,) = tmp_path.glob("feature_preview/*.csv")
    header, *lines = file.read_text().splitlines()
    assert (len(header.split(",")), len(lines)) == (39, 2000)


def test_read_profiles_handles_missing_file_and_array_with_missing_fields(
    spark, tmp_path
):
    path = tmp_path / "profiles.json"
    assert read_profiles(spark, str(path)).count() == 0
    path.write_text(
        '[\n{"store_nbr": 1, "item_nbr": 2,\n"avg_daily_units": 4.5, "lag_7": NaN}\n]'
    )
    profile = read_profiles(spark, str(path)).first()
    assert (profile.lag_7, profile.rolling_std_7, profile.relative_momentum) == (
        4.5,
        0,
        1,
    )


def test_commit_log_rejects_duplicate_version(spark, tmp_path):
    CommitLog(spark, tmp_path).add({"by": "first"}, 0)
    with pytest.raises(FileExistsError):
        CommitLog(spark, tmp_path).add({"by": "second"}, 0)
    assert CommitLog(spark, tmp_path).latest() == {"by": "first"}


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, tmp_path)
    for batch_id, start in [(0, 0), (1, 2), (1, 2)]:
        table.append(spark.range(start, start + 2), batch_id)
    failing_df = spark.range(9).filter(
        assert_true(col("id") < 8, "lost halfway").isNull()
    )
    with pytest.raises(Exception, match="lost halfway"):
        table.append(failing_df, 2)
    assert column(table.read(), "id") == [0, 1, 2, 3]


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, tmp_path, ["id"])
    expected = {}
    batches = [
        ({1: "a", 2: "b"}, []),
        ({2: None, 3: "c"}, []),
        ({}, [1]),
        ({4: "d"}, [3]),
        ({1: "e"}, []),
    ]
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        previous_state = dict(expected)
        upserts_df = create_small_df(spark, upserts.items(), "id int, text string")
        table.upsert(
            upserts_df, batch_id, create_small_df(spark, zip(deleted_keys), "id int")
        )
        expected = {
            key: text
            for key, text in (previous_state | upserts).items()
            if key not in deleted_keys
        }
        assert dict(table.read().collect()) == expected
    assert dict(table.read_before(batch_id, spark.range(9)).collect()) == previous_state
    assert table.unused_folders() == [] and len(list(tmp_path.glob("data/*"))) == 2


def test_cleanup_removes_only_superseded_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "CHANGES_PER_SNAPSHOT", 0)
    KeyedTable(spark, tmp_path, ["id"]).upsert(spark.range(1), 0)
    (previous_run_dir,) = tmp_path.glob("data/*")
    table = KeyedTable(spark, tmp_path, ["id"])
    for batch_id in (1, 2, 3):
        table.upsert(spark.range(batch_id + 1), batch_id)
    assert previous_run_dir.exists() and len(list(tmp_path.glob("data/*"))) == 3
    assert str(previous_run_dir) in table.unused_folders()
    assert table.read_before(3).count() == 3


def test_keyed_table_lookup_avoids_full_scan(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["store", "item"])
    df = spark.range(100_000).selectExpr(
        "id % 50 AS store", "id DIV 50 AS item", "id AS units"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(df, 0)
    matched_df = table.read_before(1, df.filter("units IN (0, 99999)"))
    assert sorted(row.units for row in matched_df.collect()) == [0, 99_999]
    assert count_scanned_rows(matched_df) < 30_000


def test_monthly_table_drops_partition_without_rewriting_others(spark, tmp_path):
    table = MonthlyTable(spark, tmp_path)
    df = create_small_df(
        spark, [(1, day(0)), (2, day(30)), (3, day(60))], "id int, date date"
    )
    table.replace_months(df.filter("id < 3"), [])
    january_files = table.read(["2020-01"]).inputFiles()
    table.replace_months(df.filter("id = 3"), ["2020-02"])
    assert column(table.read(), "id") == [1, 3]
    assert table.read(["2020-01"]).inputFiles() == january_files
    assert table.read(["2020-02"]).count() == 0
