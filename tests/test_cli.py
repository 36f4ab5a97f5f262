"""Test the command-line interface."""

import datetime as dt

from shelfcast.cli import build_parser, build_job_arguments, main
from tests.helpers import assert_same_rows, run_named_sql


def parse_job_arguments(command: str) -> dict:
    return build_job_arguments(build_parser().parse_args(command.split()))


def test_save_option_writes_report_to_parquet(spark, awkward_dir, tmp_path):
    main(["reorder-points", awkward_dir, "--save", f"{tmp_path}/points"])
    saved_df = spark.read.parquet(f"{tmp_path}/points")
    assert_same_rows(saved_df, run_named_sql("reorder_points", awkward_dir))


def test_setting_without_default_is_parsed_as_declared_type():
    args = build_parser().parse_args(["train-online", "data", "--batch-rows", "500"])
    assert build_job_arguments(args)["settings"].batch_rows == 500
