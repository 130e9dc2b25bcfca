"""Tests for the command-line interface."""

from inspect import signature
from pathlib import Path

import pytest

from ordertrail.catalog import JOBS
from ordertrail.cli import build_parser, main, summary


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_subcommand_and_readme_entry(name):
    connector_args = ["sqlite3:connect"] * (
        "connect" in signature(JOBS[name]).parameters
    )
    assert build_parser().parse_args([name, "folder", *connector_args]).job == name
    assert summary(JOBS[name]).endswith(".")
    assert f"`{name}`" in (Path(__file__).parent.parent / "README.md").read_text(
        encoding="utf-8"
    )


def test_options_use_types_and_defaults_from_job_signature():
    options = build_parser().parse_args(
        ["stream_overdue_shipments", "in", "--batch-size", "500"]
    )
    assert (options.batch_size, options.allowed_hours, options.out_dir) == (
        500,
        120,
        None,
    )


def test_connector_is_resolved_from_module_and_function_name():
    options = build_parser().parse_args(
        ["sync_facts_to_database", "in", "pathlib:Path"]
    )
    assert options.connect is Path


def test_result_is_saved_and_printed(spark, odd_data, folder, capsys, job_log):
    main(
        ["events_in_time_range", odd_data, "--start", "2024-01-08", "--save-to", folder]
    )
    assert "wide" in capsys.readouterr().out
    assert spark.read.parquet(folder).count() == 2
