"""Tests for the command-line interface."""

import pytest

from tallyhouse.catalog import BRONZE_ENTRIES
from tallyhouse.cli import build_parser, main
from tallyhouse.jobs import JOBS
from tallyhouse.streaming.runner import Schedule
from tests.support import make_entry, collect_rows


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(f"  {name} " in help_text for name in JOBS)


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        main(["run_silver", "--source", "anywhere"])
    assert "--target" in capsys.readouterr().err


def test_streaming_job_accepts_trigger_interval():
    args = build_parser().parse_args(
        ["stream_dq_monitor", "--source", "a", "--target", "b", "--every", "1 minute"]
    )
    assert args.schedule == Schedule(every="1 minute")


def test_parses_list_and_optional_date_arguments():
    path_args = ["--source", "a", "--target", "b"]
    landing_args = build_parser().parse_args(
        ["land_collections", *path_args, "--collections", "users", "feedback"]
    )
    volume_args = build_parser().parse_args(
        ["daily_volume_check", "--source", "a", "--as-of", "2026-01-06"]
    )
    assert (landing_args.collections, str(volume_args.as_of)) == (
        ["users", "feedback"],
        "2026-01-06",
    )


def test_report_accepts_parameters_and_prints_or_writes_output(
    spark, source, target, capsys
):
    source.add(BRONZE_ENTRIES, [make_entry(date="4/10/24")])
    command = ["debt_aging", "--source", source, "--as-of", "2024-10-31"]
    assert main(command, spark) == main([*command, "--output", target], spark) == 0
    assert "45.00" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(target), "debtor", "days_0_30") == [
        ("bob", "45.00")
    ]


def test_data_quality_failure_exits_nonzero_in_strict_mode(
    spark, dirty, target, capsys
):
    assert (
        main(
            ["dq_default_rules", "--source", dirty, "--target", target, "--strict"],
            spark,
        )
        == 1
    )
    assert "failed on silver_entries" in capsys.readouterr().err
