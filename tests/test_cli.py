"""Test the command-line interface."""

from datetime import datetime

import pytest

from zonecast import cli
from zonecast.plans.catalog import named_queries
from zonecast.profiles import BOOKINGS


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    jobs = [[job.__name__.replace("_", "-")] for job in cli.JOBS]
    for command in [
        [],
        ["query"],
        *jobs,
        *(["query", name] for name in named_queries()),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: zonecast" in capsys.readouterr().out


def test_options_are_parsed_using_job_parameter_types():
    def parse(line):
        return cli.build_parser().parse_args(line.split())

    live_args = parse(
        "count-live --profile bookings --source a --sink b --checkpoint c --settle"
    )
    assert (live_args.profile, live_args.settle, live_args.every) == (
        BOOKINGS,
        True,
        None,
    )
    forecast_args = parse(
        "forecast-bookings --source a --model b --output c --as-of 2025-01-20T09:00"
    )
    assert forecast_args.as_of == datetime(2025, 1, 20, 9)
    with pytest.raises(SystemExit, match="2"):
        parse("watch-live --profile ferries --source a")


def test_query_prints_or_saves_results(spark, odd_dir, tmp_path, capsys):
    command = ["query", "list_known_zones", "--data-dir", odd_dir]
    cli.main(command)
    assert "QX 10" in capsys.readouterr().out
    cli.main([*command, "--save", str(tmp_path / "zones")])
    assert spark.read.parquet(str(tmp_path / "zones")).columns == [
        "zone_name",
        "zone_id",
    ]


def test_missing_model_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="train one first"):
        cli.main(["list-zones", "--model", str(tmp_path)])
