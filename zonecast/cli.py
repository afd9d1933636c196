"""Command-line interface. Options and help text are generated from job signatures and docstrings."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from zonecast.jobs import (
    deliveries,
    end_to_end,
    forecast,
    ingest,
    live,
    publish,
    training,
)
from zonecast.models.boosting import NotEnoughHistory
from zonecast.plans.catalog import named_queries
from zonecast.profiles import PROFILES, Profile
from zonecast.session import session_builder

JOBS = (
    ingest.repair_export,
    ingest.load_export,
    ingest.load_zones,
    ingest.roll_out_zones,
    ingest.extract_pickups,
    ingest.sample_trips,
    ingest.check_requests,
    deliveries.merge_deliveries,
    deliveries.refresh_training_table,
    publish.publish,
    live.count_live,
    live.count_recording,
    live.watch_live,
    live.log_count_changes,
    live.append_closed_windows,
    live.report_lateness,
    live.reconcile_counts,
    live.archive_messages,
    live.track_zone_features,
    live.track_busiest_zones,
    live.alert_on_surges,
    live.forecast_live,
    live.score_live,
    live.monitor_predictions,
    training.train_trips,
    training.train_bookings,
    training.train_from_counts,
    training.tune_trips,
    training.retrain_bookings,
    forecast.score_requests,
    forecast.list_zones,
    forecast.forecast_trips,
    forecast.forecast_bookings,
    forecast.forecast_with_exports,
    forecast.backtest_trips,
    forecast.backtest_bookings,
    end_to_end.replay_history,
    end_to_end.count_export,
    end_to_end.forecast_export,
    end_to_end.serve_bookings,
)

# Help text is keyed by parameter name, since each name has the same meaning in every job.
OPTION_HELP = {
    "as_of": "start of the latest window to use, as in 2024-01-10T18:00",
    "bookings": "CSV or Parquet files of past bookings",
    "checkpoint": "folder for the stream's progress and state",
    "counters": "how many names to keep counts for",
    "counts": "table of totals kept by count-live",
    "data_dir": "folder of the standard tables",
    "delivered_before": "first delivery date to leave out",
    "destination": "kafka://host:port/name, or a topic folder",
    "end": "end of the period of pickups, not included",
    "every": "keep running and start a batch this often, as in '30 seconds'",
    "header_start": "first field of a header line",
    "in_force_from": "first day on which the new lookup is valid",
    "max_batch_size": "most messages in one batch",
    "max_rows": "most changed rows to print per batch",
    "messages": "topic of booking messages",
    "model": "folder of the model store",
    "output": "folder below which the results are written",
    "profile": "kind of data",
    "publication": "name under which progress is kept; by default derived from the input files",
    "requests": "topic of prediction requests",
    "retrain_days": "days between two trainings",
    "retrain_hours": "hours between two trainings",
    "seed": "another seed draws another sample",
    "segments": "number of parts in which the messages are sent",
    "settle": "close the windows behind the watermark before stopping",
    "share": "least share of all messages that makes a zone dominant",
    "sink": "folder in which the stream keeps its results",
    "size": "number of rows to draw",
    "source": "input files; for a stream, kafka://host:port/name or a topic folder",
    "start": "start of the period of pickups",
    "topic": "kafka://host:port/name, or a topic folder",
    "trips": "Parquet files of past trips",
    "zones": "zone lookup, as Parquet or CSV",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and ``query NAME`` for each named query."""
    parser = argparse.ArgumentParser(
        prog="zonecast", description="Count and forecast ride demand."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for job in JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, function in named_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the resulting DataFrame, if any."""
    args = vars(build_parser().parse_args(argv))
    function, num_rows, save_path = (
        args.pop(name) for name in ("function", "show", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonecast").setLevel(logging.INFO)
    spark = session_builder(f"zonecast {function.__name__}").getOrCreate()
    try:
        result_df = function(spark, **args)
    except (FileNotFoundError, NotEnoughHistory) as error:
        raise SystemExit(f"zonecast: {error}") from error
    if result_df is not None and save_path:
        result_df.write.parquet(save_path)
    elif result_df is not None and num_rows:
        result_df.show(num_rows, truncate=False)


def _add_command(subparsers: Any, name: str, function: Callable) -> None:
    description = inspect.getdoc(function).replace("``", "'")
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(function=function)
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        options = _get_argument_options(parameter)
        help_text = OPTION_HELP[parameter.name]
        if options.get("default") is not None:
            help_text += " (default: %(default)s)"
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", help=help_text, **options
        )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )


def _get_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": parameter.default}
    if param_type is Profile:
        return {"type": _profile, "required": True, "metavar": "|".join(PROFILES)}
    converter = (
        param_type.fromisoformat if param_type in (date, datetime) else param_type
    )
    if parameter.default is parameter.empty:
        return {"type": converter, "required": True}
    return {"type": converter, "default": parameter.default}


def _profile(name: str) -> Profile:
    if name not in PROFILES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(PROFILES)}")
    return PROFILES[name]
