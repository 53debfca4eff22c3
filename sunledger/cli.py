"""Command-line interface: `python -m sunledger NAME DATA_DIR [options]`."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from types import NoneType
from typing import get_args, get_origin

from sunledger.catalog import entry_points
from sunledger.functions.timestamps import as_utc
from sunledger.session import build_session
from sunledger.sources.scratch import scratch_scope
from sunledger.streaming.runner import Pace

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def instant(text: str) -> datetime | None:
    """Parse an ISO 8601 timestamp (UTC unless it has an offset), 'now' or 'none'."""
    if text == "none":
        return None
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def duration(text: str) -> timedelta:
    """Parse a duration in seconds, minutes, hours or days, such as '90s' or '3d'."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if match is None:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunledger", description="Run a query, job or stream."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(entry_points().items()):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(function=function)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save", metavar="DIR", help="a new Parquet folder for the result"
        )
        _add_function_arguments(command, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_dir = options.pop("save")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))
    spark = build_session()
    with scratch_scope(spark):
        result_df = function(spark, **options)
        if save_dir is None:
            result_df.show(truncate=False)
        else:
            result_df.write.parquet(save_dir)


def _add_function_arguments(
    command: argparse.ArgumentParser, function: Callable
) -> None:
    """Add CLI options for the function's parameters after `spark` and `data_dir`."""
    for parameter in [*inspect.signature(function).parameters.values()][2:]:
        annotation, flag = parameter.annotation, f"--{parameter.name.replace('_', '-')}"
        if annotation is bool:
            action = argparse.BooleanOptionalAction
            command.add_argument(flag, action=action, default=parameter.default)
            continue
        if annotation is Pace:
            command.add_argument(
                "--every", type=duration, help="keep running at this interval"
            )
            command.add_argument("--files-per-batch", type=int, metavar="N")
            continue
        value_type = next(
            (arg for arg in get_args(annotation) if arg is not NoneType), annotation
        )
        converter = {datetime: instant, timedelta: duration}.get(value_type, value_type)
        is_list = get_origin(annotation) is Sequence
        display_default = (
            " ".join(map(str, parameter.default)) if is_list else parameter.default
        )
        command.add_argument(
            flag,
            type=converter,
            nargs="+" if is_list else None,
            default=parameter.default,
            metavar=converter.__name__.upper(),
            help=None if display_default is None else f"default: {display_default}",
        )
