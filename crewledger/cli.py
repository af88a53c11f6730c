"""Command-line interface. Each job is a subcommand with its keyword-only parameters as options."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from crewledger.functions.dates import utc_now
from crewledger.jobs import get_all_jobs
from crewledger.rules import RulesError
from crewledger.session import build_session
from crewledger.sources.database import SettingsError
from crewledger.sources.exports import FORMATS, write_snapshot
from crewledger.sources.filesystem import join_path
from crewledger.sources.tables import CONTENT_ERRORS, MissingTableError, publish
from crewledger.sources.workspace import temporary_tables

log = logging.getLogger(__name__)


def comma_list(text: str) -> tuple[str, ...]:
    """Parse a comma-separated option into its trimmed, non-empty items."""
    return tuple(filter(None, map(str.strip, text.split(","))))


# Maps each option type to its parsing function and argparse metavar.
_ARG_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    Sequence: (comma_list, "A,B,..."),
    Mapping: (json.loads, "JSON"),
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
}

# These options must change between runs, so a default would be unsafe.
_REQUIRED_OPTIONS = {"batch_id", "left_before"}

_USER_ERRORS = (
    *CONTENT_ERRORS,
    MissingTableError,
    RulesError,
    SettingsError,
    FileExistsError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``as_of`` and ``run_time`` default to now."""
    now = utc_now()
    time_defaults = {"as_of": now.date(), "run_time": now}
    parser = argparse.ArgumentParser(
        prog="crewledger", description="Workforce analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input", required=True, help="a folder, or catalog:<schema>"
        )
        params = _get_keyword_parameters(job)
        subparser.add_argument(
            "--output",
            required="output" in params,
            help="the folder to store results in",
        )
        subparser.add_argument(
            "--export", choices=FORMATS, help="also export the result, dated"
        )
        for key, param in params.items():
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            elif key != "output":
                _add_option(
                    subparser,
                    key,
                    param.annotation,
                    time_defaults.get(key, param.default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show its first rows. The exit code is 2 for invalid options or input."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if options["export"] and not options["output"]:
        parser.error("--export needs --output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)

    name = options["job"]
    job = get_all_jobs()[name]
    spark = build_session(name)
    with temporary_tables(spark):
        try:
            job_kwargs = _build_job_kwargs(job, options)
            result = job(spark, options["input"], **job_kwargs)
        except _USER_ERRORS as error:
            log.error("%s", error)
            return 2
        if options["output"] and "output" not in job_kwargs:
            result = publish(result, options["output"], name)
        if options["export"] and not options.get("dry_run"):
            export_dir = join_path(options["output"], "exports")
            run_time = options.get("run_time")
            write_snapshot(
                result, export_dir, name, run_time or utc_now(), options["export"]
            )
        result.show(truncate=200)
    return 0


def _get_keyword_parameters(
    job: Callable[..., DataFrame],
) -> dict[str, inspect.Parameter]:
    params = inspect.signature(job).parameters.items()
    return {name: param for name, param in params if param.kind is param.KEYWORD_ONLY}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = "--" + name.replace("_", "-")
    option_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    parse_fn, metavar = _ARG_PARSERS[get_origin(option_type) or option_type]
    if name in _REQUIRED_OPTIONS:
        parser.add_argument(flag, type=parse_fn, required=True, metavar=metavar)
        return
    parser.add_argument(
        flag, type=parse_fn, default=default, metavar=metavar, help="(%(default)s)"
    )


def _build_job_kwargs(
    job: Callable[..., DataFrame], options: Mapping[str, Any]
) -> dict[str, Any]:
    def resolve(name: str, default: Any) -> Any:
        if not dataclasses.is_dataclass(default):
            return options[name]
        overrides = {
            field.name: options[field.name] for field in dataclasses.fields(default)
        }
        return dataclasses.replace(default, **overrides)

    return {
        name: resolve(name, param.default)
        for name, param in _get_keyword_parameters(job).items()
    }
