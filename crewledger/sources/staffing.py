"""Readers for inputs that depend on a firm's ``StaffRules``: leave dates and calendars."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.casts import replace_null_markers
from crewledger.functions.dates import ISO, DateFormat, date_format
from crewledger.operators.headers import coerce_dates
from crewledger.rules import STAFF_RULES, StaffRules
from crewledger.session import run_concurrently
from crewledger.sources.conforming import stage_export
from crewledger.sources.schemas import TEXT_DATES, calendar_layout
from crewledger.sources.tables import read_raw_bound_table, read_bound_table, read_table

log = logging.getLogger(__name__)

HOURS_COLUMNS = ("month", "net_working_hours")


def date_formats(rules: StaffRules) -> list[DateFormat]:
    """Return the date formats used by the firm's exports, always including ISO."""
    return list(dict.fromkeys([*map(date_format, rules.date_formats), ISO]))


def parse_leave_dates(leave: DataFrame, rules: StaffRules) -> DataFrame:
    """Parse the leave date columns. Values matching none of the firm's formats become null."""
    return coerce_dates(leave, TEXT_DATES["leave_records"], date_formats(rules))


def read_sources(
    spark: SparkSession, data_dir: str, rules: StaffRules, *names: str
) -> list[DataFrame]:
    """Return the named source tables in order, parsing dates with the firm's formats."""

    def read_source(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name, formats=date_formats(rules))
        return parse_leave_dates(df, rules) if name in TEXT_DATES else df

    return run_concurrently(spark, read_source, names)


def read_calendars(
    spark: SparkSession,
    data_dir: str,
    rules: StaffRules = STAFF_RULES,
    only: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Read the firm's working calendars by region, optionally selecting the columns in ``only``."""

    def read_calendar(binding: str) -> DataFrame:
        schema_name = calendar_layout(binding)
        options = {"only": only, "formats": date_formats(rules)}
        return read_bound_table(
            spark, data_dir, schema_name, binding, HOURS_COLUMNS, **options
        )

    return dict(
        zip(
            rules.calendars,
            run_concurrently(spark, read_calendar, rules.calendars.values()),
        )
    )


def read_export(
    spark: SparkSession,
    data_dir: str,
    source: str,
    binding: str,
    columns: Sequence[str],
    rules: StaffRules,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Stage a source's columns with ``stage_export``, logging record and unparseable date counts."""
    display_name = source if binding == source else f"{source} ({binding})"
    raw_df = replace_null_markers(
        read_raw_bound_table(spark, data_dir, binding), null_markers
    )
    staged_df, stats = stage_export(
        raw_df, source, columns, date_formats(rules), display_name
    )
    log.info("%s: %d records read", display_name, stats.records)
    for column, count in stats.unreadable_dates.items():
        level = logging.WARNING if count else logging.INFO
        log.log(level, "%s: %d unreadable dates in %s", display_name, count, column)
    return staged_df
