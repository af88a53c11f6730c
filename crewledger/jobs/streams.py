"""Streaming jobs that incrementally update a table from files added since the last run.

``data_dir`` holds the static tables. Use the same ``output`` on every run: it holds both the
target table and the checkpoint.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.months import months_forward
from crewledger.plans.calendars import get_working_hours
from crewledger.rules import DEFAULT_AS_OF, PAY_RULES, STAFF_RULES, PayRules, StaffRules
from crewledger.sources.filesystem import join_path
from crewledger.sources.schemas import BOOKING_VERSION, schema_of
from crewledger.sources.staffing import read_calendars, parse_leave_dates
from crewledger.sources.tables import read_table, read_tables
from crewledger.streaming import bookings, people
from crewledger.streaming.runner import FileStreamSource

# Required columns: input files without them would produce incorrect results.
_BOOKING_COLUMNS = ("user_id", "booking_date", "total_hours")
_VERSIONED_BOOKING_COLUMNS = (*BOOKING_VERSION, *_BOOKING_COLUMNS)
_TITLE_CHANGE_COLUMNS = ("row_id", "employee_number", "title", "title_change_date")
_LEAVE_COLUMNS = ("full_name", "start_date", "departure_date", "used", "scheduled")


def stream_booked_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Update booked hours per person and month from new booking files."""
    stream_df = arrivals.read(spark, data_dir, "bookings", _BOOKING_COLUMNS)
    return bookings.refresh_booked_hours(stream_df, join_path(output, "booked_hours"))


def stream_corrected_hours(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Update hours per person and month, retracting superseded versions of re-sent bookings."""
    stream_df = arrivals.read(spark, data_dir, "bookings", _VERSIONED_BOOKING_COLUMNS)
    return bookings.refresh_corrected_hours(
        stream_df, join_path(output, "corrected_hours")
    )


def stream_over_allocation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Raise and clear over-allocation warnings for leaders as bookings arrive."""
    stream_df = arrivals.read(spark, data_dir, "bookings", _BOOKING_COLUMNS)
    users_df = read_table(spark, data_dir, "staff_users")
    working_hours_df = get_working_hours(read_calendars(spark, data_dir, rules))
    target_path = join_path(output, "over_allocation")
    return bookings.refresh_over_allocation(
        stream_df, users_df, working_hours_df, target_path, rules
    )


def stream_enriched_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Enrich leaders' new bookings with role and current org units and append them to a table."""
    stream_df = arrivals.read(
        spark, data_dir, "bookings", (*_VERSIONED_BOOKING_COLUMNS, "client")
    )
    users_df, snapshot_df = read_tables(spark, data_dir, "staff_users", "org_snapshot")
    target_path = join_path(output, "enriched_bookings.parquet")
    return bookings.refresh_enriched_bookings(
        stream_df, users_df, snapshot_df, target_path, rules
    )


def stream_org_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Update the current org units for each email from new snapshot rows."""
    stream_df = arrivals.read(
        spark, data_dir, "org_snapshot", schema_of("org_snapshot").names
    )
    return people.refresh_org_units(stream_df, join_path(output, "current_org_units"))


def stream_title_override(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Update the titles on salary rows from new title changes, including backdated ones."""
    stream_df = arrivals.read(spark, data_dir, "title_history", _TITLE_CHANGE_COLUMNS)
    comp_df = read_table(spark, data_dir, "comp_history")
    return people.refresh_titles(
        comp_df, stream_df, join_path(output, "resolved_titles"), rules
    )


def stream_leave_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    arrivals: FileStreamSource = FileStreamSource(),
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Update leave days per person and planning month from new leave batches.

    Each planning window has its own table, ``leave_totals_<YYYYMM>``, built on its first run.
    """
    stream_df = parse_leave_dates(
        arrivals.read(spark, data_dir, "leave_records", _LEAVE_COLUMNS), rules
    )
    target_path = join_path(output, f"leave_totals_{as_of:%Y%m}")
    return people.refresh_leave_totals(stream_df, months_forward(as_of), target_path)
