"""Jobs that build the capacity dashboard tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from crewledger.operators.months import months_forward
from crewledger.operators.unions import union_with_label
from crewledger.plans import calendars, capacity, opportunities
from crewledger.plans.capacity import BOARD_COLUMNS, AlertThresholds
from crewledger.rules import DEFAULT_AS_OF, STAFF_RULES, StaffRules
from crewledger.session import run_concurrently, create_small_dataframe
from crewledger.sources.schemas import calendar_layout, schema_of
from crewledger.sources.staffing import (
    HOURS_COLUMNS,
    date_formats,
    read_calendars,
    read_export,
    read_sources,
    parse_leave_dates,
)
from crewledger.sources.tables import (
    MissingTableError,
    publish,
    publish_all,
    read_or_empty,
    read_table,
)
from crewledger.sources.workspace import cleans_up

log = logging.getLogger(__name__)

# The capacity board can still be published if these sources are missing.
_OPTIONAL_SOURCES = ("leave_records", "opportunities")


@cleans_up
def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    thresholds: AlertThresholds = AlertThresholds(),
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Publish all capacity dashboard tables in one run and return their row counts.

    Bookings are scanned once, so all tables reflect the same snapshot. No table becomes current
    until all have been written.
    """
    bookings, users, hours = _read_capacity_inputs(spark, data_dir, rules)
    leave, sales = _read_leave_and_sales(spark, data_dir, rules, only={})
    inputs = (bookings, users, leave, sales, hours)
    tables = capacity.build_dashboard_tables(*inputs, as_of, thresholds, rules)
    published_tables = publish_all(spark, tables, output)
    row_counts = (df.agg(count("*").alias("row_count")) for df in published_tables)
    return union_with_label(dict(zip(tables, row_counts)), "table_name")


@cleans_up
def capacity_board(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Publish each leader's hours, utilization, leave and weighted sales for four months.

    If the leave or opportunities source is missing, the job logs a warning and still builds the
    board. It fails if either export exists but cannot be read without losing records or values.
    """
    leader_months = _build_leader_months(spark, data_dir, as_of, rules)
    leave, sales = _read_leave_and_sales(spark, data_dir, rules, only=BOARD_COLUMNS)
    board = capacity.capacity_board(leader_months, leave, sales, months_forward(as_of))
    return publish(board, output, "capacity_board")


@cleans_up
def capacity_from_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inputs: Mapping[str, str] | None = None,
    null_markers: Sequence[str] = (),
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Publish the capacity board directly from raw source system exports.

    Only the columns used by the board are required. Each export is parsed once and materialized,
    and its record count and unparseable dates are logged. A missing column, malformed file or
    lossy numeric cast fails the job before anything is published.

    Args:
        inputs: Location overrides for sources not stored under their own name in ``data_dir``.
        null_markers: Strings that represent null in the exports, such as ``NULL`` or ``N/A``.
    """
    source_specs = [
        (name, (inputs or {}).get(name, name), cols)
        for name, cols in BOARD_COLUMNS.items()
    ]
    calendar_specs = [
        (calendar_layout(name), name, HOURS_COLUMNS)
        for name in rules.calendars.values()
    ]

    def load_export(spec: tuple) -> DataFrame:
        try:
            return read_export(spark, data_dir, *spec, rules, null_markers)
        except MissingTableError as error:
            if (source := spec[0]) not in _OPTIONAL_SOURCES:
                raise
            log.warning("carrying on without %s: %s", source, error)
            return create_small_dataframe(spark, [], schema_of(source))

    bookings, users, leave, sales, *regional_calendars = run_concurrently(
        spark, load_export, source_specs + calendar_specs
    )
    hours = calendars.get_working_hours(dict(zip(rules.calendars, regional_calendars)))
    window = months_forward(as_of)
    leader_months = capacity.build_leader_months(bookings, users, hours, window, rules)
    return publish(
        capacity.capacity_board(leader_months, leave, sales, window),
        output,
        "capacity_board",
    )


def capacity_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Roll up leader capacity to team, region and firm level for each planning month."""
    return capacity.capacity_rollup(_build_leader_months(spark, data_dir, as_of, rules))


def capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    thresholds: AlertThresholds = AlertThresholds(),
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Build one alert table for over-allocation, upcoming leave and high-value opportunities."""
    bookings, users, hours = _read_capacity_inputs(spark, data_dir, rules)
    leave, sales = read_sources(
        spark, data_dir, rules, "leave_records", "opportunities"
    )
    leader_months = capacity.build_leader_months(
        bookings, users, hours, months_forward(as_of), rules
    )
    return capacity.capacity_alerts(
        leader_months, users, leave, sales, as_of, thresholds, rules
    )


def utilization_person_month(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Compute each user's monthly booked hours as a percentage of their region's working hours."""
    return capacity.utilization_person_month(
        *_read_capacity_inputs(spark, data_dir, rules), rules
    )


def utilization_rolling(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Compute each leader's utilization over a four-month window starting at each booked month."""
    return capacity.utilization_rolling(
        *_read_capacity_inputs(spark, data_dir, rules), rules=rules
    )


def utilization_net_of_leave(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Compute each leader's utilization against working hours net of leave."""
    tables = read_sources(
        spark, data_dir, rules, "bookings", "staff_users", "leave_records"
    )
    regional_calendars = calendars.normalize_calendars(
        read_calendars(spark, data_dir, rules)
    )
    leader_months = capacity.build_leader_months_with_leave(
        *tables, regional_calendars, months_forward(as_of), rules
    )
    return capacity.utilization_net_of_leave(leader_months)


def over_allocation_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_months: int = 2,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Find people whose booked hours exceeded their working hours in consecutive months."""
    inputs = _read_capacity_inputs(spark, data_dir, rules)
    return capacity.over_allocation_streaks(*inputs, min_months, rules)


def regional_supply_and_demand(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Compare leaders' available and overbooked hours with open weighted sales, per region."""
    leader_months = _build_leader_months(spark, data_dir, as_of, rules)
    (sales,) = read_sources(spark, data_dir, rules, "opportunities")
    return capacity.regional_supply_and_demand(
        leader_months, sales, months_forward(as_of)
    )


def weighted_opportunities(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute probability-weighted scheduled sales per planning month, by partner and by region."""
    sales = read_table(spark, data_dir, "opportunities")
    return opportunities.weighted_opportunities(sales, months_forward(as_of))


def calendars_normalized(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Union the regional working calendars into one typed table."""
    return calendars.normalize_calendars(read_calendars(spark, data_dir, rules))


def calendar_audit(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Recompute each month's working hours and flag discrepancies in the calendars."""
    return calendars.calendar_audit(read_calendars(spark, data_dir, rules), rules)


def office_calendar_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Report the office-to-calendar mapping to detect misspelled offices and missing months."""
    return capacity.office_calendar_coverage(
        _build_leader_months(spark, data_dir, as_of, rules), rules
    )


def _read_capacity_inputs(
    spark: SparkSession, data_dir: str, rules: StaffRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    bookings, users = read_sources(spark, data_dir, rules, "bookings", "staff_users")
    regional_calendars = read_calendars(spark, data_dir, rules, only=HOURS_COLUMNS)
    return bookings, users, calendars.get_working_hours(regional_calendars)


def _build_leader_months(
    spark: SparkSession, data_dir: str, as_of: date, rules: StaffRules
) -> DataFrame:
    inputs = _read_capacity_inputs(spark, data_dir, rules)
    return capacity.build_leader_months(*inputs, months_forward(as_of), rules)


def _read_leave_and_sales(
    spark: SparkSession, data_dir: str, rules: StaffRules, only: Mapping[str, tuple]
) -> tuple[DataFrame, DataFrame]:
    leave, sales = (
        read_or_empty(
            spark, data_dir, name, only=only.get(name), formats=date_formats(rules)
        )
        for name in _OPTIONAL_SOURCES
    )
    return parse_leave_dates(leave, rules), sales
