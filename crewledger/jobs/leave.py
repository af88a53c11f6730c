"""Leave jobs. If the user table is missing, leader summaries warn and include all employees."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.months import months_forward
from crewledger.operators.profiling import compute_checksum
from crewledger.plans import leave
from crewledger.rules import DEFAULT_AS_OF, DEFAULT_RUN_TIME, STAFF_RULES, StaffRules
from crewledger.sources.staffing import date_formats, read_sources
from crewledger.sources.tables import output_table, publish, read_if_present, read_table
from crewledger.sources.workspace import cleans_up

log = logging.getLogger(__name__)


@cleans_up
def leave_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Publish the leaders' used and scheduled leave, and log a summary by category."""
    leave_df, users_df = _read_leave_and_users(spark, data_dir, rules)
    detail_df = publish(
        leave.leave_detail(leave_df, users_df, rules), output, "leave_detail"
    )
    summary_df = leave.leave_by_category(detail_df).drop("days_used", "days_scheduled")
    for row in summary_df.collect():
        log.info("%s: %d records, starting from %s to %s", *row)
    return detail_df


def leave_by_category(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Aggregate the leaders' leave by category: record count, total days and start date range."""
    leave_df, users_df = _read_leave_and_users(spark, data_dir, rules)
    return leave.leave_by_category(leave.leave_detail(leave_df, users_df, rules))


def leave_summary_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Summarise leave per leader for the current month and the next three."""
    leave_df, users_df = _read_leave_and_users(spark, data_dir, rules)
    return leave.leave_summary(leave_df, users_df, months_forward(as_of), rules)


def leave_summary_trailing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Summarise leave per leader for the trailing four months of available data."""
    leave_df, users_df = _read_leave_and_users(spark, data_dir, rules)
    salts = leave.compute_identifier_salts(leave_df)
    window = leave.get_trailing_window(leave_df, users_df, as_of, rules, salts)
    log.info("summarising leave from %s", window)
    return leave.leave_summary(leave_df, users_df, window, rules, salts)


def leave_months(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Explode the leaders' leave records into one row per overlapping planning month."""
    leave_df, users_df = _read_leave_and_users(spark, data_dir, rules)
    return leave.leave_months(leave_df, users_df, months_forward(as_of), rules)


def leave_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Sum the leaders' leave days and count the leaders on leave in each planning month."""
    leave_df, users_df = _read_leave_and_users(spark, data_dir, rules)
    return leave.leave_monthly_totals(leave_df, users_df, months_forward(as_of), rules)


def leave_prorated(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Prorate all employees' leave across months by calendar days."""
    return leave.leave_prorated(*read_sources(spark, data_dir, rules, "leave_records"))


def leave_calendar_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Count employees on leave for each day of the planning months, by office and category."""
    (leave_df,) = read_sources(spark, data_dir, rules, "leave_records")
    return leave.leave_calendar_daily(leave_df, months_forward(as_of))


def leave_match_audit(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Audit how leave records match leaders, flagging ambiguous names and conflicting matches."""
    leave_df, users_df = read_sources(
        spark, data_dir, rules, "leave_records", "staff_users"
    )
    return leave.leave_match_audit(leave_df, users_df, rules)


def leave_name_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    names: int = 10,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Preview the first few names in the leave export that match a leader."""
    leave_df, users_df = read_sources(
        spark, data_dir, rules, "leave_records", "staff_users"
    )
    return leave.leave_name_preview(leave_df, users_df, names, rules)


def bookings_during_leave(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Find the days on which a leader has hours booked while on leave."""
    tables = read_sources(
        spark, data_dir, rules, "bookings", "staff_users", "leave_records"
    )
    return leave.bookings_during_leave(*tables, rules)


@cleans_up
def leave_append_versioned(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_id: int = 99,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append a batch to the leave table as a new version, idempotently per batch ID.

    The first run publishes ``leave_records`` as the initial version. Older versions stay readable.

    Raises:
        ValueError: Different rows were already appended under this batch ID.
    """
    table = output_table(spark, output, "leave_records")
    additions_df = read_table(spark, data_dir, "leave_additions")
    if table.latest() is None:
        table.publish(read_table(spark, data_dir, "leave_records"), label="original")

    label = f"batch-{batch_id}"
    metadata = {"checksum": compute_checksum(additions_df)}
    if existing_version := table.find(label):
        if existing_version.notes != metadata:
            raise ValueError(
                f"batch {batch_id} of {table.path} holds other rows; use a new id"
            )
        log.warning(
            "batch %d is already in %s; nothing was added", batch_id, table.path
        )
        return table.read()

    existing_df = table.read()
    batch_df = leave.add_batch_metadata(additions_df, existing_df, batch_id, run_time)
    table.publish(batch_df, mode="append", label=label, inspect=lambda _: metadata)

    counts_by_month = dict(leave.count_records_by_start_month(additions_df).collect())
    original = existing_df.count()
    added = sum(counts_by_month.values())
    log.info(
        "%d original rows and %d added rows make %d", original, added, original + added
    )
    for month in sorted(counts_by_month, key=str):
        log.info(
            "%d added rows start in %s",
            counts_by_month[month],
            month or "no readable month",
        )
    return table.read()


def _read_leave_and_users(
    spark: SparkSession, data_dir: str, rules: StaffRules
) -> tuple[DataFrame, DataFrame | None]:
    (leave_df,) = read_sources(spark, data_dir, rules, "leave_records")
    return leave_df, read_if_present(
        spark, data_dir, "staff_users", formats=date_formats(rules)
    )
