"""Jobs that profile, validate and audit the source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size

from crewledger.operators.profiling import profile_columns, summarize_table
from crewledger.operators.ranking import top_values
from crewledger.operators.unions import union_with_label
from crewledger.plans import quality
from crewledger.rules import DEFAULT_AS_OF, STAFF_RULES, StaffRules
from crewledger.session import run_concurrently
from crewledger.sources.conforming import find_cast_failures
from crewledger.sources.schemas import BOOKING_VERSION, SCHEMAS
from crewledger.sources.staffing import date_formats, read_sources
from crewledger.sources.tables import (
    MissingTableError,
    list_tables,
    publish,
    publish_all,
    read_as_stored,
    read_table,
    read_tables,
)
from crewledger.sources.workspace import cleans_up

PROFILED_TABLES = (
    "bookings",
    "staff_users",
    "leave_records",
    "opportunities",
    "comp_history",
)

# Each table's business key columns (expected to be unique) and its date column.
BUSINESS_KEYS = {
    "bookings": (["booking_id"], "booking_date"),
    "staff_users": (["email"], "hire_date"),
    "comp_history": (["employee_number", "salary_start_date"], "salary_start_date"),
    "title_history": (["employee_number", "title_change_date"], "title_change_date"),
    "org_assignments": (
        ["email", "org_type", "assignment_start_date"],
        "assignment_start_date",
    ),
    "opportunities": (["engagement_name", "schedule_month"], "schedule_month"),
}


def column_quality_report(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Count the null, blank, whitespace-padded and distinct values in every column."""
    profiles = (
        profile_columns(read_as_stored(spark, data_dir, name)) for name in tables
    )
    return union_with_label(dict(zip(tables, profiles)), "table_name")


def unreadable_cells(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """List all source values that would fail a load or be parsed as a null date."""
    names = [name for name in list_tables(spark, data_dir) if name in SCHEMAS]
    if not names:
        raise MissingTableError(f"there is no source table in {data_dir}")

    def check_casts(name: str) -> DataFrame:
        return find_cast_failures(
            read_as_stored(spark, data_dir, name), name, date_formats(rules)
        )

    return union_with_label(
        dict(zip(names, run_concurrently(spark, check_casts, names))), "table_name"
    )


def table_key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each source's row count, date range, and missing and duplicate key counts."""
    tables = zip(BUSINESS_KEYS, read_tables(spark, data_dir, *BUSINESS_KEYS))
    summaries = {name: summarize_table(df, *BUSINESS_KEYS[name]) for name, df in tables}
    return union_with_label(summaries, "table_name")


def top_roles_and_leave_types(
    spark: SparkSession, data_dir: str, *, roles: int = 20, leave_types: int = 10
) -> DataFrame:
    """List the most frequent user roles and leave types in the raw exports."""
    users_df, leave_df = read_tables(spark, data_dir, "staff_users", "leave_records")
    top_values_by_field = {
        "role": top_values(users_df, "role", roles),
        "leave_type": top_values(leave_df, "type", leave_types),
    }
    return union_with_label(top_values_by_field, "field")


def unexpected_values(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Find the roles, leave types and org types that the jobs would silently drop or default."""
    tables = read_sources(
        spark, data_dir, rules, "staff_users", "leave_records", "org_assignments"
    )
    return quality.unexpected_values(*tables, rules)


def org_match_coverage(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Count the leaders and bookings that the org snapshot leaves without a department, and why."""
    tables = read_sources(
        spark, data_dir, rules, "bookings", "staff_users", "org_snapshot"
    )
    return quality.org_match_coverage(*tables, rules)


def stale_org_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose recorded department, division or office differs from the snapshot."""
    users_df, snapshot_df = read_tables(spark, data_dir, "staff_users", "org_snapshot")
    return quality.stale_org_attributes(users_df, snapshot_df)


def booking_anomalies(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag outliers in monthly booked hours relative to each employee's own baseline."""
    return quality.booking_anomalies(read_table(spark, data_dir, "bookings"), as_of)


@cleans_up
def comp_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split salary rows into ``comp_accepted`` and ``comp_quarantine``, and list each failure."""
    checked_df = quality.check_salaries(read_table(spark, data_dir, "comp_history"))
    is_valid = size("failed_rules") == 0
    tables = {
        "comp_accepted": checked_df.filter(is_valid).drop("failed_rules"),
        "comp_quarantine": checked_df.filter(~is_valid),
    }
    _, quarantine_df = publish_all(spark, tables, output)
    return quarantine_df.select("row_id", explode("failed_rules").alias("rule"))


@cleans_up
def booking_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Split bookings into ``bookings_staging`` and ``bookings_quarantine``, and count outcomes."""
    bookings_df = read_table(spark, data_dir, "bookings", required=BOOKING_VERSION)
    users_df = read_table(spark, data_dir, "staff_users")
    checked_df = quality.check_bookings(bookings_df, users_df, as_of)
    is_valid = col("outcome") == quality.ACCEPTED
    tables = {
        "bookings_staging": checked_df.filter(is_valid).drop("outcome"),
        "bookings_quarantine": checked_df.filter(~is_valid),
    }
    staging_df, quarantine_df = publish_all(spark, tables, output)
    published_df = quarantine_df.unionByName(
        staging_df.withColumn("outcome", lit(quality.ACCEPTED))
    )
    return quality.summarize_outcomes_by_load_month(published_df)


@cleans_up
def org_snapshot_audit_trail(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish an audit trail of each employee's org unit changes between snapshot rows."""
    audit_df = quality.org_snapshot_audit_trail(
        read_table(spark, data_dir, "org_snapshot")
    )
    return publish(audit_df, output, "org_snapshot_audit_trail")
