"""Jobs that analyze booked hours."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.months import months_forward
from crewledger.operators.profiling import profile_measures
from crewledger.operators.skew import compute_salts
from crewledger.plans import bookings, estimates, restatements, staff
from crewledger.rules import DEFAULT_AS_OF, STAFF_RULES, StaffRules
from crewledger.sources.schemas import BOOKING_VERSION
from crewledger.sources.staffing import read_sources
from crewledger.sources.tables import read_if_present, read_table, read_tables
from crewledger.sources.workspace import materialize

log = logging.getLogger(__name__)


def enriched_bookings(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """List the leaders' bookings with current org units, and report those without a department."""
    bookings_df, users = _read_bookings_and_users(spark, data_dir, rules)
    leaders = staff.materialize_leaders(
        users, read_if_present(spark, data_dir, "org_snapshot"), rules
    )
    counts_by_user = materialize(
        bookings_df.groupBy("user_id").count(), "bookings-per-user"
    )
    counts = staff.check_enrichment(
        bookings.with_users(counts_by_user, leaders), "count", rules
    )
    log.info("%d bookings, %d of them without a department", *counts)
    salts = compute_salts(counts_by_user, ["user_id"], counts_by_user["count"])
    return bookings.with_users(bookings_df, leaders, salts=salts)


def booking_restatements(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how late entries and corrections changed each person's hours in closed months."""
    versions = read_table(spark, data_dir, "bookings", required=BOOKING_VERSION)
    return restatements.booking_restatements(versions, as_of)


def booked_person_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked, worked and planned hours by user and month."""
    return bookings.aggregate_bookings_by_user_month(
        read_table(spark, data_dir, "bookings")
    )


def booked_leaders(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """List the leaders who have at least one booking."""
    return bookings.find_booked_leaders(
        *_read_bookings_and_users(spark, data_dir, rules), rules
    )


def role_activity(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Count users, booking records and records per user for each leadership role."""
    return bookings.summarize_role_activity(
        *_read_bookings_and_users(spark, data_dir, rules), rules
    )


def hours_profile(
    spark: SparkSession, data_dir: str, *, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Compute counts and totals for each hours column in leaders' bookings."""
    bookings_df, users = _read_bookings_and_users(spark, data_dir, rules)
    leader_ids = staff.filter_leaders(users, rules.roles).select("id").toDF("user_id")
    return profile_measures(bookings_df, "hours", among=leader_ids)


def planning_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Measure the deviation between planned and worked hours, per role and past month."""
    tables = _read_bookings_and_users(spark, data_dir, rules)
    return bookings.planning_accuracy(*tables, as_of, rules)


def leader_client_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Break down each leader's bookings by planning month and client, with shares and ranks."""
    tables = _read_bookings_and_users(spark, data_dir, rules)
    return bookings.leader_client_drilldown(*tables, months_forward(as_of), rules)


def hours_by_department_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute booked hours to each person's department as of the booking date."""
    tables = read_tables(spark, data_dir, "bookings", "staff_users", "org_assignments")
    return bookings.hours_by_department_as_of(*tables)


def client_labor_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute labor cost per client and month using the salary effective on each day worked."""
    tables = read_tables(spark, data_dir, "bookings", "staff_users", "comp_history")
    return bookings.client_labor_cost(*tables)


def approx_staff_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of staff booked per client, monthly and over four months."""
    return estimates.approx_staff_per_client(read_table(spark, data_dir, "bookings"))


def approx_frequent_booking_keys(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent users, clients and projects in bookings, with approximate counts."""
    bookings_df = read_table(spark, data_dir, "bookings")
    return estimates.approx_frequent_booking_keys(bookings_df, min_share)


def _read_bookings_and_users(
    spark: SparkSession, data_dir: str, rules: StaffRules
) -> list[DataFrame]:
    return read_sources(spark, data_dir, rules, "bookings", "staff_users")
