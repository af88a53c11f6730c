"""Validation rules and audits for the source tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from crewledger.functions.dates import truncate_to_month
from crewledger.functions.numbers import or_zero, total
from crewledger.functions.text import categorize, clean_email, is_blank, label
from crewledger.operators import profiling
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import with_previous_row
from crewledger.operators.skew import compute_salts
from crewledger.operators.unions import union_with_label
from crewledger.plans.bookings import aggregate_bookings_by_user_month, with_users
from crewledger.plans.org import normalize_org_type
from crewledger.plans.salaries import EFFECTIVE_DATE, EMPLOYEE_KEY, salary_rows
from crewledger.plans.staff import ORG_COLUMNS, current_org_units, filter_leaders
from crewledger.rules import HOURS_PER_DAY, LEAVE_CATEGORIES, STAFF_RULES, StaffRules
from crewledger.sources.workspace import materialize

ACCEPTED = "accepted"

# A booking covers about a week, so it cannot exceed the number of hours in a week.
MAX_BOOKING_HOURS = 168
BOOKING_HORIZON_MONTHS = 12

_SNAPSHOT_FIELDS = ("dept", "division", "office")


def check_salaries(comp: DataFrame) -> DataFrame:
    """Add ``failed_rules``, listing all the validation rules that each salary row fails."""
    salaries = salary_rows(comp)
    key_cols = [EMPLOYEE_KEY, EFFECTIVE_DATE]
    corrections = (
        salaries.groupBy(*key_cols)
        .agg(count("*").alias("versions"), F.max("row_id").alias("last_row_id"))
        .filter(col("versions") > 1)
    )
    rules = {
        "missing_number": is_blank("employee_number"),
        "missing_email": is_blank("work_email"),
        "undated": col(EFFECTIVE_DATE).isNull(),
        "starts_before_hire": col("salary_start_date") < col("start_date"),
        "reversed_period": col("salary_end_date") < col(EFFECTIVE_DATE),
        "bad_salary": or_zero("salary") <= 0,
        "missing_currency": is_blank("salary_currency"),
        "superseded": col("row_id") < col("last_row_id"),
    }
    failed_rules = profiling.failed_rules(rules).alias("failed_rules")
    corrected_days = materialize(corrections, "corrected-days")
    return lookup_join(salaries, corrected_days, key_cols).select(
        *comp.columns, failed_rules
    )


def check_bookings(bookings: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Add ``outcome`` to every booking row: the first rule that it fails, or ``accepted``.

    Full booking rows are joined only to the materialized list of unknown user IDs, which is
    normally small enough to broadcast regardless of the number of users.
    """
    booking_date = col("booking_date")
    total_hours = col("total_hours")
    rules = {
        "missing_user": col("user_id").isNull(),
        "unknown_user": col("is_unknown"),
        "missing_date": booking_date.isNull(),
        "far_future": booking_date > add_months(lit(as_of), BOOKING_HORIZON_MONTHS),
        "missing_hours": total_hours.isNull(),
        "negative_hours": least("incurred_hours", "scheduled_hours", total_hours) < 0,
        "excessive_hours": total_hours > MAX_BOOKING_HOURS,
    }
    unknown_ids = with_users(bookings.select("user_id").distinct(), users, "left_anti")
    unknown_users = materialize(
        unknown_ids.withColumn("is_unknown", lit(True)), "unknown-users"
    )
    return lookup_join(
        bookings, unknown_users, ["user_id"], salts=compute_salts(bookings, ["user_id"])
    ).select(
        *bookings.columns, profiling.first_failed_rule(rules, ACCEPTED).alias("outcome")
    )


def summarize_outcomes_by_load_month(checked: DataFrame) -> DataFrame:
    """Aggregate row counts and hours from ``check_bookings`` by load month and outcome."""
    return checked.groupBy(
        truncate_to_month("updated_at").alias("load_month"), "outcome"
    ).agg(count("*").alias("booking_rows"), total("total_hours").alias("total_hours"))


def booking_anomalies(
    bookings: DataFrame,
    as_of: date,
    min_months: int = 6,
    mad_multiplier: int = 4,
    min_hours: int = HOURS_PER_DAY,
) -> DataFrame:
    """Detect outliers in each user's past monthly hours using median absolute deviation (MAD).

    Medians are computed over one row per month, in hundredths of an hour. These are exact in
    floating point, so a month exactly on a threshold is classified correctly.
    """
    user_window = Window.partitionBy("user_id")
    booked = col("hundredths")
    median = col("median")
    mad = col("typical")
    abs_deviation = F.abs(booked - median)
    return (
        aggregate_bookings_by_user_month(bookings.filter(col("booking_date") < as_of))
        .withColumn("hundredths", (col("booked_hours") * 100).cast("double"))
        .withColumns(
            {
                "months": count("*").over(user_window),
                "median": F.median(booked).over(user_window),
            }
        )
        .filter(col("months") >= min_months)
        .withColumn("typical", F.median(abs_deviation).over(user_window))
        .filter(
            (abs_deviation > mad_multiplier * mad) & (abs_deviation > 100 * min_hours)
        )
        .select(
            "user_id",
            "month",
            "booked_hours",
            (median / 100).alias("median_hours"),
            (mad / 100).alias("typical_deviation"),
            when(booked > median, "high").otherwise("low").alias("direction"),
        )
    )


def unexpected_values(
    users: DataFrame,
    leave: DataFrame,
    assignments: DataFrame,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Return the roles, leave types and org types not listed in the rules, with row counts."""
    checks = {
        "role": (users, "role", col("role").isin(list(rules.roles))),
        "leave_type": (leave, "type", categorize("type", LEAVE_CATEGORIES).isNotNull()),
        "org_type": (assignments, "org_type", normalize_org_type().isNotNull()),
    }
    results = {
        field: profiling.find_unexpected_values(*check)
        for field, check in checks.items()
    }
    return union_with_label(results, "field")


def org_match_coverage(
    bookings: DataFrame,
    users: DataFrame,
    snapshot: DataFrame,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Count the leaders with no department in the org snapshot, and their bookings."""
    emails = (
        filter_leaders(users, rules.roles)
        .select("id", clean_email("email"))
        .toDF("user_id", "email")
    )
    matched = lookup_join(emails, current_org_units(snapshot), ["email"])
    no_email = is_blank("email")
    no_match = col("row_id").isNull()
    no_department = col("org_department").isNull()
    conditions = {
        "row_count": lit(True),
        "no_email": no_email,
        "no_snapshot_row": ~no_email & no_match,
        "null_department": ~no_match & no_department,
        "without_department": no_department,
    }

    def build_counts(dataset: str, weight: Column) -> Column:
        sums = [
            total(when(condition, weight), "long").alias(name)
            for name, condition in conditions.items()
        ]
        return struct(lit(dataset).alias("dataset"), *sums)

    datasets = array(
        build_counts("users", lit(1)), build_counts("bookings", col("count"))
    )
    return (
        lookup_join(matched, bookings.groupBy("user_id").count(), ["user_id"])
        .agg(datasets.alias("datasets"))
        .select(inline("datasets"))
    )


def stale_org_attributes(users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Count users whose time-booking org unit differs from the snapshot, per pair of values.

    Only users present in the snapshot are compared, ignoring case and leading or trailing spaces.
    """
    comparisons = array(
        *(
            struct(
                lit(stale_col).alias("field"),
                label(stale_col).alias("recorded_value"),
                label(current_col).alias("current_value"),
            )
            for stale_col, current_col in ORG_COLUMNS.items()
        )
    )
    cleaned_users = users.withColumn("email", clean_email("email"))
    return (
        lookup_join(cleaned_users, current_org_units(snapshot), ["email"], "inner")
        .select(inline(comparisons))
        .filter(col("recorded_value") != col("current_value"))
        .groupBy("field", "recorded_value", "current_value")
        .agg(count("*").alias("users"))
    )


def org_snapshot_audit_trail(snapshot: DataFrame) -> DataFrame:
    """Build a field-level change log by comparing consecutive snapshot rows for each email."""
    valid_rows = snapshot.withColumn("email", clean_email("work_email")).filter(
        col("email") != ""
    )
    previous = col("previous")
    fields = array(
        *(
            struct(
                lit(name).alias("field"),
                previous[name].alias("old_value"),
                col(name).alias("new_value"),
            )
            for name in _SNAPSHOT_FIELDS
        )
    )
    change_type = (
        when(previous.isNull(), "insert").otherwise("update").alias("change_type")
    )
    return (
        with_previous_row(valid_rows, ["email"], _SNAPSHOT_FIELDS)
        .select("row_id", "email", change_type, inline(fields))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("row_id", "field", "email", "change_type", "old_value", "new_value")
    )
