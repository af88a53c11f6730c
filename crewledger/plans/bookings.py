"""Booked hours by user, role, client and department.

Bookings are the largest table and are heavily skewed towards one placeholder account, so plans
pre-aggregate them per user before any join or window where possible. Rows are not deduplicated:
duplicates and re-sent corrections are all counted.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from crewledger.functions.dates import truncate_to_month
from crewledger.functions.numbers import percent, safe_divide, total
from crewledger.functions.text import email_key, employee_key, label, null_to_unknown
from crewledger.operators.asof import change_pages, prior_change
from crewledger.operators.intervals import (
    coverage_at,
    build_interval_pages,
    best_interval,
)
from crewledger.operators.joins import filter_by_keys, lookup_join
from crewledger.operators.months import MonthWindow
from crewledger.operators.pages import Pages
from crewledger.operators.ranking import rank_and_total
from crewledger.operators.skew import compute_salts
from crewledger.plans.org import build_assignment_intervals
from crewledger.plans.salaries import (
    EFFECTIVE_DATE,
    EMAIL_KEY,
    EMPLOYEE_KEY,
    is_yearly_dollars,
    salary_rows,
)
from crewledger.plans.staff import filter_leaders, materialize_leaders
from crewledger.rules import PAID_HOURS_PER_YEAR, STAFF_RULES, StaffRules
from crewledger.sources.workspace import materialize


def with_users(
    df: DataFrame,
    users: DataFrame,
    how: str = "inner",
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join ``df`` to ``users`` on ``user_id``.

    Args:
        salts: The result of ``compute_user_salts``. Not needed if ``df`` is aggregated per user.
    """
    return lookup_join(
        df, users.withColumnRenamed("id", "user_id"), ["user_id"], how, salts=salts
    )


def compute_user_salts(df: DataFrame) -> dict[int, int]:
    """Compute salt counts for the users with the most rows."""
    return compute_salts(df, ["user_id"])


def with_histories(
    bookings: DataFrame,
    users: DataFrame,
    histories: Sequence[Pages],
    how: str = "inner",
) -> DataFrame:
    """Join each booking to its user's history pages for the booking date.

    Pages are joined to users first, so bookings are shuffled only once, on user ID, regardless of
    the number of histories or which user columns they use as join keys.
    """
    for history in histories:
        users = history.attach_whole(users)
    joined_df = with_users(bookings, users, how, salts=compute_user_salts(bookings))
    for history in histories:
        joined_df = history.attach_numbered(joined_df, "booking_date")
    return joined_df


def aggregate_bookings_by_user_month(
    bookings: DataFrame, window: MonthWindow | None = None
) -> DataFrame:
    """Count rows and sum booked, incurred and scheduled hours per user-month (batch or stream)."""
    in_period = (
        window.contains("booking_date") if window else col("booking_date").isNotNull()
    )
    return (
        bookings.filter(col("user_id").isNotNull() & in_period)
        .groupBy("user_id", truncate_to_month("booking_date").alias("month"))
        .agg(
            count("*").alias("booking_rows"),
            total("total_hours").alias("booked_hours"),
            total("incurred_hours").alias("incurred_hours"),
            total("scheduled_hours").alias("scheduled_hours"),
        )
    )


def enriched_bookings(
    bookings: DataFrame,
    users: DataFrame,
    snapshot: DataFrame | None,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Return leaders' bookings enriched with user details and org units (batch or stream)."""
    return with_users(
        bookings,
        materialize_leaders(users, snapshot, rules),
        salts=compute_user_salts(bookings),
    )


def find_booked_leaders(
    bookings: DataFrame, users: DataFrame, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Return the leaders with at least one booking."""
    booked_ids_df = bookings.select(col("user_id").alias("id"))
    return filter_by_keys(
        filter_leaders(users, rules.roles), booked_ids_df, ["id"]
    ).select(
        "id",
        "first_name",
        "last_name",
        "role",
        "discipline",
        "location",
        "email",
        "hire_date",
    )


def summarize_role_activity(
    bookings: DataFrame, users: DataFrame, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Count users with bookings, booking records and records per user for each leadership role."""
    return (
        with_users(
            bookings.groupBy("user_id").count(), filter_leaders(users, rules.roles)
        )
        .groupBy("role")
        .agg(count("*").alias("users"), F.sum("count").alias("records"))
        .withColumn("records_per_user", safe_divide("records", "users"))
    )


def planning_accuracy(
    bookings: DataFrame, users: DataFrame, as_of: date, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Compare past scheduled and incurred hours by role and month. Errors net out only per user."""
    monthly_df = aggregate_bookings_by_user_month(
        bookings.filter(col("booking_date") < as_of)
    )
    scheduled = col("scheduled_hours")
    incurred = col("incurred_hours")
    return (
        with_users(monthly_df, filter_leaders(users, rules.roles))
        .groupBy("role", "month")
        .agg(
            count("*").alias("users"),
            total(scheduled).alias("scheduled_hours"),
            total(incurred).alias("incurred_hours"),
            total(F.abs(scheduled - incurred)).alias("absolute_error_hours"),
        )
        .withColumn(
            "error_pct", when(incurred > 0, percent("absolute_error_hours", incurred))
        )
    )


def leader_client_drilldown(
    bookings: DataFrame,
    users: DataFrame,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Sum each leader's positive hours in the window by month and client, with shares and ranks."""
    booked_df = bookings.filter(
        window.contains("booking_date") & (col("total_hours") > 0)
    )
    client_hours_df = (
        with_users(
            booked_df,
            filter_leaders(users, rules.roles),
            "left_semi",
            salts=compute_user_salts(booked_df),
        )
        .groupBy(
            "user_id",
            truncate_to_month("booking_date").alias("month"),
            null_to_unknown("client").alias("client"),
        )
        .agg(
            total("total_hours").alias("booked_hours"),
            count_distinct("project_code").alias("projects"),
        )
    )
    materialized_df = materialize(client_hours_df, "client-hours")
    return rank_and_total(materialized_df, ["user_id", "month"], "booked_hours").select(
        *client_hours_df.columns,
        percent("booked_hours", "group_total").alias("share_pct"),
        col("rank").alias("client_rank"),
    )


def client_phase_month(bookings: DataFrame) -> DataFrame:
    """Total rows and hours by month, client and phase. Fill empty labels, which CSV would lose."""
    labels = [
        null_to_unknown(when(col(name) != "", col(name))).alias(name)
        for name in ("client", "phase_name")
    ]
    return (
        bookings.filter(col("booking_date").isNotNull())
        .groupBy(truncate_to_month("booking_date").alias("month"), *labels)
        .agg(
            count("*").alias("booking_rows"), total("total_hours").alias("booked_hours")
        )
    )


def hours_by_department_as_of(
    bookings: DataFrame, users: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Aggregate hours by month and each user's department as of the booking date."""
    dated_df = bookings.filter(col("booking_date").isNotNull())
    email_keys_df = users.select("id", email_key("email").alias(EMAIL_KEY))
    department_pages = build_interval_pages(
        build_assignment_intervals(assignments, "department"),
        [EMAIL_KEY],
        "departments",
    )
    return (
        with_histories(dated_df, email_keys_df, [department_pages], "left")
        .withColumn(
            "unit",
            best_interval(coverage_at("departments", "booking_date"))["org_unit"],
        )
        .groupBy(
            truncate_to_month("booking_date").alias("month"),
            label("unit").alias("department"),
        )
        .agg(
            count("*").alias("booking_rows"),
            count_distinct("user_id").alias("users"),
            total("total_hours").alias("booked_hours"),
        )
    )


def client_labor_cost(
    bookings: DataFrame, users: DataFrame, compensation: DataFrame
) -> DataFrame:
    """Compute the cost of incurred hours by client and month, using salary as of the booking date.

    Hours whose as-of salary record is not an annual dollar amount are reported as unpriced.
    """
    hours = col("incurred_hours")
    salary = col("salary")
    incurred_df = bookings.filter(col("booking_date").isNotNull() & (hours > 0))
    employee_keys_df = users.select(
        "id", employee_key("employee_number").alias(EMPLOYEE_KEY)
    )
    rates_df = salary_rows(compensation).select(
        EMPLOYEE_KEY,
        col(EFFECTIVE_DATE).alias("day"),
        "row_id",
        when(is_yearly_dollars(), salary).alias("salary"),
    )
    return (
        with_histories(
            incurred_df,
            employee_keys_df,
            [change_pages(rates_df, [EMPLOYEE_KEY], "rates")],
            "left",
        )
        .withColumn("salary", prior_change("rates", "booking_date")["salary"])
        .groupBy("client", truncate_to_month("booking_date").alias("month"))
        .agg(
            total(when(salary.isNotNull(), hours)).alias("priced_hours"),
            total(when(salary.isNull(), hours)).alias("unpriced_hours"),
            (total(hours * salary, "double") / PAID_HOURS_PER_YEAR).alias("cost_usd"),
        )
    )
