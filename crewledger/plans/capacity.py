"""Booked versus available hours, and the capacity dashboard tables.

``working_hours`` is the output of ``calendars.get_working_hours``, and a ``months`` DataFrame is
the output of ``build_leader_months``. Leave is reported alongside utilisation; only
``utilization_net_of_leave`` subtracts it.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    col,
    collate,
    count,
    count_if,
    get,
    greatest,
    grouping,
    lit,
    row_number,
    when,
)

from crewledger.functions.columns import is_true
from crewledger.functions.dates import month_number, truncate_to_month
from crewledger.functions.numbers import (
    TOTAL_TYPE,
    WEIGHTED_TOTAL_TYPE,
    or_zero,
    percent,
    total,
)
from crewledger.functions.text import WHITE_SPACE
from crewledger.operators.joins import filter_by_keys, lookup_join
from crewledger.operators.months import MonthWindow, months_forward
from crewledger.operators.unions import union_with_label, union_all
from crewledger.plans import opportunities as sales
from crewledger.plans.bookings import (
    aggregate_bookings_by_user_month,
    leader_client_drilldown,
)
from crewledger.plans.calendars import with_working_hours
from crewledger.plans.leave import (
    leave_calendar_daily,
    aggregate_leave_by_person_month,
    filter_taken_leave,
    with_leave_hours,
)
from crewledger.plans.staff import filter_leaders, with_person_join_keys
from crewledger.rules import PLANNING_MONTHS, STAFF_RULES, StaffRules
from crewledger.session import create_small_dataframe
from crewledger.sources.workspace import materialize

# The only source columns read by ``build_leader_months`` and ``capacity_board``.
BOARD_COLUMNS = {
    "bookings": ("user_id", "booking_date", "total_hours"),
    "staff_users": ("id", "first_name", "last_name", "role", "location"),
    "leave_records": ("full_name", "start_date", "departure_date", "used", "scheduled"),
    "opportunities": (
        "primary_partner",
        "probability",
        "schedule_month",
        "schedule_amount",
    ),
}

_DASHBOARD_COLUMNS = (
    "user_id",
    "booking_date",
    "client",
    "project_code",
    "total_hours",
)


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds that trigger capacity alerts.

    Attributes:
        utilization_pct: Utilisation percentage above which a month is over-allocated.
        leave_notice_days: Leave that starts within this many days is upcoming.
        opportunity_amount: Minimum weighted amount within the window for an open engagement to
            count as high-value.
    """

    utilization_pct: int = 100
    leave_notice_days: int = 14
    opportunity_amount: int = 150_000


def utilization_pct() -> Column:
    """Return booked hours as a percentage of available hours, or null if those are null or 0."""
    return percent("booked_hours", "available_hours").alias("utilization_pct")


def is_over_allocated(limit_pct: int = 100) -> Column:
    """Return true if a month has working hours and its utilisation exceeds ``limit_pct``."""
    available = col("available_hours").cast("long")
    return (available > 0) & (col("booked_hours") * 100 > available * limit_pct)


def excess_hours() -> Column:
    """Return booked hours minus available hours."""
    return (col("booked_hours") - col("available_hours")).cast(TOTAL_TYPE)


def with_capacity(
    person_months: DataFrame,
    users: DataFrame,
    working_hours: DataFrame,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Filter person-months to the given users and add their region and available hours."""
    regions = with_person_join_keys(users, rules).select("user_id", "region")
    return with_working_hours(
        lookup_join(person_months, regions, ["user_id"], "inner"), working_hours
    )


def build_leader_months(
    bookings: DataFrame,
    users: DataFrame,
    working_hours: DataFrame,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Return booked and available hours per leader and window month, including unbooked months."""
    monthly_bookings = (
        bookings.filter(window.contains("booking_date"))
        .groupBy("user_id", truncate_to_month("booking_date").alias("month"))
        .agg(total("total_hours").alias("booked_hours"))
    )
    leaders = with_person_join_keys(filter_leaders(users, rules.roles), rules)
    months = lookup_join(window.repeat(leaders), monthly_bookings, ["user_id", "month"])
    return with_working_hours(
        months.withColumn("booked_hours", or_zero("booked_hours")), working_hours
    )


def utilization_person_month(
    bookings: DataFrame,
    users: DataFrame,
    working_hours: DataFrame,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Compute each user's utilisation for every month in which they have a booking."""
    return with_capacity(
        aggregate_bookings_by_user_month(bookings), users, working_hours, rules
    ).select(
        "user_id",
        "month",
        "region",
        "booked_hours",
        "available_hours",
        utilization_pct(),
    )


def utilization_rolling(
    bookings: DataFrame,
    users: DataFrame,
    working_hours: DataFrame,
    months: int = PLANNING_MONTHS,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Compute each leader's rolling utilisation over ``months`` months from each booked month.

    Available hours are null unless the calendar defines hours for every month in the frame.
    """
    forward_window = Window.orderBy(month_number("month")).rangeBetween(0, months - 1)
    region_window = forward_window.partitionBy("region")
    is_complete = count("available_hours").over(region_window) == months
    rolling_hours = working_hours.withColumn(
        "available_hours",
        when(is_complete, F.sum("available_hours").over(region_window)),
    )
    rolling_booked = aggregate_bookings_by_user_month(bookings).withColumn(
        "booked_hours",
        F.sum("booked_hours")
        .over(forward_window.partitionBy("user_id"))
        .cast(TOTAL_TYPE),
    )
    return with_capacity(
        rolling_booked, filter_leaders(users, rules.roles), rolling_hours, rules
    ).select("user_id", "month", "booked_hours", "available_hours", utilization_pct())


def build_leader_months_with_leave(
    bookings: DataFrame,
    users: DataFrame,
    leave: DataFrame,
    calendars: DataFrame,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Build leader-months with ``leave_hours``, using calendars from ``normalize_calendars``."""
    working_hours = calendars.select(
        "region", "month", col("net_working_hours").alias("available_hours")
    )
    months = build_leader_months(bookings, users, working_hours, window, rules)
    return with_leave_hours(months, leave, users, calendars, window, rules)


def utilization_net_of_leave(months: DataFrame) -> DataFrame:
    """Compute utilisation of the hours left after leave, from ``build_leader_months_with_leave``."""
    remaining_hours = col("available_hours") - col("leave_hours")
    net_hours = when(remaining_hours < 0, 0).otherwise(remaining_hours).cast(TOTAL_TYPE)
    return months.withColumn("available_hours", net_hours).select(
        "user_id",
        "month",
        "leave_hours",
        "available_hours",
        "booked_hours",
        utilization_pct(),
    )


def over_allocation_streaks(
    bookings: DataFrame,
    users: DataFrame,
    working_hours: DataFrame,
    min_months: int = 2,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Find each user's streaks of at least ``min_months`` consecutive over-allocated months."""
    # Gaps and islands: month number minus row number is constant across consecutive months.
    user_window = Window.partitionBy("user_id").orderBy("month")
    streak_id = month_number("month") - row_number().over(user_window)
    return (
        with_capacity(
            aggregate_bookings_by_user_month(bookings), users, working_hours, rules
        )
        .filter(is_over_allocated())
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            total(excess_hours()).alias("excess_hours"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def capacity_board(
    months: DataFrame, leave: DataFrame, opportunities: DataFrame, window: MonthWindow
) -> DataFrame:
    """Return hours, utilisation, leave and weighted opportunities per leader and month.

    Leave and opportunities are joined by name, so leaders who share a name each get its full totals.
    """
    join_keys = ["full_name", "month"]
    weighted_amounts = (
        sales.filter_scheduled_in_window(opportunities, window)
        .groupBy(col("primary_partner").alias("full_name"), "month")
        .agg(sales.weighted_total().alias("weighted_amount"))
    )
    totals_by_name = aggregate_leave_by_person_month(leave, window).join(
        weighted_amounts, join_keys, "full"
    )
    return lookup_join(months, totals_by_name, join_keys).select(
        "user_id",
        "month",
        "full_name",
        "role",
        "region",
        "available_hours",
        "booked_hours",
        utilization_pct(),
        or_zero("days_used").alias("leave_days_used"),
        or_zero("days_scheduled").alias("leave_days_scheduled"),
        or_zero("weighted_amount").alias("weighted_amount"),
    )


def office_calendar_coverage(
    months: DataFrame, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Report the assigned calendar region and its coverage gaps for each office with leaders.

    If ``is_listed`` is false, the office defaults to the home region and ``resembles`` names a
    listed office that differs only in case, padding or accents. Hours booked in months with no
    calendar hours are reported as ``unrated_hours`` and have no utilisation.
    """

    def normalize_office(text: Column) -> Column:
        return collate(btrim(text, lit(WHITE_SPACE)), "UNICODE_CI_AI")

    listed_offices = lit(
        sorted(office for offices in rules.offices.values() for office in offices)
    )
    listed_offices = listed_offices.cast("array<string>")
    is_listed = is_true(array_contains(listed_offices, col("location")))
    similar_office = get(
        F.filter(
            listed_offices,
            lambda office: normalize_office(office)
            == normalize_office(col("location")),
        ),
        0,
    )
    is_unrated = ~is_true(col("available_hours") != 0)
    monthly_totals = months.groupBy(
        "location", "region", "month", "available_hours"
    ).agg(count("*").alias("leaders"), F.sum("booked_hours").alias("hours"))
    return monthly_totals.groupBy("location", "region").agg(
        is_listed.alias("is_listed"),
        when(~is_listed, similar_office).alias("resembles"),
        F.max("leaders").alias("leaders"),
        total("hours").alias("booked_hours"),
        count_if(is_unrated).alias("unrated_months"),
        total(when(is_unrated, col("hours"))).alias("unrated_hours"),
    )


def capacity_rollup(months: DataFrame) -> DataFrame:
    """Roll up monthly capacity by team, region and firm, with utilisation as a ratio of sums."""
    scope = (
        when(grouping("region") == 1, "all")
        .when(grouping("role") == 1, "region")
        .otherwise("team")
    )
    team_keys = ["month", "region", "role"]
    team_totals = months.groupBy(*team_keys).agg(
        count("*").alias("leaders"),
        total("booked_hours").alias("booked_hours"),
        total("available_hours", "long").alias("available_hours"),
    )
    return (
        team_totals.groupingSets([team_keys, team_keys[:2], team_keys[:1]], *team_keys)
        .agg(
            scope.alias("scope"),
            F.sum("leaders").alias("leaders"),
            total("booked_hours").alias("booked_hours"),
            F.sum("available_hours").alias("available_hours"),
        )
        .select("month", "scope", *team_totals.columns[1:], utilization_pct())
    )


def regional_supply_and_demand(
    months: DataFrame, opportunities: DataFrame, window: MonthWindow
) -> DataFrame:
    """Aggregate free hours, overbooked hours and open sales per sales region and month.

    Free and overbooked hours are summed separately and never offset each other.
    """
    supply = months.groupBy("sales_region", "month").agg(
        count("*").alias("leaders"),
        total(greatest(-excess_hours(), lit(0))).alias("free_hours"),
        total(greatest(excess_hours(), lit(0))).alias("overbooked_hours"),
    )
    demand = sales.open_sales_by_region(opportunities, window)
    region_rows = [(name,) for name in sales.SALES_REGIONS]
    region_month_spine = window.repeat(
        create_small_dataframe(months.sparkSession, region_rows, "sales_region string")
    )
    return (
        union_all([region_month_spine, supply, demand])
        .groupBy(col("sales_region").alias("region"), "month")
        .agg(
            total("leaders", "long").alias("leaders"),
            total("free_hours").alias("free_hours"),
            total("overbooked_hours").alias("overbooked_hours"),
            total("open_weighted_amount", WEIGHTED_TOTAL_TYPE).alias(
                "open_weighted_amount"
            ),
        )
    )


def capacity_alerts(
    months: DataFrame,
    users: DataFrame,
    leave: DataFrame,
    opportunities: DataFrame,
    as_of: date,
    thresholds: AlertThresholds = AlertThresholds(),
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Return alerts for leader over-allocation, upcoming leader leave and high-value open sales."""
    window = months_forward(as_of)
    over_allocation = months.filter(
        is_over_allocated(thresholds.utilization_pct)
    ).select(
        "user_id", col("month").alias("alert_date"), excess_hours().alias("amount")
    )
    notice_end_date = as_of + timedelta(days=thresholds.leave_notice_days)
    leave_starting_soon = filter_taken_leave(leave).filter(
        col("start_date").between(as_of, notice_end_date)
    )
    leave_totals = leave_starting_soon.groupBy(
        "full_name", col("start_date").alias("alert_date")
    ).agg(total(or_zero("used") + or_zero("scheduled")).alias("amount"))
    upcoming_leave = filter_by_keys(
        leave_totals,
        with_person_join_keys(filter_leaders(users, rules.roles)),
        ["full_name"],
    )
    high_value = (
        sales.filter_scheduled_in_window(opportunities, window)
        .filter(sales.is_open() & col("engagement_name").isNotNull())
        .groupBy(col("engagement_name").alias("subject"))
        .agg(
            F.min("schedule_month").alias("alert_date"),
            sales.weighted_total().alias("amount"),
        )
        .filter(col("amount") >= thresholds.opportunity_amount)
    )
    alerts = {
        "over_allocation": over_allocation,
        "upcoming_leave": upcoming_leave.withColumnRenamed("full_name", "subject"),
        "high_value_opportunity": high_value,
    }
    return union_with_label(alerts, "alert_type").select(
        "alert_type",
        "user_id",
        "subject",
        "alert_date",
        col("amount").cast(WEIGHTED_TOTAL_TYPE),
    )


def build_dashboard_tables(
    bookings: DataFrame,
    users: DataFrame,
    leave: DataFrame,
    opportunities: DataFrame,
    working_hours: DataFrame,
    as_of: date,
    thresholds: AlertThresholds = AlertThresholds(),
    rules: StaffRules = STAFF_RULES,
) -> dict[str, DataFrame]:
    """Build the table for each dashboard view.

    Bookings in the planning window are scanned and aggregated once; both results are materialized.
    """
    window = months_forward(as_of)
    window_bookings = bookings.filter(window.contains("booking_date")).select(
        *_DASHBOARD_COLUMNS
    )
    window_bookings = materialize(window_bookings, "bookings")
    months = materialize(
        build_leader_months(window_bookings, users, working_hours, window, rules),
        "leader-months",
    )
    alerts = capacity_alerts(
        months, users, leave, opportunities, as_of, thresholds, rules
    )
    return {
        "capacity_board": capacity_board(months, leave, opportunities, window),
        "capacity_alerts": alerts,
        "capacity_rollup": capacity_rollup(months),
        "regional_supply_and_demand": regional_supply_and_demand(
            months, opportunities, window
        ),
        "leader_client_drilldown": leader_client_drilldown(
            window_bookings, users, window, rules
        ),
        "weighted_opportunities": sales.weighted_opportunities(opportunities, window),
        "leave_calendar_daily": leave_calendar_daily(leave, window),
    }
