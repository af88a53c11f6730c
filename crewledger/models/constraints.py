"""Forecast staffing shortages by role and region, and backtest the resulting warnings.

A team's hours are forecast per person, as the product of their weekdays employed, the firm's
seasonal hours per weekday, and their historical load relative to the firm.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    last_day,
    lit,
    when,
)

from crewledger.functions.columns import map_lookup, is_true
from crewledger.functions.dates import (
    day_start,
    month_number,
    truncate_to_month,
    weekdays_between,
)
from crewledger.functions.numbers import or_zero, percent, safe_divide, total
from crewledger.functions.text import normalize_text
from crewledger.models.booked_hours import RECENCY_DECAY, MonthObservation, daily_hours
from crewledger.models.sales_demand import forecast_sales, compute_sales_outlook
from crewledger.operators.joins import lookup_join
from crewledger.operators.months import MonthWindow, days_in_month, months_forward
from crewledger.operators.skew import compute_salts
from crewledger.operators.unions import union_all
from crewledger.plans.calendars import day_hours, with_working_hours
from crewledger.plans.leave import prorate_by_month
from crewledger.plans.staff import filter_leaders, with_person_join_keys
from crewledger.rules import StaffRules
from crewledger.session import run_concurrently
from crewledger.sources.workspace import materialize

# Above this utilization percentage, a team has no spare capacity for unplanned work.
TIGHT_LOAD_PCT = 80.0
# Weight, in hours of history, of the prior that a new hire's load equals the firm average.
NEW_HIRE_HOURS = 40
# The firm's growth trend is extrapolated for up to about this many years.
TREND_FADE_YEARS = 5
UNASSIGNED = "Unassigned"


@dataclass(frozen=True)
class PlanningTables:
    """Input tables for the resource constraint forecast.

    Attributes:
        accounts: Users, as returned by ``with_account_status``.
        history: The history of opportunity probability updates.
        hours: The result of ``calendars.get_working_hours``.
    """

    bookings: DataFrame
    accounts: DataFrame
    leave: DataFrame
    opportunities: DataFrame
    history: DataFrame
    hours: DataFrame


def with_account_status(
    users: DataFrame, status: DataFrame, placeholder_ids: Sequence[int] = ()
) -> DataFrame:
    """Add ``termination_date`` and ``is_placeholder`` (also true for ``placeholder_ids``)."""
    accounts = lookup_join(users, status.withColumnRenamed("user_id", "id"), ["id"])
    is_listed = col("id").isin(list(placeholder_ids))
    is_placeholder = (
        is_true(normalize_text("account_type") == "PLACEHOLDER") | is_listed
    )
    return accounts.withColumn("is_placeholder", is_placeholder)


def forecast_resource_constraints(
    tables: PlanningTables,
    as_of_dates: Sequence[date],
    today: date,
    rules: StaffRules,
    tight_pct: float = TIGHT_LOAD_PCT,
) -> DataFrame:
    """Compare supply with forecast hours per role, region and planning month, as of each date.

    Each forecast is point-in-time: it uses only bookings saved, leave loaded and probabilities
    recorded before its as-of date. It is never below the hours already booked, and ``sales_hours``
    is the part of the remainder that depends on open deals. Supply is the working hours of active
    staff minus their leave. ``status`` is ``short``, ``tight`` or ``ok``; months that ended before
    ``today`` also get actual hours and status. Placeholder accounts form the ``Unassigned`` region.
    """
    dates = sorted(set(as_of_dates))
    hours = col("total_hours")
    as_of_totals = (
        F.sum(when(col("updated_at") < day_start(day), hours)) for day in dates
    )
    monthly_hours = (
        tables.bookings.dropna(subset=["user_id", "booking_date"])
        .groupBy("user_id", truncate_to_month("booking_date").alias("month"))
        .agg(F.sum("total_hours").alias("actual"), array(*as_of_totals).alias("known"))
    )
    monthly_hours = materialize(monthly_hours, "monthly-hours")
    accounts = materialize(
        with_person_join_keys(filter_leaders(tables.accounts, rules.roles), rules),
        "accounts",
    )

    def forecast_as_of(as_of: date) -> DataFrame:
        snapshot = monthly_hours.withColumn("known", col("known")[dates.index(as_of)])
        return _forecast_team_hours(
            tables, accounts, snapshot, as_of, rules
        ).withColumn("as_of", lit(as_of))

    def classify_load(hours: Column) -> Column:
        supply = col("supply_hours")
        is_tight = hours * 100 > supply * tight_pct
        return (
            when(hours > supply, "short").when(is_tight, "tight").when(~is_tight, "ok")
        )

    actual_hours = when(last_day("month") < today, col("actual"))
    return union_all(
        run_concurrently(monthly_hours.sparkSession, forecast_as_of, dates)
    ).select(
        *("as_of", "month", "role", "region", "people"),
        *("supply_hours", "forecast_hours", "sales_hours"),
        classify_load(col("forecast_hours")).alias("status"),
        actual_hours.alias("actual_hours"),
        classify_load(actual_hours).alias("actual_status"),
    )


def backtest(forecast: DataFrame) -> DataFrame:
    """Evaluate forecast error and warnings per ``as_of``, over completed months of staffed teams.

    ``error_pct`` is the total absolute error as a percentage of actual hours (WAPE). Any status
    other than ``ok`` is a warning. ``right``, ``false``, ``missed`` and ``absent`` count the true
    positives, false positives, false negatives and true negatives.
    """
    predicted_warning = col("status") != "ok"
    actual_warning = col("actual_status") != "ok"
    error = F.abs(col("forecast_hours") - col("actual_hours"))
    return (
        forecast.filter(col("actual_hours").isNotNull() & (col("people") > 0))
        .groupBy("as_of")
        .agg(
            percent(F.sum(error), F.sum("actual_hours")).alias("error_pct"),
            count_if(predicted_warning & actual_warning).alias("right"),
            count_if(predicted_warning & ~actual_warning).alias("false"),
            count_if(~predicted_warning & actual_warning).alias("missed"),
            count_if(~predicted_warning & ~actual_warning).alias("absent"),
        )
    )


def _forecast_team_hours(
    tables: PlanningTables,
    accounts: DataFrame,
    monthly_hours: DataFrame,
    as_of: date,
    rules: StaffRules,
) -> DataFrame:
    window = months_forward(as_of)
    account_history = _build_account_history(accounts, monthly_hours, window)
    firm_history = _collect_firm_history(account_history)
    plan = lookup_join(
        accounts,
        _compute_relative_loads(account_history, firm_history, window),
        ["user_id"],
    )
    plan = lookup_join(window.repeat(plan), monthly_hours, ["user_id", "month"])
    plan = with_working_hours(
        _with_leave_days(plan, accounts, tables, as_of), tables.hours
    )

    daily_rates = {
        month: _forecast_daily_hours(month, firm_history) for month in window.months
    }
    level = coalesce("level", (~col("is_placeholder")).cast("double"))
    committed_hours = greatest(col("known").cast("double"), lit(0.0))
    base_hours = greatest(
        level * _employed_weekdays() * map_lookup("month", daily_rates), committed_hours
    )
    supply = or_zero("available_hours") - day_hours(rules) * or_zero("leave_days")
    region = when(col("is_placeholder"), UNASSIGNED).otherwise(col("region"))
    teams = plan.groupBy("month", "role", region.alias("team_region")).agg(
        count_if(_is_on_staff()).alias("people"),
        total(when(_is_on_staff(), supply), "double").alias("supply_hours"),
        F.sum(base_hours).alias("usual"),
        F.sum(committed_hours).alias("committed"),
        total("actual").alias("actual"),
    )

    sales = forecast_sales(tables.opportunities, tables.history, as_of, rules)
    sales_outlook = compute_sales_outlook(
        _compute_loads(account_history, "region", "month"), sales, window
    )
    unbooked_hours = greatest(col("forecast_hours") - col("committed"), lit(0.0))
    return (
        teams.withColumnRenamed("team_region", "region")
        .join(broadcast(sales_outlook), ["region", "month"], "left")
        .withColumn("forecast_hours", col("usual") * (1 + or_zero("uplift")))
        .withColumn("sales_hours", unbooked_hours * or_zero("open_share"))
    )


def _with_leave_days(
    plan: DataFrame, accounts: DataFrame, tables: PlanningTables, as_of: date
) -> DataFrame:
    window = months_forward(as_of)
    join_keys = ["full_name", "month"]
    loaded_leave = tables.leave.filter(col("batch_last_run") < day_start(as_of))
    leave_days = F.sum(or_zero("days_used") + or_zero("days_scheduled")).alias(
        "leave_days"
    )
    monthly_leave = (
        prorate_by_month(loaded_leave, window).groupBy(*join_keys).agg(leave_days)
    )
    return lookup_join(
        plan,
        monthly_leave,
        join_keys,
        salts=compute_salts(window.repeat(accounts), join_keys),
    )


def _is_on_staff() -> Column:
    month_start = col("month")
    is_inactive = (col("hire_date") > month_start) | (
        col("termination_date") < month_start
    )
    return ~col("is_placeholder") & ~is_true(is_inactive)


def _employed_weekdays() -> Column:
    """Count the weekdays in each row's month between the hire and termination dates."""
    return greatest(
        weekdays_between(*days_in_month("hire_date", "termination_date")), lit(0)
    )


def _build_account_history(
    accounts: DataFrame, monthly_hours: DataFrame, window: MonthWindow
) -> DataFrame:
    """Materialize a row per account for each month before the window with any known bookings."""
    past_hours = monthly_hours.filter(
        col("known").isNotNull() & (col("month") < window.first_day)
    )
    months = lit(past_hours.agg(collect_set("month")).first()[0]).cast("array<date>")
    account_months = lookup_join(
        accounts.withColumn("month", explode(months)), past_hours, ["user_id", "month"]
    )
    columns = ("user_id", "month", "region", "is_placeholder", "known")
    return materialize(
        account_months.select(*columns, _employed_weekdays().alias("weekdays")),
        "past-months",
    )


def _compute_loads(account_history: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``load`` (hours per person per weekday) and count the ``leaders`` with bookings."""
    load = greatest(safe_divide(F.sum("known"), F.sum("weekdays")), lit(0.0)).alias(
        "load"
    )
    staff = account_history.filter(~col("is_placeholder"))
    return staff.groupBy(*group_cols).agg(load, F.count("known").alias("leaders"))


def _collect_firm_history(account_history: DataFrame) -> dict[date, MonthObservation]:
    loads = _compute_loads(account_history, "month").filter(col("load") > 0).collect()
    return {
        month: MonthObservation(load, float(count))
        for month, load, count in sorted(loads)
    }


def _compute_relative_loads(
    account_history: DataFrame,
    firm_history: Mapping[date, MonthObservation],
    window: MonthWindow,
) -> DataFrame:
    """Compute each account's ``level``: hours relative to the firm average on the same weekdays."""
    months_ago = month_number(lit(window.first_day)) - month_number("month")
    weight = F.pow(lit(RECENCY_DECAY), months_ago)
    daily_rates = {month: obs.daily_hours for month, obs in firm_history.items()}
    average_hours = col("weekdays") * map_lookup("month", daily_rates, "double")
    prior = when(col("is_placeholder"), 0).otherwise(NEW_HIRE_HOURS)
    level = safe_divide(
        *(
            total(weight * hours, "double") + prior
            for hours in (col("known"), average_hours)
        )
    )
    levels = account_history.groupBy("user_id", "is_placeholder").agg(
        F.round(level, 9).alias("level")
    )
    return levels.drop("is_placeholder")


def _forecast_daily_hours(
    month: date, firm_history: Mapping[date, MonthObservation]
) -> float:
    """Estimate ``daily_hours`` from history adjusted by the firm's median year-over-year growth."""
    by_year_month = {
        (past_month.year, past_month.month): obs
        for past_month, obs in firm_history.items()
    }
    yoy_pairs = [
        (by_year_month.get((past_month.year - 1, past_month.month)), obs)
        for past_month, obs in firm_history.items()
    ]
    yoy_changes = [
        (
            current.daily_hours / previous.daily_hours,
            min(previous.weight, current.weight),
        )
        for previous, current in yoy_pairs
        if previous
    ]
    # Add a zero-growth prior weighted as one full month, so a few bad dates cannot set the trend.
    factors, weights = zip(
        (1.0, max((obs.weight for obs in firm_history.values()), default=1.0)),
        *yoy_changes,
    )
    growth = np.quantile(factors, 0.5, weights=weights, method="inverted_cdf")

    def apply_growth(past_month: date, obs: MonthObservation) -> MonthObservation:
        # Damp the trend over time, so a date that is off by centuries still gives a finite value.
        years = TREND_FADE_YEARS * np.tanh(
            (month - past_month).days / 365.25 / TREND_FADE_YEARS
        )
        return obs._replace(daily_hours=obs.daily_hours * growth**years)

    return daily_hours(
        month,
        {
            past_month: apply_growth(past_month, obs)
            for past_month, obs in firm_history.items()
        },
    )
