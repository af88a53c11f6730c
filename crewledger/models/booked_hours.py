"""Forecast each leader's booked hours as an individual level times firm-wide seasonality."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    when,
)

from crewledger.functions.columns import map_lookup
from crewledger.functions.dates import add_months, month_number
from crewledger.functions.numbers import or_zero, safe_divide, total
from crewledger.operators.joins import lookup_join
from crewledger.operators.months import months_forward
from crewledger.plans.bookings import aggregate_bookings_by_user_month, with_users
from crewledger.plans.staff import filter_leaders
from crewledger.rules import LEADER_ROLES, PLANNING_MONTHS
from crewledger.sources.workspace import materialize

# Only leaders with a booking within this lookback period are forecast.
ACTIVE_MONTHS = 4
# Exponential decay factor: each month's weight relative to the following month.
RECENCY_DECAY = 0.9
# Monthly load is clipped to within this fraction of the user's median to limit data entry errors.
OUTLIER_LIMIT = 0.4
# Weight, in years of data, of the prior that a calendar month has no seasonal effect.
SEASON_PRIOR = 0.5


class _MonthStats(NamedTuple):
    """A historical month's median hours per leader, leader count and observed weekday count."""

    typical_hours: float
    leaders: int
    weekdays_seen: int


class MonthObservation(NamedTuple):
    """A historical month's hours per person per weekday, with its sample weight."""

    daily_hours: float
    weight: float


def forecast_hours(
    bookings: DataFrame,
    users: DataFrame,
    cutoff: date,
    roles: Sequence[str] = LEADER_ROLES,
) -> DataFrame:
    """Forecast hours per active leader and planning month from all bookings before ``cutoff``.

    ``baseline_hours`` is the last full month's total. A leader with no bookings since the start of
    that month has most likely left, so their ``forecast_hours`` is zero.
    """
    return forecast_from_history(
        build_booking_history(bookings, users, cutoff, roles), cutoff
    )


def build_booking_history(
    bookings: DataFrame,
    users: DataFrame,
    cutoff: date,
    roles: Sequence[str] = LEADER_ROLES,
) -> DataFrame:
    """Materialize ``booked_hours`` per leader and month from the bookings before ``cutoff``."""
    monthly_hours = aggregate_bookings_by_user_month(
        bookings.filter(col("booking_date") < cutoff)
    )
    leader_hours = with_users(monthly_hours, filter_leaders(users, roles), "left_semi")
    return materialize(
        leader_hours.select("user_id", "month", "booked_hours"), "booking-history"
    )


def forecast_from_history(
    history: DataFrame, cutoff: date, months: int = PLANNING_MONTHS
) -> DataFrame:
    """Forecast hours from the output of ``build_booking_history``, prorating partial months."""
    window = months_forward(cutoff, months)
    month_stats = _collect_month_stats(history, cutoff)
    median_hours = {month: stats.typical_hours for month, stats in month_stats.items()}
    coverage = {
        month: stats.weekdays_seen / _count_weekdays(month)
        for month, stats in month_stats.items()
    }
    expected_hours = {
        month: _estimate_month_hours(month, month_stats) for month in window.months
    }

    months_ago = month_number(lit(window.first_day)) - month_number("month")
    load = greatest(
        col("booked_hours") / map_lookup("month", median_hours, "double"), lit(0.0)
    )
    median_load = col("usual")
    clipped_load = least(
        greatest(load, median_load * (1 - OUTLIER_LIMIT)),
        median_load * (1 + OUTLIER_LIMIT),
    )
    weight = F.pow(lit(RECENCY_DECAY), months_ago) * map_lookup(
        "month", coverage, "double"
    )
    levels = (
        history.withColumn("usual", median(load).over(Window.partitionBy("user_id")))
        .groupBy("user_id")
        .agg(
            F.min(months_ago).alias("months_idle"),
            F.round(safe_divide(F.sum(weight * clipped_load), F.sum(weight)), 9).alias(
                "level"
            ),
            total(when(months_ago == 1, col("booked_hours"))).alias("baseline_hours"),
        )
        .filter(col("months_idle") <= ACTIVE_MONTHS)
    )
    level = when(col("months_idle") <= 1, col("level")).otherwise(0.0)
    forecast = (level * map_lookup("month", expected_hours, "double")).alias(
        "forecast_hours"
    )
    return window.repeat(levels).select("user_id", "month", "baseline_hours", forecast)


def backtest(
    bookings: DataFrame,
    users: DataFrame,
    cutoff: date,
    roles: Sequence[str] = LEADER_ROLES,
) -> DataFrame:
    """Join the forecast to the ``actual_hours`` booked in each forecast month."""
    actuals = aggregate_bookings_by_user_month(bookings, months_forward(cutoff))
    forecast = forecast_hours(bookings, users, cutoff, roles)
    return lookup_join(forecast, actuals, ["user_id", "month"]).select(
        "user_id",
        "month",
        or_zero("booked_hours").alias("actual_hours"),
        "baseline_hours",
        "forecast_hours",
    )


def compute_backtest_errors(backtest_results: DataFrame) -> Row:
    """The median absolute error of the ``forecast`` and of the ``baseline`` in a ``backtest``."""
    errors = [
        percentile_approx(F.abs(col(f"{name}_hours") - col("actual_hours")), 0.5).alias(
            name
        )
        for name in ("forecast", "baseline")
    ]
    return backtest_results.agg(*errors).first()


def daily_hours(month: date, observations: Mapping[date, MonthObservation]) -> float:
    """Estimate a calendar month's hours per weekday, shrunk towards the overall weighted median."""
    if not observations:
        return 0.0
    rates, weights = np.array(list(observations.values())).T
    median_rate = np.quantile(rates, 0.5, weights=weights, method="inverted_cdf")
    season_weights = (
        weights
        / weights.max()
        * [past_month.month == month.month for past_month in observations]
    )
    return float(
        (season_weights @ rates + SEASON_PRIOR * median_rate)
        / (season_weights.sum() + SEASON_PRIOR)
    )


def _collect_month_stats(history: DataFrame, cutoff: date) -> dict[date, _MonthStats]:
    """Collect stats per month. Hours are floored, as a median keeps a count per distinct value."""
    whole_hours = floor("booked_hours").cast("long")
    summaries = history.groupBy("month").agg(median(whole_hours), F.count("*"))
    return {
        month: _MonthStats(
            max(hours, 1.0), count, max(_count_weekdays(month, cutoff), 1)
        )
        for month, hours, count in sorted(summaries.collect())
    }


def _estimate_month_hours(
    month: date, month_stats: Mapping[date, _MonthStats]
) -> float:
    """Estimate a month's hours as its weekday count times its ``daily_hours``.

    Months are weighted by leader count, so a few dates off by a decade cannot distort seasonality.
    """
    observations = {
        past_month: MonthObservation(
            hours / weekdays, num_leaders * weekdays / _count_weekdays(past_month)
        )
        for past_month, (hours, num_leaders, weekdays) in month_stats.items()
    }
    return _count_weekdays(month) * daily_hours(month, observations)


def _count_weekdays(month: date, cutoff: date = date.max) -> int:
    return int(np.busday_count(month, min(add_months(month, 1), cutoff)))
