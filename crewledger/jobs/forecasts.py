"""Jobs that train a model, generate predictions and evaluate them on holdout data."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from crewledger.functions.dates import add_months
from crewledger.models import (
    booked_hours,
    constraints,
    headcount,
    salary,
    win_probability,
)
from crewledger.models.retention import compute_retention_curves
from crewledger.plans.calendars import get_working_hours
from crewledger.plans.salary_history import cohort_history
from crewledger.rules import (
    DEFAULT_AS_OF,
    PAY_RULES,
    PLANNING_MONTHS,
    REGIONAL_RULES,
    STAFF_RULES,
    PayRules,
    StaffRules,
)
from crewledger.sources.schemas import HR_TABLES
from crewledger.sources.staffing import (
    HOURS_COLUMNS,
    date_formats,
    read_calendars,
    read_sources,
)
from crewledger.sources.tables import publish, read_or_empty, read_table, read_tables
from crewledger.sources.workspace import cleans_up

log = logging.getLogger(__name__)


@cleans_up
def booked_hours_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: date = date(2025, 3, 1),
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Forecast each leader's booked hours for four months and compare them with actuals.

    The forecast starts in the month of ``cutoff`` and is trained only on earlier bookings.
    """
    tables = read_sources(spark, data_dir, rules, "bookings", "staff_users")
    backtest_df = booked_hours.backtest(*tables, cutoff, rules.roles)
    published_df = publish(backtest_df, output, "booked_hours_forecast")
    errors = booked_hours.compute_backtest_errors(published_df)
    log.info("median absolute error in hours: forecast %s, baseline %s", *errors)
    return published_df


@cleans_up
def salary_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict each annual dollar salary for comparison with its actual value."""
    scored_df = salary.predict_salaries(
        read_table(spark, data_dir, "comp_history"), test_from
    )
    published_df = publish(scored_df, output, "salary_model")
    log.info(
        "%d test rows, median relative error %s",
        *salary.compute_holdout_error(published_df),
    )
    return published_df


@cleans_up
def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    test_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on won and lost engagements and predict each engagement's win probability."""
    sales_df = read_table(spark, data_dir, "opportunities")
    scored_df = win_probability.predict_win_probabilities(sales_df, test_from)
    published_df = publish(scored_df, output, "win_probability_model")
    log.info(
        "ROC AUC on the test engagements: %s",
        win_probability.compute_holdout_auc(published_df),
    )
    return published_df


def headcount_projection(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF, years: int = 5
) -> DataFrame:
    """Project current headcount by level using the past year's promotion and attrition rates."""
    return headcount.project_headcount(
        read_table(spark, data_dir, "comp_history"), as_of, years
    )


def consultant_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: PayRules = PAY_RULES,
) -> DataFrame:
    """Estimate the cohort's retention curves by starting department."""
    history_df = cohort_history(*read_tables(spark, data_dir, *HR_TABLES), rules=rules)
    return compute_retention_curves(
        history_df, rules.history_start, as_of - timedelta(days=1)
    )


@cleans_up
def resource_constraint_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    as_of_dates: Sequence[date | str] = (),
    tight_pct: float = constraints.TIGHT_LOAD_PCT,
    placeholders: Sequence[int] = (),
    rules: StaffRules = REGIONAL_RULES,
) -> DataFrame:
    """Forecast staffing shortages by role and region, and backtest earlier warnings.

    Args:
        as_of: The reporting date. Months that ended before it are compared with actual bookings.
        as_of_dates: The forecast origin dates. Defaults to ``as_of`` and the start dates of the
            two preceding planning windows.
        placeholders: IDs of placeholder accounts for unassigned work, in addition to those flagged
            in the optional ``account_status`` table.
    """
    read_options = {"formats": date_formats(rules)}
    table_names = ("staff_users", "leave_records", "opportunities")
    users_df, leave_df, sales_df = read_sources(spark, data_dir, rules, *table_names)
    status_df = read_or_empty(spark, data_dir, "account_status", **read_options)
    tables = constraints.PlanningTables(
        bookings=read_table(
            spark, data_dir, "bookings", required=["updated_at"], **read_options
        ),
        accounts=constraints.with_account_status(
            users_df, status_df, list(map(int, placeholders))
        ),
        leave=leave_df,
        opportunities=sales_df,
        history=read_or_empty(spark, data_dir, "opportunity_history", **read_options),
        hours=get_working_hours(
            read_calendars(spark, data_dir, rules, only=HOURS_COLUMNS)
        ),
    )
    default_dates = [
        add_months(as_of, -2 * PLANNING_MONTHS),
        add_months(as_of, -PLANNING_MONTHS),
        as_of,
    ]
    dates = [date.fromisoformat(str(day)) for day in as_of_dates or default_dates]
    forecast_df = constraints.forecast_resource_constraints(
        tables, dates, as_of, rules, tight_pct
    )
    published_df = publish(forecast_df, output, "resource_constraint_forecast")
    for metrics in sorted(constraints.backtest(published_df).drop("absent").collect()):
        log.info(
            "as of %s: %s%% error; %d warnings right, %d false and %d missed", *metrics
        )
    return published_df
