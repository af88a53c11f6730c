"""Salary helpers shared by the pay jobs: effective dates, join keys and scope filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from crewledger.functions.text import email_key, employee_key, equals_ignore_case
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.rules import PAY_RULES, PayRules

EFFECTIVE_DATE = "comp_effective_date"
EMPLOYEE_KEY = "employee_key"
EMAIL_KEY = "email_key"


def salary_rows(comp: DataFrame) -> DataFrame:
    """Add the employee and email join keys and the effective date (salary start, else hire date)."""
    return comp.withColumns(
        {
            EFFECTIVE_DATE: coalesce("salary_start_date", "start_date"),
            EMPLOYEE_KEY: employee_key("employee_number"),
            EMAIL_KEY: email_key("work_email"),
        }
    )


def build_salary_intervals(comp: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Build an interval table of salary rows, keyed by employee."""
    bounds = [col(EFFECTIVE_DATE).alias("start"), col("salary_end_date").alias("end")]
    return salary_rows(comp).select(EMPLOYEE_KEY, *bounds, "row_id", *extra_cols)


def filter_comp_in_scope(
    comp: DataFrame, rules: PayRules = PAY_RULES, or_active: bool = False
) -> DataFrame:
    """Return ``salary_rows`` for employees in the configured division hired since ``history_start``.

    Args:
        or_active: Also keep earlier hires who are still active.
    """
    in_period = col("start_date") >= rules.history_start
    if or_active:
        in_period = in_period | equals_ignore_case("user_status", rules.active_status)
    return salary_rows(
        comp.filter(equals_ignore_case("division", rules.division) & in_period)
    )


def is_yearly_dollars() -> Column:
    """Return a predicate for positive yearly USD salaries, which are directly comparable."""
    is_usd = col("salary_currency") == "USD"
    return (col("salary") > 0) & is_usd & (col("type") == "Yearly")


def filter_yearly_dollar_salaries(comp: DataFrame) -> DataFrame:
    """Return the ``salary_rows`` with an effective date and a positive yearly USD amount."""
    return salary_rows(comp).filter(
        is_yearly_dollars() & col(EFFECTIVE_DATE).isNotNull()
    )


def filter_employees(
    df: DataFrame, employee_numbers: DataFrame | Sequence[str] | None
) -> DataFrame:
    """Filter to the given employees. ``None`` keeps all rows and an empty list keeps none.

    Args:
        employee_numbers: A list, or a DataFrame of any size with an ``employee_number`` column.
    """
    if employee_numbers is None:
        return df
    if isinstance(employee_numbers, DataFrame):
        keys = employee_numbers.select(
            employee_key("employee_number").alias(EMPLOYEE_KEY)
        ).distinct()
        return lookup_join(
            df,
            keys,
            [EMPLOYEE_KEY],
            "left_semi",
            salts=compute_salts(df, [EMPLOYEE_KEY]),
        )
    return df.filter(
        col(EMPLOYEE_KEY).isin(
            [number.rstrip(" ").upper() for number in employee_numbers]
        )
    )
