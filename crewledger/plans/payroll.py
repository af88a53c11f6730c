"""Pay history: salary changes, employee timelines and monthly payroll."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    last_day,
    least,
    lit,
    sequence,
    when,
)

from crewledger.functions.dates import month_from_number, month_number
from crewledger.functions.numbers import percent_above, total
from crewledger.functions.text import label
from crewledger.operators.asof import asof_join
from crewledger.operators.intervals import (
    flatten_intervals,
    split_into_periods,
    best_interval,
)
from crewledger.operators.joins import lookup_join
from crewledger.operators.ordered import with_previous_row
from crewledger.operators.skew import compute_salts
from crewledger.operators.unions import union_with_label
from crewledger.plans.org import build_assignment_intervals
from crewledger.plans.salaries import (
    EFFECTIVE_DATE,
    EMAIL_KEY,
    EMPLOYEE_KEY,
    build_salary_intervals,
    salary_rows,
)
from crewledger.plans.titles import get_valid_title_changes
from crewledger.rules import PAY_RULES, PayRules


def salary_changes(
    comp: DataFrame, titles: DataFrame, rules: PayRules = PAY_RULES
) -> DataFrame:
    """Return each salary row with its previous salary, raise percentage and title change flag.

    The raise is only computed between positive amounts with the same currency and pay type.
    """
    salaries = salary_rows(comp).dropna(subset=[EMPLOYEE_KEY, EFFECTIVE_DATE])
    matched = asof_join(
        with_previous_row(
            salaries,
            [EMPLOYEE_KEY],
            ["salary", "salary_currency", "type"],
            EFFECTIVE_DATE,
        ),
        get_valid_title_changes(titles).drop("title"),
        [EMPLOYEE_KEY],
        EFFECTIVE_DATE,
        direction="prefer_backward",
        tolerance_days=rules.title_tolerance_days,
    )
    previous = col("previous")
    is_comparable = (
        (col("salary") > 0)
        & (col("salary_currency") == previous["salary_currency"])
        & (col("type") == previous["type"])
    )
    return matched.select(
        "row_id",
        EMPLOYEE_KEY,
        EFFECTIVE_DATE,
        "salary",
        previous["salary"].alias("previous_salary"),
        datediff(EFFECTIVE_DATE, previous[EFFECTIVE_DATE]).alias("days_since_previous"),
        when(is_comparable, percent_above("salary", previous["salary"])).alias(
            "raise_pct"
        ),
        col("match").isNotNull().alias("with_title_change"),
    )


def employee_timeline(comp: DataFrame, titles: DataFrame) -> DataFrame:
    """Return each employee's paid periods, split wherever the active salary or title row changes."""
    intervals = union_with_label(
        {
            "pay": build_salary_intervals(comp, "salary", "salary_currency"),
            "post": get_valid_title_changes(titles).withColumnRenamed("day", "start"),
        },
        "fact",
    )
    active_intervals = {name: best_interval(fact=name) for name in ("pay", "post")}
    return (
        flatten_intervals(intervals, [EMPLOYEE_KEY], active_intervals, kinds=["fact"])
        .filter(col("pay").isNotNull())
        .select(
            EMPLOYEE_KEY,
            "valid_from",
            "valid_to",
            col("pay.row_id").alias("comp_row_id"),
            "pay.salary",
            "pay.salary_currency",
            col("post.row_id").alias("title_row_id"),
            "post.title",
        )
    )


def monthly_headcount_payroll(
    comp: DataFrame, assignments: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Aggregate headcount and salaries at each month end before ``as_of`` by point-in-time division.

    Salary and division periods are joined as month ranges, with at most one division range per
    email and month. Ranges are exploded into months only after the join's shuffle, immediately
    before aggregation.
    """
    start_month = month_number(lit(since))
    end_month = month_number(lit(as_of)) - 1
    salaries = build_salary_intervals(comp, EMAIL_KEY, "salary", "salary_currency")
    salary_periods = (
        _resolve_month_end_intervals(salaries, EMPLOYEE_KEY, start_month, end_month)
        .dropna(subset=["winner"])
        .select(
            "winner.*", col("first").alias("paid_from"), col("last").alias("paid_to")
        )
    )

    # Each email's periods are contiguous because gaps are included as periods. Extend the first
    # one back to the start month so that every paid month has a match.
    after_previous = (
        lag("last").over(Window.partitionBy(EMAIL_KEY).orderBy("first")) + 1
    )
    divisions = _resolve_month_end_intervals(
        build_assignment_intervals(assignments, "division"),
        EMAIL_KEY,
        start_month,
        end_month,
    ).select(
        EMAIL_KEY,
        "winner.org_unit",
        "first",
        "last",
        coalesce(after_previous, start_month).alias("stretched"),
    )

    overlaps = (col("paid_from") <= col("last")) & (col("paid_to") >= col("stretched"))
    overlap_months = sequence(
        greatest("paid_from", "stretched"), least("paid_to", "last")
    )
    unit = when(col("month") >= col("first"), col("org_unit"))
    return (
        lookup_join(
            salary_periods,
            divisions,
            [EMAIL_KEY],
            where=overlaps,
            salts=compute_salts(salaries, [EMAIL_KEY]),
        )
        .withColumn("month", explode(overlap_months))
        .groupBy(
            "month",
            label(unit).alias("division"),
            label("salary_currency").alias("currency"),
        )
        .agg(count("*").alias("headcount"), total("salary").alias("total_salary"))
        .withColumn("month", last_day(month_from_number("month")))
        .withColumnRenamed("month", "month_end")
    )


def _resolve_month_end_intervals(
    intervals: DataFrame, key: str, start_month: Column, end_month: Column
) -> DataFrame:
    """Return each key's active interval (``winner``) at the ends of months ``first`` to ``last``."""
    first_month = greatest(month_number("valid_from"), start_month)
    last_month = least(month_number(date_add("valid_to", 1)) - 1, end_month)
    return (
        split_into_periods(intervals, [key])
        .select(
            key,
            best_interval().alias("winner"),
            first_month.alias("first"),
            last_month.alias("last"),
        )
        .filter(col("first") <= col("last"))
    )
