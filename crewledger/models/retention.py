"""Employee retention curves using the product-limit estimator (Kaplan and Meier, 1958)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    least,
    lit,
    min_by,
    product,
    struct,
)

from crewledger.functions.columns import is_true
from crewledger.functions.text import employee_key, label
from crewledger.plans.identity import PLACEHOLDER_NUMBERS
from crewledger.plans.salaries import EFFECTIVE_DATE


def compute_retention_curves(
    history: DataFrame,
    hired_from: date,
    censor_date: date,
    placeholders: Sequence[str] = PLACEHOLDER_NUMBERS,
) -> DataFrame:
    """Compute the share retained beyond each tenure with an exit, per initial department.

    Employees still employed on ``censor_date`` are right-censored: they are at risk for their
    observed tenure and never count as leavers. Counts are aggregated by tenure first, so each
    window partition has at most one row per day.

    Args:
        history: Salary history. Each employee's earliest row supplies their dates and department.
    """
    employee_id = employee_key("employee_number")
    sort_key = struct(isnull(EFFECTIVE_DATE), EFFECTIVE_DATE, bitwise_not("row_id"))
    attributes = struct(
        "hire_date", "termination_date", label("department").alias("department")
    )
    hire_date = col("hire_date")
    termination_date = col("termination_date")
    tenure = datediff(least(termination_date, lit(censor_date)), hire_date).alias(
        "tenure_days"
    )

    department_window = Window.partitionBy("department")
    at_risk = F.sum("employees").over(department_window.orderBy(desc("tenure_days")))
    survival = product(1 - col("leavers") / col("at_risk"))
    return (
        history.filter(employee_id.isNotNull() & ~employee_id.isin(list(placeholders)))
        .groupBy(employee_id)
        .agg(min_by(attributes, sort_key).alias("first"))
        .select("first.*")
        .filter(
            hire_date.between(hired_from, censor_date)
            & ~is_true(termination_date < hire_date)
        )
        .groupBy("department", tenure)
        .agg(
            count("*").alias("employees"),
            count_if(termination_date <= censor_date).alias("leavers"),
        )
        .select("department", "tenure_days", at_risk.alias("at_risk"), "leavers")
        .filter(col("leavers") > 0)
        .withColumn(
            "retained_share", survival.over(department_window.orderBy("tenure_days"))
        )
    )
