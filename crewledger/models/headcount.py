"""Project current headcount by level with a Markov chain, assuming no new hires."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, max_by, struct, when

from crewledger.functions.columns import is_true
from crewledger.functions.text import label
from crewledger.operators.unions import union_all
from crewledger.plans.salaries import EMPLOYEE_KEY, build_salary_intervals
from crewledger.sources.workspace import materialize


def project_headcount(comp: DataFrame, as_of: date, years: int = 5) -> DataFrame:
    """Project headcount per level by applying the last year's transition and exit rates annually.

    Year 0 is the day before ``as_of``. A level that was empty a year earlier retains all its staff.
    """
    snapshot_date = lit(as_of - timedelta(days=1))
    prior_year_date = add_months(snapshot_date, -12)
    transitions = (
        build_salary_intervals(comp, label("level").alias("level"))
        .dropna(subset=[EMPLOYEE_KEY])
        .groupBy(EMPLOYEE_KEY)
        .agg(
            _level_as_of(prior_year_date).alias("level"),
            _level_as_of(snapshot_date).alias("next_level"),
        )
        .groupBy("level", "next_level")
        .count()
    )
    transitions = materialize(transitions, "level-moves")
    level_totals = transitions.groupBy("level").agg(F.sum("count").alias("held"))
    rates = transitions.join(level_totals, "level").withColumn(
        "rate", col("count") / col("held")
    )

    def sum_by_level(flows: DataFrame, level: Column, headcount: Column) -> DataFrame:
        retained = flows.filter(level.isNotNull())
        return retained.groupBy(level.alias("level")).agg(
            F.sum(headcount).alias("expected_headcount")
        )

    projections = [
        sum_by_level(transitions, col("next_level"), col("count").cast("double"))
    ]
    target_level = when(col("rate").isNull(), col("level")).otherwise(col("next_level"))
    flow_headcount = col("expected_headcount") * coalesce("rate", lit(1.0))
    for _ in range(years):
        flows = projections[-1].join(rates, "level", "left")
        projections.append(sum_by_level(flows, target_level, flow_headcount))
    return union_all(
        df.select(lit(year).alias("years_ahead"), "*")
        for year, df in enumerate(projections)
    )


def _level_as_of(as_of: Column) -> Column:
    """Aggregate to the level of the salary row in effect on ``as_of``, or null if there is none."""
    is_effective = (col("start") <= as_of) & ~is_true(col("end") < as_of)
    return max_by("level", when(is_effective, struct("start", "row_id")))
