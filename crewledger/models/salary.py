"""Predict each row's salary from its pay grade, adjusted for year, office and employee type.

The model is additive in log salary and every term is a median, so it is robust to mistyped values.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    percentile_approx,
    when,
    year,
)

from crewledger.functions.columns import map_lookup
from crewledger.functions.numbers import or_zero
from crewledger.functions.text import normalize_text, blank_to_null
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.plans.salaries import EFFECTIVE_DATE, filter_yearly_dollar_salaries
from crewledger.sources.workspace import materialize

# Peer groups from most to least predictive. Each row uses the first group with enough peers.
PEER_GROUPS = (("level", "step"), ("level",), ("job_title",))
# Attributes that, like the year, scale pay by roughly the same factor in every grade.
ADJUSTMENT_COLUMNS = ("employee_type", "office_location")
# Minimum sample size for a reliable median.
MIN_ROWS = 3
# Each year's weight relative to the following year when fitting the trend in yearly premiums.
TREND_RECENCY_DECAY = 0.7
# Each extrapolated year's growth, as a fraction of the previous year's growth.
TREND_DAMPING = 0.85
# Default prediction when there is no training data.
FALLBACK_SALARY = 100_000.0

# Log salaries are bucketed in 0.1% steps, so a median tracks a few thousand values at most.
_STEPS = 1000
_FEATURES = ("level", "step", "job_title", *ADJUSTMENT_COLUMNS)


def predict_salaries(comp: DataFrame, test_from: date) -> DataFrame:
    """Fit on yearly dollar salaries before ``test_from``, then score the train and test rows."""
    salaries = filter_yearly_dollar_salaries(comp).select(
        "row_id",
        when(col(EFFECTIVE_DATE) < test_from, "train").otherwise("test").alias("split"),
        "salary",
        year(EFFECTIVE_DATE).alias("year"),
        *(normalize_text(blank_to_null(name)).alias(name) for name in _FEATURES),
    )
    train = salaries.filter(col("split") == "train")
    log_pay = F.round(log("salary") * _STEPS).alias("pay")
    counts = materialize(
        train.groupBy("year", *_FEATURES, log_pay).count(), "salary-counts"
    )

    premiums = materialize(_compute_premiums(counts), "salary-premiums")
    year_premium = _year_premium(premiums)
    salts = {
        name: _compute_attribute_salts(counts, [name]) for name in ADJUSTMENT_COLUMNS
    }
    base_pay = _with_premium(counts, premiums, year_premium, salts).withColumn(
        "pay", F.round(col("pay") - col("premium"))
    )
    global_median = base_pay.agg(percentile("pay", 0.5, col("count"))).first()[0]

    scored = _with_premium(salaries, premiums, year_premium, salts)
    estimate_cols = [f"peer_pay_{i}" for i in range(len(PEER_GROUPS))]
    for name, group_cols in zip(estimate_cols, PEER_GROUPS):
        peer_medians = base_pay.groupBy(*group_cols).agg(_median("pay").alias(name))
        scored = lookup_join(
            scored,
            peer_medians,
            group_cols,
            salts=_compute_attribute_salts(counts, group_cols),
        )
    fallback = lit(
        math.log(FALLBACK_SALARY) * _STEPS if global_median is None else global_median
    )
    prediction = exp((coalesce(*estimate_cols, fallback) + col("premium")) / _STEPS)
    return scored.select(
        "row_id", "split", "salary", prediction.alias("expected_salary")
    )


def compute_holdout_error(scored: DataFrame) -> Row:
    """Return the number of test ``rows`` and their absolute ``median_error``, as a fraction."""
    error = F.abs(col("expected_salary") / col("salary") - 1)
    return (
        scored.filter(col("split") == "test")
        .agg(
            count("*").alias("rows"),
            percentile_approx(error, 0.5).alias("median_error"),
        )
        .first()
    )


def yearly_growth(by_year: Mapping[int, float]) -> float:
    """Return the least-squares slope over all years, weighting recent years more heavily."""
    years, values = np.array(list(by_year.items())).T
    weights = TREND_RECENCY_DECAY ** (years.max() - years)
    centered_years = years - np.average(years, weights=weights)
    sum_squares = weights @ centered_years**2
    sum_products = weights @ (
        centered_years * (values - np.average(values, weights=weights))
    )
    return float(sum_products / sum_squares) if sum_squares else 0.0


def _compute_attribute_salts(
    counts: DataFrame, join_keys: Sequence[str]
) -> dict[int, int]:
    """Compute join salts for low-cardinality attributes, where every value is a hot key."""
    return compute_salts(counts, join_keys, col("count"))


def _median(value: Column | str) -> Column:
    return when(F.sum("count") >= MIN_ROWS, percentile(value, 0.5, col("count")))


def _compute_premiums(counts: DataFrame) -> DataFrame:
    """Compute the median log pay premium over the grade median, per year and adjustment value."""
    grade_cols = PEER_GROUPS[0]
    attributes = ["year", *ADJUSTMENT_COLUMNS]
    grade_medians = counts.groupBy(*grade_cols).agg(_median("pay").alias("usual"))
    return (
        lookup_join(
            counts,
            grade_medians.dropna(),
            grade_cols,
            "inner",
            salts=compute_salts(counts, grade_cols),
        )
        .groupingSets([[name] for name in attributes], *attributes)
        .agg(_median(col("pay") - col("usual")).alias("share"))
    )


def _year_premium(premiums: DataFrame) -> Column:
    by_year = dict(sorted(premiums.select("year", "share").dropna().collect()))
    if not by_year:
        return lit(0.0)
    first_year, last_year = min(by_year), max(by_year)
    years_ahead = col("year") - last_year
    damped_years = (1 - F.pow(lit(TREND_DAMPING), years_ahead)) / (1 - TREND_DAMPING)
    extrapolated = by_year[last_year] + yearly_growth(by_year) * damped_years
    fallback = when(years_ahead > 0, extrapolated).otherwise(by_year[first_year])
    return coalesce(map_lookup("year", by_year, "double"), fallback)


def _with_premium(
    df: DataFrame,
    premiums: DataFrame,
    by_year: Column,
    salts: Mapping[str, Mapping[int, int]],
) -> DataFrame:
    premium_cols = [f"{name}_share" for name in ADJUSTMENT_COLUMNS]
    for name, premium_col in zip(ADJUSTMENT_COLUMNS, premium_cols):
        premium_lookup = premiums.select(name, col("share").alias(premium_col))
        df = lookup_join(df, premium_lookup, [name], salts=salts[name])
    return df.withColumn("premium", sum(map(or_zero, premium_cols), by_year))
