"""Estimate how much upcoming work depends on open sales opportunities.

Both steps in converting deals to hours are fitted on point-in-time data. Stated probabilities are
calibrated against the actual win rate of engagements with the same rating, and sales raise the
forecast only to the extent that leaders' hours have historically tracked sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, greatest, least, lit, when

from crewledger.functions.columns import map_lookup
from crewledger.functions.dates import month_number, truncate_to_month
from crewledger.functions.numbers import or_zero, safe_divide, total
from crewledger.functions.text import normalize_text
from crewledger.models.booked_hours import RECENCY_DECAY
from crewledger.operators.joins import lookup_join
from crewledger.operators.months import MonthWindow
from crewledger.operators.unions import union_all
from crewledger.plans.opportunities import is_open
from crewledger.plans.sales_history import (
    summarize_probability_ratings,
    get_probabilities_as_of,
    get_probability_updates,
)
from crewledger.rules import StaffRules

# The stated probability acts as a prior with the weight of this many closed engagements.
STATED_WEIGHT = 20


def forecast_sales(
    opportunities: DataFrame, history: DataFrame, as_of: date, rules: StaffRules
) -> DataFrame:
    """Sum ``won`` and probability-weighted open (``likely``) amounts per known region and month.

    Uses only probabilities recorded before ``as_of``, never the opportunities' own probability.
    """
    wins, losses = (count_if(col("final") == outcome) for outcome in (100, 0))
    pseudo_wins = STATED_WEIGHT * col("probability").cast("double") / 100
    win_rate = (wins + pseudo_wins) / (wins + losses + STATED_WEIGHT)
    open_ratings = summarize_probability_ratings(
        get_probability_updates(history, as_of)
    ).filter(is_open())
    # Safe to broadcast: there are fewer than 10,000 distinct open probabilities at two decimals.
    win_rates = broadcast(
        open_ratings.groupBy("probability").agg(win_rate.alias("chance"))
    )

    region = map_lookup(
        normalize_text("region"), {name.upper(): name for name in rules.calendars}
    )
    month = truncate_to_month("schedule_month")
    probabilities = get_probabilities_as_of(history, as_of)
    scheduled = (
        opportunities.filter(col("schedule_amount") > 0)
        .groupBy("engagement_name", region.alias("region"), month.alias("month"))
        .agg(F.sum("schedule_amount").alias("amount"))
    )
    return (
        lookup_join(scheduled.dropna(), probabilities, ["engagement_name"], "inner")
        .join(win_rates, "probability", "left")
        .groupBy("region", "month")
        .agg(
            total(when(col("probability") == 100, col("amount")), "double").alias(
                "won"
            ),
            total(col("amount") * col("chance"), "double").alias("likely"),
        )
    )


def compute_sales_outlook(
    load_history: DataFrame, sales: DataFrame, window: MonthWindow
) -> DataFrame:
    """Compute ``uplift`` and ``open_share`` per ``region`` and ``month`` in the planning window.

    The hours forecast already assumes average monthly sales, so ``uplift`` is the relative increase
    in hours from sales above that average. ``open_share`` is the fraction of the month's expected
    sales not yet won. The window functions run over only one row per region and month.

    Args:
        load_history: The ``load`` and count of ``leaders`` with bookings per region and past month.
        sales: The result of ``forecast_sales``.
    """
    global_window = Window.partitionBy(lit(0))
    region_window = Window.partitionBy("region")
    months_ago = month_number(lit(window.first_day)) - month_number("month")
    weight = when(
        months_ago > 0, col("leaders") * F.pow(lit(RECENCY_DECAY), months_ago)
    )

    def relative_deviation(value: Column, historical: Column) -> Column:
        weighted_mean = safe_divide(
            F.sum(weight * historical).over(region_window),
            F.sum(weight).over(region_window),
        )
        return F.round(safe_divide(value, weighted_mean) - 1, 9)

    won = col("won")
    load = col("load")
    expected = col("won") + col("likely")
    totals = (
        total(name, "double").alias(name)
        for name in ("leaders", "load", "won", "likely")
    )
    monthly_totals = (
        union_all([load_history, sales]).groupBy("region", "month").agg(*totals)
    )
    deviations = monthly_totals.withColumns(
        {
            "sales_swing": relative_deviation(won, won),
            "load_swing": relative_deviation(load, load),
            "expected_swing": relative_deviation(expected, won),
        }
    )

    # Weighted least-squares slope of load on sales, clipped from 0 (no effect) to 1 (proportional).
    sales_deviation = col("sales_swing")
    moments = (
        F.sum(weight * sales_deviation * other).over(global_window)
        for other in (col("load_swing"), sales_deviation)
    )
    elasticity = least(greatest(or_zero(safe_divide(*moments)), lit(0.0)), lit(1.0))
    return deviations.select(
        "region",
        "month",
        (elasticity * greatest("expected_swing", lit(0.0))).alias("uplift"),
        safe_divide("likely", expected).alias("open_share"),
    ).filter(window.contains("month"))
