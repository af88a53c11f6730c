"""Sales opportunities, weighted by win probability."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct

from crewledger.functions.columns import map_lookup
from crewledger.functions.dates import truncate_to_month
from crewledger.functions.numbers import WEIGHTED_TOTAL_TYPE, total
from crewledger.functions.text import normalize_text, null_to_unknown
from crewledger.operators.months import MonthWindow
from crewledger.rules import HOME_REGION, SALES_OFFICES

SALES_REGIONS = (HOME_REGION, *SALES_OFFICES)

_DIMENSIONS = {"partner": "primary_partner", "region": "region"}


def filter_scheduled_in_window(
    opportunities: DataFrame, window: MonthWindow
) -> DataFrame:
    """Filter to opportunities scheduled within the window and add their ``month``."""
    scheduled_df = opportunities.filter(window.contains("schedule_month"))
    return scheduled_df.withColumn("month", truncate_to_month("schedule_month"))


def is_open(probability_column: str = "probability") -> Column:
    """Return true if an opportunity is neither won nor lost."""
    return (col(probability_column) > 0) & (col(probability_column) < 100)


def weighted_total() -> Column:
    """Return the exact sum of amounts weighted by probability, which is given as a percentage."""
    weighted_amount = col("schedule_amount") * col("probability") * lit(Decimal("0.01"))
    return total(weighted_amount, WEIGHTED_TOTAL_TYPE)


def sales_region() -> Column:
    """Map ``region`` to one of ``SALES_REGIONS``, ignoring case and padding; null if unmatched."""
    return map_lookup(
        normalize_text("region"), {name.upper(): name for name in SALES_REGIONS}
    )


def open_sales_by_region(opportunities: DataFrame, window: MonthWindow) -> DataFrame:
    """Compute ``open_weighted_amount`` per month and known ``sales_region``."""
    return (
        filter_scheduled_in_window(opportunities, window)
        .filter(is_open() & sales_region().isNotNull())
        .groupBy(sales_region().alias("sales_region"), "month")
        .agg(weighted_total().alias("open_weighted_amount"))
    )


def weighted_opportunities(opportunities: DataFrame, window: MonthWindow) -> DataFrame:
    """Count engagements and sum unweighted and weighted amounts per month, by partner and by region."""
    dimension_members = array(
        *(
            struct(
                lit(name).alias("dimension"), null_to_unknown(column).alias("member")
            )
            for name, column in _DIMENSIONS.items()
        )
    )
    return (
        filter_scheduled_in_window(opportunities, window)
        .select("*", inline(dimension_members))
        .groupBy("month", "dimension", "member")
        .agg(
            count_distinct("engagement_name").alias("engagements"),
            total("schedule_amount", "decimal(24,2)").alias("schedule_amount"),
            weighted_total().alias("weighted_amount"),
        )
    )
