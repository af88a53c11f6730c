"""Jobs for sales pipeline history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crewledger.plans import sales_history
from crewledger.rules import DEFAULT_AS_OF
from crewledger.sources.tables import read_tables


def stated_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual win rate and time to win for engagements at each stated probability."""
    history_df, sales_df = read_tables(
        spark, data_dir, "opportunity_history", "opportunities"
    )
    return sales_history.probability_calibration(history_df, sales_df)


def weighted_sales_movement(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Break down monthly changes in open weighted sales by region: added, revised, won and lost."""
    sales_df, history_df = read_tables(
        spark, data_dir, "opportunities", "opportunity_history"
    )
    return sales_history.weighted_sales_movement(sales_df, history_df, as_of)
