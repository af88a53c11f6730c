"""Restatements of monthly hours caused by late entries and corrections after month-end close."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, when

from crewledger.functions.dates import add_months, truncate_to_month
from crewledger.functions.numbers import TOTAL_TYPE, total
from crewledger.operators.ranking import top_per_group
from crewledger.operators.unions import union_all


def booking_restatements(bookings: DataFrame, as_of: date) -> DataFrame:
    """Reconcile the hours reported at close with the current hours, per user and closed month.

    A month closes when the next one begins. Hours are late if no version of the booking existed at
    close. Any other difference is a correction, including a move to another user or month.

    Only the latest version of a booking in each update month can be current at a close.
    Deduplicating to those first limits each window partition to one row per month, regardless of
    how often the booking was re-sent.
    """
    versions = bookings.select(
        "booking_id",
        truncate_to_month("updated_at").alias("saved"),
        "updated_at",
        "user_id",
        truncate_to_month("booking_date").alias("month"),
        "total_hours",
    )
    window = Window.partitionBy("booking_id").orderBy("saved")
    month_end_versions = top_per_group(
        versions, ["booking_id", "saved"], ["updated_at"]
    ).withColumns(
        {
            "first_saved": F.min("saved").over(window),
            "replaced": lead("saved").over(window),
        }
    )

    month = col("month")
    hours = col("total_hours")
    is_current = isnull("replaced")
    was_reported = (col("saved") <= month) & (is_current | (col("replaced") > month))
    corrected_hours = col("current_hours") - col("reported_hours") - col("late_hours")
    return (
        # Keep user-months that appear only in versions superseded before any close.
        union_all([month_end_versions, versions.select("user_id", "month")])
        .filter(col("user_id").isNotNull() & (month < add_months(as_of, 0)))
        .groupBy("user_id", "month")
        .agg(
            total(when(was_reported, hours)).alias("reported_hours"),
            total(when(is_current, hours)).alias("current_hours"),
            total(when(is_current & (col("first_saved") > month), hours)).alias(
                "late_hours"
            ),
        )
        .withColumn("corrected_hours", corrected_hours.cast(TOTAL_TYPE))
    )
