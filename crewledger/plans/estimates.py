"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    year,
)

from crewledger.functions.dates import truncate_to_month
from crewledger.functions.numbers import MONEY_TYPE
from crewledger.functions.text import label
from crewledger.plans.salaries import EFFECTIVE_DATE, filter_yearly_dollar_salaries
from crewledger.rules import PLANNING_MONTHS

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_BOOKING_KEYS = ("user_id", "client", "project_code")
# Merge sketches in parallel: a large scan produces too many for a single task.
_MERGE_PARTITIONS = 128


def approx_salary_percentiles(
    compensation: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate yearly dollar salary percentiles per year and level, with rank error 1/accuracy."""
    cents = (col("salary") * 100).cast("long")
    percentile_cents = percentile_approx(cents, list(_QUANTILES.values()), accuracy)
    quantiles = [
        (col("cents")[index].cast("decimal(14,0)") / 100).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return (
        filter_yearly_dollar_salaries(compensation)
        .groupBy(year(EFFECTIVE_DATE).alias("year"), label("level").alias("level"))
        .agg(count("*").alias("salary_rows"), percentile_cents.alias("cents"))
        .select("year", "level", "salary_rows", *quantiles)
    )


def approx_staff_per_client(bookings: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate distinct users per client for each month and the planning window starting with it.

    Bookings are read once into monthly HyperLogLog sketches, which are then merged for the
    windows. The default precision gives a standard error of 1.6%.
    """
    monthly_sketches = (
        bookings.dropna(subset=["client", "user_id", "booking_date"])
        .groupBy("client", truncate_to_month("booking_date").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", precision).alias("users"),
        )
    )
    months_back = col("months_back")
    is_window_start = months_back == 0
    return (
        monthly_sketches.withColumn(
            "months_back", explode(lit(list(range(PLANNING_MONTHS))))
        )
        .groupBy("client", add_months("month", -months_back).alias("month"))
        .agg(
            F.max(when(is_window_start, col("rows"))).alias("booking_rows"),
            F.max(when(is_window_start, hll_sketch_estimate("users"))).alias(
                "users_month"
            ),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_four_months"),
        )
        .dropna(subset=["booking_rows"])
    )


def approx_frequent_booking_keys(
    bookings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find users, clients and projects with at least ``min_share`` of their column's non-null rows.

    A single scan builds frequent-items sketches, avoiding a shuffle by key. The count error is less
    than a quarter of ``min_share`` of the rows, and no key below half of ``min_share`` is reported.
    """
    max_items_tracked = lit(int(20 / min_share))

    def summarize_field(field: str) -> Column:
        top_items = call_function(
            "approx_top_k", col(field), max_items_tracked, max_items_tracked
        )
        return struct(
            lit(field).alias("field"),
            count(field).alias("rows"),
            top_items.cast("array<struct<item:string,count:bigint>>").alias("top"),
        )

    item = col("item")
    is_user = col("field") == "user_id"
    return (
        bookings.withColumn("merger", spark_partition_id() % _MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(array(*map(summarize_field, _BOOKING_KEYS)).alias("fields"))
        .select(inline("fields"))
        .withColumn("rows", F.sum("rows").over(Window.partitionBy("field")))
        .select("field", "rows", inline("top"))
        .groupBy("field", "rows", item)
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(
            item.isNotNull() & (col("estimated_rows") >= 0.75 * min_share * col("rows"))
        )
        .select(
            "field",
            when(is_user, item).cast("long").alias("user_id"),
            when(~is_user, item).alias("value"),
            "estimated_rows",
        )
    )
