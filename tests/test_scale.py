"""Test optimizations for large, skewed tables: bounded groups, skew joins and scan pruning."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    lit,
    spark_partition_id,
    when,
)

from crewledger.jobs import get_all_jobs, bookings, capacity, compensation
from crewledger.operators.intervals import (
    coverage_count,
    interval_lookup,
    build_interval_pages,
    best_interval,
)
from crewledger.operators.joins import fan_out, lookup_join
from crewledger.operators.ordered import with_previous_row
from crewledger.operators.skew import compute_salts
from tests.building import day, make_df, collect_rows
from tests.comparing import physical_plan

ROWS = 150_000
DAYS = 1000
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def skewed_df(spark):
    """Build a DataFrame where a third of rows have key 0 and row ``n`` is dated ``day(n % DAYS)``."""
    row_id = col("id")
    return spark.range(ROWS, numPartitions=8).select(
        row_id.alias("row_id"),
        when(row_id % 3 == 0, 0).otherwise(row_id % 9973 + 1).alias("key"),
        date_add(lit(day(0)), (row_id % DAYS).cast("int")).alias("day"),
    )


def last_hot_key_row_id(offset: int) -> int:
    return max(row_id for row_id in range(offset, ROWS, DAYS) if row_id % 3 == 0)


def max_array_size(df, column: str) -> int:
    return df.agg(F.max(F.size(column))).first()[0]


def get_bookings_scan(df, configure) -> tuple[str, list[str]]:
    """Return the single bookings scan in the physical plan and the columns it reads."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (scan,) = [
        line for line in physical_plan(df).splitlines() if "bookings.parquet" in line
    ]
    return scan, re.findall(r"(\w+):", scan.split("ReadSchema: ")[1])


def test_interval_lookup_bounds_page_size_for_overlapping_hot_key_intervals(spark):
    intervals_df = skewed_df(spark).withColumn("end", date_add("day", 599))
    intervals_df = intervals_df.withColumnRenamed("day", "start")
    pages = build_interval_pages(intervals_df, ["key"])
    assert max_array_size(pages.numbered, pages.name) == 1

    points_df = make_df(spark, [(0, day(800)), (0, day(5000))], "key long, at date")
    result_df = interval_lookup(points_df, intervals_df, ["key"], "at")
    assert collect_rows(
        result_df.select("at", best_interval()["row_id"].alias("won"), coverage_count())
    ) == [
        (day(800), last_hot_key_row_id(800), 600 * ROWS // DAYS // 3),
        (day(5000), None, 0),
    ]


def test_with_previous_row_splits_hot_key_into_chunks(spark):
    lagged_df = with_previous_row(skewed_df(spark), ["key"], [])
    assert "windowspecdefinition(key" in physical_plan(
        lagged_df
    ) and "_cut" in physical_plan(lagged_df)
    steps_df = (
        lagged_df.filter("key = 0")
        .groupBy(expr("row_id - previous.row_id AS step"))
        .count()
    )
    assert collect_rows(steps_df) == [(None, 1), (3, ROWS // 3 - 1)]


def test_aqe_splits_skewed_partitions_for_lookup_join_but_not_plain_join(
    spark, configure
):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = skewed_df(spark)
    counts_df = skewed_df(spark).groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.agg(F.max(col("row_id") + col("count")))
        result_df.collect()
        return "skew=true" in physical_plan(result_df)

    assert uses_skew_join(lookup_join(df, counts_df, ["key"]))
    assert not uses_skew_join(df.join(counts_df, "key", "left"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_distributes_hot_and_null_keys_and_preserves_results(
    spark, configure, monkeypatch, how
):
    monkeypatch.setattr("crewledger.operators.skew.ROWS_PER_SALT", 1000)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    configure(NO_BROADCAST)
    df = skewed_df(spark).withColumn("key", when(col("row_id") % 3 != 1, col("key")))
    lookup_df = spark.range(5000).select(col("id").cast("int").alias("key"), "id")

    def get_partition_stats(joined_df) -> tuple[list[int], int]:
        by_partition = joined_df.withColumn("task", spark_partition_id()).groupBy(
            "task"
        )
        _, sizes, checksums = zip(
            *by_partition.agg(count("*"), F.sum(F.hash(*joined_df.columns))).collect()
        )
        return list(sizes), sum(checksums)

    unsalted_sizes, unsalted_checksum = get_partition_stats(
        lookup_join(df, lookup_df, ["key"], how)
    )
    salted_sizes, salted_checksum = get_partition_stats(
        lookup_join(df, lookup_df, ["key"], how, salts=compute_salts(df, ["key"]))
    )
    assert (sum(salted_sizes), salted_checksum) == (
        sum(unsalted_sizes),
        unsalted_checksum,
    )
    assert max(salted_sizes) < max(unsalted_sizes) / 2


def test_many_to_many_join_redistributes_hot_key_from_single_partition(
    spark, configure
):
    configure({**NO_BROADCAST, "spark.sql.shuffle.partitions": "32"})
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    left_df = spark.range(4000, numPartitions=1).select(
        col("id").alias("row_id"), join_key
    )
    right_df = spark.range(2000, numPartitions=1).select("id", join_key)
    partition_sizes = (
        fan_out(left_df, right_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 2000 * 1000 + 1000
    assert max(size for _, size in partition_sizes) < 2000 * 1000 / 5


@pytest.mark.parametrize(
    "name", ["hours_by_department_as_of", "person_identity_clusters"]
)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, messy_data, low_skew_limits, name
):
    result_df = get_all_jobs()[name](spark, messy_data)
    expected = collect_rows(result_df)
    spark_env = getattr(spark._jvm, "org.apache.spark.SparkEnv").get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_rows(result_df) == expected


def test_capacity_rollup_pushes_down_date_filter_and_prunes_columns(
    spark, small_data, configure
):
    scan, columns = get_bookings_scan(
        capacity.capacity_rollup(spark, small_data), configure
    )
    assert "GreaterThanOrEqual(booking_date,2025-07-01)" in scan
    assert columns == ["user_id", "booking_date", "total_hours"]


def test_salted_lookup_scans_bookings_once_with_pushdown_and_column_pruning(
    spark, messy_data, configure, low_skew_limits
):
    configure(NO_BROADCAST)
    scan, columns = get_bookings_scan(
        bookings.client_labor_cost(spark, messy_data), configure
    )
    assert "GreaterThan(incurred_hours,0.00)" in scan
    assert columns == ["user_id", "client", "booking_date", "incurred_hours"]


def test_pay_scale_is_broadcast_only_below_size_threshold(
    spark, small_data, configure, monkeypatch
):
    configure(NO_BROADCAST)
    broadcast_df = compensation.band_by_title_list(spark, small_data)
    monkeypatch.setattr("crewledger.operators.skew._BROADCAST_FILE_BYTES", 100)
    shuffled_df = compensation.band_by_title_list(spark, small_data)
    assert "SortMergeJoin" not in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert collect_rows(shuffled_df) == collect_rows(broadcast_df)
