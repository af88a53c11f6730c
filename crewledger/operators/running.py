"""Global running totals computed without moving the table into a single partition."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, split

from crewledger.functions.columns import ColumnOrName
from crewledger.sources.workspace import materialize


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[ColumnOrName], value: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the exclusive prefix sum of the integer ``value``.

    Rows are range-partitioned on ``order_by``, so a hot leading key spans many tasks. Each
    partition is summed independently, then offset by the total of the preceding partitions; only
    the per-partition totals are collected. Ties in ``order_by`` are ordered arbitrarily. Range
    partitioning scans ``df`` twice, so materialize it first if it is expensive to compute.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    offsets = compute_partition_offsets(partitioned_df, "_range", value)
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        long_array(offsets)[col("_range")] + F.sum(value).over(running_window) - value
    )
    return (
        partitioned_df.repartitionById(len(offsets), "_range")
        .withColumn(output_col, prefix_sum)
        .drop("_range")
    )


def compute_partition_offsets(
    df: DataFrame, partition_col: str, value: Column
) -> list[int]:
    """Return, for each partition ID, the sum of ``value`` over all partitions with a lower ID."""
    totals = dict(df.groupBy(partition_col).agg(F.sum(value)).collect())
    preceding_totals = (
        totals.get(partition, 0) for partition in range(max(totals, default=0))
    )
    return list(accumulate(preceding_totals, initial=0))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array from non-empty ``values``, sent to the JVM in a single call."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
