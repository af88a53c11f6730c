"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, count, floor

from crewledger.operators.joins import lookup_join

# Histogram bins per factor of e, which makes a bin about 0.05% wide.
_BINS_PER_E = 2048


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    output_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the exact median of each group's finite, non-null values.

    For an even count, the median is the mean of the two middle values.

    Spark's built-in ``median`` collects every distinct value of a group in one task. This instead
    uses a logarithmic histogram, whose size is independent of the row count, to find the one or two
    bins containing the median. Only the distinct values in those bins are then sorted.

    Args:
        weight: The number of rows each input row represents, if the input is pre-aggregated.
    """
    value = col("_value")
    value_counts = (
        df.dropna(subset=[column])
        .groupBy(*by, col(column).cast("double").alias("_value"))
        .agg((count("*") if weight is None else F.sum(weight)).alias("_n"))
        .withColumn("_bin", floor(asinh(value) * _BINS_PER_E))
    )
    histogram = value_counts.groupBy(*by, "_bin").agg(F.sum("_n").alias("_n"))
    median_bins = (
        histogram.withColumn("_total", F.sum("_n").over(Window.partitionBy(*by)))
        .withColumn("_below", _count_preceding_rows(by, "_bin"))
        .filter(_contains_median())
        .drop("_n")
    )
    return (
        lookup_join(value_counts, median_bins, [*by, "_bin"], "inner", null_safe=by)
        .withColumn(
            "_below", col("_below") + _count_preceding_rows([*by, "_bin"], "_value")
        )
        .filter(_contains_median())
        .groupBy(*by)
        .agg(avg(value).alias(output_col))
    )


def _count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("_n").over(Window.partitionBy(*partition_by).orderBy(order_by)) - col(
        "_n"
    )


def _contains_median() -> Column:
    """Check that at most half of the group is below this bin or value and at most half is above."""
    count_below = col("_below")
    total = col("_total")
    return (2 * count_below <= total) & (2 * (count_below + col("_n")) >= total)
