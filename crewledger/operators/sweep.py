"""Sweep-line resolution of overlapping intervals for keys with too many intervals to collect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    inline,
    lead,
    length,
    lit,
    struct,
    unix_date,
    when,
)

from crewledger.functions.dates import day_after

# Day numbers are offset to be positive; the open-ended sentinel is greater than all of them.
_DAY_OFFSET = 2**31
_OPEN_END = 2**32


def day_before_next(keys: Sequence[str]) -> Column:
    """Return the day before the key's next ``valid_from``. Rows must be unique by key and date."""
    return date_sub(
        lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")), 1
    )


def sweep_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's timeline into periods with the active interval ``count`` and max ``best``.

    ``intervals`` must have the keys, ``start``, ``end`` (null or >= ``start``) and ``best``.

    As in a centred interval tree, each interval is split at the highest bit where its start and
    end day numbers differ. With that bit as its level, it covers a suffix of one aligned block of
    ``2**level`` days and a prefix of the next. Within a block, all segments of that level touch
    the same boundary, so ``best`` is a running maximum towards that boundary. Each period's start
    date is looked up in one block per level used by its key.

    Intervals are pre-aggregated by key, level and day before the shuffle, so the work per key is
    bounded by the number of dates rather than the number of intervals, and no self-join is needed.
    """
    periods_df = _count_active_intervals(intervals, keys)
    combined_df = periods_df.unionByName(
        _best_intervals_by_level(intervals, keys), allowMissingColumns=True
    )
    is_period = col("count").isNotNull()
    key_levels = collect_set("level").over(Window.partitionBy(*keys))
    exploded_df = combined_df.withColumn(
        "levels", when(is_period, key_levels).otherwise(array("level"))
    ).withColumn("level", explode("levels"))

    day = _day_number("valid_from")
    block = call_function("shiftright", day, col("level"))
    sweep_window = (
        Window.partitionBy(*keys, "level", block)
        .orderBy(when(block % 2 == 0, day).otherwise(-day), is_period)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        exploded_df.withColumn("best", F.max("best").over(sweep_window))
        .filter(is_period)
        .groupBy(*periods_df.columns)
        .agg(F.max("best").alias("best"))
    )


def _count_active_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the periods between a key's interval boundaries with the active interval ``count``."""
    boundary_events = array(
        struct(col("start").alias("valid_from"), lit(1).alias("change")),
        struct(day_after(col("end")).alias("valid_from"), lit(-1).alias("change")),
    )
    active_count = F.sum("change").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return (
        intervals.select(*keys, inline(boundary_events))
        .dropna(subset=["valid_from"])
        .groupBy(*keys, "valid_from")
        .agg(F.sum("change").alias("change"))
        .select(
            *keys,
            "valid_from",
            day_before_next(keys).alias("valid_to"),
            active_count.alias("count")
        )
    )


def _best_intervals_by_level(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum ``best`` per key, level and interval endpoint (``valid_from``)."""
    end_day = coalesce(_day_number("end"), lit(_OPEN_END))
    level = length(F.bin(_day_number("start").bitwiseXOR(end_day))) - 1
    endpoint = explode(array("start", "end")).alias("valid_from")
    return (
        intervals.select(*keys, level.alias("level"), endpoint, "best")
        .dropna(subset=["valid_from"])
        .groupBy(*keys, "level", "valid_from")
        .agg(F.max("best").alias("best"))
    )


def _day_number(date_col: str) -> Column:
    return unix_date(date_col).cast("long") + _DAY_OFFSET
