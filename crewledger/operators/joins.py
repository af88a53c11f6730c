"""Skew-tolerant equi-joins and range joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    when,
    width_bucket,
    xxhash64,
)
from pyspark.sql.types import DateType

from crewledger.functions.columns import header, is_true
from crewledger.operators.skew import explode_salts, assign_salt, compute_salts


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: Sequence[str] = (),
    where: Column | None = None,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Inner- or left-join on same-named keys, keeping the join eligible for AQE skew handling.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A side that was just grouped by the key breaks the first
    condition, which is the usual case for a lookup table. Adding the key's hash to the join gives
    it a distinct partitioning, and lets the sort compare numbers instead of strings.

    Args:
        null_safe: The keys in ``on`` to compare with null-safe equality.
        where: An additional join condition on non-key columns.
        salts: The result of ``compute_salts`` for the left side. AQE detects skew by byte size
            and misses hot keys whose rows are narrow but expensive; these keys are always salted.
    """
    right_keys = {key: f"_their_{key}" for key in on}
    right = right.withColumnsRenamed(right_keys)
    # Equal values of different types, such as int and bigint, would hash differently.
    cast_keys = [
        col(right_keys[key]).try_cast(left.schema[key].dataType.simpleString())
        for key in on
    ]
    left_hash = xxhash64(*on)
    right_hash = xxhash64(*cast_keys)
    if salts:
        left = left.withColumn("_salt", assign_salt(left, left_hash, salts))
        right = right.withColumn("_their_salt", explode_salts(right_hash, salts))
        right_keys["_salt"] = "_their_salt"

    conditions = [left_hash == right_hash, *([] if where is None else [where])]
    for key, right_key in right_keys.items():
        lhs, rhs = col(key), col(right_key)
        conditions.append(lhs.eqNullSafe(rhs) if key in null_safe else lhs == rhs)
    return left.join(right, conditions, how).drop("_salt", *right_keys.values())


def fan_out(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two materialized tables in which a key may have many rows on both sides.

    Such a key fans out from a small input to a huge output, which AQE would assign to one task.
    Keys are therefore salted by their output row count. ``left`` must have a ``row_id`` column.
    """
    left_counts, right_counts = (side.groupBy(*on).count() for side in (left, right))
    key_counts = left_counts.join(
        right_counts.withColumnRenamed("count", "_partners"), list(on)
    )
    salts = compute_salts(
        key_counts, on, col("count").cast("double") * col("_partners")
    )
    if not salts:
        return lookup_join(left, right, on, "inner")
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = left.withColumn("_salt", assign_salt(left, xxhash64(*on), salts))
    replicated_df = right.withColumn("_salt", explode_salts(xxhash64(*on), salts))
    return (
        salted_df.repartition(num_partitions, *on, "_salt")
        .join(replicated_df, [*on, "_salt"])
        .drop("_salt")
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs in ``keys``, which may be of any size and contain duplicates."""
    return lookup_join(df, keys.select(*on).distinct(), on, "left_semi")


def flag_known_key(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    flag: str,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's key occurs in ``keys``."""
    known_keys = keys.select(*on).distinct().withColumn(flag, lit(True))
    return lookup_join(df, known_keys, on, salts=salts).withColumn(
        flag, is_true(col(flag))
    )


def compute_salts_across_columns(
    df: DataFrame, on_any: Sequence[str]
) -> dict[int, int]:
    """Run ``compute_salts`` on the combined values of several same-typed columns in one pass."""
    return compute_salts(df.select(explode(array(*on_any)).alias("value")), ["value"])


def semi_join_any(
    df: DataFrame,
    keys: DataFrame,
    on_any: Sequence[str],
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Keep rows that match ``keys`` on at least one ``on_any`` column, without duplicating them.

    An ``OR`` in the join condition would force a nested loop join, so each column gets an equi-join.

    Args:
        salts: The result of ``compute_salts_across_columns``, if already available or cheaper to
            compute on an upstream DataFrame.
    """
    salts = compute_salts_across_columns(df, on_any) if salts is None else salts
    flags = {column: f"_known_{column}" for column in on_any}
    flagged_df = df
    for column, flag in flags.items():
        flagged_df = flag_known_key(flagged_df, keys, [column], flag, salts)
    return flagged_df.filter(array_contains(array(*flags.values()), True)).drop(
        *flags.values()
    )


def override_attributes(
    df: DataFrame, reference_df: DataFrame, on: Sequence[str], stale: Sequence[str]
) -> DataFrame:
    """Replace the ``stale`` columns with those from ``reference_df``. Unmatched rows get nulls."""
    return lookup_join(df.drop(*stale), reference_df, on, salts=compute_salts(df, on))


@dataclass(frozen=True)
class Grid:
    """Equal-width bins over a date or numeric range, plus an underflow and an overflow bin."""

    low: float
    high: float
    slices: int

    @classmethod
    def fit(cls, df: DataFrame, column: str, num_bins: int = 8) -> "Grid":
        """Fit bins to the 1st to 99th percentiles to exclude outliers. Scans only ``column``."""
        percentiles = percentile_approx(_as_double(df, column), [0.01, 0.99], 200)
        low, high = df.agg(percentiles).first()[0] or (0, 0)
        return cls(low, high + 1, num_bins)

    def slice_of(self, value: Column) -> Column:
        """Return the bin index of ``value``, from 0 to ``slices + 1``."""
        return width_bucket(value, lit(self.low), lit(self.high), self.slices)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    by: Sequence[str],
    at: str,
    grid: Grid,
    *,
    bounds: tuple[str, str] = ("valid_from", "valid_to"),
    how: str = "left",
) -> DataFrame:
    """Join each point by key to the ranges containing it. Bounds are inclusive; null is unbounded.

    Each range is replicated to every ``grid`` bin it overlaps, so a point is compared only with
    nearby ranges, even when ``by`` is empty. The grid affects performance but not the result.
    """
    low, high = bounds
    first = coalesce(grid.slice_of(_as_double(ranges, low)), lit(0))
    last = coalesce(grid.slice_of(_as_double(ranges, high)), lit(grid.slices + 1))
    binned_ranges = ranges.withColumn(
        "_slice", explode(when(first <= last, sequence(first, last)))
    )
    binned_points = points.withColumn("_slice", grid.slice_of(_as_double(points, at)))
    out_of_range = is_true(col(at) < col(low)) | is_true(col(at) > col(high))
    return lookup_join(
        binned_points, binned_ranges, [*by, "_slice"], how, where=~out_of_range
    ).drop("_slice")


def _as_double(df: DataFrame, column: str) -> Column:
    is_date = isinstance(df.schema[column].dataType, DateType)
    return (unix_date(header(column)) if is_date else header(column)).cast("double")
