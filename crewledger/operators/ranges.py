"""Range partitioning: split an ordered key into balanced ranges and look up a value's range."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, DataType

# At this sample size, ranges deviate from their target size by about an eighth.
_SAMPLES_PER_RANGE = 64


def range_bound(index: Column, bounds: Sequence, data_type: DataType) -> Column:
    """Return the bound at the zero-based ``index``, or null if the index is out of range.

    Bounds are passed to Spark as JSON, so they may be numbers, strings or dicts (for structs).
    """
    return get(from_json(lit(json.dumps(list(bounds))), ArrayType(data_type)), index)


def range_index(value: Column, bounds: Sequence, data_type: DataType) -> Column:
    """Count the ascending ``bounds`` that are at or below ``value``, using binary search."""
    if not bounds:
        return lit(0)

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = range_bound(index + stride - 1, bounds, data_type) <= value
        return when(can_advance, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(strides), lit(0), advance_index)


def quantile_bounds(
    rows: DataFrame, value: Column, within: Column, lot: Column, range_rows: int
) -> list:
    """Return bounds that split each ``within`` group into ranges of about ``range_rows`` rows.

    Groups smaller than twice that size are not split. Quantiles are estimated from a sample, so
    only the sample is sorted, and only one value per new range is collected to the driver.

    Args:
        lot: The hash used to select the sample. It must vary from row to row.
    """
    sample_modulus = max(range_rows // _SAMPLES_PER_RANGE, 1)
    step = range_rows // sample_modulus
    sample_df = rows.filter(pmod(lot, lit(sample_modulus)) == 0)
    group_window = Window.partitionBy("group")
    ranked_df = sample_df.select(within.alias("group"), value.alias("value")).select(
        "value",
        (row_number().over(group_window.orderBy("value")) - 1).alias("below"),
        count("*").over(group_window).alias("size"),
    )
    rank = col("below")
    bounds_df = ranked_df.filter(
        (rank % step == 0) & rank.between(step, col("size") - step)
    )
    return bounds_df.agg(sort_array(collect_set("value"))).first()[0]
