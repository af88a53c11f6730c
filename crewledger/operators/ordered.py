"""Ordered window operations that spread hot keys across tasks.

Rows are ordered by an optional date and then by ``row_id``, their unique position in the export.
The keys, the date and ``row_id`` must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftright, struct, when

from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import broadcast_if_small, find_hot_keys

# Hot keys are split into chunks of at most 2**CHUNK_BITS rows.
CHUNK_BITS = 15


def max_before(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    output_col: str,
    day: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the maximum ``value`` over the preceding rows of the same key.

    Non-skewed keys use a single window. A key larger than one chunk is split by date and ``row_id``
    range. Each chunk's running maximum is computed independently and combined with the maximum of
    the preceding chunks, so the result does not depend on which keys are split.
    """
    date_cols = [day] if day else []
    order_by = [*date_cols, "row_id"]
    hot_keys = find_hot_keys(df, by, 2**CHUNK_BITS, lit(True).alias("_is_hot"))
    if hot_keys is None:
        return df.withColumn(
            output_col, F.max(value).over(_preceding_rows_window(by, order_by))
        )

    id_buckets = [
        shiftright("row_id", 2 * CHUNK_BITS),
        shiftright("row_id", CHUNK_BITS),
    ]
    levels = [*map(col, date_cols), *id_buckets]
    chunk_keys = {
        f"_cut{i}": when(col("_is_hot"), level) for i, level in enumerate(levels)
    }
    chunked_df = lookup_join(df, broadcast_if_small(hot_keys), by).withColumns(
        {**chunk_keys, "_value": value}
    )
    prefix_max_df = _max_of_earlier_chunks(
        chunked_df.filter("_is_hot"), by, list(chunk_keys)
    )
    return (
        chunked_df.withColumn(
            "_inside",
            F.max("_value").over(_preceding_rows_window([*by, *chunk_keys], order_by)),
        )
        .join(prefix_max_df, [*by, *chunk_keys], "left")
        .select(*df.columns, greatest("_inside", "_carried").alias(output_col))
    )


def with_previous_row(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], day: str | None = None
) -> DataFrame:
    """Add a ``previous`` struct of the lagged ordering columns and ``columns`` per key, or null."""
    row = struct(*([day] if day else []), "row_id", *columns)
    return max_before(df, by, row, "previous", day)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _max_of_earlier_chunks(
    df: DataFrame, by: Sequence[str], chunk_keys: Sequence[str]
) -> DataFrame:
    """Compute ``_carried``: the maximum over earlier sibling chunks and all before their parent."""
    *parent_keys, leaf_key = chunk_keys
    chunks = df.groupBy(*by, *chunk_keys).agg(F.max("_value").alias("_value"))
    sibling_max = F.max("_value").over(
        _preceding_rows_window([*by, *parent_keys], [leaf_key])
    )
    if not parent_keys:
        return chunks.select(*by, leaf_key, sibling_max.alias("_carried"))
    return (
        chunks.select(*by, *chunk_keys, sibling_max.alias("_siblings"))
        .join(_max_of_earlier_chunks(chunks, by, parent_keys), [*by, *parent_keys])
        .select(*by, *chunk_keys, greatest("_siblings", "_carried").alias("_carried"))
    )
