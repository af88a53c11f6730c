"""Pair each document with its successor without an unpartitioned window."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crewledger.llm.documents import document_key, null_to_empty
from crewledger.operators.ranges import quantile_bounds, range_bound, range_index

DOCUMENTS_PER_RANGE = 4_000

_MAX_RANGES = 100_000


def with_next_document(
    docs: DataFrame, derived_columns: Mapping[str, Column]
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``derived_columns`` and a ``next`` struct for the successor.

    ``next`` holds the next document's text and derived columns. Documents are ordered by ascending
    id (nulls first), then by text hash, and the last wraps around to the first. Texts are shuffled
    once into balanced range partitions, so null or duplicate ids are spread across tasks. The first
    document of each range is also replicated to the previous range, so every document's successor
    is in the same partition.
    """
    keyed_df = docs.select(document_key(), null_to_empty().alias("text"))
    key = col("key")
    key_type = keyed_df.schema["key"].dataType
    lower_bounds = [bound.asDict() for bound in _compute_range_bounds(keyed_df)]
    keyed_df = keyed_df.withColumn("own", range_index(key, lower_bounds, key_type) - 1)
    is_first = key == range_bound(col("own"), lower_bounds, key_type)
    num_ranges = max(len(lower_bounds), 1)
    range_window = Window.partitionBy("range").orderBy("lent", "key")
    return (
        keyed_df.withColumn("lent", explode(sequence(lit(0), is_first.cast("int"))))
        .withColumn("range", pmod(col("own") - col("lent"), lit(num_ranges)))
        .repartitionById(num_ranges, "range")
        .withColumns(dict(derived_columns))
        .withColumn("next", lead(struct("text", *derived_columns)).over(range_window))
        .filter(col("lent") == 0)
        .select("key.doc_id", "text", *derived_columns, "next")
    )


def _compute_range_bounds(keyed_df: DataFrame) -> list:
    """Return the minimum key and the quantiles above it. They affect partitioning, not results."""
    row_count, min_key = keyed_df.agg(count("*"), F.min("key")).first()
    if not row_count:
        return []
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_size = max(
        min(DOCUMENTS_PER_RANGE, row_count // num_partitions),
        row_count // _MAX_RANGES,
        1,
    )
    bounds = quantile_bounds(keyed_df, col("key"), lit(0), xxhash64("key"), range_size)
    return [min_key, *(bound for bound in bounds if bound != min_key)]
