"""Hot key detection and salting for skewed data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from crewledger.functions.columns import map_lookup
from crewledger.functions.numbers import or_zero
from crewledger.sources.filesystem import is_input_smaller_than
from crewledger.sources.workspace import materialize

ROWS_PER_SALT = 50_000

# Well below Spark's auto-broadcast threshold, since lookup tables compress unusually well.
_BROADCAST_FILE_BYTES = 2 * 2**20

# Limit how much salting replicates a lookup table's rows.
_MAX_SALTED_KEYS = 32
_MAX_SALTS = 4096


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int, *aggs: Column
) -> DataFrame | None:
    """Return keys with more than ``threshold`` rows and their ``aggs``, or ``None`` if none exist.

    Keys are counted eagerly so that plans can skip skew handling when there is no skew. The result
    is materialized, so its actual size is known when deciding whether to broadcast it.
    """
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"), *aggs)
    hot_keys_df = counts_df.filter(col("_rows") > threshold).drop("_rows")
    observation = Observation()
    materialized_df = materialize(
        hot_keys_df.observe(observation, F.count("*").alias("keys")), "hot-keys"
    )
    return materialized_df if observation.get["keys"] else None


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small.

    Intended for joins whose shuffle is inherently skewed, such as a join to a list of hot keys.
    For larger tables, Spark chooses the join strategy and shuffles if necessary.
    """
    return broadcast(df) if is_input_smaller_than(df, _BROADCAST_FILE_BYTES) else df


def compute_salts(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> dict[int, int]:
    """Return a mapping from key hash to number of salts for the hottest join keys.

    Salting only affects partitioning, so unlisted keys still join correctly, and the counts may
    come from any cheaper table with roughly the same keys. Streaming DataFrames cannot be counted
    in advance and get no salts.

    Args:
        weight: The row count that each input row represents, if ``df`` is pre-aggregated.
    """
    if df.isStreaming:
        return {}
    row_count = F.sum(lit(1) if weight is None else weight).alias("size")
    counts_df = (
        df.groupBy(xxhash64(*keys)).agg(row_count).filter(col("size") > ROWS_PER_SALT)
    )
    hot_keys = counts_df.orderBy(desc("size")).take(_MAX_SALTED_KEYS)
    return {
        key_hash: min(math.ceil(count / ROWS_PER_SALT), _MAX_SALTS)
        for key_hash, count in hot_keys
    }


def assign_salt(df: DataFrame, key_hash: Column, salts: Mapping[int, int]) -> Column:
    """Return a retry-stable salt derived from ``row_id`` if present, else from the partition ID."""
    salt_source = F.hash("row_id") if "row_id" in df.columns else spark_partition_id()
    return or_zero(pmod(salt_source, map_lookup(key_hash, salts)))


def explode_salts(key_hash: Column, salts: Mapping[int, int]) -> Column:
    """Replicate a row once for each salt of its key."""
    return explode(sequence(lit(0), or_zero(map_lookup(key_hash, salts) - 1)))
