"""Deterministic random sampling with an exact sample size."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    shiftright,
    xxhash64,
)

from crewledger.operators.running import with_prefix_sum
from crewledger.sources.workspace import materialize

_BUCKET_BITS = 10


def sample_exact(
    df: DataFrame, key: str, fraction: float, at_least: int = 0, seed: int = 0
) -> DataFrame:
    """Sample ``min(n, max(at_least, floor(fraction * n)))`` of ``n`` rows with a unique ``key``.

    Rows with the lowest hashes of seed and key are selected, so the result is independent of
    partitioning and row order. To avoid a global sort, a histogram of 1,024 hash buckets, which
    bounds the broadcast size, determines which buckets are included in full. Only the boundary
    bucket is ranked, with parallelism that scales with its size.
    """
    if not 0 <= fraction <= 1 or at_least < 0:
        raise ValueError(
            "fraction must lie between 0 and 1 and at_least must not be negative"
        )
    key_hash = xxhash64(lit(seed).cast("long"), key)
    hashed_df = df.withColumns(
        {"_draw": key_hash, "_range": shiftright(key_hash, 64 - _BUCKET_BITS)}
    )

    running_window = Window.orderBy("_range")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_size = floor(F.sum("_n").over(total_window) * lit(Decimal(str(fraction))))
    bucket_offset = F.sum("_n").over(running_window) - col("_n")
    quotas_df = (
        hashed_df.groupBy("_range")
        .agg(count("*").alias("_n"))
        .withColumn(
            "_quota", greatest(target_size.cast("long"), lit(at_least)) - bucket_offset
        )
        .filter(col("_quota") > 0)
    )
    candidates_df = hashed_df.join(
        broadcast(materialize(quotas_df, "quotas")), "_range"
    )
    is_boundary = col("_quota") < col("_n")
    boundary_df = with_prefix_sum(
        candidates_df.filter(is_boundary), ["_draw", key], lit(1), "_place"
    )
    return (
        candidates_df.filter(~is_boundary)
        .select(*df.columns)
        .unionByName(
            boundary_df.filter(col("_place") < col("_quota")).select(*df.columns)
        )
    )
