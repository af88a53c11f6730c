"""Top-N selection, value counts and ranking. Aggregation always happens before sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    desc,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from crewledger.functions.columns import ColumnOrName
from crewledger.operators.joins import lookup_join


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ties: str = "one"
) -> DataFrame:
    """Return each group's row with the greatest ``order_by``; ``ties="all"`` keeps all tied rows.

    Ordering by ``row_id`` deduplicates an export, keeping the last row for each key.
    """
    if ties == "all":
        ranked_df = df.withColumn("_rank", struct(*order_by))
        max_df = ranked_df.groupBy(*keys).agg(F.max("_rank").alias("_rank"))
        return lookup_join(
            ranked_df, max_df, [*keys, "_rank"], "left_semi", null_safe=keys
        ).drop("_rank")
    if ties != "one":
        raise ValueError(f"ties must be 'one' or 'all', not {ties!r}")
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_by, *other_cols)).alias("_best"))
    return max_df.select(*keys, "_best.*").select(*df.columns)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null ``value`` of a column, unnormalized, with its ``row_count``."""
    values_df = df.select(col(column).alias("value")).dropna()
    return values_df.groupBy("value").agg(count("*").alias("row_count"))


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a one-based ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent values of a column, breaking ties by ascending value."""
    return top_n_rows(value_counts(df, column), [desc("row_count"), "value"], n)


def rank_and_total(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Add each row's ``rank`` by descending amount (ties share a rank) and its ``group_total``.

    The window runs over a group's distinct amounts instead of its rows, which keeps it small:
    positive whole-cent amounts summing to ``n`` cents have under ``sqrt(2 * n)`` distinct values.
    """
    amounts_df = df.groupBy(*keys, amount_col).agg(
        count("*").alias("_n"), F.sum(amount_col).alias("_sum")
    )
    rank_window = Window.partitionBy(*keys).orderBy(desc(amount_col))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = amounts_df.select(
        *keys,
        amount_col,
        (F.sum("_n").over(rank_window) - col("_n") + 1).cast("int").alias("rank"),
        F.sum("_sum").over(total_window).alias("group_total"),
    )
    return lookup_join(df, ranks_df, [*keys, amount_col], null_safe=[*keys, amount_col])


def first_seen(column: str, order_by: str = "row_id") -> Column:
    """Aggregate to the first non-null value, ordered by ``order_by``."""
    return min_by(column, when(col(column).isNotNull(), col(order_by)))


def ordered_distinct_list(
    column: str, values: Sequence[str], order_by: str = "row_id"
) -> Column:
    """Aggregate the known ``values`` that occur into a comma-separated string in first-seen order.

    Only one position is tracked per known value, so memory use is independent of group size.
    """
    first_positions = [
        struct(
            F.min(when(col(column) == value, col(order_by))).alias("position"),
            lit(value).alias("value"),
        )
        for value in values
    ]
    seen = F.filter(
        sort_array(array(*first_positions)), lambda x: x["position"].isNotNull()
    )
    return array_join(seen["value"], ", ")
