"""Exact data profiling for any DataFrame. Each profile scans a column only once."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StringType

from crewledger.functions.columns import header
from crewledger.functions.numbers import or_zero, total
from crewledger.operators.joins import filter_by_keys
from crewledger.operators.ranking import value_counts
from crewledger.operators.unions import union_all
from crewledger.session import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's rows, nulls, blanks, padded values and distinct values.

    Columns of the same type share one scan and are pre-aggregated by value before the shuffle,
    so a skewed value shuffles only one row per task. An empty table reports zeros.
    """
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)

    def count_values(data_type: DataType, column_names: list[str]) -> DataFrame:
        cells = posexplode(array(*map(header, column_names))).alias("position", "cell")
        text = (
            col("cell")
            if isinstance(data_type, StringType)
            else lit(None).cast("string")
        )
        counts_df = df.select(cells).groupBy("position", "cell").count()
        return counts_df.select(
            lit(column_names)[col("position")].alias("column_name"),
            isnull("cell").alias("is_null"),
            text.alias("text"),
            "count",
        )

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")), "long")

    names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    trimmed = trim("text")
    return (
        union_all([names_df, *starmap(count_values, columns_by_type.items())])
        .groupBy("column_name")
        .agg(
            total("count", "long").alias("row_count"),
            count_rows_where(col("is_null")).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != col("text"))).alias(
                "padded_count"
            ),
            count_if(~col("is_null")).alias("distinct_count"),
        )
    )


def profile_measures(
    df: DataFrame, name_contains: str, among: DataFrame | None = None
) -> DataFrame:
    """Return the non-null count and, if numeric, the sum of each column matching ``name_contains``.

    Args:
        among: Keys to filter by. Rows are pre-aggregated per key before the filter is applied.
    """
    fields = [
        field for field in df.schema if name_contains.lower() in field.name.lower()
    ]
    if not fields:
        raise ValueError(f"no column name contains {name_contains!r}")

    partial_aggs, measures = [], []
    for position, field in enumerate(fields):
        is_numeric = isinstance(field.dataType, NumericType)
        column = header(field.name)
        count_alias = f"count_{position}"
        sum_alias = f"sum_{position}"
        partial_aggs.append(count(column).alias(count_alias))
        partial_aggs.append(F.sum(column if is_numeric else lit(0)).alias(sum_alias))
        measures.append(
            struct(
                lit(field.name).alias("column_name"),
                total(count_alias, "long").alias("non_null_count"),
                when(lit(is_numeric), total(sum_alias)).alias("total"),
            )
        )
    key_cols = [] if among is None else among.columns
    subtotals_df = df.groupBy(*key_cols).agg(*partial_aggs)
    if among is not None:
        subtotals_df = filter_by_keys(subtotals_df, among, key_cols)
    return subtotals_df.agg(array(*measures).alias("measures")).select(
        inline("measures")
    )


def summarize_table(df: DataFrame, key_cols: Sequence[str], date_col: str) -> DataFrame:
    """Return one row with the table's shape, date range, and null and duplicate key counts."""
    key_stats_df = df.groupBy(*key_cols).agg(
        count("*").alias("_rows"),
        F.min(date_col).alias("_first"),
        F.max(date_col).alias("_last"),
    )
    is_key_complete = reduce(and_, (col(name).isNotNull() for name in key_cols))
    key_row_count = when(is_key_complete, col("_rows"))
    return key_stats_df.agg(
        or_zero(F.sum("_rows")).alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        or_zero(F.sum(when(~is_key_complete, col("_rows")))).alias("null_key_rows"),
        count(key_row_count).alias("distinct_keys"),
        count_if(key_row_count > 1).alias("duplicated_keys"),
        or_zero(F.max(key_row_count)).alias("largest_key_rows"),
        F.min("_first").alias("earliest_date"),
        F.max("_last").alias("latest_date"),
    )


def measure_content_size(df: DataFrame) -> DataFrame:
    """Return one row with the counts of rows, non-null non-empty cells, and string characters."""
    filled_counts, char_counts = [], []
    for field in df.schema:
        column = header(field.name)
        if isinstance(field.dataType, StringType):
            filled_counts.append(count_if(column != ""))
            char_counts.append(or_zero(F.sum(length(column))))
        else:
            filled_counts.append(count(column))
    zero = lit(0).cast("long")
    return df.agg(
        count("*").alias("row_count"),
        sum(filled_counts, zero).alias("filled_cells"),
        sum(char_counts, zero).alias("text_chars"),
    )


def compute_checksum(df: DataFrame) -> str:
    """Return a table checksum that ignores row order but is sensitive to duplicate rows."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20,0)")
    return str(df.agg(F.sum(row_hash)).first()[0])


def find_unexpected_values(
    df: DataFrame, column: str, is_expected: Column
) -> DataFrame:
    """Return the non-null values of a column that fail ``is_expected``, with their row counts."""
    return value_counts(df.filter(~is_expected), column)


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules whose failure condition is true. Null counts as a pass."""
    return array_compact(array(*(when(failed, name) for name, failed in rules.items())))


def first_failed_rule(rules: Mapping[str, Column], default: str) -> Column:
    """Return the name of the first rule whose failure condition is true, or ``default``."""
    return coalesce(
        *(when(failed, name) for name, failed in rules.items()), lit(default)
    )
