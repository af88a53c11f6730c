"""Helpers to union DataFrames by column name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all``, adding each DataFrame's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
