"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(column) if isinstance(column, str) else column


def header(name: str) -> Column:
    """Reference a column by its literal name, quoted to allow dots and backticks."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def map_lookup(
    key: ColumnOrName, mapping: Mapping, value_type: str = "string"
) -> Column:
    """Look up a key in a small dictionary, returning null if it is missing."""
    if not mapping:
        return lit(None).cast(value_type)
    map_expr = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_expr, as_column(key))
