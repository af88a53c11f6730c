"""Normalize manually entered text into join keys and labels. "Blank" means empty or only spaces."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    lit,
    lower,
    rtrim,
    split,
    trim,
    upper,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column, map_lookup

WHITE_SPACE = " \t\n\r\f\v"
UNKNOWN = "UNKNOWN"


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(trim(text) != "", as_column(text))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null or blank text."""
    return blank_to_null(text).isNull()


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and uppercase text for case-insensitive comparison."""
    return upper(trim(text))


def normalize_hr_text(text: ColumnOrName) -> Column:
    """Uppercase text and trim trailing spaces to match the HR database's collation."""
    return upper(rtrim(text))


def equals_ignore_case(text: ColumnOrName, value: str) -> Column:
    """Check whether the text equals ``value``, ignoring case and trailing spaces."""
    return normalize_hr_text(text) == value.rstrip(" ").upper()


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case."""
    return upper(text).contains(substring.upper())


def label(text: ColumnOrName) -> Column:
    """Normalize text into a grouping key, mapping null and blank values to ``UNKNOWN``."""
    return coalesce(normalize_text(blank_to_null(text)), lit(UNKNOWN))


def null_to_unknown(text: ColumnOrName) -> Column:
    """Replace null with the placeholder ``Unknown``, leaving other values unchanged."""
    return coalesce(text, lit("Unknown"))


def employee_key(number: ColumnOrName) -> Column:
    """Build a join key from an employee number. Blank values become null so they never match."""
    return normalize_hr_text(blank_to_null(number))


def email_key(email: ColumnOrName) -> Column:
    """Build an email join key for use within the HR system. Blank values become null."""
    return lower(trim(blank_to_null(email)))


def clean_email(email: ColumnOrName) -> Column:
    """Lowercase an email from a file export and strip all leading and trailing whitespace."""
    return lower(btrim(email, lit(WHITE_SPACE)))


def list_items(cell: ColumnOrName) -> Column:
    """Split text into distinct uppercase items, delimited by a comma and one optional space."""
    items = array_remove(split(upper(coalesce(cell, lit(""))), ", ?"), "")
    return array_distinct(items)


def categorize(
    text: ColumnOrName,
    categories: Mapping[str, Iterable[str]],
    default: str | None = None,
) -> Column:
    """Map text to its category by exact match, using ``default`` for null or unmatched values."""
    mapping = {
        member: name for name, members in categories.items() for member in members
    }
    return coalesce(map_lookup(text, mapping), lit(default))
