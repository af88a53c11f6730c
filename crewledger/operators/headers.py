"""Normalize columns with manually entered headers to canonical names and types."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from crewledger.functions.columns import header
from crewledger.functions.dates import DateFormat, parse_date


class MissingColumnsError(ValueError):
    """Raised when a table has no accepted header for one or more required columns."""

    def __init__(self, missing: Sequence[str], table: str = "the table"):
        super().__init__(f"{table} is missing columns: {', '.join(missing)}")
        self.missing = list(missing)


def header_words(name: str) -> str:
    """Normalize a header to lowercase words, so that ``Step & Level`` matches ``step_level``.

    Spreadsheets wrap long headers, and some exports write the line break as a literal backslash-n.
    """
    return " ".join(re.findall(r"[^\W_]+", name.replace("\\n", " ").lower()))


def find_headers(
    headers: Iterable[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each canonical name to the header of its first matching alias. Omit unmatched names."""
    header_lookup: dict[str, str] = {}
    for name in headers:
        header_lookup.setdefault(header_words(name), name)
    matches_by_name = {
        name: [
            header_lookup[key]
            for key in map(header_words, candidates)
            if key in header_lookup
        ]
        for name, candidates in aliases.items()
    }
    return {name: matches[0] for name, matches in matches_by_name.items() if matches}


def resolve_headers(
    headers: Iterable[str], aliases: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map canonical names to headers with ``find_headers``, requiring a match for every name.

    Raises:
        MissingColumnsError: A canonical name has no matching header.
    """
    resolved = find_headers(headers, aliases)
    if missing := [name for name in aliases if name not in resolved]:
        raise MissingColumnsError(missing)
    return resolved


def select_canonical_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select the columns matched by ``resolve_headers``, aliased to their canonical names."""
    resolved = resolve_headers(df.columns, aliases)
    return df.select(*(header(source).alias(name) for name, source in resolved.items()))


def as_date(df: DataFrame, column: str, formats: Sequence[DateFormat]) -> Column:
    """Convert a date, timestamp or string column to dates, parsing strings with ``formats``."""
    if isinstance(df.schema[column].dataType, StringType):
        return parse_date(header(column), formats)
    return header(column).cast("date")


def coerce_dates(
    df: DataFrame, columns: Sequence[str], formats: Sequence[DateFormat]
) -> DataFrame:
    """Convert ``columns`` to dates. Strings that match none of the formats become null."""
    return df.withColumns({name: as_date(df, name, formats) for name in columns})
