"""Date parsing and month arithmetic."""

import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    make_date,
    pmod,
    regexp_replace,
    sequence,
    timestamp_add,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from crewledger.functions.columns import ColumnOrName, as_column
from crewledger.rules import RulesError


class DateFormat(NamedTuple):
    """A date format: a regex that the whole string must match (``shape``) and a Spark pattern.

    ISO dates need no pattern and parse several times faster without one.
    """

    shape: str
    pattern: str | None = None


_YEAR_PATTERN = r"(?!0000)\d{4}"
ISO = DateFormat(rf"{_YEAR_PATTERN}-\d\d-\d\d")
US_SLASHED = DateFormat(rf"\d\d/\d\d/{_YEAR_PATTERN}", "MM/dd/yyyy")
US_DASHED = DateFormat(rf"\d\d-\d\d-{_YEAR_PATTERN}", "MM-dd-yyyy")
LONG_MONTH = DateFormat(rf"[A-Za-z]{{4,9}} \d\d?, {_YEAR_PATTERN}", "MMMM d, yyyy")
SHORT_MONTH = DateFormat(rf"[A-Za-z]{{3}} \d\d?, {_YEAR_PATTERN}", "MMM d, yyyy")

_LOCAL_TIMESTAMP_PATTERN = rf"{ISO.shape}[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONE_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# Regex for each supported field of a Spark datetime pattern.
_FIELD_REGEXES = {
    "yyyy": _YEAR_PATTERN,
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "a": "[AaPp][Mm]",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "hh", "mm", "ss"], r"\d\d"),
    **dict.fromkeys(["M", "d", "H", "h"], r"\d\d?"),
    **{"S" * digits: rf"\d{{1,{digits}}}" for digits in range(1, 10)},
}


def date_format(pattern: str) -> DateFormat:
    """The format of a Spark pattern such as ``M/d/yyyy`` or ``yyyy-MM-dd HH:mm:ss``.

    Raises:
        RulesError: The pattern has an unknown field, or lacks the year, month or day.
    """
    tokens = [match[0] for match in re.finditer(r"'[^']+'|([A-Za-z])\1*|.", pattern)]
    fields = {token for token in tokens if token.isascii() and token.isalpha()}
    if not fields <= _FIELD_REGEXES.keys() or not {field[0] for field in fields} >= set(
        "yMd"
    ):
        raise RulesError(
            f"{pattern!r} is not a date pattern with a year, a month and a day"
        )
    regex = "".join(
        _FIELD_REGEXES.get(token) or re.escape(token.strip("'")) for token in tokens
    )
    return ISO if pattern == "yyyy-MM-dd" else DateFormat(regex, pattern)


def parse_date(
    text: ColumnOrName, formats: Sequence[DateFormat], parser: Callable = try_to_date
) -> Column:
    """Parse text using one of ``formats``. Unmatched text and invalid dates become null.

    A regex match selects the format, which avoids the cost of failed parse attempts and prevents
    a bare number such as ``2115`` from being parsed as a year.
    """
    column = as_column(text)
    return coalesce(
        *(
            when(column.rlike(rf"\A{regex}\z"), parser(column, fmt))
            for regex, fmt in formats
        )
    )


def parse_timestamp(text: Column, formats: Sequence[DateFormat] = ()) -> Column:
    """Parse an ISO timestamp or one of ``formats``, converting values with an offset to UTC."""

    def parse_ntz(column: Column, pattern: str | None) -> Column:
        value = try_to_timestamp(column, lit(pattern)) if pattern else column
        return value.try_cast("timestamp_ntz")

    # Spark only parses a zone offset when the timestamp includes seconds.
    with_seconds = regexp_replace(text, r"(?<=[T ]\d\d:\d\d)(?!:)", ":00")
    zoned = when(
        text.rlike(rf"\A{_LOCAL_TIMESTAMP_PATTERN}{_ZONE_OFFSET_PATTERN}\z"),
        with_seconds,
    ).try_cast("timestamp_ltz")
    in_utc = timestamp_add(
        "MICROSECOND", unix_micros(zoned), timestamp_ntz_literal(datetime(1970, 1, 1))
    )
    return coalesce(
        parse_date(text, [DateFormat(_LOCAL_TIMESTAMP_PATTERN), *formats], parse_ntz),
        in_utc,
    )


def clamp_min_date(day: ColumnOrName, min_date: date) -> Column:
    """Clamp a date to a lower bound of ``min_date``. Unlike ``greatest``, this preserves nulls."""
    column = as_column(day)
    return when(column < min_date, lit(min_date)).otherwise(column)


def day_after(end: Column) -> Column:
    """Return the day after ``end``, or null for an open-ended period (null or 9999-12-31)."""
    return when(end < date.max, date_add(end, 1))


def truncate_to_month(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(day).cast("date"), "month")


def month_number(day: ColumnOrName) -> Column:
    """Return the months since year 0, so consecutive months map to consecutive integers."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(number: ColumnOrName) -> Column:
    """Convert a ``month_number`` back to the first day of that month."""
    column = as_column(number)
    return make_date(floor(column / 12).cast("int"), column % 12 + 1, lit(1))


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def inclusive_sequence(start: Column, end: Column) -> Column:
    """Return an inclusive date or integer range; null if ``start > end`` or either is null."""
    return when(start <= end, sequence(start, end))


def day_bitmask(month: ColumnOrName, start: Column, end: Column) -> Column:
    """Encode a month's days from ``start`` to ``end`` inclusive as a bitmask, one bit per day.

    A null bound is open-ended. Masks can be unioned and intersected with bitwise operators and
    counted with ``bit_count``, which avoids exploding to one row per day.
    """
    month_start = truncate_to_month(month)

    def mask_before(day: Column) -> Column:
        clamped = greatest(least(day, F.add_months(month_start, 1)), month_start)
        return (
            call_function(
                "shiftleft", lit(1).cast("long"), datediff(clamped, month_start)
            )
            - 1
        )

    excluded_mask = mask_before(coalesce(start, month_start))
    return mask_before(date_add(end, 1)).bitwiseAND(bitwise_not(excluded_mask))


def weekday_bitmask(month: ColumnOrName) -> Column:
    """Return a mask that selects weekdays (Monday to Friday) from a month's ``day_bitmask``."""
    six_weeks_from_monday = lit(int("0011111" * 6, 2))
    return call_function(
        "shiftright", six_weeks_from_monday, weekday(truncate_to_month(month))
    )


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from ``start`` to ``end`` inclusive."""

    def count_weekdays_before(day: Column) -> Column:
        since_monday = unix_date(day) + 3
        return 5 * floor(since_monday / 7) + least(pmod(since_monday, lit(7)), lit(5))

    return count_weekdays_before(date_add(end, 1)) - count_weekdays_before(start)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_start(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return timestamp_ntz_literal(datetime(day.year, day.month, day.day))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the source systems."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
