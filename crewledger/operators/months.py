"""Calendar month windows and expansion of date intervals into monthly rows."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, when

from crewledger.functions.dates import (
    add_months,
    month_from_number,
    month_number,
    inclusive_sequence,
)
from crewledger.rules import PLANNING_MONTHS


@dataclass(frozen=True)
class MonthWindow:
    """A window of ``length`` consecutive calendar months, starting on ``first_day``."""

    first_day: date
    length: int

    @property
    def months(self) -> list[date]:
        """The first day of each month."""
        return [add_months(self.first_day, offset) for offset in range(self.length)]

    @property
    def last_day(self) -> date:
        """The last day of the last month."""
        return add_months(self.first_day, self.length) - timedelta(days=1)

    def contains(self, date_col: str) -> Column:
        """Return a range predicate on ``date_col`` that Spark can push down to the scan."""
        return col(date_col).between(self.first_day, self.last_day)

    def repeat(self, df: DataFrame) -> DataFrame:
        """Repeat each row once per ``month`` in the window."""
        return df.withColumn("month", explode(lit(self.months)))

    def __str__(self) -> str:
        return f"{self.first_day:%Y-%m} to {self.months[-1]:%Y-%m}"


def months_forward(as_of: date, length: int = PLANNING_MONTHS) -> MonthWindow:
    """Return a window of ``length`` months starting with the month of ``as_of``."""
    if length < 1:
        raise ValueError("a window needs at least one month")
    return MonthWindow(add_months(as_of, 0), length)


def months_trailing(
    df: DataFrame, date_col: str, as_of: date, length: int = PLANNING_MONTHS
) -> MonthWindow:
    """Return a window ending in the latest ``date_col`` month, or ``months_forward`` if none."""
    max_date = df.agg(F.max(date_col)).first()[0]
    return months_forward(
        add_months(max_date, 1 - length) if max_date else as_of, length
    )


def expand_to_months(
    df: DataFrame, start: str, end: str, window: MonthWindow | None = None
) -> DataFrame:
    """Explode each row into one row per ``month`` from ``start`` to ``end``, inclusive.

    Rows with a null bound or an end month before the start month are dropped. Months outside
    ``window`` are never generated, so the window size bounds the cost of long intervals.
    """
    first = month_number(start)
    last = month_number(end)
    if window:
        window_start = month_number(lit(window.first_day))
        window_end = window_start + (window.length - 1)
        first = when(first < window_start, window_start).otherwise(first)
        last = when(last > window_end, window_end).otherwise(last)
    return (
        df.withColumns({"_first": first, "_last": last})
        .withColumn("_month", explode(inclusive_sequence(col("_first"), col("_last"))))
        .select(*df.columns, month_from_number("_month").alias("month"))
    )


def days_in_month(start: str, end: str) -> tuple[Column, Column]:
    """Return an interval's start and end dates, clipped to the row's ``month``."""
    return greatest(start, "month"), least(end, F.last_day("month"))
