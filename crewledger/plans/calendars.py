"""Regional working calendars, which define the available hours per month."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_count,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    date_sub,
    last_day,
    lit,
    sort_array,
)

from crewledger.functions.columns import map_lookup, is_true
from crewledger.functions.dates import (
    US_DASHED,
    day_bitmask,
    truncate_to_month,
    parse_date,
    weekday_bitmask,
)
from crewledger.operators.headers import resolve_headers
from crewledger.operators.unions import union_with_label
from crewledger.rules import HOURS_PER_DAY, STAFF_RULES, StaffRules

# The sheets are maintained manually, and some values have ended up in unnamed columns.
_WORKING_DAYS_HEADERS = ("working_days", "column_9")
_CLOSURE_HEADERS = ("first_closure_day", "column_11")


def normalize_calendars(region_sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize the regional sheets to one schema and union them, without recomputing values."""
    return _union_region_sheets(region_sheets).drop("start_date", "end_date")


def get_working_hours(region_sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the stated ``available_hours`` for each ``region`` and ``month``."""
    hours = col("net_working_hours").alias("available_hours")
    region_hours = {
        region: sheet.select("month", hours) for region, sheet in region_sheets.items()
    }
    return union_with_label(region_hours, "region")


def with_working_hours(df: DataFrame, working_hours: DataFrame) -> DataFrame:
    """Add ``available_hours`` by region and month, or null if the calendar lacks that month.

    A calendar has twelve rows per year regardless of company size, so it is safe to broadcast.
    """
    return df.join(broadcast(working_hours), ["region", "month"], "left")


def working_day_bitmask() -> Column:
    """Build a bitmask of non-holiday, pre-closure weekdays from ``normalize_calendars`` output."""
    pre_closure_mask = day_bitmask(
        "month", truncate_to_month("month"), date_sub("first_closure_day", 1)
    )
    return aggregate(
        "holidays",
        pre_closure_mask.bitwiseAND(weekday_bitmask("month")),
        lambda mask, holiday: mask.bitwiseAND(
            bitwise_not(day_bitmask("month", holiday, holiday))
        ),
    )


def day_hours(rules: StaffRules) -> Column:
    """Return the hours per working day for each row's ``region``."""
    return coalesce(map_lookup("region", rules.day_hours, "int"), lit(HOURS_PER_DAY))


def calendar_audit(
    region_sheets: Mapping[str, DataFrame], rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Recompute each month's hours from weekdays, holidays and closures, and flag mismatches."""
    hours_per_day = day_hours(rules)
    stated = col("net_working_hours")
    computed = hours_per_day * bit_count(working_day_bitmask())
    month_start = truncate_to_month("month")
    month_end = last_day("month")
    bounds_match = (col("start_date") == month_start) & (col("end_date") == month_end)
    return _union_region_sheets(region_sheets).select(
        "region",
        "month",
        stated.alias("stated_hours"),
        computed.alias("computed_hours"),
        (~stated.eqNullSafe(computed)).alias("hours_differ"),
        is_true(hours_per_day * col("working_days").cast("long") != stated).alias(
            "days_differ"
        ),
        (~is_true(bounds_match)).alias("bounds_differ"),
    )


def _union_region_sheets(region_sheets: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        {region: _normalize_sheet(sheet) for region, sheet in region_sheets.items()},
        "region",
    )


def _normalize_sheet(sheet: DataFrame) -> DataFrame:
    holidays = array(*(name for name in sheet.columns if name.startswith("holiday_")))
    working_days_col = resolve_headers(sheet.columns, {"days": _WORKING_DAYS_HEADERS})[
        "days"
    ]
    closure_dates = [
        parse_date(name, [US_DASHED])
        for name in _CLOSURE_HEADERS
        if name in sheet.columns
    ]
    return sheet.select(
        "month",
        "start_date",
        "end_date",
        "net_working_hours",
        col(working_days_col).alias("working_days"),
        sort_array(array_distinct(array_compact(holidays))).alias("holidays"),
        coalesce(*closure_dates).alias("first_closure_day"),
        "billable_days",
        "total_closures",
    )
