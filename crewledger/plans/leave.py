"""Normalize leave records, match them to leaders and aggregate them for reporting.

The leave system has no user ids, so records are matched to leaders by exact full name or employee
number. Unless a function says otherwise, a record counts in full in every month that it overlaps.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    bround,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from crewledger.functions.dates import (
    ISO,
    US_SLASHED,
    day_bitmask,
    truncate_to_month,
    clamp_min_date,
    inclusive_sequence,
    timestamp_ntz_literal,
    weekdays_between,
)
from crewledger.functions.numbers import TOTAL_TYPE, or_zero, total
from crewledger.functions.text import (
    categorize,
    contains_ignore_case,
    blank_to_null,
    null_to_unknown,
)
from crewledger.operators.headers import coerce_dates
from crewledger.operators.intervals import (
    coverage_count,
    coverage_at,
    build_interval_pages,
)
from crewledger.operators.joins import (
    flag_known_key,
    lookup_join,
    compute_salts_across_columns,
    semi_join_any,
)
from crewledger.operators.months import (
    MonthWindow,
    days_in_month,
    expand_to_months,
    months_trailing,
)
from crewledger.operators.ranking import first_seen, top_n_rows, ordered_distinct_list
from crewledger.operators.skew import compute_salts
from crewledger.operators.unions import union_all
from crewledger.plans.bookings import with_histories
from crewledger.plans.calendars import day_hours, working_day_bitmask
from crewledger.plans.staff import full_name, filter_leaders, with_person_join_keys
from crewledger.rules import (
    LEAVE_CATEGORIES,
    OTHER_LEAVE,
    STAFF_RULES,
    WORKING_LEAVE,
    StaffRules,
)
from crewledger.sources.workspace import materialize

LEAVE_DATE_FORMATS = (ISO, US_SLASHED)
_IDENTIFIERS = ["full_name", "employee_number"]
_JOIN_KEYS_BY_MATCH_TYPE = {
    "by_name": _IDENTIFIERS[:1],
    "by_number": _IDENTIFIERS[1:],
    "by_both": _IDENTIFIERS,
}


def normalize_leave(leave: DataFrame) -> DataFrame:
    """Parse the dates and add ``end_date``, plus ``vacation_category`` if ``type`` is present.

    A record with no departure date lasts one day.
    """
    derived_columns = {"end_date": coalesce("departure_date", "start_date")}
    if "type" in leave.columns:
        derived_columns["vacation_category"] = categorize(
            "type", LEAVE_CATEGORIES, OTHER_LEAVE
        )
    return coerce_dates(
        leave, ["start_date", "departure_date"], LEAVE_DATE_FORMATS
    ).withColumns(derived_columns)


def filter_taken_leave(leave: DataFrame) -> DataFrame:
    """Return normalized leave that was used or scheduled, excluding unused allowances."""
    return normalize_leave(leave.filter((col("used") > 0) | (col("scheduled") > 0)))


def compute_identifier_salts(leave: DataFrame) -> dict[int, int]:
    """Compute salts for ``filter_leader_leave``. On raw records, this reads only two columns."""
    return compute_salts_across_columns(leave, _IDENTIFIERS)


def filter_leader_leave(
    leave: DataFrame,
    users: DataFrame | None,
    rules: StaffRules = STAFF_RULES,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return each record that matches a leader once, or all records if ``users`` is None."""
    if users is None:
        return leave
    return semi_join_any(
        leave, _get_leader_identifiers(users, rules), _IDENTIFIERS, salts
    )


def expand_leave_to_months(leave: DataFrame, window: MonthWindow) -> DataFrame:
    """Expand all used or scheduled leave to one row per record and overlapping window month."""
    return expand_to_months(filter_taken_leave(leave), "start_date", "end_date", window)


def aggregate_leave_by_person_month(leave: DataFrame, window: MonthWindow) -> DataFrame:
    """Count records and sum leave days per name and month for all staff. Supports streaming."""
    return (
        expand_leave_to_months(leave.filter(col("full_name").isNotNull()), window)
        .groupBy("full_name", "month")
        .agg(count("*").alias("records"), *_day_totals())
    )


def get_trailing_window(
    leave: DataFrame,
    users: DataFrame | None,
    as_of: date,
    rules: StaffRules = STAFF_RULES,
    salts: Mapping[int, int] | None = None,
) -> MonthWindow:
    """Return a window over the latest months of leader leave, for use with a stale export."""
    return months_trailing(
        filter_leader_leave(filter_taken_leave(leave), users, rules, salts),
        "start_date",
        as_of,
    )


def leave_detail(
    leave: DataFrame, users: DataFrame | None, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Return leaders' used or scheduled leave, with parsed dates and a category."""
    return filter_leader_leave(
        filter_taken_leave(leave), users, rules, compute_identifier_salts(leave)
    ).select(
        "row_id",
        "full_name",
        "first_name",
        "last_name",
        "employee_number",
        "job_title",
        "office_location",
        "type",
        "vacation_category",
        "start_date",
        "departure_date",
        "units",
        "used",
        "scheduled",
    )


def leave_by_category(detail: DataFrame) -> DataFrame:
    """Aggregate ``leave_detail`` by category: record count, day totals and start date range."""
    return detail.groupBy("vacation_category").agg(
        count("*").alias("records"),
        *_day_totals(),
        F.min("start_date").alias("earliest_start"),
        F.max("start_date").alias("latest_start"),
    )


def leave_months(
    leave: DataFrame,
    users: DataFrame | None,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Return one row per leader leave record and overlapping window month."""
    return filter_leader_leave(
        expand_leave_to_months(leave, window),
        users,
        rules,
        compute_identifier_salts(leave),
    ).select(
        "row_id",
        "month",
        "full_name",
        "first_name",
        "last_name",
        "employee_number",
        col("type").alias("vacation_type"),
        "vacation_category",
        col("used").alias("days_used"),
        col("scheduled").alias("days_scheduled"),
        "start_date",
        "end_date",
        "job_title",
        "office_location",
    )


def leave_summary(
    leave: DataFrame,
    users: DataFrame | None,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Aggregate leader leave per name and month, listing categories in first-seen order."""
    named_leave = leave.filter(col("full_name").isNotNull())
    categories = ordered_distinct_list("vacation_category", list(LEAVE_CATEGORIES))
    person_columns = [
        first_seen(name).alias(name)
        for name in ("first_name", "last_name", "employee_number")
    ]
    salts = compute_identifier_salts(leave) if salts is None else salts
    return (
        filter_leader_leave(
            expand_leave_to_months(named_leave, window), users, rules, salts
        )
        .groupBy("full_name", "month")
        .agg(*_day_totals(), categories.alias("vacation_category"), *person_columns)
    )


def leave_monthly_totals(
    leave: DataFrame,
    users: DataFrame | None,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Sum leader leave days, rounded to one decimal, and count distinct names per month."""

    def rounded_total(column: str) -> Column:
        return bround(total(column), 1).cast("decimal(22,1)").alias(f"total_{column}")

    return (
        leave_months(leave, users, window, rules)
        .groupBy("month")
        .agg(
            rounded_total("days_used"),
            rounded_total("days_scheduled"),
            count_distinct("full_name").alias("unique_employees"),
        )
    )


def prorate_by_month(leave: DataFrame, window: MonthWindow | None = None) -> DataFrame:
    """Prorate each record's leave days across its months by calendar days.

    A record that ends before it starts is treated as lasting one day.
    """
    start = col("start_date")
    end = col("end_date")
    clamped_leave = filter_taken_leave(leave).withColumn(
        "end_date", greatest(start, end)
    )
    overlap_start, overlap_end = days_in_month("start_date", "end_date")
    overlap_days = datediff(overlap_end, overlap_start) + 1
    total_days = datediff(end, start) + 1
    return expand_to_months(
        clamped_leave, "start_date", "end_date", window
    ).withColumns(
        {
            "calendar_days": overlap_days,
            "days_used": col("used").cast("double") * overlap_days / total_days,
            "days_scheduled": col("scheduled").cast("double")
            * overlap_days
            / total_days,
        }
    )


def leave_prorated(leave: DataFrame) -> DataFrame:
    """Return all staff leave per record and month, prorated to avoid double counting."""
    return prorate_by_month(leave).select(
        "row_id", "month", "full_name", "calendar_days", "days_used", "days_scheduled"
    )


def leave_calendar_daily(leave: DataFrame, window: MonthWindow) -> DataFrame:
    """Count the people on leave on each day of the window, by office and category."""
    clamped_leave = filter_taken_leave(
        leave.filter(col("full_name").isNotNull())
    ).select(
        "full_name",
        null_to_unknown("office_location").alias("office_location"),
        "vacation_category",
        clamp_min_date("start_date", window.first_day).alias("first"),
        least("end_date", lit(window.last_day)).alias("last"),
    )
    return (
        clamped_leave.withColumn(
            "leave_date", explode(inclusive_sequence(col("first"), col("last")))
        )
        .groupBy("leave_date", "office_location", "vacation_category")
        .agg(
            count_distinct("full_name").alias("people_away"),
            count("*").alias("records"),
        )
    )


def leave_match_audit(
    leave: DataFrame, users: DataFrame, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Count each record's leader matches by name and by number, and report whether they agree."""
    leader_identifiers = _get_leader_identifiers(users, rules)
    pair_salts = compute_salts(leave, _IDENTIFIERS)
    audit = flag_known_key(
        leave, leader_identifiers, _IDENTIFIERS, "same_leader", pair_salts
    )
    for column in _IDENTIFIERS:
        counts = leader_identifiers.groupBy(column).agg(
            count("*").alias(f"by_{column}")
        )
        audit = lookup_join(
            audit, counts, [column], salts=compute_salts(leave, [column])
        )
    name_matches = or_zero("by_full_name")
    number_matches = or_zero("by_employee_number")
    match_kind = (
        when(col("same_leader"), "both")
        .when((name_matches > 0) & (number_matches > 0), "conflict")
        .when(name_matches > 0, "name")
        .when(number_matches > 0, "number")
        .otherwise("none")
    )
    return audit.select(
        "row_id",
        name_matches.alias("leaders_by_name"),
        number_matches.alias("leaders_by_number"),
        match_kind.alias("match_kind"),
    )


def leave_name_preview(
    leave: DataFrame, users: DataFrame, limit: int = 10, rules: StaffRules = STAFF_RULES
) -> DataFrame:
    """Return the first ``limit`` names on leader leave, with record counts and the total name count."""
    leader_leave = filter_leader_leave(leave.dropna(subset=["full_name"]), users, rules)
    counts_by_name = leader_leave.groupBy("full_name").agg(count("*").alias("records"))
    matched_name_count = counts_by_name.agg(count("records")).scalar()
    return top_n_rows(counts_by_name, ["full_name"], limit).withColumn(
        "matched_names", matched_name_count
    )


def bookings_during_leave(
    bookings: DataFrame,
    users: DataFrame,
    leave: DataFrame,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Find the days on which a leader has hours booked while on leave.

    Leave records are counted by inclusion-exclusion: matches by name, plus matches by number, minus
    matches by both. This avoids joining leaders to individual records, which would fan out when
    many people share a name.
    """
    leave_intervals = materialize(_build_leave_intervals(leave), "absences")
    histories = [
        build_interval_pages(
            leave_intervals.select(*match_keys, "start", "end", "row_id"),
            match_keys,
            match_type,
        )
        for match_type, match_keys in _JOIN_KEYS_BY_MATCH_TYPE.items()
    ]
    name_matches, number_matches, both_matches = (
        coverage_count(coverage_at(match_type, "booking_date"))
        for match_type in _JOIN_KEYS_BY_MATCH_TYPE
    )
    valid_bookings = bookings.filter(
        (col("total_hours") > 0) & col("booking_date").isNotNull()
    )
    return (
        with_histories(valid_bookings, _get_leader_identifiers(users, rules), histories)
        .filter(name_matches + number_matches > 0)
        .withColumn("leave_rows", name_matches + number_matches - both_matches)
        .groupBy("user_id", "booking_date")
        .agg(
            total("total_hours").alias("booked_hours"),
            F.max("leave_rows").alias("leave_rows"),
        )
    )


def with_leave_hours(
    months: DataFrame,
    leave: DataFrame,
    users: DataFrame,
    calendars: DataFrame,
    window: MonthWindow,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Add ``leave_hours``, the working hours spent on leave, to each person-month.

    Each record's amount is prorated across its months by weekdays and capped at the working days it
    covers in each month. A person's monthly total is capped at the union of their covered days.
    Records are pre-aggregated by name, by number and by both, so a record that matches on either
    key counts once and people are never joined to individual records.

    Args:
        months: Rows with ``full_name``, ``employee_number``, ``region`` and ``month``.
        users: The users that ``months`` was built from, used to detect skewed names and numbers.
        calendars: The output of ``normalize_calendars``.
    """
    start = col("start_date")
    end = col("end_date")
    amount = greatest("used", lit(0)) + greatest("scheduled", lit(0))
    hours_per_unit = when(contains_ignore_case("units", "hour"), 1).otherwise(
        day_hours(rules)
    )
    centihours = (amount * 100).cast("decimal(20,0)") * hours_per_unit
    weighted_centihours = centihours * weekdays_between(
        *days_in_month("start_date", "end_date")
    )
    prorated_centihours = call_function(
        "div", weighted_centihours, greatest(weekdays_between(start, end), lit(1))
    )
    leave_day_mask = day_bitmask("month", start, end).bitwiseAND(col("open"))

    def mask_to_centihours(day_mask: Column) -> Column:
        return bit_count(day_mask) * (100 * day_hours(rules))

    absences = leave.filter(isnull("type") | ~col("type").isin(list(WORKING_LEAVE)))
    working_days = calendars.select(
        "region", "month", working_day_bitmask().alias("open")
    )
    identifiers = [blank_to_null(name).alias(name) for name in _IDENTIFIERS]
    monthly_leave = (
        expand_leave_to_months(absences, window)
        .filter(start <= end)
        .join(broadcast(working_days), "month")
        .groupBy(*identifiers, "region", "month")
        .agg(
            F.sum(least(prorated_centihours, mask_to_centihours(leave_day_mask))).alias(
                "taken"
            ),
            bit_or(leave_day_mask).alias("days"),
        )
    )
    monthly_leave = materialize(monthly_leave, "leave-hours")
    all_user_months = window.repeat(with_person_join_keys(users, rules))
    input_columns = months.columns
    for match_type, match_keys in _JOIN_KEYS_BY_MATCH_TYPE.items():
        join_keys = [*match_keys, "region", "month"]
        totals = monthly_leave.groupBy(*join_keys).agg(F.sum("taken"), bit_or("days"))
        totals = totals.toDF(*join_keys, match_type, f"days_{match_type}")
        months = lookup_join(
            months, totals, join_keys, salts=compute_salts(all_user_months, join_keys)
        )

    total_centihours = or_zero("by_name") + or_zero("by_number") - or_zero("by_both")
    combined_day_mask = or_zero("days_by_name").bitwiseOR(or_zero("days_by_number"))
    leave_hours = (
        least(total_centihours, mask_to_centihours(combined_day_mask)).cast(TOTAL_TYPE)
        / 100
    )
    return months.select(
        *input_columns, leave_hours.cast(TOTAL_TYPE).alias("leave_hours")
    )


def add_batch_metadata(
    batch_df: DataFrame, existing_df: DataFrame, batch_id: int, run_time: datetime
) -> DataFrame:
    """Add the batch id and load time to a new batch and align it with the existing table's schema."""
    metadata_columns = {
        "batch_id": lit(batch_id).cast("long"),
        "batch_last_run": timestamp_ntz_literal(run_time),
    }
    return union_all([existing_df.limit(0), batch_df.withColumns(metadata_columns)])


def count_records_by_start_month(leave: DataFrame) -> DataFrame:
    """Count records by start ``month``, which is null if the start date cannot be parsed."""
    return (
        normalize_leave(leave)
        .groupBy(truncate_to_month("start_date").alias("month"))
        .count()
    )


def _get_leader_identifiers(users: DataFrame, rules: StaffRules) -> DataFrame:
    identifiers = [blank_to_null(full_name()), blank_to_null("employee_number")]
    return (
        filter_leaders(users, rules.roles)
        .select("id", *identifiers)
        .toDF("id", *_IDENTIFIERS)
    )


def _build_leave_intervals(leave: DataFrame) -> DataFrame:
    """Return used or scheduled leave as an interval table with both identifiers."""
    return filter_taken_leave(leave).select(
        *(blank_to_null(name).alias(name) for name in _IDENTIFIERS),
        col("start_date").alias("start"),
        col("end_date").alias("end"),
        "row_id",
    )


def _day_totals() -> list[Column]:
    return [
        total("used").alias("days_used"),
        total("scheduled").alias("days_scheduled"),
    ]
