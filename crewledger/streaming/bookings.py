"""Tables updated incrementally from the bookings stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crewledger.functions.dates import truncate_to_month
from crewledger.functions.numbers import TOTAL_TYPE, total
from crewledger.plans.bookings import (
    aggregate_bookings_by_user_month,
    enriched_bookings,
)
from crewledger.plans.capacity import excess_hours, is_over_allocated, with_capacity
from crewledger.plans.staff import ORG_COLUMNS, filter_leaders
from crewledger.rules import STAFF_RULES, StaffRules
from crewledger.sources.filesystem import join_path
from crewledger.sources.keyed import KeyedTable
from crewledger.streaming.runner import run_available_now, run_foreach_batch

_PERSON_MONTH_KEYS = ["user_id", "month"]
_AGGREGATION_INPUT_COLUMNS = ["user_id", "booking_date", "total_hours"]
_CORRECTED_HOURS_SCHEMA = (
    f"user_id bigint, month date, booking_count bigint, booked_hours {TOTAL_TYPE}"
)
_WARNINGS_SCHEMA = f"user_id bigint, month date, booked_hours {TOTAL_TYPE}, available_hours int, excess_hours {TOTAL_TYPE}"


def refresh_booked_hours(bookings: DataFrame, target: str) -> DataFrame:
    """Update booking row counts and hours per user and month, writing only changed totals."""
    totals = aggregate_bookings_by_user_month(bookings).select(
        *_PERSON_MONTH_KEYS, "booking_rows", "booked_hours"
    )
    table = _open_person_month_table(bookings, target, totals.schema)
    run_foreach_batch(totals, target, table.apply)
    return table.read()


def refresh_corrected_hours(bookings: DataFrame, target: str) -> DataFrame:
    """Update person-month totals, counting only the latest version of each booking.

    The latest versions are stored alongside the totals. Each batch retracts the hours of superseded
    versions and adds those of the new versions, without re-aggregating other bookings.
    Only totals with a net change are written, so redelivered bookings update none of them.
    """
    versions = bookings.select("booking_id", "updated_at", *_AGGREGATION_INPUT_COLUMNS)
    path = join_path(target, "latest_bookings")
    latest_table = KeyedTable(
        bookings.sparkSession, path, ["booking_id"], versions.schema
    )
    totals_table = _open_person_month_table(
        bookings, target, StructType.fromDDL(_CORRECTED_HOURS_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        changes = latest_table.changes(
            latest_table.revise(batch_df, "updated_at", label)
        )
        deltas = _sum_by_person_month(_ledger_entries(changes)).filter(
            "booking_count != 0 OR booked_hours != 0"
        )
        totals_table.add(deltas, label, keep=col("booking_count") > 0)

    run_foreach_batch(versions, target, write_batch)
    return totals_table.read()


def refresh_over_allocation(
    bookings: DataFrame,
    users: DataFrame,
    hours: DataFrame,
    target: str,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Upsert a warning per over-allocated leader and month, deleting those resolved by corrections."""
    table = _open_person_month_table(
        bookings, target, StructType.fromDDL(_WARNINGS_SCHEMA)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        capacity_df = with_capacity(
            batch_df, filter_leaders(users, rules.roles), hours, rules
        )
        table.apply(
            capacity_df.withColumn("excess_hours", excess_hours()),
            label,
            is_over_allocated(),
        )

    totals = aggregate_bookings_by_user_month(bookings).select(
        *_PERSON_MONTH_KEYS, "booked_hours"
    )
    run_foreach_batch(totals, target, write_batch)
    return table.read()


def refresh_enriched_bookings(
    bookings: DataFrame,
    users: DataFrame,
    snapshot: DataFrame,
    target: str,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Append leaders' bookings with role and org units, using Spark's exactly-once file sink."""
    columns = [
        "booking_id",
        "user_id",
        "booking_date",
        "client",
        "total_hours",
        "updated_at",
        "role",
    ]
    enriched_df = enriched_bookings(bookings, users, snapshot, rules).select(
        *columns, *ORG_COLUMNS.values()
    )
    run_available_now(
        enriched_df.writeStream.format("parquet").option("path", target), target
    )
    return bookings.sparkSession.read.schema(enriched_df.schema).parquet(target)


def _open_person_month_table(
    bookings: DataFrame, target: str, schema: StructType
) -> KeyedTable:
    return KeyedTable(bookings.sparkSession, target, _PERSON_MONTH_KEYS, schema)


def _ledger_entries(changes: DataFrame) -> DataFrame:
    """Convert booking changes to person-month deltas. A negative ``sign`` marks a retraction."""
    return changes.select(
        "user_id",
        truncate_to_month("booking_date").alias("month"),
        col("sign").alias("booking_count"),
        (col("total_hours") * col("sign").cast("tinyint")).alias("booked_hours"),
    ).dropna(subset=_PERSON_MONTH_KEYS)


def _sum_by_person_month(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_PERSON_MONTH_KEYS).agg(
        F.sum("booking_count").alias("booking_count"),
        total("booked_hours").alias("booked_hours"),
    )
