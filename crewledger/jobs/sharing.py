"""Data sharing jobs: sanitised tables, review bundles and dashboard exports."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from crewledger.operators.months import months_forward
from crewledger.operators.unions import union_with_label
from crewledger.plans.bookings import client_phase_month, enriched_bookings
from crewledger.plans.leave import leave_detail, leave_summary
from crewledger.plans.privacy import (
    PrivacyPolicy,
    column_report,
    removal_report,
    sanitize,
)
from crewledger.plans.staff import enriched_leaders
from crewledger.rules import (
    DEFAULT_AS_OF,
    DEFAULT_RUN_TIME,
    PAY_RULES,
    STAFF_RULES,
    StaffRules,
)
from crewledger.session import run_concurrently, create_small_dataframe
from crewledger.sources.exports import (
    FORMATS,
    check_format,
    check_snapshot_absent,
    export_bundle,
    write_snapshot,
)
from crewledger.sources.schemas import HR_TABLES
from crewledger.sources.staffing import date_formats, parse_leave_dates
from crewledger.sources.tables import (
    MissingTableError,
    list_tables,
    output_folder,
    output_table,
    publish_all,
    read_as_stored,
    read_if_present,
    read_table,
)
from crewledger.sources.workspace import cleans_up, materialize

log = logging.getLogger(__name__)

PERSONAL_TABLES = (*HR_TABLES, "org_snapshot", "staff_users")

# Filter to one division and drop locations, but keep the employee number as a join key.
EXTRACT_POLICY = PrivacyPolicy(
    extra_keywords=("location",),
    keep_keywords=("employee number",),
    include_divisions=(PAY_RULES.division,),
)

REVIEW_TABLES = {
    "enriched_bookings": "Leaders' bookings with their details and current org units",
    "enriched_leaders": "Users in leadership roles with their current org units",
    "leave_detail": "Leave that leaders took or scheduled",
    "leave_summary_forward": "Leaders' leave per person and planning month",
}


def sanitize_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tables: Sequence[str] = PERSONAL_TABLES,
    policy: PrivacyPolicy = PrivacyPolicy(),
    dry_run: bool = False,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish tables without PII columns or out-of-scope rows, and report what was removed.

    Every input is read before anything is written. A dry run returns the report and writes nothing.
    """
    inputs = _read_raw_tables(spark, data_dir, tables)
    report_df = _build_removal_report(spark, inputs, policy)
    if not dry_run:
        _write_sanitized(
            inputs, report_df, policy, output_folder(spark, output), run_time
        )
    return report_df


def sanitize_all_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: PrivacyPolicy = PrivacyPolicy(),
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Sanitise all tables, keeping source column names, and flag each column as kept or removed.

    Raises:
        MissingTableError: The data directory does not exist or contains no tables.
    """
    inputs = _read_raw_tables(spark, data_dir, list_tables(spark, data_dir))
    if not inputs:
        raise MissingTableError(f"there are no tables in {data_dir}")
    report_df = _build_removal_report(spark, inputs, policy)
    outputs = _write_sanitized(
        inputs, report_df, policy, output_folder(spark, output), run_time
    )
    column_reports = {
        name: column_report(df.columns, outputs[name]) for name, df in inputs.items()
    }
    return (
        union_with_label(column_reports, "sheet")
        .join(broadcast(report_df), "sheet")
        .select(
            "sheet",
            "column_name",
            "removed",
            "original_rows",
            "kept_rows",
            "written_values",
        )
    )


def sanitized_comp_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    policy: PrivacyPolicy = EXTRACT_POLICY,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish a shareable extract of the salary history, with its removal report."""
    output_dir = output_folder(spark, output)
    sanitize_tables(
        spark,
        data_dir,
        output=output_dir,
        tables=["comp_history"],
        policy=policy,
        run_time=run_time,
    )
    return output_table(spark, output_dir, "comp_history").read()


@cleans_up
def review_bundle_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: StaffRules = STAFF_RULES,
) -> DataFrame:
    """Export the review tables as CSV with a shared timestamp, and return their manifest.

    A table whose input is missing is skipped with a warning.
    """
    bookings_df, users_df, snapshot_df, leave_df = (
        read_if_present(spark, data_dir, name, formats=date_formats(rules))
        for name in ("bookings", "staff_users", "org_snapshot", "leave_records")
    )
    tables = {}
    if users_df is not None:
        tables["enriched_leaders"] = enriched_leaders(users_df, snapshot_df, rules)
        if bookings_df is not None:
            tables["enriched_bookings"] = enriched_bookings(
                bookings_df, users_df, snapshot_df, rules
            )
    if leave_df is not None:
        leave_df = parse_leave_dates(leave_df, rules)
        tables["leave_detail"] = leave_detail(leave_df, users_df, rules)
        tables["leave_summary_forward"] = leave_summary(
            leave_df, users_df, months_forward(as_of), rules
        )
    for name in sorted(REVIEW_TABLES.keys() - tables.keys()):
        log.warning("skipping %s, whose input is unavailable", name)
    return export_bundle(
        spark, tables, REVIEW_TABLES, output_folder(spark, output), run_time
    )


@cleans_up
def export_in_formats(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    formats: Sequence[str] = FORMATS,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export hours by month, client and phase in multiple formats, and read each export back."""
    for file_format in formats:
        check_format(file_format)
    output_dir = output_folder(spark, output)
    df = materialize(
        client_phase_month(read_table(spark, data_dir, "bookings")), "export"
    )

    def write_export(file_format: str) -> DataFrame:
        return write_snapshot(
            df, output_dir, "client_phase_month", run_time, file_format
        ).rows

    exported_dfs = run_concurrently(spark, write_export, formats)
    return union_with_label(dict(zip(formats, exported_dfs)), "file_format")


def _read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    raw_dfs = run_concurrently(spark, partial(read_as_stored, spark, data_dir), tables)
    return dict(zip(tables, raw_dfs))


def _build_removal_report(
    spark: SparkSession, inputs: Mapping[str, DataFrame], policy: PrivacyPolicy
) -> DataFrame:
    report_df = union_with_label(
        {name: removal_report(df, policy) for name, df in inputs.items()}, "sheet"
    )
    return create_small_dataframe(spark, report_df.collect(), report_df.schema)


def _write_sanitized(
    inputs: Mapping[str, DataFrame],
    report_df: DataFrame,
    policy: PrivacyPolicy,
    output_dir: str,
    run_time: datetime,
) -> dict[str, DataFrame]:
    """Publish the sanitised tables and export the report, skipping tables with no columns left."""
    spark = report_df.sparkSession
    check_snapshot_absent(spark, output_dir, "sanitize_report", run_time)
    sanitized_dfs = {name: sanitize(df, policy) for name, df in inputs.items()}
    writable_dfs = {name: df for name, df in sanitized_dfs.items() if df.columns}
    published_dfs = publish_all(spark, writable_dfs, output_dir)
    write_snapshot(report_df, output_dir, "sanitize_report", run_time)
    return sanitized_dfs | dict(zip(writable_dfs, published_dfs))
