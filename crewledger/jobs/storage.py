"""Jobs that load, upsert and archive stored tables. Each is safe to interrupt and rerun."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from crewledger.functions.casts import replace_null_markers
from crewledger.functions.dates import add_months, date_format, truncate_to_month
from crewledger.functions.numbers import total
from crewledger.operators.inference import describe_columns, with_inferred_types
from crewledger.operators.profiling import measure_content_size
from crewledger.operators.unions import union_with_label
from crewledger.rules import DEFAULT_AS_OF
from crewledger.session import run_concurrently, create_small_dataframe
from crewledger.sources.checks import deferred_checks
from crewledger.sources.conforming import conform_source
from crewledger.sources.csv_files import find_csv_exports, is_csv, read_csv
from crewledger.sources.filesystem import join_path, exists, list_names, escape_glob
from crewledger.sources.keyed import KeyedTable
from crewledger.sources.schemas import BOOKING_VERSION, SCHEMAS, schema_of
from crewledger.sources.tables import (
    READ_ERRORS,
    MissingTableError,
    output_folder,
    output_table,
    publish,
    read_table,
)
from crewledger.sources.versions import VersionedTable
from crewledger.sources.workspace import cleans_up, materialize, temporary_tables

log = logging.getLogger(__name__)

EXPORTED_SOURCES = (
    "bookings",
    "staff_users",
    "org_snapshot",
    "leave_records",
    "opportunities",
    "work_hours_us",
    "work_hours_uae",
    "work_hours_europe",
    "salary_bands",
)
_LOAD_REPORT_SCHEMA = "source string, status string, row_count bigint, filled_cells bigint, text_chars bigint"


@cleans_up
def source_files_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    sources: Sequence[str] = EXPORTED_SOURCES,
    inputs: Mapping[str, str] | None = None,
    single_line: Sequence[str] = (),
    date_formats: Sequence[str] = (),
    null_markers: Sequence[str] = (),
    unversioned_bookings: bool = False,
) -> DataFrame:
    """Load each source's ``<name>.csv`` export into a typed table and return a load report.

    A source's status is ``loaded``, ``missing`` or ``failed``. Missing and failed sources keep
    their previous table and do not block the others. A load fails if it would drop a record or
    alter a value, and the error names the file or the columns. The output directory can be used
    as ``data_dir`` for other jobs.

    Args:
        inputs: Per-source path overrides: a file name in ``data_dir``, or a full path.
        single_line: Sources in which a line break inside a field is an error.
        date_formats: Spark datetime patterns for non-ISO dates.
        null_markers: Strings the source systems use for null, such as ``NULL`` or ``N/A``.
        unversioned_bookings: Load bookings without ``booking_id`` and ``updated_at``.
    """
    if unknown := [name for name in (*sources, *(inputs or {})) if name not in SCHEMAS]:
        raise ValueError(f"no schema is declared for {', '.join(unknown)}")
    output_dir = output_folder(spark, output)
    formats = list(map(date_format, date_formats))
    required_cols, drop_cols = (
        ((), BOOKING_VERSION) if unversioned_bookings else (BOOKING_VERSION, ())
    )
    paths = find_csv_exports(spark, data_dir) | {
        name: path if "/" in path else join_path(data_dir, path)
        for name, path in (inputs or {}).items()
    }

    def load_source(name: str) -> tuple:
        path = paths.get(name, join_path(data_dir, f"{name}.csv"))
        multiline = name not in single_line
        if not exists(spark, path):
            log.warning("there is no export of %s at %s", name, path)
            return (name, "missing", 0, 0, 0)
        try:
            with deferred_checks() as checks:
                raw_df = read_csv(
                    spark, path, quoted_line_breaks=multiline, checks=checks
                )
                raw_df = replace_null_markers(raw_df, null_markers)
                typed_df = conform_source(
                    raw_df, name, required_cols, formats=formats, checks=checks
                )
                published_df = publish(
                    typed_df.drop(*drop_cols), output_dir, name, checks
                )
        except READ_ERRORS as error:
            log.error("could not load %s: %s", path, error)
            return (name, "failed", 0, 0, 0)
        return (name, "loaded", *measure_content_size(published_df).first())

    return create_small_dataframe(
        spark, run_concurrently(spark, load_source, sources), _LOAD_REPORT_SCHEMA
    )


@cleans_up
def source_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    single_line: Sequence[str] = (),
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Load every CSV export in a directory with an inferred schema and describe its columns.

    A source that fails to load is logged and skipped without blocking the others.

    Args:
        single_line: Sources in which a line break inside a field is an error.
        null_markers: Strings the source systems use for null, such as ``NULL`` or ``N/A``.

    Raises:
        MissingTableError: No export could be loaded.
    """
    output_dir = output_folder(spark, output)
    paths = find_csv_exports(spark, data_dir)

    def load_source(name: str) -> DataFrame | None:
        path = paths[name]
        multiline = name not in single_line
        try:
            with deferred_checks() as checks:
                raw_df = read_csv(
                    spark, path, quoted_line_breaks=multiline, checks=checks
                )
                typed_df = with_inferred_types(
                    replace_null_markers(raw_df, null_markers)
                )
            return describe_columns(publish(typed_df, output_dir, name))
        except READ_ERRORS as error:
            log.error("could not load %s: %s", path, error)
            return None

    results = zip(paths, run_concurrently(spark, load_source, paths))
    profiles = {
        name: profile_df for name, profile_df in results if profile_df is not None
    }
    if not profiles:
        raise MissingTableError(f"no CSV export in {data_dir} could be loaded")
    return union_with_label(profiles, "source")


def bookings_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    date_formats: Sequence[str] = (),
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Upsert booking extracts into ``bookings_latest``, keeping each booking's latest version.

    Every file or directory in ``data_dir`` is a complete extract, unless its name starts with
    ``_``. Extracts use the source system's column names and are read as CSV or Parquet depending
    on the file name. They are merged in name order, skipping those an earlier run has processed.
    An extract that cannot be read losslessly, or has a row with no id or update timestamp, fails
    the run before it is merged.

    Args:
        date_formats: Spark datetime patterns for non-ISO dates.
        null_markers: Strings the source systems use for null, such as ``NULL`` or ``N/A``.
    """
    schema = schema_of("bookings")
    formats = list(map(date_format, date_formats))
    target_path = join_path(output_folder(spark, output), "bookings_latest")
    table = KeyedTable(spark, target_path, ["booking_id"], schema)
    processed_extracts = {version.label for version in table.versions.newest_first()}
    for name in list_names(spark, data_dir):
        if name in processed_extracts:
            continue
        path = join_path(data_dir, name)
        with temporary_tables(spark):
            raw_df = (
                read_csv(spark, path)
                if is_csv(name)
                else spark.read.parquet(escape_glob(path))
            )
            raw_df = replace_null_markers(raw_df, null_markers)
            extract_df = conform_source(
                raw_df, "bookings", BOOKING_VERSION, formats=formats
            )
            if is_csv(name):
                extract_df = materialize(extract_df, "extract")
            metrics = table.upsert(extract_df, "updated_at", label=name).notes
        counts = (metrics[outcome] for outcome in ("inserted", "updated", "unchanged"))
        log.info("%s: %d inserted, %d updated, %d unchanged", name, *counts)
    return table.read()


@cleans_up
def bookings_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    retention_months: int = 12,
    keep_archived_months: bool = False,
) -> DataFrame:
    """Split bookings into ``bookings_archive`` and ``bookings_current``; return monthly totals.

    Both tables are partitioned by month. A write is committed only after its row count has been
    validated against the input.

    Args:
        keep_archived_months: Keep archive partitions that are absent from this export. By default
            the two tables together equal the export, and a warning lists the dropped months.
    """
    output_dir = output_folder(spark, output)
    bookings_df = read_table(spark, data_dir, "bookings").withColumn(
        "month", truncate_to_month("booking_date")
    )
    booking_date = col("booking_date")
    cutoff = add_months(as_of, -retention_months)
    # Write the archive first so a failure between the writes never leaves a month in neither table.
    conditions = {
        "archive": booking_date < cutoff,
        "current": booking_date.isNull() | (booking_date >= cutoff),
    }
    expected_counts = bookings_df.agg(*map(count_if, conditions.values())).first()
    store_dfs = {}
    for (store, condition), row_count in zip(conditions.items(), expected_counts):
        table = output_table(spark, output_dir, f"bookings_{store}")
        mode = (
            "replace_partitions"
            if store == "archive" and keep_archived_months
            else "replace"
        )
        previous_months = _list_month_partitions(table)
        store_dfs[store] = _write_month_partitions(
            table, bookings_df.filter(condition), row_count, mode
        )
        if store == "archive" and (
            dropped := sorted(previous_months - _list_month_partitions(table))
        ):
            log.warning(
                "the archive no longer holds %s; its last version does",
                ", ".join(dropped),
            )
    return (
        union_with_label(store_dfs, "store")
        .groupBy("store", "month")
        .agg(
            count("*").alias("booking_rows"),
            count_distinct("user_id").alias("users"),
            total("total_hours").alias("booked_hours"),
        )
    )


def _write_month_partitions(
    table: VersionedTable, rows: DataFrame, expected_count: int, mode: str
) -> DataFrame:
    def validate_row_count(written_df: DataFrame) -> dict:
        if (written_count := written_df.count()) != expected_count:
            raise RuntimeError(
                f"{table.path} got {written_count} rows instead of {expected_count}"
            )
        return {"rows": written_count}

    # Rebalancing avoids small files while still splitting months that are too large for one task.
    rebalanced_df = rows.hint("rebalance", "month")
    return table.read(
        table.publish(
            rebalanced_df, mode=mode, partition_by="month", inspect=validate_row_count
        )
    )


def _list_month_partitions(table: VersionedTable) -> set[str]:
    version = table.latest()
    return (
        {part.partition("/month=")[2] for part in version.parts} - {""}
        if version
        else set()
    )
