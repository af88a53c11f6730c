"""File exports for end users and dashboards. Existing exports are never overwritten."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, to_json
from pyspark.sql.types import ArrayType

from crewledger.functions.columns import header
from crewledger.session import run_concurrently, create_small_dataframe
from crewledger.sources import csv_files
from crewledger.sources.filesystem import join_path, exists, escape_glob

log = logging.getLogger(__name__)

_MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "csv": {**csv_files.WRITE_OPTIONS, **_MICROSECONDS},
    "json": {"ignoreNullFields": False, **_MICROSECONDS},
    "parquet": {},
}
READ_OPTIONS = {
    "csv": csv_files.READ_OPTIONS,
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
FORMATS = tuple(_WRITE_OPTIONS)

_MANIFEST_SCHEMA = "name string, description string, row_count bigint, column_count int, file_name string"


@dataclass(frozen=True)
class Export:
    """A completed export: its path, its row count and a DataFrame that reads it back."""

    path: str
    row_count: int
    rows: DataFrame


def check_format(file_format: str) -> None:
    """Raise ``ValueError`` unless the format is one of ``FORMATS``."""
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )


def export(df: DataFrame, path: str, file_format: str = "csv") -> Export:
    """Write a DataFrame to a new directory of part files, counting rows during the write.

    CSV does not support arrays, so CSV exports serialize array columns as JSON strings.
    """
    check_format(file_format)
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    if array_columns and file_format == "csv":
        df = df.withColumns({name: to_json(header(name)) for name in array_columns})
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    write_options = _WRITE_OPTIONS[file_format]
    observed_df.write.options(**write_options).save(path, file_format)
    reader = df.sparkSession.read.options(**(READ_OPTIONS[file_format] | write_options))
    result = Export(
        path,
        observation.get["rows"],
        reader.load(escape_glob(path), file_format, df.schema),
    )
    log.info("wrote %d rows to %s", result.row_count, path)
    return result


def snapshot_name(name: str, run_time: datetime, file_format: str = "csv") -> str:
    """Return the timestamped file name of a snapshot."""
    return f"{name}_{run_time:%Y%m%d_%H%M%S}.{file_format}"


def check_snapshot_absent(
    spark: SparkSession, output_dir: str, name: str, run_time: datetime
) -> None:
    """Raise ``FileExistsError`` if the CSV snapshot exists. Jobs call this before writing."""
    if exists(spark, path := join_path(output_dir, snapshot_name(name, run_time))):
        raise FileExistsError(f"{path} already exists; choose another run time")


def write_snapshot(
    df: DataFrame,
    output_dir: str,
    name: str,
    run_time: datetime,
    file_format: str = "csv",
) -> Export:
    """Write ``<name>_YYYYMMDD_HHMMSS.<format>``, creating ``output_dir`` if needed."""
    return export(
        df,
        join_path(output_dir, snapshot_name(name, run_time, file_format)),
        file_format,
    )


def export_bundle(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    descriptions: Mapping[str, str],
    output_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Write every table as CSV with the same timestamp, then write and return the manifest."""

    def export_table(name: str) -> tuple:
        result = write_snapshot(tables[name], output_dir, name, run_time)
        shape = (result.row_count, len(result.rows.columns))
        return (name, descriptions[name], *shape, snapshot_name(name, run_time))

    manifest_df = create_small_dataframe(
        spark, run_concurrently(spark, export_table, tables), _MANIFEST_SCHEMA
    )
    return write_snapshot(manifest_df, output_dir, "export_summary", run_time).rows
