"""Resolve tables by name and publish job outputs for downstream jobs.

A data location is either ``catalog:<schema>`` for tables in the session catalog, or a directory in
which a table is ``<name>.parquet``, a versioned table under ``<name>``, ``<name>.csv``, or a plain
Parquet directory ``<name>``. CSV exports may be compressed. Names are never treated as globs.
"""

import logging
import os
from collections.abc import Collection, Mapping
from functools import partial
from itertools import filterfalse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.headers import MissingColumnsError
from crewledger.session import run_concurrently, create_small_dataframe
from crewledger.sources.checks import DeferredChecks
from crewledger.sources.conforming import (
    LossyCastError,
    conform_source,
    select_declared_columns,
)
from crewledger.sources.csv_files import (
    MalformedCsvError,
    find_csv_exports,
    is_csv,
    read_csv,
)
from crewledger.sources.database import Database, read_jdbc
from crewledger.sources.filesystem import join_path, exists, list_names, escape_glob
from crewledger.sources.schemas import SCHEMAS, schema_of
from crewledger.sources.versions import VersionedTable, commit_atomically
from crewledger.sources.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# CONTENT_ERRORS: the source opens but its data is invalid. READ_ERRORS also covers failures to open.
CONTENT_ERRORS = (MalformedCsvError, MissingColumnsError, LossyCastError)
_OPENING_ERRORS = (PySparkException, Py4JJavaError)
READ_ERRORS = (*CONTENT_ERRORS, *_OPENING_ERRORS)

_CATALOG_PREFIX = "catalog:"
_DATABASE_PREFIX = "database:"


class MissingTableError(FileNotFoundError):
    """Raised when a table is not found in a data location."""


def read_table(spark: SparkSession, data_dir: str, name: str, **shape) -> DataFrame:
    """Read a table from a data location, conforming source tables to their declared schema.

    Args:
        shape: Options passed to ``conform_source``.

    Raises:
        MissingTableError: The table does not exist in any supported format.
    """
    df = read_as_stored(spark, data_dir, name)
    return conform_source(df, name, **shape) if name in SCHEMAS else df


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like ``read_table``, but keep all of its original columns and types."""
    if str(data_dir).startswith(_CATALOG_PREFIX):
        full_name = (
            name
            if "." in name
            else f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}".lstrip(".")
        )
        if spark.catalog.tableExists(full_name):
            return spark.table(full_name)
    else:
        for candidate in (f"{name}.parquet", name, f"{name}.csv"):
            if (df := _read_files(spark, join_path(data_dir, candidate))) is not None:
                return df
        if path := find_csv_exports(spark, data_dir).get(name):
            return read_csv(spark, path)
    raise MissingTableError(f"no table {name} in {data_dir}")


def read_bound_table(
    spark: SparkSession,
    data_dir: str,
    source: str,
    binding: str,
    required: Collection[str] = (),
    environment: Mapping[str, str] = os.environ,
    **shape,
) -> DataFrame:
    """Read a source table from its bound location and conform it to its declared schema.

    Args:
        binding: A table name in the data location, ``catalog:<table>`` or ``database:<table>``
            (optionally schema-qualified), or a path. A database table is materialized once so
            that all downstream steps read a consistent snapshot.
        environment: Settings passed to ``Database.from_environment``.

    Raises:
        MissingTableError: The binding does not resolve to a readable table.
        MissingColumnsError: A ``required`` column is missing.
    """
    df = read_raw_bound_table(spark, data_dir, binding, environment)
    if binding.startswith(_DATABASE_PREFIX):
        df = materialize(select_declared_columns(df, source), source)
    return conform_source(df, source, required, **shape)


def read_raw_bound_table(
    spark: SparkSession,
    data_dir: str,
    binding: str,
    environment: Mapping[str, str] = os.environ,
) -> DataFrame:
    """Read a table like ``read_bound_table``, but keep all of its original columns and types."""
    if binding.startswith(_DATABASE_PREFIX):
        database = Database.from_environment(environment)
        try:
            return read_jdbc(spark, database, binding.removeprefix(_DATABASE_PREFIX))
        except _OPENING_ERRORS as error:
            raise MissingTableError(f"no table at {binding}: {error}") from error
    if binding.startswith(_CATALOG_PREFIX):
        data_dir = _CATALOG_PREFIX
        binding = binding.removeprefix(_CATALOG_PREFIX)
    elif "/" in binding:
        data_dir, _, binding = binding.rstrip("/").rpartition("/")
    return read_as_stored(spark, data_dir, binding)


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted table names in a data location, ignoring other files and directories.

    Raises:
        MissingTableError: The location does not exist.
    """
    if str(data_dir).startswith(_CATALOG_PREFIX):
        schema = (
            data_dir.removeprefix(_CATALOG_PREFIX) or spark.catalog.currentDatabase()
        )
        if spark.catalog.databaseExists(schema):
            catalog_tables = spark.catalog.listTables(schema)
            return sorted(
                table.name for table in catalog_tables if not table.isTemporary
            )
    elif exists(spark, data_dir):
        parquet_tables = {
            name.removesuffix(".parquet")
            for name in filterfalse(is_csv, list_names(spark, data_dir))
            if name.endswith(".parquet")
            or _is_table_folder(spark, join_path(data_dir, name))
        }
        return sorted(parquet_tables | find_csv_exports(spark, data_dir).keys())
    raise MissingTableError(f"there is no data location {data_dir}")


def _read_files(spark: SparkSession, path: str) -> DataFrame | None:
    if not exists(spark, path):
        return None
    if is_csv(path):
        return read_csv(spark, path)
    if path.endswith(".parquet"):
        return spark.read.parquet(escape_glob(path))
    if not _is_table_folder(spark, path):
        return None
    table = VersionedTable(spark, path)
    return (
        table.read(version)
        if (version := table.latest())
        else spark.read.parquet(escape_glob(path))
    )


def _is_table_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains a published version, Parquet files or partitions."""
    if VersionedTable(spark, path).latest():
        return True
    return any(
        name.endswith(".parquet") or "=" in name for name in list_names(spark, path)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data location concurrently and return them in the given order."""
    return run_concurrently(spark, partial(read_table, spark, data_dir), names)


def read_if_present(
    spark: SparkSession, data_dir: str, name: str, **shape
) -> DataFrame | None:
    """Read a table, or log a warning and return ``None`` if it is missing. Other errors propagate."""
    try:
        return read_table(spark, data_dir, name, **shape)
    except MissingTableError as error:
        log.warning("carrying on without %s: %s", name, error)
        return None


def read_or_empty(spark: SparkSession, data_dir: str, name: str, **shape) -> DataFrame:
    """Read a source table, or warn and return an empty DataFrame if it is missing or fails to open.

    ``CONTENT_ERRORS`` still propagate, because ignoring them would drop the table's rows.
    """
    try:
        return read_table(spark, data_dir, name, **shape)
    except (MissingTableError, *_OPENING_ERRORS) as error:
        log.warning("carrying on without %s: %s", name, error)
        return create_small_dataframe(spark, [], schema_of(name))


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, defaulting to a new one in shared working storage."""
    return output or new_folder(spark, "output")


def output_table(spark: SparkSession, output: str | None, name: str) -> VersionedTable:
    """Return the named versioned table in a job's ``output_folder``."""
    return VersionedTable(spark, join_path(output_folder(spark, output), name))


def publish(
    df: DataFrame, output: str | None, name: str, checks: DeferredChecks | None = None
) -> DataFrame:
    """Replace the named table in the output directory and return the published data.

    Args:
        checks: Validations run after the write. The version is committed only if they pass.
    """

    def run_checks(_: DataFrame) -> dict:
        checks.settle()
        return {}

    table = output_table(df.sparkSession, output, name)
    version = table.publish(df, inspect=run_checks if checks else None)
    log.info("published version %d of %s", version.number, table.path)
    return table.read(version)


def publish_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str | None
) -> list[DataFrame]:
    """Publish several tables concurrently to one output directory.

    The tables are committed atomically, so an interrupted run leaves all previous versions current.
    """
    output_dir = output_folder(spark, output)
    targets = {name: output_table(spark, output_dir, name) for name in tables}
    staged = run_concurrently(
        spark, lambda name: targets[name].stage(tables[name]), tables
    )
    commit_atomically(spark, output_dir, dict(zip(tables, staged)))
    for table, version in zip(targets.values(), staged):
        log.info("published version %d of %s", version.number, table.path)
    return [table.read(version) for table, version in zip(targets.values(), staged)]
