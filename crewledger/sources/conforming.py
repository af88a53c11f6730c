"""Conform source tables to their declared schemas, regardless of input format."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType

from crewledger.functions.casts import exact_cast, has_value
from crewledger.functions.columns import header
from crewledger.functions.dates import DateFormat
from crewledger.operators.headers import MissingColumnsError, as_date, find_headers
from crewledger.operators.running import with_prefix_sum
from crewledger.session import create_small_dataframe
from crewledger.sources.checks import DeferredChecks
from crewledger.sources.schemas import (
    BOOKING_VERSION,
    HEADER_ALIASES,
    TEXT_DATES,
    schema_of,
)
from crewledger.sources.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

_CAST_FAILURES_SCHEMA = """
    column_name string, expected_type string, effect string, value string, row_count bigint
"""


class LossyCastError(ValueError):
    """Raised when values cannot be cast losslessly to their column's declared type.

    Attributes:
        counts: The number of cast failures per column.
    """

    def __init__(
        self, table: str, counts: Mapping[str, int], types: Mapping[str, DataType]
    ):
        details = (
            f"{counts[name]} in {name} ({types[name].simpleString()})"
            for name in counts
        )
        super().__init__(
            f"{table} has cells that cannot be read without loss: {', '.join(details)}"
        )
        self.counts = dict(counts)


def conform_source(
    rows: DataFrame,
    table: str,
    required: Collection[str] = (),
    *,
    only: Collection[str] | None = None,
    formats: Sequence[DateFormat] = (),
    checks: DeferredChecks | None = None,
) -> DataFrame:
    """Select and cast a source's declared columns, matching headers by alias or normalized name.

    Columns that change type are scanned once to verify that no value is rounded or becomes null.
    A missing ``row_id`` is generated from the row order. Missing columns that have aliases are
    omitted, and other missing columns are filled with nulls and logged as a warning.

    Args:
        only: The columns to select. Other columns are neither returned nor validated.
        formats: Date formats to accept in addition to ISO.
        checks: If given, defer cast validation to the caller's first action to avoid the scan.

    Raises:
        MissingColumnsError: A ``required`` or key column is missing, or all columns are missing.
        LossyCastError: Some values cannot be cast losslessly.
    """
    aliases = HEADER_ALIASES.get(table, {})
    fields = [field for field in schema_of(table) if only is None or field.name in only]
    types = {field.name: field.dataType for field in fields}
    if [(field.name, field.dataType) for field in rows.schema] == list(types.items()):
        return rows

    column_map = _find_columns(rows, table, types)
    missing = [name for name in types if name not in (*column_map, "row_id")]
    keys = {field.name for field in fields if not field.nullable} - set(BOOKING_VERSION)
    missing_required = [name for name in missing if name in required or name in keys]
    if missing_required or not column_map:
        raise MissingColumnsError(missing_required or missing, table)
    if null_filled := [name for name in missing if name not in aliases]:
        log.warning(
            "%s has no column %s; reading as null", table, ", ".join(null_filled)
        )

    casts, failure_aggs = _build_casts(rows, column_map, types, formats)
    check = partial(_check_casts, rows, table, failure_aggs, types)
    if failure_aggs and checks:
        rows = checks.watch(
            *_cast_with_loss_check(rows, column_map, types, casts), check
        )
        casts = {name: F.col(name) for name in casts}
    elif failure_aggs:
        check()
    casts |= {name: lit(None).cast(types[name]) for name in null_filled}
    output_names = [name for name in types if name in casts]
    typed_columns = [casts[name].alias(name) for name in output_names]
    if "row_id" in column_map or "row_id" not in types:
        return rows.select(*typed_columns)

    with temporary_tables(rows.sparkSession) as persist_result:
        with_position = materialize(
            rows.select(_source_row_order(rows).alias("_place"), *typed_columns), table
        )
        numbered = with_prefix_sum(with_position, ["_place"], lit(1), "_earlier")
        return persist_result(
            numbered.select((F.col("_earlier") + 1).alias("row_id"), *output_names),
            table,
        )


def stage_export(
    rows: DataFrame,
    table: str,
    columns: Sequence[str],
    formats: Sequence[DateFormat],
    name: str | None = None,
) -> tuple[DataFrame, Row]:
    """Cast and materialize selected columns of an export, counting cast failures in the same pass.

    Dates that match none of the ``formats`` become null, including manually entered dates in
    columns declared as strings. Numbers must cast losslessly.

    Args:
        name: The export name to use in error messages. Defaults to the table name.

    Returns:
        The materialized DataFrame, and a Row with the ``records`` count and the number of
        ``unreadable_dates`` per date column.

    Raises:
        MissingColumnsError: One of the columns is missing.
        LossyCastError: Some numbers cannot be cast losslessly.
    """
    schema = schema_of(table)
    text_dates = TEXT_DATES.get(table, ())
    types = {
        col: DateType() if col in text_dates else schema[col].dataType
        for col in columns
    }
    column_map = _find_columns(rows, table, columns)
    if missing := [col for col in columns if col not in column_map]:
        raise MissingColumnsError(missing, name or table)

    (casts, failure_aggs), observation = (
        _build_casts(rows, column_map, types, formats),
        Observation(),
    )
    observed = rows.observe(observation, F.count("*").alias("_records"), *failure_aggs)
    staged = materialize(
        observed.select(*(casts[col].alias(col) for col in columns)), table
    )
    counts = dict(observation.get)
    record_count = counts.pop("_records")
    date_failures = {
        col: counts.pop(col, 0) for col in columns if isinstance(types[col], DateType)
    }
    _raise_on_cast_failures(name or table, counts, types)
    return staged, Row(records=record_count, unreadable_dates=date_failures)


def conform_stream(
    stream_df: DataFrame,
    table: str,
    required: Collection[str],
    formats: Sequence[DateFormat],
) -> DataFrame:
    """Cast a stream's string columns to the declared schema. A lossy cast fails the query.

    Columns are matched as in ``conform_source``. Missing optional columns are filled with nulls.

    Raises:
        MissingColumnsError: A ``required`` column is missing.
    """
    column_map = _find_columns(stream_df, table, schema_of(table).names)
    if missing := [name for name in required if name not in column_map]:
        raise MissingColumnsError(missing, table)

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in column_map:
            return lit(None).cast(target_type).alias(name)
        source_col = header(column_map[name])
        type_name = target_type.simpleString()
        value = exact_cast(source_col, StringType(), target_type, formats)
        cast_error = raise_error(
            f"{table} has a cell in {name} that is not exactly a {type_name}"
        )
        return coalesce(
            value, when(has_value(source_col, StringType()), cast_error)
        ).alias(name)

    return stream_df.select(
        *(cast_column(field.name, field.dataType) for field in schema_of(table))
    )


def find_cast_failures(
    rows: DataFrame, table: str, formats: Sequence[DateFormat]
) -> DataFrame:
    """Return each source ``value`` that cannot be cast to its column's type, with its ``row_count``.

    The ``effect`` is ``refused`` if the value fails the load, or ``null`` for a date stored as text.
    """
    types = {field.name: field.dataType for field in schema_of(table)}

    def build_cast_check(name: str, source_name: str) -> Column:
        source_col = header(source_name)
        source_type = rows.schema[source_name].dataType
        target_type = types[name]
        if name in TEXT_DATES.get(table, ()):
            target_type = DateType()
            effect = "null"
            cast_value = as_date(rows, source_name, formats)
        else:
            effect = "refused"
            cast_value = exact_cast(source_col, source_type, target_type, formats)
        labels = {
            "column_name": name,
            "expected_type": target_type.simpleString(),
            "effect": effect,
        }
        value = when(
            has_value(source_col, source_type) & cast_value.isNull(),
            source_col.cast("string"),
        ).alias("value")
        return struct(*(lit(text).alias(key) for key, text in labels.items()), value)

    cast_checks = [
        build_cast_check(name, source_name)
        for name, source_name in _find_columns(rows, table, types).items()
        if rows.schema[source_name].dataType != types[name]
        or name in TEXT_DATES.get(table, ())
    ]
    if not cast_checks:
        return create_small_dataframe(rows.sparkSession, [], _CAST_FAILURES_SCHEMA)
    failures = rows.select(inline(array(*cast_checks))).dropna(subset=["value"])
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("row_count"))


def select_declared_columns(rows: DataFrame, table: str) -> DataFrame:
    """Select the columns ``conform_source`` would use, unchanged, or all columns if none match."""
    column_map = _find_columns(rows, table, schema_of(table).names)
    return (
        rows.select(*map(header, dict.fromkeys(column_map.values())))
        if column_map
        else rows
    )


def _find_columns(
    rows: DataFrame, table: str, names: Collection[str]
) -> dict[str, str]:
    aliases = HEADER_ALIASES.get(table, {})
    return find_headers(
        rows.columns, {name: aliases.get(name, [name]) for name in names}
    )


def _build_casts(
    rows: DataFrame,
    column_map: Mapping[str, str],
    types: Mapping[str, DataType],
    formats: Sequence[DateFormat],
) -> tuple[dict[str, Column], list[Column]]:
    """Return a cast expression per column and a failure count aggregate for each unsafe cast."""
    casts, failure_aggs = {}, []
    for name, source_name in column_map.items():
        source_type = rows.schema[source_name].dataType
        target_type = types[name]
        casts[name] = exact_cast(header(source_name), source_type, target_type, formats)
        if _is_cast_unsafe(source_type, target_type):
            cast_failed = (
                has_value(header(source_name), source_type) & casts[name].isNull()
            )
            failure_aggs.append(count_if(cast_failed).alias(name))
    return casts, failure_aggs


def _cast_with_loss_check(
    rows: DataFrame,
    column_map: Mapping[str, str],
    types: Mapping[str, DataType],
    casts: Mapping[str, Column],
) -> tuple[DataFrame, Column]:
    """Return the rows with ``casts`` applied and a predicate that detects loss without recasting."""
    columns = [expr.alias(name) for name, expr in casts.items()]
    loss_conditions = []
    for name, source_name in column_map.items():
        if _is_cast_unsafe(
            source_type := rows.schema[source_name].dataType, types[name]
        ):
            columns.append(
                has_value(header(source_name), source_type).alias(f"_had_{name}")
            )
            loss_conditions.append(F.col(f"_had_{name}") & isnull(name))
    return rows.select(*columns), reduce(or_, loss_conditions)


def _is_cast_unsafe(source_type: DataType, target_type: DataType) -> bool:
    return source_type != target_type and not isinstance(target_type, StringType)


def _check_casts(
    rows: DataFrame,
    table: str,
    misfits: Sequence[Column],
    types: Mapping[str, DataType],
) -> None:
    _raise_on_cast_failures(table, rows.agg(*misfits).first().asDict(), types)


def _raise_on_cast_failures(
    table: str, counts: Mapping[str, int], types: Mapping[str, DataType]
) -> None:
    if failures := {name: count for name, count in counts.items() if count}:
        raise LossyCastError(table, failures, types)


def _source_row_order(rows: DataFrame) -> Column:
    """Return a sort key that orders rows by file path, then by position within the file."""
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    return struct(
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )
