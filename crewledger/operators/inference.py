"""Type inference for string columns, based on all values rather than a sample."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    length,
    lit,
    printf,
    regexp_replace,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DateType, LongType, NumericType, StringType, StructField

from crewledger.functions.columns import header
from crewledger.functions.dates import ISO, parse_date, parse_timestamp

log = logging.getLogger(__name__)

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_NUMBER_PATTERN = rf"{_DECIMAL_PATTERN}([eE][+-]?\d+)?"
_MAX_DECIMAL_PRECISION = 38
# Number of significant digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first type that fits all of its non-null values.

    Inference takes one pass. The precedence is 64-bit integer, exact decimal, floating point, ISO
    date and ISO timestamp, with explicit time zones converted to UTC. Anything else stays a string,
    including whitespace-padded numbers. Numbers that would lose precision in every numeric type
    also stay strings, and a warning is logged.
    """
    values = {f"cell{index}": header(name) for index, name in enumerate(df.columns)}
    formats = {
        f"form{index}": _detect_format(cell)
        for index, cell in enumerate(values.values())
    }
    classified_df = df.select(
        *(column.alias(name) for name, column in (values | formats).items())
    )
    type_stats = classified_df.agg(
        *map(_aggregate_type_stats, map(col, values), map(col, formats))
    ).first()
    casts = (
        _cast_to_inferred_type(header(name), stats)
        for name, stats in zip(df.columns, type_stats)
    )
    typed_df = df.select(*casts).toDF(*df.columns)
    for (name, dtype), stats in zip(typed_df.dtypes, type_stats):
        if dtype == "string" and stats.numbers == stats.filled > 0:
            log.warning(
                "%s stays text, since no numeric type would keep all of its digits",
                name,
            )
    return typed_df


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a ``with_inferred_types`` result: type, null count, min and max."""
    summaries = [
        _column_summary(field, position)
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*summaries).alias("entries")).select(inline("entries"))


def _try_casts(cell: Column) -> dict[str, Column]:
    """Return an expression per candidate type, which is null where the value does not fit."""

    def if_matches(pattern: str) -> Column:
        return when(cell.rlike(rf"\A{pattern}\z"), cell)

    double = if_matches(_NUMBER_PATTERN).try_cast("double")
    return {
        "integer": if_matches(_INTEGER_PATTERN).try_cast("long"),
        "decimal": if_matches(_DECIMAL_PATTERN),
        "double": when(double.isNotNull() & _preserves_precision(cell, double), double),
        "date": parse_date(cell, [ISO]),
        "timestamp": parse_timestamp(cell),
    }


def _preserves_precision(text: Column, double: Column) -> Column:
    """Check that ``double`` reproduces the significant digits of ``text`` at the same precision."""

    def extract_digits(number: Column) -> Column:
        return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))

    fmt = format_string("%%.%de", greatest(length(extract_digits(text)) - 1, lit(0)))
    return extract_digits(printf(fmt, double)) == extract_digits(text)


def _detect_format(cell: Column) -> Column:
    """Return a value's format, or null for plain text. Numbers skip date and timestamp parsing."""
    casts = _try_casts(cell)

    def first_matching_type(*type_names: str) -> Column:
        return coalesce(*(when(casts[name].isNotNull(), name) for name in type_names))

    number_format = coalesce(first_matching_type("integer", "decimal"), lit("exponent"))
    return when(cell.rlike(rf"\A{_NUMBER_PATTERN}\z"), number_format).otherwise(
        first_matching_type("date", "timestamp")
    )


def _aggregate_type_stats(cell: Column, form: Column) -> Column:
    """Count the values that fit each type, and compute the digits a decimal type would need."""
    is_decimal = form.isin("integer", "decimal")
    is_number = form.isin("integer", "decimal", "exponent")
    decimal = when(is_decimal, cell)
    integer_digits = length(substring_index(decimal, ".", 1))
    is_short = length(decimal) <= _DOUBLE_DIGITS
    is_double = when(is_short, True).when(
        is_number, _try_casts(cell)["double"].isNotNull()
    )
    return struct(
        count(cell).alias("filled"),
        count_if(is_number).alias("numbers"),
        F.max(integer_digits).alias("whole_digits"),
        greatest(F.max(length(decimal) - integer_digits - 1), lit(0)).alias("scale"),
        count_if(is_decimal).alias("decimal"),
        count_if(is_double).alias("double"),
        *(
            count_if(form == name).alias(name)
            for name in ("integer", "date", "timestamp")
        ),
    )


def _cast_to_inferred_type(cell: Column, stats: Row) -> Column:
    casts = _try_casts(cell)
    precision = (stats.whole_digits or 0) + stats.scale
    if 0 < precision <= _MAX_DECIMAL_PRECISION:
        casts["decimal"] = cell.cast(f"decimal({precision},{stats.scale})")
    else:
        del casts["decimal"]
    valid_casts = (
        expr for name, expr in casts.items() if stats[name] == stats.filled > 0
    )
    return next(valid_casts, cell)


def _column_summary(field: StructField, position: int) -> Column:
    cell, null = header(field.name), lit(None)
    kinds = {
        LongType: "integer",
        NumericType: "number",
        DateType: "date",
        StringType: "text",
    }
    kind = next(
        (kinds[dtype] for dtype in kinds if isinstance(field.dataType, dtype)),
        "timestamp",
    )
    numeric_value = (cell if kind in ("integer", "number") else null).cast("double")
    date_value = (cell if kind in ("date", "timestamp") else null).cast("date")
    text_value = (cell if kind == "text" else null).cast("string")
    return struct(
        lit(field.name).alias("column_name"),
        lit(position).alias("position"),
        when(count(cell) > 0, kind).otherwise("empty").alias("kind"),
        count("*").alias("row_count"),
        count_if(cell.isNull()).alias("null_count"),
        F.min(numeric_value).alias("smallest"),
        F.max(numeric_value).alias("largest"),
        F.min(date_value).alias("earliest"),
        F.max(date_value).alias("latest"),
        F.sum(length(text_value)).alias("text_chars"),
    )
