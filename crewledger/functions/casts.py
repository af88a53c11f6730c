"""Lossless casts. Values that the target type cannot represent exactly become null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    isnan,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from crewledger.functions.columns import header
from crewledger.functions.dates import ISO, DateFormat, parse_date, parse_timestamp
from crewledger.functions.text import WHITE_SPACE

# Accept commas only as thousands separators, so a decimal comma is not mistaken for one.
_INTEGER_PART_PATTERN = r"(?:\d*|[1-9]\d{0,2}(?:,\d{3})+)"
_NUMBER_PATTERN = rf"\A[+-]?(?=\.?\d){_INTEGER_PART_PATTERN}(?:\.(\d*?)0*)?(?:[eE]([+-]?\d{{1,3}}))?\z"
_SUB_MICROSECOND_PATTERN = r":\d\d\.\d{6}0*[1-9]"

_FLOAT_TYPES = (DoubleType, FloatType)
_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def exact_cast(
    column: Column, source: DataType, target: DataType, formats: Sequence[DateFormat]
) -> Column:
    """Cast a column from type ``source`` to ``target``, returning null for invalid values.

    Strings may have surrounding whitespace. Dates may use ISO format or one of ``formats``, with
    or without a time, and are never shifted by a time zone offset. Timestamps may be date-only.
    Whole-number floats are cast to strings without a fractional part, since keys do not have one.
    """
    if isinstance(source, _FLOAT_TYPES) and isinstance(target, StringType):
        as_long = column.try_cast("long")
        return when(as_long == column, as_long.cast(target)).when(
            ~isnan(column), column.cast(target)
        )
    if source == target or isinstance(target, StringType):
        return column.cast(target)
    text = btrim(column.cast("string"), lit(WHITE_SPACE))
    if isinstance(target, NumericType):
        return parse_exact_number(text, target)
    if isinstance(source, _DATETIME_TYPES) or not isinstance(
        target, (DateType, TimestampNTZType)
    ):
        return column.try_cast(target)
    if isinstance(source, _FLOAT_TYPES):
        text = exact_cast(column, source, StringType(), formats)
    if isinstance(target, DateType):
        date_part = when(parse_timestamp(text).isNotNull(), left(text, lit(10)))
        return coalesce(parse_date(text, [*formats, ISO]), date_part.try_cast(target))
    return when(
        ~text.rlike(_SUB_MICROSECOND_PATTERN), parse_timestamp(text, [*formats, ISO])
    )


def parse_exact_number(text: Column, target: NumericType) -> Column:
    """Parse text like ``99.0``, ``1,234.50`` or ``1e3`` as an integer or decimal; null if lossy."""
    scale = getattr(target, "scale", 0)
    exponent = zeroifnull(regexp_extract(text, _NUMBER_PATTERN, 2).try_cast("int"))
    fits_scale = text.rlike(_NUMBER_PATTERN) & (
        length(regexp_extract(text, _NUMBER_PATTERN, 1)) - exponent <= scale
    )
    parsed = replace(text, lit(",")).try_cast(f"decimal(38,{scale})").try_cast(target)
    # Fast path: most values already match Spark's formatting and can skip the regex checks.
    direct_cast = text.try_cast(f"decimal(38,{scale})").try_cast(target)
    return when(direct_cast.cast("string") == text, direct_cast).when(
        fits_scale, parsed
    )


def has_value(column: Column, data_type: DataType) -> Column:
    """Return true where the value is not null, blank or NaN."""
    if isinstance(data_type, StringType):
        return column.isNotNull() & (btrim(column, lit(WHITE_SPACE)) != "")
    if isinstance(data_type, _FLOAT_TYPES):
        return column.isNotNull() & ~isnan(column)
    return column.isNotNull()


def replace_null_markers(df: DataFrame, null_markers: Sequence[str]) -> DataFrame:
    """Replace markers like ``NULL`` or ``N/A`` with null in string columns, ignoring padding."""
    if not null_markers:
        return df

    def nullify_markers(name: str, dtype: str) -> Column:
        if dtype != "string":
            return header(name)
        is_marker = btrim(header(name), lit(WHITE_SPACE)).isin(*null_markers)
        return when(~is_marker, header(name)).alias(name)

    return df.select(*(nullify_markers(name, dtype) for name, dtype in df.dtypes))
