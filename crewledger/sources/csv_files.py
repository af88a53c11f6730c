"""CSV I/O with headers that preserves quotes, commas, backslashes, line breaks and padding.

All files are parsed by Spark's built-in reader, regardless of size. A quote starts a quoted field
only as the field's first character; elsewhere, as in ``Room 5"``, it is a literal. Records may end
in LF or CRLF, and one file may mix both.

Spark's reader can silently drop records, so every file is validated before use. Validation also
detects multiline fields. Without them, a large file is read in parallel directly; otherwise it is
first split into chunks at record boundaries. A gzipped file is read by a single task.
"""

import csv
import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import dropwhile
from operator import or_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    assert_true,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    is_valid_utf8,
    isnotnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from crewledger.functions.columns import header, is_true
from crewledger.sources.checks import DeferredChecks
from crewledger.sources.csv_pieces import (
    split_at_record_boundaries,
    needs_splitting,
    quote_state_flags,
)
from crewledger.sources.filesystem import join_path, list_names, escape_glob

log = logging.getLogger(__name__)

_DIALECT = {"header": True, "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    # Cap file size: one task can write a very large file, and a multiline field makes it unsplittable.
    "maxRecordsPerFile": 250_000,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

_SUFFIX = re.compile(r"\.(?i:csv)(\.gz|\.bz2)?\Z")

_CORRUPT_RECORD_COLUMN = "corrupt"
_VALIDATION_OPTIONS = READ_OPTIONS | {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
    "enforceSchema": True,
    "lineSep": "\n",
}

# With fewer columns, a valid field such as an address can have as many commas as a full record.
_HEADER_MATCH_COLUMNS = 5


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be read without dropping or corrupting records."""


class _LineStats(NamedTuple):
    """Whether each line is one record, plus counts of quoted trailing CRs and files with a header."""

    splittable: bool
    quoted_returns: int
    headed_files: int


def is_csv(name: str) -> bool:
    """Return whether a name ends in ``.csv`` (any case), optionally followed by ``.gz`` or ``.bz2``."""
    return bool(_SUFFIX.search(name))


def find_csv_exports(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return the paths of the CSV exports in a directory, keyed by name without the extension.

    If several files share a name, plain ``.csv`` takes precedence and the rest log a warning.
    """
    paths: dict[str, str] = {}
    files = filter(is_csv, list_names(spark, directory))
    for file in sorted(files, key=lambda name: not name.endswith(".csv")):
        path = join_path(directory, file)
        if (selected_path := paths.setdefault(_SUFFIX.sub("", file), path)) != path:
            log.warning("%s is passed over for %s", path, selected_path)
    return dict(sorted(paths.items()))


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    quoted_line_breaks: bool = True,
    nested_csv: bool = False,
    checks: DeferredChecks | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of parts with the same header as strings. Empty fields are null.

    Args:
        quoted_line_breaks: Whether to allow multiline fields. If false, a quote still open at the
            end of its line is rejected, even if a later quote would close it.
        nested_csv: Whether a field may contain lines that look exactly like the file's records.
            If false, this is treated as an unclosed quote terminated by a later stray quote.
        checks: If given, defer record validation to the caller's first action to avoid an extra
            parse. Applies only when all files have the same single-line header.

    Raises:
        MalformedCsvError: A file is not UTF-8, or has a missing or mismatched header, an unclosed
            quote, or a record with the wrong number of fields. The message identifies the file.
    """
    lines = spark.read.text(escape_glob(path), lineSep="\n")
    first_lines = [line for (line,) in lines.head(4)]
    first_line = next(iter(first_lines), "")
    splittable, quoted_cr_count, files_with_header = _check_lines(
        lines, quoted_line_breaks, first_line
    )
    options = _VALIDATION_OPTIONS | {"multiLine": not splittable}
    positional_names = [
        f"cell{index}"
        for index in range(_count_header_columns(lines, first_lines, path))
    ]
    with _translate_quote_errors(path):
        headers = _read_headers(spark, path, options, positional_names)
    # A trailing CR in the last field is indistinguishable from CRLF, so use the header's line ending.
    if quoted_cr_count and lines.head("".join(headers).count("\n") + 1)[-1][0].endswith(
        "\r"
    ):
        options["lineSep"] = "\r\n"
    schema = text_schema([*positional_names, _CORRUPT_RECORD_COLUMN])
    read_path, source_file = path, col("file_path")
    if not splittable and needs_splitting(lines):
        read_path, source_file = split_at_record_boundaries(
            lines, _format_header_line(headers, options["lineSep"])
        )
        options["recursiveFileLookup"] = True

    def read_records(skip_header: bool) -> DataFrame:
        parsed = spark.read.options(**options).csv(
            escape_glob(read_path), schema, header=skip_header
        )
        return (
            parsed if quoted_cr_count else _strip_line_endings(parsed, positional_names)
        )

    def check() -> None:
        with _translate_quote_errors(path):
            _check_records(
                read_records(skip_header=False),
                source_file,
                headers,
                quoted_cr_count,
                nested_csv,
            )

    records = read_records(skip_header=True)
    can_defer = checks and not quoted_cr_count and _matches_header(first_line, headers)
    if can_defer and files_with_header == len(lines.inputFiles()):
        # Every file contains the header, so if none appears in the data, it was the skipped record.
        records = checks.watch(
            records,
            reduce(or_, _marks(positional_names, headers, nested_csv).values()),
            check,
        )
    else:
        check()

    # Spreadsheet exports can have blank or duplicate headers, so name those columns by position.
    lowercase_headers = [name.lower() for name in headers]
    names = [
        (
            name
            if name and lowercase_headers.index(name.lower()) == position
            else f"_c{position}"
        )
        for position, name in enumerate(headers)
    ]
    return records.drop(_CORRUPT_RECORD_COLUMN).toDF(*names)


def read_csv_stream(
    reader: DataStreamReader, directory: str, names: Sequence[str]
) -> DataFrame:
    """Stream CSV files with the given headers as strings, failing on records that would lose data.

    Streamed files cannot be validated in advance. However, an unclosed quote leaves its record with
    too few fields unless it is in the last field. That case is detected by the field's trailing
    lines having as many commas as full records.
    """
    records = reader.options(**READ_OPTIONS).csv(
        escape_glob(directory), text_schema(names)
    )
    last_col = header(names[-1])
    comma_counts = _commas_per_line(rtrim(last_col, lit("\n")))
    has_unclosed_quote = last_col.contains("\n") & (
        array_distinct(comma_counts) == lit([0, len(names) - 1])
    )
    is_malformed = has_unclosed_quote | last_col.endswith("\r")
    message = concat(
        "_metadata.file_path", lit(" has an open quote or mixed line ends")
    )
    validated = records.filter(assert_true(~is_true(is_malformed), message).isNull())
    return validated.select(*map(header, names))


def text_schema(names: Sequence[str]) -> StructType:
    """Return a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


@contextmanager
def _translate_quote_errors(path: str) -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        if "Unescaped quote" not in str(error):
            raise
        java_message = error.java_exception.getMessage()
        raise MalformedCsvError(
            f"{path} has a quote that no cell's end closes: {java_message}"
        ) from error


def _count_header_columns(
    lines: DataFrame, first_lines: Sequence[str], path: str
) -> int:
    """Count the fields in the first record, which may extend beyond ``first_lines``.

    Spark's schema inference would interpret the path as a glob again and read unrelated files.
    """

    def iter_lines() -> Iterator[str]:
        offset, batch = 0, first_lines
        while batch:
            yield from (line.replace("\r", " ") for line in batch)
            offset += len(batch)
            batch = [line for (line,) in lines.head(4 * offset + 4)[offset:]]

    try:
        return len(
            next(csv.reader(dropwhile(lambda line: not line, iter_lines())), [""])
        )
    except csv.Error as error:
        raise MalformedCsvError(f"{path} has no usable header: {error}") from error


def _read_headers(
    spark: SparkSession, path: str, options: dict, positional_names: Sequence[str]
) -> list[str]:
    reader = spark.read.options(**options)
    first_row = reader.csv(
        escape_glob(path), text_schema(positional_names), header=False
    ).head()
    if not first_row:
        raise MalformedCsvError(f"{path} has no header")
    headers = [value or "" for value in first_row]
    headers[-1] = headers[-1].removesuffix("\r")
    if any("\r" in name.replace("\r\n", "") for name in headers):
        raise MalformedCsvError(
            f"{path} ends its lines in CR alone; LF or CRLF is needed"
        )
    return headers


def _matches_header(line: str, headers: Sequence[str]) -> bool:
    return next(csv.reader([line.removesuffix("\r").replace("\r", " ")])) == list(
        headers
    )


def _format_header_line(headers: Sequence[str], line_sep: str) -> str:
    quoted_names = ('"' + name.replace('"', '""') + '"' for name in headers)
    return ",".join(quoted_names) + line_sep.removesuffix("\n")


def _strip_line_endings(
    records: DataFrame, positional_names: Sequence[str]
) -> DataFrame:
    """Remove the trailing CRs and CR-only blank lines left by splitting CRLF input on LF."""
    first_col, *other_cols = map(col, positional_names)
    is_single_field = (
        coalesce(*other_cols).isNull() & col(_CORRUPT_RECORD_COLUMN).isNotNull()
        if other_cols
        else lit(True)
    )
    last_col = col(positional_names[-1])
    stripped = nullif(left(last_col, length(last_col) - 1), lit(""))
    non_blank = records.filter(~(first_col.eqNullSafe("\r") & is_single_field))
    return non_blank.withColumn(
        positional_names[-1],
        when(last_col.endswith("\r"), stripped).otherwise(last_col),
    )


def _check_lines(
    lines: DataFrame, quoted_line_breaks: bool, header_line: str
) -> _LineStats:
    """Validate the encoding and quoting of raw lines and return line statistics.

    Quotes must close by the end of the file, or of the line if ``quoted_line_breaks`` is false.
    """
    # In single-line mode, Spark would drop NUL characters and whitespace-only lines.
    needs_multiline = col("value").contains("\0") | col("value").rlike(
        r"\A(?!\r\z)[\x00- ]+\z"
    )
    is_invalid_utf8 = ~is_valid_utf8("value")
    is_header = col("value") == header_line
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    has_quote = col("value").contains('"')
    flagged_lines = lines.filter(
        has_quote | needs_multiline | is_invalid_utf8 | is_header
    ).select(
        "_metadata.file_path",
        position.alias("place"),
        *quote_state_flags(),
        col("value").rlike(r'\r"\r?\z').alias("ends_in_return"),
        needs_multiline.alias("is_fragile"),
        is_invalid_utf8.alias("is_garbled"),
        is_header.alias("is_header"),
    )
    file_stats = flagged_lines.groupBy("file_path").agg(
        F.max(when(col("settles") & quoted_line_breaks, col("place"))).alias("settled"),
        F.min(when(col("is_header"), col("place"))).alias("header"),
        F.min(when(col("turns"), col("place"))).alias("first_turn"),
        F.max(when(col("turns"), col("place"))).alias("last_turn"),
        count_if("ends_in_return").alias("returns"),
        bool_or(col("turns") | col("is_fragile")).alias("needs_one_task"),
        bool_or("is_garbled").alias("is_garbled"),
    )

    def is_unresolved_toggle(position_col: str) -> Column:
        return col(position_col).isNotNull() & ~is_true(
            col(position_col) < col("settled")
        )

    # Once the quote state has toggled, a line matching the header could be inside a quoted field.
    has_header = isnotnull("header") & ~is_true(col("first_turn") <= col("header"))
    (
        files_with_header,
        suspect_count,
        unsplittable_count,
        quoted_cr_count,
        invalid_utf8_file,
    ) = file_stats.agg(
        count_if(has_header),
        count_if(is_unresolved_toggle("last_turn")),
        count_if("needs_one_task"),
        F.sum("returns"),
        F.min(when(col("is_garbled"), col("file_path"))),
    ).first()
    if invalid_utf8_file:
        raise MalformedCsvError(f"{invalid_utf8_file} is not UTF-8")
    if suspect_count:
        unresolved_toggles = (
            flagged_lines.filter("turns")
            .join(file_stats, "file_path")
            .filter(is_unresolved_toggle("place"))
        )
        has_unclosed_quote = (col("count") % 2 == 1) | (not quoted_line_breaks)
        if (
            malformed_file := unresolved_toggles.groupBy("file_path")
            .count()
            .filter(has_unclosed_quote)
            .head()
        ):
            raise MalformedCsvError(
                f"{malformed_file.file_path} has a quote that is never closed"
            )
    return _LineStats(not unsplittable_count, quoted_cr_count or 0, files_with_header)


def _check_records(
    records: DataFrame,
    source_file: Column,
    headers: Sequence[str],
    quoted_cr_count: int,
    nested_csv: bool,
) -> None:
    columns = [name for name in records.columns if name != _CORRUPT_RECORD_COLUMN]
    chunk_stats = records.groupBy("_metadata.file_path").agg(
        *(
            count_if(flag).alias(name)
            for name, flag in _marks(columns, headers, nested_csv).items()
        )
    )
    file_stats = chunk_stats.groupBy(source_file.alias("file_path")).agg(
        (F.min("headers") == 0).alias("lacks_header"),
        F.sum("misshapen").alias("misshapen"),
        (F.sum("returns") > quoted_cr_count).alias("mixes_line_ends"),
        F.sum("swallowing").alias("swallowing"),
    )
    error_flags = [col(name).cast("boolean") for name in file_stats.columns[1:]]
    malformed_file = (
        file_stats.filter(reduce(or_, error_flags))
        .orderBy(*map(desc, error_flags))
        .head()
    )
    if malformed_file is None:
        return
    if malformed_file.lacks_header:
        message = f"does not have the header {', '.join(headers)}"
    elif malformed_file.misshapen:
        message = f"has {malformed_file.misshapen} record(s) that do not have {len(columns)} cells"
    elif malformed_file.mixes_line_ends:
        message = "has line ends that cannot be told from the text of its last column"
    else:
        message = f"has {malformed_file.swallowing} cell(s) whose quote seems to run on over other records"
        if len(columns) < _HEADER_MATCH_COLUMNS:
            log.warning("%s %s", malformed_file.file_path, message)
            return
    raise MalformedCsvError(f"{malformed_file.file_path} {message}")


def _marks(
    positional_names: Sequence[str], headers: Sequence[str], nested_csv: bool
) -> dict[str, Column]:
    """Return the record predicates used to validate a file. A normal data record matches none."""
    columns = list(map(col, positional_names))
    return {
        "headers": _is_header(columns, headers),
        "misshapen": isnotnull(_CORRUPT_RECORD_COLUMN),
        "returns": columns[-1].endswith("\r"),
        "swallowing": _contains_embedded_records(columns)
        & (len(columns) > 1 and not nested_csv),
    }


def _is_header(columns: Sequence[Column], headers: Sequence[str]) -> Column:
    def normalize(value: Column) -> Column:
        return lower(coalesce(value, lit("")))

    actual = array(*columns)
    expected = lit(list(headers))
    first_field_matches = normalize(columns[0]) == normalize(expected[0])
    return first_field_matches & (
        transform(actual, normalize) == transform(expected, normalize)
    )


def _contains_embedded_records(columns: Sequence[Column]) -> Column:
    """Check for a multiline field whose lines would all be full records if its quotes were literals."""
    last_index = lit(len(columns) - 1)

    def spans_records(value: Column, index: Column) -> Column:
        comma_counts = _commas_per_line(value)
        middle_counts = array_repeat(last_index, size(comma_counts) - 2)
        return comma_counts == concat(
            array(last_index - index), middle_counts, array(index)
        )

    has_line_break = concat_ws("", *columns).contains("\n")
    return has_line_break & array_contains(
        transform(array(*columns), spans_records), True
    )


def _commas_per_line(text: Column) -> Column:
    return transform(split(text, "\n"), lambda line: regexp_count(line, lit(",")))
