"""Test that exports load without data loss or fail with an error naming the file or column.

All exports are synthetic, and the malformed ones are corrupted on purpose.
"""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StringType

from crewledger.functions.casts import exact_cast
from crewledger.functions.dates import date_format, parse_date
from crewledger.jobs import bookings, quality, storage, streams
from crewledger.operators.headers import MissingColumnsError
from crewledger.rules import RulesError
from crewledger.sources.conforming import LossyCastError, conform_source
from crewledger.sources.csv_files import MalformedCsvError, read_csv
from crewledger.sources.schemas import schema_of
from crewledger.sources.tables import read_as_stored, read_table
from crewledger.streaming.runner import FileStreamSource
from tests.building import make_df, collect_rows


def parse_csv_text(spark, directory, text: str, **options) -> list[tuple]:
    path = directory / f"export{len(list(directory.iterdir()))}.csv"
    path.write_bytes(text.encode(errors="surrogateescape"))
    return list(map(tuple, read_csv(spark, str(path), **options).collect()))


def load(spark, directory, name: str, text: str, **options) -> str:
    (directory / f"{name}.csv").write_bytes(text.encode())
    options |= {"output": str(directory / "out"), "sources": [name]}
    return storage.source_files_load(spark, str(directory), **options).first().status


@pytest.mark.parametrize("quoted_line_breaks", [True, False])
def test_read_csv_handles_literal_quotes_and_mixed_line_endings(
    spark, tmp_path, quoted_line_breaks
):
    text = 'a,b\n1,Room 5"\r\n2",x\r\n\r\n3,"y"\r\n4,\r\n5,"a,"\n6,7" by 8"'
    assert parse_csv_text(
        spark, tmp_path, text, quoted_line_breaks=quoted_line_breaks
    ) == [
        ("1", 'Room 5"'),
        ('2"', "x"),
        ("3", "y"),
        ("4", None),
        ("5", "a,"),
        ("6", '7" by 8"'),
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ('a,b\n1,Room 5"\n2,"open\n3,y\n4,z\n', "never closed"),
        ('a,b\n1,"ends in a comma,"\n2,"\n3,""\n', "never closed"),
        ('a,b\n1,"open\n2,"Acme, Inc"\n', "no cell's end closes"),
        (
            'a,b,c,d,e\n1,"open,3,4,5\n1,2,3,4,5\n1,Room 5",3,4,5\n',
            "run on over other records",
        ),
        ("a,b\n1,2\n3\n4,5,6\n", r"2 record\(s\) that do not have 2 cells"),
        ('a,b\n1,"own\r"\n2,x\r\n', "line ends"),
        ("a,b\r1,2\r3,4\r", "CR alone"),
        ("a,b\n1,Z\udcfcrich\n", "not UTF-8"),
    ],
)
def test_malformed_csv_raises_error_with_file_name(spark, tmp_path, text, problem):
    with pytest.raises(MalformedCsvError, match=rf"export0\.csv.*{problem}"):
        parse_csv_text(spark, tmp_path, text)


@pytest.mark.parametrize("cell", ['"two\nlines"', '"nul\0"', " ", "\t"])
def test_file_is_not_split_when_splitting_would_corrupt_values(
    spark, tmp_path, configure, cell
):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    assert (
        parse_csv_text(spark, tmp_path, "a\n" + f"x\n{cell}\n" * 9)
        == [("x",), (cell.strip('"'),)] * 9
    )


def test_nested_csv_option_allows_records_inside_a_field(spark, tmp_path):
    text = 'a,b,c,d,e\n1,"2,3,4,5\n1,2",3,4,5\n'
    (record,) = parse_csv_text(spark, tmp_path, text, nested_csv=True)
    assert record == ("1", "2,3,4,5\n1,2", "3", "4", "5")


def test_wide_csv_passes_validation(spark, tmp_path):
    numbers = tuple(map(str, range(700)))
    assert parse_csv_text(
        spark, tmp_path, f"c{',c'.join(numbers)}\n{','.join(numbers)}\n"
    ) == [numbers]


def test_part_files_may_differ_in_line_endings_but_not_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"a,b\n1,2\n")
    (tmp_path / "2.csv").write_bytes(b"A,B\r\n3,4\r\n")
    assert collect_rows(read_csv(spark, str(tmp_path))) == [("1", "2"), ("3", "4")]
    (tmp_path / "3.csv").write_bytes(b"b,a\n")
    with pytest.raises(MalformedCsvError, match=r"3\.csv does not have the header"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("seed", range(8))
def test_unclosed_quote_detection_matches_strict_csv_parser(
    spark, tmp_path, configure, seed
):
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    samples = ['5"', 'a""b', '"a,"', '",\n"', '"\n,"', '"a""\n""b"', '"""', "plain"]
    rng = random.Random(seed)
    cells = [*rng.choices(samples[:-2], k=40), rng.choice(['"', '"x""', *samples])]
    text = "a,b\n" + "".join(f"{index},{cell}\n" for index, cell in enumerate(cells))
    try:
        expected = list(map(tuple, csv.reader(io.StringIO(text), strict=True)))[1:]
    except csv.Error:
        with pytest.raises(MalformedCsvError, match="never closed"):
            parse_csv_text(spark, tmp_path, text)
    else:
        assert parse_csv_text(spark, tmp_path, text) == expected


CAST_CASES = {
    "bigint": {
        **dict.fromkeys(["99", "99.0", " +099.00\t", "9.9e1"], 99),
        "-9,223,372,036,854,775,808": -(2**63),
        **dict.fromkeys(
            ["99.5", "7,5", "0,125", "9223372036854775808", "1e-1", "1e30", ".", "-"]
        ),
        **dict.fromkeys(
            ["NaN", "0x10", "1 000", "99.0000000000000000000000000000000000000001"]
        ),
    },
    "decimal(12,2)": {
        **dict.fromkeys(
            ["1,234.50", "1234.5", "1234.5000", "1.2345E3"], Decimal("1234.5")
        ),
        "-.5": Decimal("-0.5"),
        **dict.fromkeys(["7,5", "1.234,50", "12,34.50", "7.125", "10000000000", "$5"]),
    },
    "date": {
        **dict.fromkeys(["2025-07-01", "7/1/2025", "07/01/2025"], date(2025, 7, 1)),
        "2025-07-01 00:00:00": date(2025, 7, 1),
        **dict.fromkeys(
            ["2025-07-01T00:00:00+04:00", "2025-07-01T23:30-05:00"], date(2025, 7, 1)
        ),
        **dict.fromkeys(["2115", "2025-07", "2/30/2025", "2025-07-01 soon", "TBD"]),
    },
    "timestamp_ntz": {
        **dict.fromkeys(
            ["2025-07-01T02:00+02:00", "2025-07-01", "7/1/2025"], datetime(2025, 7, 1)
        ),
        "2025-07-01 25:00:00": None,
        "2025-07-01 00:00:00.123456000": datetime(2025, 7, 1, microsecond=123456),
        "2025-07-01 00:00:00.1234567": None,
    },
}


@pytest.mark.parametrize("target", CAST_CASES)
def test_exact_cast_is_lossless_or_returns_null(spark, target):
    df = make_df(spark, [(text,) for text in CAST_CASES[target]], "cell string")
    formats = [date_format("M/d/yyyy")]
    cast_col = exact_cast(col("cell"), StringType(), DataType.fromDDL(target), formats)
    assert dict(df.select("cell", cast_col).collect()) == CAST_CASES[target]


def test_conform_source_validates_typed_columns_and_converts_nan_to_null(spark):
    df = make_df(
        spark, [(1.0, 7.5), (1e15, float("nan"))], "user_id double, total_hours double"
    )
    options = {"only": df.columns}
    assert collect_rows(conform_source(df, "bookings", **options)) == [
        (1, 7.5),
        (10**15, None),
    ]
    with pytest.raises(LossyCastError) as exc_info:
        conform_source(df.withColumn("user_id", lit(0.5)), "bookings", **options)
    assert exc_info.value.counts == {"user_id": 2}


def test_conform_source_restores_types_of_pandas_float_columns(spark):
    nan = float("nan")
    schema = "id double, employee_number double, hire_date double"
    df = make_df(
        spark,
        [(1.0, 12345678.0, 20250701.0), (2.0, nan, nan), (3.0, 1.5, None)],
        schema,
    )
    options = {"only": df.columns, "formats": [date_format("yyyyMMdd")]}
    assert collect_rows(conform_source(df, "staff_users", **options)) == [
        (1, "12345678", date(2025, 7, 1)),
        (2, None, None),
        (3, "1.5", None),
    ]
    with pytest.raises(LossyCastError, match="1 in hire_date"):
        conform_source(df, "staff_users", only=df.columns)


def test_null_markers_apply_only_when_configured(spark, tmp_path):
    text = "Full Name,Used,_BATCH_ID_\nNull,N/A,1\nNULL,2, NULL\nN/A Smith,3,3\n"
    options = {"null_markers": ["NULL", "N/A"]}
    assert load(spark, tmp_path, "leave_records", text) == "failed"
    assert load(spark, tmp_path, "leave_records", text, **options) == "loaded"
    stored_df = read_table(spark, str(tmp_path / "out"), "leave_records")
    assert collect_rows(stored_df, "row_id", "full_name", "used", "batch_id") == [
        (1, "Null", None, 1),
        (2, None, 2, None),
        (3, "N/A Smith", 3, 3),
    ]
    dictionary_df = storage.source_data_dictionary(spark, str(tmp_path), **options)
    assert collect_rows(dictionary_df, "kind", "null_count") == [
        ("text", 1),
        ("integer", 1),
        ("integer", 1),
    ]


def test_date_patterns_are_validated_and_tried_in_order(spark):
    formats = list(
        map(date_format, ["d/M/yyyy", "M/d/yyyy", "MMM d, yyyy 'at' h:mm a"])
    )
    rows = [("1/7/2025",), ("7/13/2025",), ("Jul 1, 2025 at 9:05 PM",), ("1/7/25",)]
    parsed = (
        make_df(spark, rows, "text string")
        .select(parse_date("text", formats))
        .collect()
    )
    assert [value and value.day for (value,) in parsed] == [1, 13, 1, None]
    for pattern in ("yyyy-MM", "YYYY-MM-dd", "%Y-%m-%d"):
        with pytest.raises(RulesError, match="not a date pattern"):
            date_format(pattern)


def test_failed_load_logs_invalid_value_counts_and_keeps_previous_table(
    spark, tmp_path, reports
):
    header = "Full Name,Used,_BATCH_ID_\n"
    assert (
        load(spark, tmp_path, "leave_records", f'{header}A,"1,234.50",99.0\nB, ,\n')
        == "loaded"
    )
    assert (
        load(spark, tmp_path, "leave_records", f'{header}A,"7,5",99.5\nB,1,x\n')
        == "failed"
    )
    assert "1 in used (decimal(12,2)), 2 in batch_id (bigint)" in reports.text
    assert (
        load(spark, tmp_path, "leave_records", f'{header}5",1,1\nB,1,"2\nC,1,3\n')
        == "failed"
    )
    stored_df = read_table(spark, str(tmp_path / "out"), "leave_records")
    assert collect_rows(stored_df, "used", "batch_id") == [(1234.5, 99), (None, None)]


def test_unreadable_cells_lists_values_that_fail_to_cast(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("no source\n")
    rows = ['TBD,"7,5",99.0', '07/01/2025,"7,5",99.5', " ,8, "]
    (tmp_path / "leave_records.csv").write_text(
        "\n".join(["Start Date,Used,_BATCH_ID_", *rows])
    )
    assert collect_rows(quality.unreadable_cells(spark, str(tmp_path))) == [
        ("leave_records", "batch_id", "bigint", "refused", "99.5", 1),
        ("leave_records", "start_date", "date", "null", "TBD", 1),
        ("leave_records", "used", "decimal(12,2)", "refused", "7,5", 2),
    ]


@pytest.mark.parametrize(
    ("job", "source", "good", "bad", "problem"),
    [
        (
            streams.stream_booked_hours,
            "bookings",
            '1,7.0,,,Room 5",2025-07-01,,,"1,000.5",2025-07-01',
            '2,7,,,,2025-07-01,,,"7,5",2025-07-01',
            "a cell in total_hours",
        ),
        (
            streams.stream_org_snapshot,
            "org_snapshot",
            '1,a@x,,,"two\nlines"',
            '2,b@x,,,"open\n3,c@x,,,Austin',
            "2.csv has an open quote",
        ),
    ],
)
def test_stream_fails_on_lossy_cast_or_malformed_csv(
    spark, tmp_path, job, source, good, bad, problem
):
    def ingest_file(name: str, records: str):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(
            f"{','.join(schema_of(source).names)}\n{records}\n"
        )
        stream_source = FileStreamSource(str(tmp_path / "in"), file_format="csv")
        return job(spark, str(tmp_path), output=str(tmp_path), arrivals=stream_source)

    assert ingest_file("1.csv", good).first()[-1] in (1000.5, "two\nlines")
    with pytest.raises(StreamingQueryException, match=problem):
        ingest_file("2.csv", bad)


def test_unversioned_bookings_fail_only_jobs_that_require_versions(spark, tmp_path):
    text = "user_id,booking_date,total_hours\n1,7/9/2025,8\n"
    options = {"date_formats": ["M/d/yyyy"], "unversioned_bookings": True}
    assert load(spark, tmp_path, "bookings", text, **options) == "loaded"
    (tmp_path / "bookings.csv").write_text(text.replace("7/9/2025", "2025-07-09"))
    for data_dir in (tmp_path, tmp_path / "out"):
        totals_df = bookings.booked_person_month(spark, str(data_dir))
        assert collect_rows(totals_df, "month", "booked_hours") == [
            (date(2025, 7, 1), 8)
        ]
        with pytest.raises(MissingColumnsError, match="booking_id, updated_at"):
            bookings.booking_restatements(spark, str(data_dir))


def test_type_inference_preserves_numeric_precision(spark, tmp_path, reports):
    long_id = "1" * 39
    high_precision = "0.12345678901234567891e5"
    (tmp_path / "ids.csv").write_text(
        f"a,b,c,d\n{long_id},{high_precision},1e999,1e40\n7,7,7,0.1\n"
    )
    storage.source_data_dictionary(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert collect_rows(read_as_stored(spark, str(tmp_path / "out"), "ids")) == [
        (long_id, high_precision, "1e999", 1e40),
        ("7", "7", "7", 0.1),
    ]
    assert reports.text.count("stays text") == 3
