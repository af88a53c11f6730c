"""Tests for loading exports: CSV parsing, header resolution across formats and type inference.

All exports here are synthetic, and the malformed ones are corrupted on purpose.
"""

import csv
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from crewledger.jobs import bookings, compensation, people, storage
from crewledger.sources.csv_files import read_csv
from crewledger.sources.exports import export
from crewledger.sources.tables import MissingTableError, read_as_stored, read_table
from tests.building import make_df, collect_rows, write_tables


def load_snapshot(spark, folder, text: str, single_line: bool):
    (folder / "org_snapshot.csv").write_text(text)
    sources = ["org_snapshot"]
    output = str(folder / "out")
    report = storage.source_files_load(
        spark,
        str(folder),
        output=output,
        sources=sources,
        single_line=sources * single_line,
    )
    return report.first().status, output


def test_spreadsheet_load_isolates_failures_per_source(spark, tmp_path, reports):
    files = {
        "salary_bands": (
            '\ufeff"Annual Salary\nUSD", Step & Level ,Remark,Roles/ Titles\r\n'
            '"$1,000",L1 - Step 1,x,"Lead, ""Acting"""\r\n'
            "n/a,L2 - Step 1,y, Analyst \r\n"
        ),
        "staff_users": "id,hire_date\n1,yesterday\n",
        "bookings": "user_id\n1\n",
        "leave_records": "",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    output = str(tmp_path / "out")
    report = storage.source_files_load(
        spark, str(tmp_path), output=output, sources=[*files, "opportunities"]
    )
    assert collect_rows(report, "source", "status", "row_count") == [
        ("bookings", "failed", 0),
        ("leave_records", "failed", 0),
        ("opportunities", "missing", 0),
        ("salary_bands", "loaded", 2),
        ("staff_users", "failed", 0),
    ]
    assert "missing columns: booking_id, updated_at" in reports.text
    bands_df = read_table(spark, output, "salary_bands")
    assert collect_rows(
        bands_df, "row_id", "step_level", "annual_salary_usd", "roles_titles", "level"
    ) == [
        (1, "L1 - Step 1", "$1,000", 'Lead, "Acting"', None),
        (2, "L2 - Step 1", "n/a", " Analyst ", None),
    ]


def test_generated_row_ids_follow_part_file_order(spark, tmp_path):
    folder = tmp_path / "org_snapshot.csv"
    folder.mkdir()
    for name, depts in {
        "part 1.csv": "ab",
        "part 2.csv": "cdefg",
        "part 3.csv": "hij",
    }.items():
        (folder / name).write_text(",,\n".join(["Dept", *depts, ""]))
    snapshot = read_table(spark, str(tmp_path), "org_snapshot")
    assert collect_rows(snapshot) == list(enumerate("abcdefghij", start=1))


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_special_characters_round_trip_in_multi_block_csv(
    spark, tmp_path, configure, record_end
):
    rng = random.Random(0)
    tokens = ["a", "é", " ", '"', "\\", ",", "\n", "\r", "\r\n", "plain words"]
    cells = [
        "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None for _ in range(4000)
    ]
    cells[1001] = 'long "\n' * 1000
    rows = list(zip(cells[::2], cells[1::2]))
    with (tmp_path / "org_snapshot.csv").open(
        "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file, lineterminator=record_end).writerows(
            [("Work\nEmail", "Dept."), *rows]
        )

    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    snapshot = read_table(spark, str(tmp_path), "org_snapshot")
    assert collect_rows(snapshot, "row_id", "work_email", "dept") == [
        (row_id, *row) for row_id, row in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize("single_line", [False, True])
def test_quote_in_unquoted_field_is_literal_and_file_stays_splittable(
    spark, tmp_path, configure, single_line
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    depts = ['Room 5" A', *(f"Unit {n}" for n in range(300))]
    status, output = load_snapshot(
        spark, tmp_path, "\n".join(["dept", *depts]), single_line
    )
    assert status == "loaded"
    assert collect_rows(read_table(spark, output, "org_snapshot")) == list(
        enumerate(depts, start=1)
    )
    df = read_csv(
        spark, str(tmp_path / "org_snapshot.csv"), quoted_line_breaks=not single_line
    )
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("single_line", [False, True])
@pytest.mark.parametrize(
    "rows", ['"Studio\nFinance\n', '"Studio\n5" A\n', '"Studio\n"Finance\n']
)
def test_unclosed_quote_fails_load_instead_of_dropping_rows(
    spark, tmp_path, rows, single_line
):
    assert (
        load_snapshot(spark, tmp_path, f"dept\n{rows}Legal\n", single_line)[0]
        == "failed"
    )


USERS = {
    "Id": ["1", "2"],
    "Position": ["Tech", "Legal"],
    "E-Mail": ["a@firm.example", None],
}
SNAPSHOT = {
    "Email": ["a@firm.example"] * 2,
    "Department": ["Old", "New"],
    "DIV": ["Consulting"] * 2,
    " Location ": ["Austin"] * 2,
}


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize(
    ("absent", "expected", "warning"),
    [
        (None, [(1, "New")], ""),
        ("Position", [(1, "New"), (2, None)], "no role column"),
        ("DIV", [(1,)], "skipping the org units"),
    ],
)
def test_aliases_and_missing_columns_are_handled_consistently_across_formats(
    spark, tmp_path, reports, file_format, absent, expected, warning
):
    for name, table in {"staff_users": USERS, "org_snapshot": SNAPSHOT}.items():
        columns = {header: cells for header, cells in table.items() if header != absent}
        schema = ", ".join(f"`{header}` string" for header in columns)
        df = make_df(spark, list(zip(*columns.values())), schema).coalesce(1)
        export(df, str(tmp_path / f"{name}.{file_format}"), file_format)
    data = write_tables(tmp_path, bookings=[{"user_id": 1}, {"user_id": 2}])

    org_cols = ["org_department"] * (absent != "DIV")
    leaders = people.enriched_leaders(spark, data)
    assert ("org_department" in leaders.columns) == bool(org_cols)
    assert collect_rows(leaders, "id", *org_cols) == expected
    assert (
        collect_rows(bookings.enriched_bookings(spark, data), "user_id", *org_cols)
        == expected
    )
    assert warning in reports.text


def test_parquet_column_names_may_contain_spaces(spark, messy_data, tmp_path):
    for name in ("comp_history", "title_history"):
        df = read_table(spark, messy_data, name)
        renamed_df = df.toDF(
            *(column.replace("_", " ").title() for column in df.columns)
        )
        renamed_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = collect_rows(compensation.title_override(spark, messy_data))
    assert collect_rows(compensation.title_override(spark, str(tmp_path))) == expected


def test_type_inference_considers_every_value(spark, tmp_path, reports):
    timestamps = [
        "2024-01-01T02:00:00+02:00",
        "2024-01-01 03:04:05.6",
        "2024-01-01T03:04",
    ]
    columns = {
        "whole": (["7", "", "-9223372036854775808"], "integer", 7),
        "huge": (["7", "9223372036854775808", ""], "number", Decimal(7)),
        "money": (["7", "-.50", "10.125"], "number", Decimal("7.000")),
        "tiny": (["7", "1e-300", ""], "number", 7.0),
        "day": (["2024-02-29", "", "1900-01-01"], "date", date(2024, 2, 29)),
        "no day": (["2024-02-29", "2023-02-29", ""], "text", "2024-02-29"),
        "saved": (timestamps, "timestamp", datetime(2024, 1, 1)),
        "padded": (["7", " 8", ""], "text", "7"),
        "mixed": (["2024-01-01", "2024-01-01T00:00:00", "NaN"], "text", "2024-01-01"),
        "no.thing": (["", "", ""], "empty", None),
    }
    with (tmp_path / "sheet.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [columns, *zip(*(cells for cells, *_ in columns.values()))]
        )
    (tmp_path / "broken.csv").write_text('a\n"1\n2\n')
    (tmp_path / "bare.csv").write_text("a\n")

    output = str(tmp_path / "out")
    dictionary = storage.source_data_dictionary(spark, str(tmp_path), output=output)
    inferred_types = {
        (row.source, row.column_name): row.kind for row in dictionary.collect()
    }
    expected = {("sheet", name): kind for name, (_, kind, _) in columns.items()}
    assert inferred_types == expected | {("bare", "a"): "empty"}
    first_row = read_as_stored(spark, output, "sheet").filter("whole = 7").first()
    assert list(first_row) == [value for *_, value in columns.values()]
    assert "could not load" in reports.text
    with pytest.raises(MissingTableError):
        storage.source_data_dictionary(spark, output)
