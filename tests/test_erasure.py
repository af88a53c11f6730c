"""Tests that erasure deletes only leavers' rows and never writes an erased row to any output.

All personal data here is synthetic.
"""

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from crewledger.jobs.erasure import leaver_data_erasure
from crewledger.sources.tables import (
    MissingTableError,
    publish,
    read_as_stored,
    read_table,
)
from tests.building import collect_rows, write_tables
from tests.stopping import Stop, stop_before_commit

TABLES = ["staff_users", "account_status", "bookings", "comp_history"]
EXPECTED_REPORT = [
    ("account_status", 3, 2, 1, 0),
    ("bookings", 5, 2, 3, 0),
    ("comp_history", 6, 2, 4, 2),
    ("staff_users", 4, 2, 2, 1),
]


@pytest.fixture
def data(tmp_path) -> str:
    users = [
        ("E-1", "gone@x"),
        ("EMP-000000", "shared@x"),
        ("E-3", "shared@x"),
        ("E-4", " "),
    ]
    comp_rows = [
        ("\te-1 ", None, "erased by number"),
        ("E-99", "GONE@x", "erased by email"),
        ("E-4", "gone@x", "disputed"),
        (None, "shared@x", "disputed"),
        ("emp-000000", "", "nobody's"),
        ("gone@x", None, "not a number of theirs"),
    ]
    end_dates = {1: "2024-06-30", 2: "2001-01-01", 3: "2024-07-01"}
    return write_tables(
        tmp_path / "in",
        staff_users=[
            {"employee_number": number, "email": email} for number, email in users
        ],
        account_status=[
            {"user_id": uid, "termination_date": day} for uid, day in end_dates.items()
        ],
        bookings=[{"user_id": uid} for uid in (1, 1, 3, 99, None)],
        comp_history=[
            {"employee_number": number, "work_email": email, "salary_notes": note}
            for number, email, note in comp_rows
        ],
    )


def test_erasure_resumes_after_interruption_and_is_idempotent(
    spark, data, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    written_paths = []
    write_parquet = DataFrameWriter.parquet

    def record_path(writer, path, **options):
        written_paths.append(path)
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_path)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_before_commit(patch, "bookings/_versions/00000001.json")
        leaver_data_erasure(spark, data, output=output, tables=TABLES)
    with pytest.raises(MissingTableError):
        read_table(spark, output, "staff_users")

    assert (
        collect_rows(leaver_data_erasure(spark, data, output=output, tables=TABLES))
        == EXPECTED_REPORT
    )
    original, retained = (
        collect_rows(read_table(spark, root, "comp_history")) for root in (data, output)
    )
    assert retained == original[2:]
    assert (
        collect_rows(read_as_stored(spark, output, "comp_history_disputed"))
        == original[2:4]
    )
    assert all(path.startswith(output) for path in written_paths)
    erased_rows_sql = (
        f"FROM '{output}/comp_history*/*/*.parquet' WHERE salary_notes LIKE 'erased%'"
    )
    assert duckdb.sql(erased_rows_sql).fetchall() == []

    rerun_report = leaver_data_erasure(spark, output, output=output, tables=TABLES)
    assert collect_rows(rerun_report, "erased_rows", "kept_rows") == [
        (0, row[3]) for row in EXPECTED_REPORT
    ]


def test_skips_disputed_rows_scan_when_table_has_no_disputes(
    spark, data, tmp_path, write_plans
):
    output = str(tmp_path / "out")
    report = leaver_data_erasure(spark, data, output=output, tables=["bookings"])
    assert collect_rows(report) == [EXPECTED_REPORT[1]]
    assert "FileScan" not in write_plans["bookings_disputed"]
    disputed = read_as_stored(spark, output, "bookings_disputed")
    assert (
        disputed.isEmpty()
        and disputed.dtypes == read_table(spark, data, "bookings").dtypes
    )
    assert collect_rows(read_table(spark, output, "bookings"), "user_id") == [
        (3,),
        (99,),
        (None,),
    ]


def test_erasure_classifies_skewed_keys_with_nulls(
    spark, data, tmp_path, low_skew_limits
):
    identifiers = [("E-1", None), (None, "shared@x"), (None, None)] * 30
    comp_rows = [
        {"employee_number": number, "work_email": email}
        for number, email in identifiers
    ]
    write_tables(tmp_path / "in", comp_history=comp_rows)
    output = str(tmp_path / "out")
    report = leaver_data_erasure(spark, data, output=output, tables=["comp_history"])
    assert collect_rows(report) == [("comp_history", 90, 30, 60, 30)]
    retained = {
        "comp_history": identifiers[1:3],
        "comp_history_disputed": identifiers[1:2],
    }
    for name, expected in retained.items():
        stored_df = read_as_stored(spark, output, name)
        assert collect_rows(stored_df, "employee_number", "work_email") == expected * 30


def test_rejects_output_whose_old_versions_retain_leaver_rows(spark, data, tmp_path):
    output = str(tmp_path / "out")
    bookings_df = read_table(spark, data, "bookings")
    publish(bookings_df, output, "bookings")
    publish(bookings_df.limit(0), output, "bookings")
    for folder in (output, data):
        with pytest.raises(FileExistsError, match="would keep leavers' rows"):
            leaver_data_erasure(spark, data, output=folder, tables=["bookings"])
