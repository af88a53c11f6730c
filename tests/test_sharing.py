"""Tests for data sanitization and exports."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from crewledger.jobs import compensation, sharing
from crewledger.plans.privacy import PrivacyPolicy, sanitize
from crewledger.sources.exports import FORMATS, export
from crewledger.sources.tables import MissingTableError, read_as_stored
from tests.building import make_df, collect_rows, write_tables


def read_csv_records(directory: Path) -> list[dict]:
    records = []
    for part in sorted(directory.glob("*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_keywords_match_header_substrings_and_keep_keywords_take_precedence():
    headers = [
        "Business Unit",
        "Salary",
        "First Name",
        "LAST_NAME",
        "employee_number",
        "Gender",
    ]
    policy = PrivacyPolicy(extra_keywords=[" GENDER", ""], keep_keywords=["first"])
    assert policy.removed_columns(headers) == [
        "Business Unit",
        "Gender",
        "LAST_NAME",
        "employee_number",
    ]


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (PrivacyPolicy(), [2, 3, 4]),
        (PrivacyPolicy(include_divisions=["MLT"]), [1]),
        (
            PrivacyPolicy(exclude_divisions=[], min_start_date=date(2016, 1, 1)),
            [1, 2, 3, 4, 5],
        ),
    ],
)
def test_row_filters_support_spreadsheet_headers(spark, policy, kept):
    rows = [
        (1, "mlt", "2020-01-01"),
        (2, "MLT ", "01/01/2017"),
        (3, None, "01/05/2020"),
        (4, "Studio", "2017-01-01"),
        (5, "Studio", "2016-12-31"),
        (6, "Studio", "soon"),
        (7, "Studio", "Jan 5, 2020"),
    ]
    df = make_df(spark, rows, "`No.` int, Division string, `Start Date` string")
    start_dates = ["2020-01-01", "2017-01-01", "2020-01-05", "2017-01-01", "2016-12-31"]
    parsed_rows = [
        (*row[:2], date.fromisoformat(day)) for row, day in zip(rows, start_dates)
    ]
    assert collect_rows(sanitize(df, policy)) == [
        parsed_rows[row_id - 1] for row_id in kept
    ]


def test_sanitize_all_tables_discovers_every_table(spark, tmp_path):
    # Synthetic tables, including an empty one and one with only PII columns.
    input_dir = tmp_path / "in"
    output = str(tmp_path / "out")
    make_df(spark, [], "`Home Phone` string, Pay int").write.parquet(
        str(input_dir / "empty")
    )
    make_df(spark, [("x",)], "Email string").write.parquet(
        str(input_dir / "contacts.parquet")
    )
    (input_dir / "extra.csv").write_text("Name,Division,Pay\nAnn,MLT,1\nBo,Studio,\n")
    (input_dir / "notes.txt").write_text("not a table")
    assert collect_rows(
        sharing.sanitize_all_tables(spark, str(input_dir), output=output)
    ) == [
        ("contacts", "Email", True, 1, 1, None),
        ("empty", "Home Phone", True, 0, 0, None),
        ("empty", "Pay", False, 0, 0, 0),
        ("extra", "Division", False, 2, 1, 1),
        ("extra", "Name", True, 2, 1, None),
        ("extra", "Pay", False, 2, 1, 0),
    ]
    assert read_as_stored(spark, output, "empty").columns == ["Pay"]
    with pytest.raises(MissingTableError):
        sharing.sanitize_all_tables(spark, str(tmp_path / "absent"), output=output)


@pytest.mark.parametrize(
    "job", [sharing.sanitize_tables, compensation.misalignment_report]
)
def test_rerun_with_same_run_time_fails_before_publishing(
    spark, messy_data, tmp_path, job
):
    job(spark, messy_data, output=str(tmp_path))
    files = set(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        job(spark, messy_data, output=str(tmp_path))
    assert set(tmp_path.rglob("*")) == files


def test_dry_run_returns_same_report_without_writing(spark, messy_data, tmp_path):
    dry_run_df = sharing.sanitize_tables(
        spark, messy_data, output=str(tmp_path), dry_run=True
    )
    assert list(tmp_path.iterdir()) == []

    report_df = sharing.sanitize_tables(spark, messy_data, output=str(tmp_path))
    assert collect_rows(report_df) == collect_rows(dry_run_df)
    assert len(read_csv_records(tmp_path / "sanitize_report_20250701_000000.csv")) == 5
    for table_name, removed_columns, _, retained_count in report_df.collect():
        stored_df = read_as_stored(spark, str(tmp_path), table_name)
        assert stored_df.count() == retained_count
        assert not set(stored_df.columns) & set(removed_columns.split("; "))


def test_invalid_arguments_are_rejected_before_writing(spark, messy_data, tmp_path):
    output = str(tmp_path)
    with pytest.raises(MissingTableError):
        sharing.sanitize_tables(
            spark, messy_data, output=output, tables=["staff_users", "nothing"]
        )
    with pytest.raises(ValueError, match="min_start_date"):
        PrivacyPolicy(min_start_date="last spring")
    with pytest.raises(ValueError, match="unknown format 'xml'"):
        sharing.export_in_formats(
            spark, messy_data, output=output, formats=["csv", "xml"]
        )
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trips_edge_case_values(table, tmp_path, file_format):
    # Synthetic strings chosen to stress quoting, escaping and encoding.
    texts = [
        " padded ",
        'say "hi", \\"',
        "a\r\nb\rc\nd",
        "\\",
        '"',
        "#x",
        "\t",
        "é\u2028😀",
        None,
    ]
    typed_values = {
        "booking_date": date.max,
        "total_hours": "-0.01",
        "updated_at": datetime.max,
    }
    df = table(
        "bookings",
        *({"client": text, "phase_name": text, **typed_values} for text in texts)
    )
    result = export(df, str(tmp_path / "copy"), file_format)
    assert result.row_count == len(texts)
    assert collect_rows(result.rows) == collect_rows(df)


def test_timestamped_reports_do_not_overwrite_earlier_reports(
    spark, messy_data, tmp_path
):
    report_dir = tmp_path / "new" / "reports"

    def run_report(run_time: datetime) -> int:
        return compensation.misalignment_report(
            spark, messy_data, output=str(report_dir), run_time=run_time
        ).count()

    row_count = run_report(datetime(2025, 7, 1))
    first = read_csv_records(report_dir / "misalignment_report_20250701_000000.csv")
    run_report(datetime(2025, 7, 2, 3, 4, 5))
    second = read_csv_records(report_dir / "misalignment_report_20250702_030405.csv")
    assert len(first) == len(second) == row_count
    assert (
        read_csv_records(report_dir / "misalignment_report_20250701_000000.csv")
        == first
    )


def test_export_does_not_overwrite_existing_output(spark, tmp_path):
    export(spark.range(3), str(tmp_path / "numbers"))
    with pytest.raises(AnalysisException, match="already exists"):
        export(spark.range(5), str(tmp_path / "numbers"))
    assert len(read_csv_records(tmp_path / "numbers")) == 3


def test_review_bundle_skips_unavailable_tables_but_exports_empty_ones(
    spark, tmp_path, reports
):
    manifest_df = sharing.review_bundle_export(
        spark, write_tables(tmp_path, staff_users=[])
    )
    assert collect_rows(manifest_df, "name", "row_count") == [("enriched_leaders", 0)]
    assert "skipping leave_detail" in reports.text
