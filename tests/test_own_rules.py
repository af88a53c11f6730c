"""Test planning with custom roles, offices, calendars and date formats, including from raw exports.

The firm and its exports are synthetic, and the malformed exports are corrupted on purpose.
"""

import json
from datetime import date

import pandas as pd
import pytest

from crewledger import cli
from crewledger.jobs import bookings, capacity, leave, people, quality
from crewledger.operators.headers import MissingColumnsError
from crewledger.rules import REGIONAL_RULES, RulesError, StaffRules
from crewledger.sources import staffing
from crewledger.sources.conforming import LossyCastError
from crewledger.sources.csv_files import MalformedCsvError
from crewledger.sources.tables import MissingTableError, read_table
from tests.building import collect_rows, write_tables
from tests.messy import generate_messy_tables

JULY = date(2025, 7, 1)
RULES = StaffRules(
    roles=["Partner"],
    offices={"Europe": ["London"], "Japan": ["Tokyo"]},
    home_region="Home",
    calendars={
        "Home": "work_hours_us",
        "Europe": "work_hours_europe",
        "Japan": "tokyo_hours",
    },
    date_formats=["d.M.yyyy", "yyyy-MM-dd HH:mm:ss"],
)
EXPORTS = {
    "staff_users": (
        "Id,First Name,Last Name,Role,Location\n1.0,Ann,Lee,Partner,London\n"
        "2.0,Bo,Ray,Partner,Tokyo\n3.0,Cy,Oz,Partner,Dubai\n4.0,Di,Fu,Tech,London\n"
    ),
    "bookings": (
        'user_id,booking_date,total_hours,phase_name\n1,9.7.2025,80,Room 5"\r\n'
        '2,2025-07-31,"1,000.5",x\r\n3,someday,9,"two\nlines"\r\n4,9.7.2025,9,\r\n'
    ),
    "leave_records": (
        "Full Name,Start date,Departure date,Used,Scheduled,_BATCH_ID_\n"
        "Ann Lee,30.6.2025,2025-07-01 00:00:00,2.0,,99.0\n"
        "Bo Ray,TBD,TBD,1,1,\nDi Fu,1.7.2025,,1,0,\n"
    ),
    "opportunities": (
        "Primary Partner,Probability,Schedule Month,Schedule Amount,Engagement Start\n"
        "Cy Oz,25,1.7.2025,1000,not used here\n"
    ),
    "work_hours_us": "Month,Net Working Hours\n1.7.2025,198\n",
    "work_hours_europe": "Month,Net Working Hours\n1.7.2025,160.0\n",
    "tokyo_hours": "Month,Net Working Hours\n1.7.2025,150\n",
}
EXPECTED_JULY_BOARD = [
    (1, JULY, "Ann Lee", "Partner", "Europe", 160, 80, 50, 2, 0, 0),
    (2, JULY, "Bo Ray", "Partner", "Japan", 150, 1000.5, 667, 0, 0, 0),
    (3, JULY, "Cy Oz", "Partner", "Home", 198, 0, 0, 0, 0, 250),
]


def write_exports(directory, **overrides: str | None) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in (EXPORTS | overrides).items():
        if text is not None:
            (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def collect_july_rows(df, *columns: str) -> list[tuple]:
    return collect_rows(df.filter(df.month == JULY), *columns)


def test_cli_builds_capacity_board_from_raw_exports(spark, tmp_path, reports):
    data_dir = write_exports(tmp_path / "in", bookings=None)
    (tmp_path / "hours.csv").write_bytes(EXPORTS["bookings"].encode())
    options = {
        "input": data_dir,
        "output": str(tmp_path),
        "inputs": json.dumps({"bookings": str(tmp_path / "hours.csv")}),
        "as-of": "2025-05-15",
        "roles": "Partner",
        "offices": json.dumps(RULES.offices),
        "home-region": "Home",
        "calendars": json.dumps(RULES.calendars),
        "date-formats": ",".join(RULES.date_formats),
    }
    arguments = [f"--{name}={value}" for name, value in options.items()]
    assert cli.main(["capacity_from_exports", *arguments]) == 0
    board_df = read_table(spark, str(tmp_path), "capacity_board")
    assert board_df.count() == 12 and collect_july_rows(board_df) == EXPECTED_JULY_BOARD
    assert {
        "staff_users: 4 records read",
        f"bookings ({tmp_path}/hours.csv): 1 unreadable dates in booking_date",
        "leave_records: 1 unreadable dates in departure_date",
        "opportunities: 0 unreadable dates in schedule_month",
    } <= set(reports.messages)
    assert cli.main(["capacity_from_exports", *arguments, "--home-region=Mars"]) == 2


def test_large_bookings_export_is_split_across_partitions(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("crewledger.sources.csv_pieces.WHOLE_FILE_BYTES", 1000)
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    partition_counts = {}
    original_stage_export = staffing.stage_export

    def record_partition_count(df, source, *args):
        partition_counts[source] = df.rdd.getNumPartitions()
        return original_stage_export(df, source, *args)

    monkeypatch.setattr(staffing, "stage_export", record_partition_count)
    bookings_csv = (
        EXPORTS["bookings"] + '3,9.7.2025,1,"two\nlines"\n1,9.7.2025,2,Room 5"\n' * 100
    )
    data_dir = write_exports(tmp_path, bookings=bookings_csv)
    board_df = capacity.capacity_from_exports(spark, data_dir, rules=RULES)
    assert collect_july_rows(board_df, "booked_hours") == [(280,), (1000.5,), (100,)]
    assert partition_counts["bookings"] == 5


BOOKINGS_HEADER = "user_id,booking_date,total_hours\n"


@pytest.mark.parametrize(
    ("changed", "error", "message"),
    [
        (
            {"bookings": "user_id,booking_date\n"},
            MissingColumnsError,
            "bookings .* total_hours",
        ),
        (
            {"bookings": f'{BOOKINGS_HEADER}1,,"8\n1,,8\n'},
            MalformedCsvError,
            r"bookings\.csv .* never closed",
        ),
        (
            {"bookings": f'{BOOKINGS_HEADER}99.5,,"7,5"\n1,,"7,5"\n'},
            LossyCastError,
            "bookings .* 1 in user_id .* 2 in total_hours",
        ),
        ({"tokyo_hours": None}, MissingTableError, "tokyo_hours"),
    ],
)
def test_failed_validation_writes_no_output(spark, tmp_path, changed, error, message):
    data_dir = write_exports(tmp_path / "in", **changed)
    output_dir = tmp_path / "out"
    with pytest.raises(error, match=message):
        capacity.capacity_from_exports(
            spark, data_dir, output=str(output_dir), rules=RULES
        )
    assert not output_dir.exists()


def test_board_builds_with_empty_bookings_and_missing_optional_sources(
    spark, tmp_path, reports
):
    data_dir = write_exports(
        tmp_path, bookings=BOOKINGS_HEADER, leave_records=None, opportunities=None
    )
    board_df = capacity.capacity_from_exports(spark, data_dir, rules=RULES)
    assert (
        collect_july_rows(
            board_df, "booked_hours", "leave_days_used", "weighted_amount"
        )
        == [(0, 0, 0)] * 3
    )
    assert reports.text.count("carrying on without") == 2


def test_custom_rules_apply_across_jobs(spark, tmp_path):
    data_dir = write_tables(tmp_path, org_assignments=[])
    options = {"rules": RULES}
    write_exports(tmp_path)
    with pytest.raises(LossyCastError, match="1 in booking_date"):
        capacity.capacity_board(spark, data_dir, **options)

    write_exports(tmp_path, bookings=EXPORTS["bookings"].replace("someday", ""))
    assert (
        collect_july_rows(capacity.capacity_board(spark, data_dir, **options))
        == EXPECTED_JULY_BOARD
    )
    utilization_df = capacity.utilization_net_of_leave(spark, data_dir, **options)
    assert collect_july_rows(utilization_df, "leave_hours", "available_hours") == [
        (8, 152),
        (0, 150),
        (0, 198),
    ]
    audit_df = capacity.calendar_audit(spark, data_dir, **options)
    assert collect_july_rows(audit_df, "computed_hours") == [
        (23 * 8,),
        (23 * 9,),
        (23 * 9,),
    ]
    assert collect_july_rows(
        leave.leave_summary_forward(spark, data_dir, **options), "full_name"
    ) == [("Ann Lee",)]
    assert collect_rows(bookings.role_activity(spark, data_dir, **options)) == [
        ("Partner", 3, 3, 1)
    ]
    assert collect_rows(people.leader_roster(spark, data_dir, **options), "id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_rows(quality.unexpected_values(spark, data_dir, **options)) == [
        ("role", "Tech", 1)
    ]


def test_calendar_coverage_reports_misspelled_offices_and_missing_months(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        staff_users=[
            {"role": "Tech", "location": office}
            for office in ("Zürich", " zurich", None, None)
        ],
        bookings=[
            {"user_id": 1, "booking_date": date(2025, month, 1), "total_hours": month}
            for month in (7, 8)
        ],
        work_hours_europe=[{"month": JULY, "net_working_hours": 160}],
        work_hours_us=[{"month": JULY, "net_working_hours": 0}],
        work_hours_uae=[],
    )
    assert collect_rows(
        capacity.office_calendar_coverage(spark, data_dir, rules=REGIONAL_RULES)
    ) == [
        (None, "US", False, None, 2, 0, 4, 0),
        (" zurich", "US", False, "Zürich", 1, 0, 4, 0),
        ("Zürich", "Europe", True, None, 1, 15, 3, 8),
    ]


def test_board_from_pandas_leave_csv_matches_parquet_and_rejects_lossy_casts(
    spark, tmp_path
):
    tables = generate_messy_tables(seed=2)
    parquet_dir = write_tables(tmp_path / "parquet", **tables)
    del tables["leave_records"]
    export_dir = write_tables(tmp_path, **tables)
    csv_path = tmp_path / "leave_records.csv"
    pd.read_parquet(f"{parquet_dir}/leave_records.parquet").to_csv(
        csv_path, index=False
    )
    assert ",99.0," in csv_path.read_text()
    board_df = capacity.capacity_board(spark, export_dir)
    assert collect_rows(board_df) == collect_rows(
        capacity.capacity_board(spark, parquet_dir)
    )
    assert board_df.filter("leave_days_used > 0").count()

    csv_path.write_text('full_name,used\nAnn Lee,"7,5"\n')
    with pytest.raises(LossyCastError, match="1 in used"):
        capacity.capacity_board(spark, export_dir)


@pytest.mark.parametrize(
    ("rules", "message"),
    [
        ({"offices": {"Europe": ["London"]}}, "no calendar is named for Europe"),
        (
            {"offices": {"US": ["Dubai"], "UAE": ["Dubai"]}},
            "more than one region has Dubai",
        ),
        ({"offices": {"UAE": "Dubai"}}, "non-empty lists"),
        ({"roles": []}, "non-empty lists"),
    ],
)
def test_invalid_rules_raise_rules_error(rules, message):
    with pytest.raises(RulesError, match=message):
        StaffRules(**rules)
