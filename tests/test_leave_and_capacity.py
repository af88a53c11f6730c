"""Tests for leave and capacity rules on hand-computed cases, and for runs with missing inputs."""

from collections import Counter
from datetime import date, datetime

import pytest

from crewledger.jobs import bookings as booking_jobs
from crewledger.jobs import capacity as capacity_jobs
from crewledger.jobs import leave as leave_jobs
from crewledger.jobs import people as people_jobs
from crewledger.operators.months import months_forward
from crewledger.plans import leave, staff
from crewledger.plans.capacity import AlertThresholds
from crewledger.sources.tables import output_table, read_table
from tests.building import collect_rows, write_tables

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)
WINDOW = months_forward(date(2025, 7, 19))

# A synthetic leader record.
ANN = {
    "first_name": "Ann",
    "last_name": "Lee",
    "email": " Ann@firm.example\t",
    "employee_number": "E-1",
    "role": "Design",
    "department": "Stale",
}


def make_leave_record(
    start: str | None, departure: str | None = None, **overrides
) -> dict:
    dates = {"start_date": start, "departure_date": departure}
    return {"full_name": "Ann Lee", "used": 4, **dates, **overrides}


def test_leave_counts_in_full_in_each_month_unless_prorated(table):
    leave_df = table(
        "leave_records",
        make_leave_record("2025-07-30", "08/02/2025"),
        make_leave_record("2025-08-05", "2025-07-20"),
        make_leave_record("2025-08-05", "2025-08-02"),
        make_leave_record("2025-08-01"),
        make_leave_record("TBD", "2025-08-02"),
    )
    assert collect_rows(
        leave.leave_months(leave_df, None, WINDOW), "row_id", "month", "days_used"
    ) == [
        (1, JULY, 4),
        (1, AUGUST, 4),
        (3, AUGUST, 4),
        (4, AUGUST, 4),
    ]
    prorated = collect_rows(
        leave.leave_prorated(leave_df), "row_id", "month", "days_used"
    )
    assert prorated[:3] == [(1, JULY, 2.0), (1, AUGUST, 2.0), (2, AUGUST, 4.0)]


def test_leave_summary_uses_source_order_for_categories_and_details(table):
    leave_df = table(
        "leave_records",
        make_leave_record("2025-07-20", type="Sick"),
        make_leave_record("2025-07-02", type="UAE Vacation", employee_number="E-1"),
        make_leave_record(
            "2025-06-02", "2025-07-01", type="UAE Sick Time", employee_number="E-0"
        ),
        make_leave_record("2025-07-02", type="Jury Duty", used=0),
        make_leave_record("2025-07-02", full_name="Somebody Else"),
    )
    summary = leave.leave_summary(leave_df, table("staff_users", ANN, ANN), WINDOW)
    assert collect_rows(
        summary, "days_used", "vacation_category", "employee_number"
    ) == [(12, "Sick Leave, Vacation", "E-1")]


@pytest.mark.parametrize(
    ("start", "months"),
    [("2025-05-31", "2025-02 to 2025-05"), ("TBD", "2024-11 to 2025-02")],
)
def test_trailing_window_uses_latest_leave_or_as_of_date(
    spark, tmp_path, reports, start, months
):
    data = write_tables(
        tmp_path,
        leave_records=[
            make_leave_record(start),
            make_leave_record("2026-01-01", used=0),
        ],
    )
    leave_jobs.leave_summary_trailing(spark, data, as_of=date(2024, 11, 30))
    assert months in reports.text


def test_leave_detail_keeps_all_records_when_users_table_is_missing(
    spark, tmp_path, reports
):
    data = write_tables(
        tmp_path, leave_records=[make_leave_record("2025-07-02", type="Sick")]
    )
    assert leave_jobs.leave_detail(spark, data).count() == 1
    assert "no table staff_users" in reports.text
    assert (
        "Sick Leave: 1 records, starting from 2025-07-02 to 2025-07-02" in reports.text
    )


def test_leave_append_is_idempotent_and_preserves_original_version(
    spark, tmp_path, reports
):
    data = write_tables(
        tmp_path / "in",
        leave_records=[make_leave_record("2025-07-02", batch_id=99)],
        leave_additions=[make_leave_record("08/03/2025")] * 2,
    )
    output = str(tmp_path / "out")
    for _ in range(2):
        stored_df = leave_jobs.leave_append_versioned(spark, data, output=output)
        appended_row = (None, "08/03/2025", 99, datetime(2025, 7, 1))
        assert collect_rows(
            stored_df, "row_id", "start_date", "batch_id", "batch_last_run"
        ) == [
            *[appended_row] * 2,
            (1, "2025-07-02", 99, None),
        ]
    table = output_table(spark, output, "leave_records")
    assert [version.label for version in table.newest_first()] == [
        "batch-99",
        "original",
    ]
    original_df = table.read(table.find("original"))
    assert original_df.collect() == read_table(spark, data, "leave_records").collect()
    assert "1 original rows and 2 added rows make 3" in reports.text
    assert "2 added rows start in 2025-08-01" in reports.text


def test_enrichment_uses_last_snapshot_row_and_never_matches_missing_emails(table):
    users = table("staff_users", ANN, {**ANN, "email": None}, {**ANN, "email": " "})
    snapshot = table(
        "org_snapshot",
        {"work_email": "ann@firm.example", "dept": "Old", "office": "Austin"},
        {"work_email": "\tANN@firm.example", "dept": "New"},
        {"work_email": None, "dept": "Nobody's"},
        {"work_email": "", "dept": "Nobody's"},
    )
    enriched = staff.enriched_leaders(users, snapshot)
    assert "department" not in enriched.columns
    assert collect_rows(enriched, "org_department", "org_office_location") == [
        ("New", None),
        (None, None),
        (None, None),
    ]
    assert staff.check_enrichment(enriched) == (3, 2)


def test_role_and_snapshot_columns_resolve_by_alias(table):
    users = table("staff_users", ANN, {**ANN, "role": "design"})
    users = users.withColumnRenamed("role", "Position")
    snapshot = table(
        "org_snapshot", {"work_email": "ann@firm.example", "office": "Austin"}
    )
    renamed_df = snapshot.toDF(
        "row_id", " E-Mail", "DEPARTMENT", "Div", "Current Office Location "
    )
    assert collect_rows(
        staff.enriched_leaders(users, renamed_df), "id", "org_office_location"
    ) == [(1, "Austin")]


def test_enrichment_warns_and_skips_steps_with_missing_columns(table, reports):
    users = table("staff_users", ANN, {**ANN, "role": "Legal"}).drop("role")
    enriched = staff.enriched_leaders(users, table("org_snapshot").drop("office"))
    assert collect_rows(enriched, "department") == [("Stale",)] * 2
    assert "no role column" in reports.text
    assert "org_office_location" in reports.text


def test_check_enrichment_rejects_non_leader_roles(table):
    with pytest.raises(ValueError, match="1 rows have a role outside"):
        staff.check_enrichment(table("staff_users", ANN, {**ANN, "role": "Legal"}))


def test_roster_employee_numbers_are_padded_but_not_truncated(table):
    users = table(
        "staff_users", {"id": 42, "role": "Tech"}, {"id": 12345678, "role": "Tech"}
    )
    employee_numbers = collect_rows(staff.leader_roster(users), "employee_number")
    assert employee_numbers == [("EMP-000042",), ("EMP-12345678",)]


def test_leader_sample_covers_about_thirty_percent_of_each_role(spark, large_data):
    leaders = collect_rows(
        staff.filter_leaders(read_table(spark, large_data, "staff_users")), "id", "role"
    )
    sample = collect_rows(people_jobs.leader_sample(spark, large_data), "id", "role")
    assert len(set(sample) & set(leaders)) == len(sample) == len(leaders) * 3 // 10
    sample_counts = Counter(role for _, role in sample)
    for role, size in Counter(role for _, role in leaders).items():
        assert abs(sample_counts[role] - 0.3 * size) < 3 * size**0.5


@pytest.fixture
def booked(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        staff_users=[ANN],
        bookings=[
            {"user_id": 1, "booking_date": month, "total_hours": 90}
            for month in (JULY, AUGUST)
        ],
        work_hours_us=[
            {"month": JULY, "net_working_hours": 180},
            {"month": AUGUST, "net_working_hours": 0},
        ],
        work_hours_uae=[],
    )


def test_capacity_board_runs_without_optional_inputs_and_overwrites_on_refresh(
    spark, booked, tmp_path, reports
):
    # A synthetic Parquet file, deliberately corrupted for this test.
    (tmp_path / "in" / "opportunities.parquet").write_text("half an upload")
    output = str(tmp_path / "out")
    board = capacity_jobs.capacity_board(spark, booked, output=output)
    assert collect_rows(
        board, "booked_hours", "utilization_pct", "leave_days_used"
    ) == [
        (90, 50.0, 0),
        (90, None, 0),
        (0, None, 0),
        (0, None, 0),
    ]
    assert (
        "no table leave_records" in reports.text
        and "without opportunities" in reports.text
    )

    capacity_jobs.capacity_board(spark, booked, output=output, as_of=date(2025, 12, 24))
    months = collect_rows(read_table(spark, output, "capacity_board"), "month")
    assert [month.month for (month,) in months] == [12, 1, 2, 3]


def test_bookings_keep_original_org_units_when_snapshot_is_missing(
    spark, booked, reports
):
    assert (
        collect_rows(booking_jobs.enriched_bookings(spark, booked), "department")
        == [("Stale",)] * 2
    )
    assert "2 bookings, 2 of them without a department" in reports.text


def test_alert_thresholds_are_configurable(spark, booked, tmp_path):
    opportunity = {
        "engagement_name": "Deal",
        "schedule_month": JULY,
        "schedule_amount": 20,
    }
    write_tables(
        tmp_path / "in",
        leave_records=[make_leave_record("2025-07-16")],
        opportunities=[{**opportunity, "probability": 50}],
    )
    assert capacity_jobs.capacity_alerts(spark, booked).collect() == []
    thresholds = AlertThresholds(
        utilization_pct=49, leave_notice_days=15, opportunity_amount=10
    )
    alerts = capacity_jobs.capacity_alerts(spark, booked, thresholds=thresholds)
    assert collect_rows(alerts, "alert_type") == [
        ("high_value_opportunity",),
        ("over_allocation",),
        ("upcoming_leave",),
    ]
