"""Boundary and tie-breaking tests using synthetic data and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from crewledger.jobs import bookings, capacity, compensation, forecasts, leave, quality
from crewledger.models.retention import compute_retention_curves
from tests.building import make_df, collect_rows, write_tables

D = date.fromisoformat
JULY = D("2025-07-01")
ANN = {
    "first_name": "Ann",
    "last_name": "Lee",
    "employee_number": "E-1",
    "role": "Tech",
}


def records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def test_target_salary_uses_first_tier_with_a_value(spark, tmp_path):
    data = write_tables(
        tmp_path,
        comp_history=records(
            "job_title level step",
            (" director, studio", "L1", "1"),
            ("Lead", "L1", "1"),
            ("Analyst", " L1", "1 "),
            ("Analyst", "L2", "1"),
            division="Consulting",
            start_date="2014-05-01",
        ),
        title_history=[],
        org_assignments=[],
        salary_bands=records(
            "roles_titles department step_level annual_salary_usd salary_start_effective_date",
            ("Director, Studio", "Design Consulting", None, "$100", "Jan 1, 2015"),
            ("Director, Studio", "Studio", None, "$999", "January 1, 2016"),
            ("Lead", "Consulting", None, "n/a", "January 1, 2016"),
            ("Lead", "Studio", None, "$200", "January 1, 2016"),
            ("Analyst, Lead", "Consulting", "l1 - step 1 ", "$300", "January 1, 2016"),
            ("Analyst", "Consulting", "L2 - Step 1", "$999", "2016-01-01"),
            ("Analyst", "Consulting", "L2 - Step 1", "$999", "January 2, 2016"),
        ),
    )
    history_df = compensation.salary_history_by_whole_title(spark, data)
    assert collect_rows(history_df, "level", "target_annual_salary_usd") == [
        ("L1", 100),
        ("L1", 200),
        (" L1", 300),
        ("L2", None),
    ]


def test_band_coverage_gaps_are_counted_by_type(spark, tmp_path):
    start_dates = [("2020-01-31",), ("2020-02-01",), ("2020-03-01",), ("2020-03-02",)]
    data = write_tables(
        tmp_path,
        comp_history=records("start_date", *start_dates, level="L1", step="1"),
        salary_bands=records(
            "annual_salary_usd salary_start_effective_date salary_end_effective_date",
            ("$100", "Feb 1, 2020", "Mar 1, 2020"),
            ("$0", "Mar 1, 2020", None),
            level="l1",
            step=" 1",
        ),
    )
    assert collect_rows(compensation.band_coverage_gaps(spark, data)) == [
        (2020, "L1", "1", 4, 1, 1, 2)
    ]


def test_payroll_uses_salary_and_division_effective_at_month_end(spark, tmp_path):
    data = write_tables(
        tmp_path,
        comp_history=records(
            "salary_start_date salary_end_date salary",
            ("2025-01-31", "2025-05-30", 10),
            ("2025-02-01", "2025-02-28", 20),
            ("2025-02-01", "2025-02-28", 30),
            employee_number="E-1",
            work_email="a@firm.example",
        ),
        org_assignments=records(
            "org_unit assignment_start_date assignment_end_date",
            (" studio", "2025-02-28", None),
            ("MLT", "2025-03-01", "2025-03-31"),
            email="A@firm.example ",
            org_type="Divisions",
        ),
    )
    payroll_df = compensation.monthly_headcount_payroll(spark, data)
    assert collect_rows(
        payroll_df, "month_end", "division", "headcount", "total_salary"
    ) == [
        (D("2025-01-31"), "UNKNOWN", 1, 10),
        (D("2025-02-28"), "STUDIO", 1, 30),
        (D("2025-03-31"), "MLT", 1, 10),
        (D("2025-04-30"), "STUDIO", 1, 10),
    ]


def test_timeline_splits_on_title_changes_resumes_prior_salary_and_skips_gaps(
    spark, tmp_path
):
    data = write_tables(
        tmp_path,
        comp_history=records(
            "salary_start_date salary_end_date",
            ("2020-01-01", "2020-01-31"),
            ("2020-01-10", "2020-01-19"),
            ("2020-03-01", "9999-12-31"),
            ("2020-02-10", "2020-02-09"),
            employee_number="e-1 ",
        ),
        title_history=records(
            "title title_change_date",
            ("Lead", "2020-01-15"),
            ("Head", "2020-01-15"),
            (None, "2020-01-25"),
            employee_number="E-1",
        ),
    )
    timeline_df = compensation.employee_timeline(spark, data)
    assert collect_rows(
        timeline_df, "valid_from", "valid_to", "comp_row_id", "title"
    ) == [
        (D("2020-01-01"), D("2020-01-09"), 1, None),
        (D("2020-01-10"), D("2020-01-14"), 2, None),
        (D("2020-01-15"), D("2020-01-19"), 2, "Head"),
        (D("2020-01-20"), D("2020-01-31"), 1, "Head"),
        (D("2020-03-01"), None, 3, "Head"),
    ]


def test_flags_title_changes_without_raise_within_fifteen_days(spark, tmp_path):
    changes = [
        ("A", "2020-01-16"),
        ("B", "2020-01-17"),
        ("b", "2020-03-01"),
        ("C", "2020-05-17"),
    ]
    data = write_tables(
        tmp_path,
        comp_history=records(
            "start_date", ("2020-01-01",), ("2020-06-01",), employee_number="1"
        ),
        title_history=records("title title_change_date", *changes, employee_number="1"),
    )
    without_raise_df = compensation.title_changes_without_raise(spark, data)
    assert collect_rows(without_raise_df, "title", "days_to_next_salary") == [
        ("B", 136)
    ]


def test_org_unit_ties_count_only_salary_rows_matching_multiple_units(spark, tmp_path):
    start_dates = [(f"2020-01-{day:02d}",) for day in (1, 10, 11, 20, 21)]
    data = write_tables(
        tmp_path,
        comp_history=records("start_date", *start_dates, work_email="a@firm.example"),
        org_assignments=records(
            "org_unit assignment_end_date",
            ("Austin", "2020-01-10"),
            ("Dubai", "2020-01-20"),
            ("London", None),
            ("London", None),
            email="a@firm.example",
            org_type="Office",
            assignment_start_date="2020-01-01",
        ),
    )
    ties = collect_rows(
        compensation.org_unit_ties(spark, data), "org_unit", "salary_rows"
    )
    assert ties == [("Austin", 2), ("Dubai", 4), ("London", 4)]


def test_overlapping_leave_does_not_double_count_records_or_hours(spark, tmp_path):
    data = write_tables(
        tmp_path,
        staff_users=[ANN],
        bookings=records(
            "booking_date total_hours",
            *[
                ("2025-07-01", 1),
                ("2025-07-03", 2),
                ("2025-07-03", 2),
                ("2025-07-03", -5),
            ],
            *[("2025-07-04", 3), ("2025-07-05", 4)],
            user_id=1,
        ),
        leave_records=records(
            "full_name employee_number start_date departure_date used type",
            ("Ann Lee", "E-1", "2025-07-02", "07/03/2025", 2, "Sick"),
            ("Annie Lee", "E-1", "2025-07-03", "2025-07-04", 2, "UAE Sick Time"),
            ("Ann Lee", None, "2025-07-06", "2025-07-01", 1, None),
            ("Ann Lee", None, "2025-07-05", None, 0, "Sick"),
        ),
    )
    assert collect_rows(leave.bookings_during_leave(spark, data)) == [
        (1, D("2025-07-03"), 4, 2),
        (1, D("2025-07-04"), 3, 1),
    ]
    assert collect_rows(leave.leave_by_category(spark, data)) == [
        ("Other", 1, 1, 0, D("2025-07-06"), D("2025-07-06")),
        ("Sick Leave", 2, 4, 0, D("2025-07-02"), D("2025-07-03")),
    ]


def test_leave_name_preview_ignores_blank_employee_numbers_but_keeps_blank_names(
    spark, tmp_path
):
    data = write_tables(
        tmp_path,
        staff_users=[ANN, {"role": "Tech", "employee_number": " "}],
        leave_records=records(
            "full_name employee_number", ("Bo Ray", " "), (" ", "E-1")
        ),
    )
    assert collect_rows(leave.leave_name_preview(spark, data)) == [(1, " ", 1, 1)]


def test_utilization_prorates_used_leave_across_covered_working_days(spark, tmp_path):
    cases = {
        "by number only": ([("2025-07-07", "2025-07-08", 2, "days", "Vacation")], 18),
        "part day": ([("2025-07-07", None, 4, "hours", "Sick")], 4),
        "overlap": (
            [("2025-07-07", "2025-07-09", 3), ("2025-07-09", "2025-07-10", 2)],
            36,
        ),
        "holiday and weekend": ([("2025-07-03", "2025-07-07", 5)], 18),
        "decade": ([("2020-01-01", "2029-12-31", 10)], Decimal("0.79")),
        "two months": ([("2025-06-30", "2025-07-02", 1.5)], 9),
        "working": ([("2025-07-07", "2025-07-11", 5, "days", "Work From Anywhere")], 0),
    }
    columns = "start_date departure_date used units type"
    data = write_tables(
        tmp_path,
        staff_users=[
            {**ANN, "last_name": case, "employee_number": case} for case in cases
        ],
        leave_records=[
            {**record, "full_name": None if case == "by number only" else f"Ann {case}"}
            for case, (leave_rows, _) in cases.items()
            for record in records(columns, *leave_rows, employee_number=case)
        ],
        bookings=[{"user_id": 1, "booking_date": JULY, "total_hours": 90}],
        work_hours_us=[
            {"month": JULY, "net_working_hours": 198, "holiday_1": "2025-07-04"}
        ],
        work_hours_uae=[],
    )
    july_df = capacity.utilization_net_of_leave(spark, data).filter(f"month = '{JULY}'")
    assert collect_rows(july_df, "leave_hours") == [
        (hours,) for _, hours in cases.values()
    ]
    assert collect_rows(july_df, "available_hours", "utilization_pct")[0] == (180, 50)


def test_calendar_audit_recomputes_hours_excluding_holidays_and_closure_days(
    spark, tmp_path
):
    december = {
        "month": "2024-12-01",
        "start_date": "2024-12-01",
        "end_date": "2024-12-31",
    }
    holidays = {
        "holiday_1": "2024-12-02",
        "holiday_2": "2024-12-02",
        "holiday_3": "2024-12-07",
    }
    data = write_tables(
        tmp_path,
        work_hours_us=[
            {
                **december,
                **holidays,
                "first_closure_day": "12-23-2024",
                "net_working_hours": 126,
            },
            {
                **december,
                "month": "2025-12-01",
                "first_closure_day": "2115",
                "column_9": 23,
            },
        ],
        work_hours_uae=[
            {
                **december,
                "column_11": "12-03-2024",
                "net_working_hours": 9,
                "working_days": 2,
            }
        ],
    )
    assert [row[2:] for row in collect_rows(capacity.calendar_audit(spark, data))] == [
        (9, 9, False, True, False),
        (126, 126, False, False, False),
        (None, 207, True, False, True),
    ]


def test_headcount_projection_applies_prior_year_transition_and_attrition_rates(
    spark, tmp_path
):
    comp_records = records(
        "employee_number level start_date salary_end_date",
        ("stays", "L1", "2024-06-30", "2025-06-30"),
        ("also stays", "l1 ", "2020-01-01", None),
        ("rises", "L1", "2020-01-01", None),
        ("rises", "L2", "2025-06-30", None),
        ("leaves", "L1", "2020-01-01", "2025-06-29"),
        ("not yet", "L1", "2025-07-01", None),
    )
    data = write_tables(tmp_path, comp_history=comp_records)
    assert collect_rows(forecasts.headcount_projection(spark, data, years=2)) == [
        *[(0, "L1", 2), (0, "L2", 1)],
        *[(1, "L1", 1), (1, "L2", 1.5)],
        *[(2, "L1", 0.5), (2, "L2", 1.75)],
    ]


def test_stale_org_attributes_ignore_case_and_users_missing_from_snapshot(
    spark, tmp_path
):
    data = write_tables(
        tmp_path,
        staff_users=records(
            "email department", ("a", "studio "), ("b", "Studio"), ("c", "Legal")
        ),
        org_snapshot=records(
            "work_email dept", ("a", "Studio"), ("b", "Studio"), ("B\t", None)
        ),
    )
    assert collect_rows(quality.stale_org_attributes(spark, data)) == [
        ("department", "STUDIO", "UNKNOWN", 1)
    ]


def test_restatements_reflect_booking_updates_at_or_after_month_close(spark, tmp_path):
    versions = records(
        "booking_id updated_at user_id booking_date total_hours",
        *[(1, "2025-01-31 23:59:59", 1, "2025-01-10", 8)] * 2,
        (1, "2025-02-01 00:00:00", 1, "2025-01-10", 5),
        (2, "2025-02-01 00:00:00", 1, "2025-01-20", 40),
        (3, "2025-01-02 00:00:00", 2, "2025-01-05", 1),
        (3, "2025-01-03 00:00:00", 3, "2025-01-05", 2),
        (3, "2025-04-01 00:00:00", None, "2025-01-05", 2),
        (4, "2025-01-01 00:00:00", 1, "2025-07-01", 9),
    )
    restated_df = bookings.booking_restatements(
        spark, write_tables(tmp_path, bookings=versions)
    )
    january = D("2025-01-01")
    assert collect_rows(restated_df) == [
        (1, january, 8, 45, 40, -3),
        (2, january, 0, 0, 0, 0),
        (3, january, 2, 0, 0, -2),
    ]


def test_retention_curves_right_censor_active_employees(spark):
    employees = [
        ("a", "2025-01-01", "2025-01-11"),
        ("b", "2025-06-20", "2025-07-01"),
        ("c", "2025-06-10", "2025-06-30"),
        ("d", "2020-01-01", None),
        ("e", "2025-06-21", None),
        ("early", "2015-12-31", "2020-01-01"),
        ("reversed", "2020-01-02", "2020-01-01"),
        ("emp-000000 ", "2020-01-01", "2020-01-02"),
    ]
    rows = [
        (9, key, D(start), end and D(end), " studio", JULY)
        for key, start, end in employees
    ]
    rows += [(8, "A", JULY, None, "Legal", JULY), (10, "A", JULY, None, "Legal", None)]
    history_df = make_df(
        spark,
        rows,
        "row_id long, employee_number string, hire_date date, termination_date date,"
        " department string, comp_effective_date date",
    )
    assert collect_rows(
        compute_retention_curves(history_df, D("2016-01-01"), D("2025-06-30"))
    ) == [
        ("STUDIO", 10, 4, 1, 0.75),
        ("STUDIO", 20, 2, 1, pytest.approx(0.375)),
    ]
