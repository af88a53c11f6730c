"""Test compensation rules on hand-computed cases. Offsets are days from the effective date."""

from datetime import date

import pytest

from crewledger.plans import org, titles
from crewledger.rules import PayRules
from tests.building import day, collect_rows


def salary(person: str, **columns) -> dict:
    return {
        "employee_number": person,
        "work_email": f"{person}@firm.example",
        "job_title": "Own",
        "division": "Consulting",
        "start_date": "2016-01-01",
        "salary_start_date": day(0),
        "salary_currency": "USD",
        **columns,
    }


def make_title_change(
    person: str, offset: int | None, title: str | None, **columns
) -> dict:
    return {
        "employee_number": person,
        "title_change_date": day(offset),
        "title": title,
        **columns,
    }


def make_org_assignment(
    person: str,
    org_type: str,
    org_unit: str,
    start: date | None,
    end: date | None = None,
) -> dict:
    return {
        "email": f"{person}@firm.example",
        "org_type": org_type,
        "org_unit": org_unit,
        "assignment_start_date": start,
        "assignment_end_date": end,
    }


def make_salary_band(
    target_salary: str, start: str = "January 1, 2016", **columns
) -> dict:
    return {
        "annual_salary_usd": target_salary,
        "salary_start_effective_date": start,
        **columns,
    }


@pytest.fixture
def title_cases(table):
    comp_df = table("comp_history", *map(salary, "abcdefg"))
    title_history_df = table(
        "title_history",
        *(make_title_change("a", -15, "Before"), make_title_change("a", 1, "After")),
        *(make_title_change("b", -16, "Before"), make_title_change("B ", 15, "After")),
        *(make_title_change("c", -16, "Before"), make_title_change("c", 16, "After")),
        make_title_change("d", 16, "After"),
        *(make_title_change("e", -2, None), make_title_change("e", -40, "Old")),
        *(
            make_title_change("g", -3, "First"),
            make_title_change("g", -3, "Second"),
            make_title_change("g", -3, "Second"),
        ),
    )
    return comp_df, title_history_df


def test_title_match_prefers_lookback_then_lookahead_then_older_fallback(title_cases):
    resolved_df = titles.apply_title_overrides(*title_cases)
    assert collect_rows(
        resolved_df, "job_title", "title_change_date_used", "title_match_strategy"
    ) == [
        ("Before", day(-15), "window±15d"),
        ("After", day(15), "window±15d"),
        ("Before", day(-16), "fallback_before"),
        ("Own", None, "no_match"),
        ("Old", day(-40), "fallback_before"),
        ("Own", None, "no_match"),
        ("Second", day(-3), "window±15d"),
    ]


def test_title_tolerance_is_configurable(title_cases):
    resolved_df = titles.apply_title_overrides(
        *title_cases, PayRules(title_tolerance_days=1)
    )
    assert collect_rows(resolved_df, "job_title", "title_match_strategy")[0] == (
        "After",
        "window±1d",
    )


def test_tied_titles_are_deduplicated(title_cases):
    ties_df = titles.find_title_match_ties(*title_cases).filter("row_id = 7")
    assert collect_rows(ties_df, "title", "tied_titles") == [
        ("First", 2),
        ("Second", 2),
    ]


def test_open_ended_assignment_resumes_after_temporary_assignment_ends(table):
    assignments_df = table(
        "org_assignments",
        *(
            make_org_assignment(person, "Department", "Home", day(-400))
            for person in "ab"
        ),
        make_org_assignment("a", "Departments", "Visit", day(-100), day(-1)),
        make_org_assignment("b", " department", "Visit", day(-100), day(0)),
    )
    units_df = org.org_units_as_of(
        table("comp_history", salary("a"), salary("b")), assignments_df
    )
    departments = collect_rows(units_df, "department", "department_end_date")
    assert departments == [("Home", None), ("Visit", day(0))]


def test_coverage_notes_report_missing_email_and_org_units(table):
    comp_df = table("comp_history", salary("a", work_email=" "), *map(salary, "bcd"))
    assignments_df = table(
        "org_assignments",
        make_org_assignment("c", "Team", "Blue", day(-1)),
        *(
            make_org_assignment("d", org_type, "Unit", day(0))
            for org_type in ("Department", "Division", "Location")
        ),
    )
    no_coverage_note = (
        "no Department covering comp date; no Division covering comp date; "
        "no Office Location covering comp date"
    )
    assert collect_rows(
        org.org_coverage_notes(comp_df, assignments_df), "org_units_notes"
    ) == [
        ("missing work email",),
        (f"no org-units for email; {no_coverage_note}",),
        (no_coverage_note,),
        ("",),
    ]
