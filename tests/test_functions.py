"""Tests for column expressions on edge-case values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from crewledger.functions import dates, numbers, text
from crewledger.operators.headers import MissingColumnsError, resolve_headers
from tests.building import day, make_df


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = make_df(spark, [(value,) for value in expected], "value string")
        assert dict(input_df.select("value", column_fn("value")).collect()) == expected

    return assert_outputs


def test_parse_date_accepts_only_specified_formats(check):
    formats = (dates.ISO, dates.US_SLASHED, dates.LONG_MONTH, dates.SHORT_MONTH)
    valid = ["2022-05-01", "05/01/2022", "May 1, 2022", "MAY 01, 2022"]
    invalid = [
        "2115",
        "2022-5-1",
        "2022-02-30",
        "31/12/2024",
        "05-01-2022",
        "0000-01-01",
    ]
    invalid += [
        "February 30, 2020",
        "Smarch 1, 2022",
        "2022-05-01\n",
        " 2022-05-01",
        "",
        None,
    ]
    check(
        lambda value: dates.parse_date(value, formats),
        {
            **dict.fromkeys(valid, date(2022, 5, 1)),
            "February 29, 2024": date(2024, 2, 29),
            **dict.fromkeys(invalid),
        },
    )


def test_parse_money_returns_null_for_invalid_amounts(check):
    invalid = ["n/a", "", "$", "$10,000,000,000", None]
    amounts = {" $1,234.50 ": Decimal("1234.50"), "$0": 0, "-$7": -7}
    check(numbers.parse_money, {**amounts, **dict.fromkeys(invalid)})


def test_list_items_strips_only_one_space_after_comma(check):
    check(
        text.list_items,
        {"a, b,c": ["A", "B", "C"], "a,  b ,,A, ": ["A", " B "], "": [], None: []},
    )


def test_employee_key_preserves_leading_spaces(check):
    check(
        text.employee_key,
        {"e-1  ": "E-1", " e-1": " E-1", "  ": None, "": None, None: None},
    )


def test_clean_email_strips_tabs_but_email_key_does_not(check):
    check(text.email_key, {" A@x ": "a@x", "\tA@x": "\ta@x", " ": None})
    check(text.clean_email, {" A@x ": "a@x", "\tA@x\r\n": "a@x", " ": "", None: None})


def test_clamp_min_date_preserves_null(check):
    min_date = date(2016, 1, 1)
    check(
        lambda value: dates.clamp_min_date(col(value).cast("date"), min_date),
        {"2015-06-01": min_date, "2016-01-02": date(2016, 1, 2), None: None},
    )


def test_weekday_bitmask_matches_python_reference(spark):
    offsets = [-40, -1, 0, 1, 12, 27, 28, 29, 30, 31, 90]
    months = [dates.add_months(date(1969, 6, 1), count) for count in range(36)]
    cases = [
        (month, month + timedelta(start), month + timedelta(end))
        for month, start, end in product(months, offsets, offsets)
    ]

    def compute_expected_bitmask(month, start, end):
        days = (month + timedelta(offset) for offset in range(31))
        days_in_range = [
            day for day in days if start <= day <= end and day.month == month.month
        ]
        return sum(2 ** (day.day - 1) for day in days_in_range if day.weekday() < 5)

    mask = dates.day_bitmask("month", col("a"), col("b")).bitwiseAND(
        dates.weekday_bitmask("month")
    )
    actual = make_df(spark, cases, "month date, a date, b date").select(mask).collect()
    assert [row[0] for row in actual] == [
        compute_expected_bitmask(*case) for case in cases
    ]


def test_timestamp_ntz_literal_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Dubai"})
    run_time = datetime(2025, 7, 1, 0, 0, 1)
    assert (
        spark.range(1).select(dates.timestamp_ntz_literal(run_time)).first()[0]
        == run_time
    )


def test_headers_resolve_by_normalized_name_and_alias_order():
    headers = [
        " DEPT ",
        "Department",
        "Annual Salary\nUSD",
        "Holiday #1",
        "Roles/ Titles\\nList",
    ]
    aliases = {
        "unit": ["department", "dept"],
        "pay": ["annual_salary_usd"],
        "holiday": ["holiday_1"],
        "roles": ["roles_titles_list"],
    }
    assert list(resolve_headers(headers, aliases).values()) == headers[1:]
    with pytest.raises(MissingColumnsError, match="office"):
        resolve_headers(headers, {"office": ["office", "location"]})
