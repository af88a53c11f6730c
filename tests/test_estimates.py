"""Tests that sketch-based estimates stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from crewledger.functions.dates import add_months
from crewledger.jobs import bookings, compensation
from tests.comparing import query


@pytest.fixture(params=["large_data", "messy_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_salaries_within_one_percent_rank_error(spark, data):
    groups = defaultdict(list)
    salaries_sql = """
        SELECT coalesce(salary_start_date, start_date) AS dated, coalesce(level, ''), salary
        FROM comp_history
        WHERE salary > 0 AND salary_currency = 'USD' AND type = 'Yearly' AND dated IS NOT NULL
    """
    for effective_date, level, salary in query(data, salaries_sql):
        groups[effective_date.year, level.strip(" ").upper() or "UNKNOWN"].append(
            salary
        )

    estimates = compensation.approx_salary_percentiles(spark, data).collect()
    assert sorted((row.year, row.level) for row in estimates) == sorted(groups)
    for row in estimates:
        group = groups[row.year, row.level]
        assert row.salary_rows == len(group)
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            assert estimate in group
            assert (
                sum(salary < estimate for salary in group)
                <= (quantile + 0.01) * len(group) + 1
            )
            assert (
                sum(salary <= estimate for salary in group)
                >= (quantile - 0.01) * len(group) - 1
            )


def test_distinct_staff_estimate_is_within_ten_percent(spark, data):
    staff = defaultdict(list)
    for client, day, user in query(
        data, "SELECT client, booking_date, user_id FROM bookings"
    ):
        if None not in (client, day, user):
            staff[client, day.replace(day=1)].append(user)

    estimates = bookings.approx_staff_per_client(spark, data).collect()
    assert sorted((row.client, row.month) for row in estimates) == sorted(staff)
    for client, month, row_count, *distinct_counts in estimates:
        assert row_count == len(staff[client, month])
        for window_size, estimate in zip((1, 4), distinct_counts):
            months = [add_months(month, offset) for offset in range(window_size)]
            exact = len({user for m in months for user in staff.get((client, m), [])})
            assert estimate >= 1 and abs(estimate - exact) <= max(3, 0.1 * exact)


def test_frequent_keys_include_heavy_hitters_and_exclude_rare_keys(spark, data):
    estimates = bookings.approx_frequent_booking_keys(spark, data).collect()
    for field in ("user_id", "client", "project_code"):
        values = query(data, f"SELECT {field} FROM bookings WHERE {field} IS NOT NULL")
        exact = Counter(value for (value,) in values)
        column = "user_id" if field == "user_id" else "value"
        approx = {
            row[column]: row.estimated_rows for row in estimates if row.field == field
        }
        assert {
            value for value, count in exact.items() if count >= 0.01 * len(values)
        } <= set(approx)
        for value, estimate in approx.items():
            assert exact[value] >= 0.005 * len(values)
            assert abs(estimate - exact[value]) <= 0.005 * len(values)
