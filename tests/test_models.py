"""Test that the models beat their baselines on held-out data, without data leakage."""

import math
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from crewledger.functions.dates import add_months
from crewledger.jobs import forecasts
from crewledger.jobs.sql import load_partial_sql
from crewledger.models import booked_hours, salary, win_probability
from crewledger.models.constraints import backtest
from crewledger.operators.months import months_forward
from crewledger.sources.tables import read_table, read_tables
from tests.building import collect_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.messy import generate_messy_tables

TEST_START_DATE = date(2025, 1, 1)
CUTOFF = date(2025, 3, 1)


def test_hours_forecast_beats_last_month_baseline(spark, large_data, reports):
    rows = forecasts.booked_hours_forecast(spark, large_data).collect()
    forecast_error = median(
        abs(row.forecast_hours - float(row.actual_hours)) for row in rows
    )
    baseline_error = median(abs(row.baseline_hours - row.actual_hours) for row in rows)
    assert len(rows) > 4000 and forecast_error < 0.95 * float(baseline_error)
    assert "median absolute error" in reports.text


def test_hours_forecast_covers_window_and_ignores_bookings_after_cutoff(
    spark, messy_data
):
    bookings_df, users_df = read_tables(spark, messy_data, "bookings", "staff_users")
    window = months_forward(CUTOFF)
    pre_cutoff_df = bookings_df.filter(col("booking_date") < CUTOFF)
    forecast = collect_rows(booked_hours.forecast_hours(bookings_df, users_df, CUTOFF))
    assert forecast == collect_rows(
        booked_hours.forecast_hours(pre_cutoff_df, users_df, CUTOFF)
    )
    assert {month for _, month, *_ in forecast} == set(window.months)
    assert all(0 <= hours < math.inf for *_, hours in forecast)


def test_hours_forecast_uses_seasonality_and_partial_months_and_tolerates_date_outliers(
    table,
):
    users_df = table("staff_users", *[{"role": "Tech"}] * 50)

    def forecast_march(*extra_rows: tuple) -> float:
        base_rows = [
            (n, add_months(CUTOFF, -lag), 100)
            for n in range(1, 51)
            for lag in (1, 2, 3)
        ]
        columns = ("user_id", "booking_date", "total_hours")
        bookings_df = table(
            "bookings", *(dict(zip(columns, row)) for row in [*base_rows, *extra_rows])
        )
        forecast_df = booked_hours.forecast_hours(
            bookings_df, users_df, date(2025, 3, 20)
        )
        return collect_rows(forecast_df, "forecast_hours")[0][0]

    baseline = forecast_march()
    assert (
        forecast_march(*((user_id, date(2021, 3, 9), 200) for user_id in range(1, 51)))
        > 1.3 * baseline
    )
    assert forecast_march((2, date(2015, 3, 9), 1)) == pytest.approx(baseline, rel=0.05)
    mtd_rows = [(user_id, date(2025, 3, 19), 60) for user_id in range(1, 51)]
    assert forecast_march(*mtd_rows, (1, date(2025, 3, 19), 20)) > forecast_march(
        *mtd_rows, (1, date(2025, 3, 20), 20)
    )


def test_salary_model_beats_median_baseline(spark, large_data):
    rows = forecasts.salary_model(spark, large_data).collect()
    train_median = float(median(row.salary for row in rows if row.split == "train"))
    held_out = [
        (float(row.salary), row.expected_salary) for row in rows if row.split == "test"
    ]
    model_error = median(abs(predicted / actual - 1) for actual, predicted in held_out)
    assert model_error < 0.2 * median(
        abs(train_median / actual - 1) for actual, _ in held_out
    )


def test_held_out_salaries_do_not_leak_into_predictions(spark, messy_data):
    comp_df = read_table(spark, messy_data, "comp_history")
    is_test = (coalesce("salary_start_date", "start_date") >= TEST_START_DATE) & (
        col("salary") > 0
    )
    altered_df = comp_df.withColumn("salary", when(is_test, 7).otherwise(col("salary")))
    predictions = collect_rows(
        salary.predict_salaries(comp_df, TEST_START_DATE), "expected_salary"
    )
    assert predictions == collect_rows(
        salary.predict_salaries(altered_df, TEST_START_DATE), "expected_salary"
    )
    assert all(0 < prediction < math.inf for (prediction,) in predictions)


def test_salary_model_uses_fallback_without_training_data(table):
    row = {
        "salary": 5,
        "salary_currency": "USD",
        "type": "Yearly",
        "start_date": date.max,
    }
    scored_df = salary.predict_salaries(table("comp_history", row), TEST_START_DATE)
    assert scored_df.first().expected_salary == pytest.approx(salary.FALLBACK_SALARY)


def test_win_model_ranks_won_engagements_above_lost(spark, large_data):
    scored_df = forecasts.win_probability_model(spark, large_data)
    held_out = scored_df.filter("split = 'test'").collect()
    won_scores = [row.win_probability for row in held_out if row.outcome == "won"]
    lost_scores = [row.win_probability for row in held_out if row.outcome == "lost"]
    auc = mean(
        (won > lost) + (won == lost) / 2 for won in won_scores for lost in lost_scores
    )
    assert auc > 0.7
    assert win_probability.compute_holdout_auc(scored_df) == pytest.approx(
        auc, abs=0.005
    )


def test_held_out_outcomes_do_not_leak_into_scores(spark, small_data):
    sales_df = read_table(spark, small_data, "opportunities")
    scored_rows = (
        win_probability.predict_win_probabilities(sales_df, TEST_START_DATE)
        .drop("outcome")
        .collect()
    )
    held_out = [row.engagement_name for row in scored_rows if row.split == "test"]
    probability = col("probability")
    flipped = when(col("engagement_name").isin(held_out), 100 - probability)
    altered_df = sales_df.withColumn("probability", coalesce(flipped, probability))
    rescored_df = win_probability.predict_win_probabilities(
        altered_df, TEST_START_DATE
    ).drop("outcome")
    assert held_out
    assert_same_rows(rescored_df.collect(), scored_rows)


def test_outcome_labels_and_splits_handle_nulls_and_conflicts(table):
    cases = [
        ("a", 100, "2024-12-31"),
        ("a", None, "2025-06-01"),
        ("b", 0, None),
        ("c", 0, "2024-01-01"),
        ("c", 100, "2024-01-01"),
        ("d", None, "2024-01-01"),
        (None, 0, "2024-01-01"),
    ]
    columns = ("engagement_name", "probability", "engagement_start")
    sales_df = table("opportunities", *(dict(zip(columns, case)) for case in cases))
    assert collect_rows(
        win_probability.predict_win_probabilities(sales_df, TEST_START_DATE)
    ) == [
        ("a", "won", "train", 2 / 3),
        ("b", "lost", "test", 2 / 3),
        ("c", "open", "score", 2 / 3),
        ("d", "open", "score", 2 / 3),
    ]


def test_salary_trend_uses_all_years():
    linear_trend = {year: 30.0 * (year - 2010) for year in range(2010, 2025)}
    assert salary.yearly_growth(linear_trend) == pytest.approx(30)
    perturbed_trends = (
        linear_trend | {year: linear_trend[year] - 500} for year in (2010, 2019)
    )
    old_dip_growth, recent_dip_growth = map(salary.yearly_growth, perturbed_trends)
    assert 30.1 < old_dip_growth < recent_dip_growth
    assert salary.yearly_growth({2020: 7.0}) == 0


def test_constraint_forecast_for_one_person_and_one_placeholder(spark, tmp_path):
    months = months_forward(date(2025, 5, 1), 6).months
    may, june, july, august, september, october = months
    leave_record = {
        "full_name": "Ann Lee",
        "start_date": "2025-08-29",
        "departure_date": "2025-09-01",
    }
    booking_rows = [
        (1, may, 6 * 22),
        (1, june, 6 * 21),
        (1, october, 250),
        (2, july, 520),
    ]
    user = {
        "role": "Tech",
        "first_name": "Ann",
        "last_name": "Lee",
        "location": "London",
    }
    opportunity = {"region": "europe", "schedule_month": july, "schedule_amount": 400}
    data_dir = write_tables(
        tmp_path,
        staff_users=[user, user],
        bookings=[
            {"user_id": user_id, "booking_date": month, "total_hours": hours}
            for user_id, month, hours in booking_rows
        ],
        leave_records=[
            {**leave_record, "scheduled": 8, "batch_last_run": "2025-06-30 23:59:59"},
            {**leave_record, "scheduled": 9, "batch_last_run": "2025-07-01 00:00:00"},
        ],
        opportunities=[
            {"engagement_name": name, **opportunity}
            for name in ("won", "open", "not stated")
        ],
        opportunity_history=[
            {
                "engagement_name": name,
                "changed_at": f"{day} 00:00:00",
                "probability": probability,
            }
            for name, day, probability in [
                ("won", may, 100),
                ("open", may, 25),
                ("open", july, 100),
            ]
        ],
        work_hours_europe=[
            {"month": month, "net_working_hours": 176} for month in months
        ],
        work_hours_us=[],
        work_hours_uae=[],
    )
    options = {"as_of_dates": [july], "placeholders": [2]}
    forecast_df = forecasts.resource_constraint_forecast(spark, data_dir, **options)
    # The run rate is six hours per weekday. Open opportunities make up a fifth of July's
    # expected sales (400 won + 100 open).
    hour_columns = ("supply_hours", "forecast_hours", "sales_hours")
    assert collect_rows(
        forecast_df.filter("people = 1"), "month", "region", *hour_columns, "status"
    ) == [
        (july, "Europe", 176, 138, pytest.approx(27.6), "ok"),
        (august, "Europe", 176 - 6 * 8, 126, 0, "tight"),
        (september, "Europe", 176 - 2 * 8, 132, 0, "tight"),
        (october, "Europe", 176, 250, 0, "short"),
    ]
    unassigned = collect_rows(
        forecast_df.filter("region = 'Unassigned'"),
        *hour_columns,
        "status",
        "actual_hours",
    )
    assert unassigned[:2] == [(0, 520, 0, "short", None), (0, 0, 0, "ok", None)]


def test_constraint_forecast_matches_sql_and_has_no_lookahead_bias(spark, tmp_path):
    tables = generate_messy_tables(seed=3)
    data_dir = write_tables(tmp_path / "all", **tables)
    forecast_df = forecasts.resource_constraint_forecast(spark, data_dir)
    prediction_columns = ("forecast_hours", "sales_hours", "status")
    assert_matches_sql(
        forecast_df.drop(*prediction_columns),
        data_dir,
        load_partial_sql()["team_supply_and_actuals"],
    )
    assert all(
        0 <= row.sales_hours <= row.forecast_hours < math.inf
        for row in forecast_df.collect()
    )

    for name, timestamp_col in {
        "bookings": "updated_at",
        "opportunity_history": "changed_at",
    }.items():
        tables[name] = [
            row for row in tables[name] if str(row[timestamp_col]) < str(CUTOFF)
        ]
    tables["opportunities"] = [
        row | {"probability": 1} for row in tables["opportunities"]
    ]
    pre_cutoff_dir = write_tables(tmp_path / "earlier", **tables)
    pre_cutoff_df = forecasts.resource_constraint_forecast(
        spark, pre_cutoff_dir, as_of_dates=[str(CUTOFF)]
    )
    columns = ("month", "role", "region", *prediction_columns)
    full_history_df = forecast_df.filter(col("as_of") == CUTOFF).select(*columns)
    assert_same_rows(
        pre_cutoff_df.select(*columns).collect(), full_history_df.collect()
    )


def test_constraint_forecast_is_empty_for_empty_tables(spark, empty_data):
    assert forecasts.resource_constraint_forecast(spark, empty_data).collect() == []


def test_backtest_error_is_low_and_warnings_beat_chance(spark, large_data, reports):
    forecast_df = forecasts.resource_constraint_forecast(spark, large_data)
    metrics = backtest(forecast_df.withColumn("as_of", lit("all"))).first()
    assert metrics.error_pct < 10
    recall = metrics.right / (metrics.right + metrics.missed)
    assert recall - metrics.false / (metrics.false + metrics.absent) > 0.3
    assert reports.text.count("warnings right") == 2
