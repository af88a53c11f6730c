"""Compare as-of joins, interval lookups and ordered scans with brute force on generated rows."""

import random
from collections import Counter
from functools import partial
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from crewledger.operators.intervals import (
    coverage_count,
    flatten_intervals,
    interval_lookup,
    split_into_periods,
    best_interval,
)
from crewledger.operators.ordered import max_before, with_previous_row
from tests.building import day, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("low_skew_limits")

KEY_VALUES = ("a", "b", "c", "hot")
KEYS = st.sampled_from([*["hot"] * 4, *KEY_VALUES, None])
OFFSETS = st.sampled_from([*range(-40, 41), *[None] * 8])
# Dates before 1970 and centuries ahead exercise the high-order bits of the day number.
FAR_OFFSETS = st.one_of(OFFSETS, st.integers(-60_000, 600_000))

POINTS = st.lists(st.tuples(KEYS, FAR_OFFSETS), min_size=60, max_size=120)
INTERVALS = st.lists(
    st.tuples(KEYS, FAR_OFFSETS, FAR_OFFSETS), min_size=40, max_size=80
)
SHORT_INTERVALS = st.lists(st.tuples(KEYS, OFFSETS, OFFSETS), min_size=20, max_size=50)


def make_dated_df(spark, rows: list[tuple], *date_columns: str):
    indexed_rows = [
        (row_id, key, *map(day, offsets)) for row_id, (key, *offsets) in enumerate(rows)
    ]
    schema = ", ".join(
        ["row_id long, key string", *(f"{name} date" for name in date_columns)]
    )
    return make_df(spark, indexed_rows, schema)


def find_covering_intervals(
    intervals: list[tuple], key: str | None, at: int | None
) -> list[int]:
    """Return row IDs of the key's intervals covering `at`, by descending start and row ID."""
    matches = [
        (start, row_id)
        for row_id, (interval_key, start, end) in enumerate(intervals)
        if None not in (key, at, start) and interval_key == key and start <= at
        if end is None or end >= at
    ]
    return [row_id for _, row_id in sorted(matches, reverse=True)]


def best(intervals: list[tuple], key: str | None, at: int | None) -> int | None:
    return next(iter(find_covering_intervals(intervals, key, at)), None)


@given(points=POINTS, intervals=INTERVALS)
def test_interval_lookup_selects_covering_interval_with_latest_start(
    spark, points, intervals
):
    intervals_df = make_dated_df(spark, intervals, "start", "end")
    joined_df = interval_lookup(
        make_dated_df(spark, points, "at"), intervals_df, ["key"], "at"
    )
    result_df = joined_df.select("row_id", best_interval()["row_id"], coverage_count())
    assert sorted(map(tuple, result_df.collect())) == [
        (
            row_id,
            best(intervals, *point),
            len(find_covering_intervals(intervals, *point)),
        )
        for row_id, point in enumerate(points)
    ]


@given(intervals=SHORT_INTERVALS)
def test_flatten_intervals_matches_daily_brute_force(spark, intervals):
    offsets = range(-50, 51)
    expected = []
    for key in KEY_VALUES:
        for row_id, group in groupby(offsets, partial(best, intervals, key)):
            days = list(group)
            end = None if days[-1] == offsets[-1] else days[-1]
            if row_id is not None:
                expected.append((key, day(days[0]), day(end), row_id))

    df = flatten_intervals(
        make_dated_df(spark, intervals, "start", "end"),
        ["key"],
        {"best": best_interval()},
    )
    covered_df = df.select("key", "valid_from", "valid_to", "best.row_id").dropna(
        subset="row_id"
    )
    assert collect_rows(covered_df) == expected


@given(intervals=SHORT_INTERVALS)
def test_coverage_count_matches_daily_brute_force(spark, intervals):
    periods_df = split_into_periods(
        make_dated_df(spark, intervals, "start", "end"), ["key"]
    )
    periods = periods_df.select(
        "key", "valid_from", "valid_to", coverage_count()
    ).collect()
    for key in KEY_VALUES:
        for at in range(-45, 46):
            counts = [
                count
                for period_key, valid_from, valid_to, count in periods
                if period_key == key and valid_from <= day(at) <= (valid_to or day(at))
            ]
            assert len(counts) <= 1
            assert sum(counts) == len(find_covering_intervals(intervals, key, at))


def test_splitting_hot_keys_preserves_ordered_scan_results(spark):
    rows = [
        (n - 60, "hot" if n % 3 else f"k{n % 60}", day(n * 7 % 5), n * 37 % 101)
        for n in range(180)
    ]
    df = make_df(spark, rows, "row_id long, key string, day date, value int")
    running_max_df = max_before(df, ["key"], col("value"), "best", day="day")
    lagged_df = with_previous_row(df, ["key"], ["value"])

    def get_prior_max(row_id, key, row_date):
        prior = [
            value
            for n, k, at, value in rows
            if k == key and (at, n) < (row_date, row_id)
        ]
        return max(prior, default=None)

    def get_prior_value(row_id, key):
        prior = [value for n, k, _, value in rows if k == key and n < row_id]
        return prior[-1] if prior else None

    assert collect_rows(running_max_df, "best") == [
        (get_prior_max(*row[:3]),) for row in rows
    ]
    assert collect_rows(lagged_df.select("row_id", "previous.value"), "value") == [
        (get_prior_value(*row[:2]),) for row in rows
    ]


@pytest.mark.parametrize("kinds", [[], ["kind"]])
def test_ties_all_returns_every_covering_interval_with_latest_start(spark, kinds):
    rng = random.Random(1)
    keys = [*["hot"] * 6, *KEY_VALUES, None]
    ends = [*range(-5, 30), None, None]
    intervals = [
        tuple(map(rng.choice, (keys, [0, 5, 9, None], ends))) for _ in range(150)
    ]
    points = [(rng.choice(keys), at) for at in ends * 3]
    expected = Counter()
    for row_id, point in enumerate(points):
        covering_ids = find_covering_intervals(intervals, *point)
        latest_starts = {
            i % 2 * len(kinds): intervals[i][1] for i in reversed(covering_ids)
        }
        tied_ids = [
            i
            for i in covering_ids
            if intervals[i][1] == latest_starts[i % 2 * len(kinds)]
        ]
        expected.update((row_id, i) for i in tied_ids or [None])

    intervals_df = make_dated_df(spark, intervals, "start", "end").withColumn(
        "kind", col("row_id") % 2
    )
    points_df = make_dated_df(spark, points, "at")
    joined_df = interval_lookup(
        points_df, intervals_df, ["key"], "at", kinds=kinds, ties="all"
    )
    assert (
        Counter(
            map(tuple, joined_df.select("row_id", best_interval()["row_id"]).collect())
        )
        == expected
    )
    assert expected.total() > 4 * len(points)
