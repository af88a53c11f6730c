"""Streaming jobs match their batch results, even after a mid-write failure and restart."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from crewledger.jobs import streams
from crewledger.operators.headers import MissingColumnsError
from crewledger.operators.months import months_forward
from crewledger.operators.ranking import top_per_group
from crewledger.plans import bookings, calendars, capacity, leave, staff, titles
from crewledger.rules import DEFAULT_AS_OF, RulesError
from crewledger.sources.staffing import read_calendars
from crewledger.sources.tables import output_table, read_table
from crewledger.streaming import bookings as booking_streams
from crewledger.streaming.runner import FileStreamSource
from tests.building import collect_rows, write_file, write_tables
from tests.comparing import assert_same_rows
from tests.messy import generate_messy_tables
from tests.stopping import stop_after_commit, stop_before_commit

TABLES = generate_messy_tables(seed=5)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("static"), **TABLES)


@pytest.fixture(scope="module")
def batch_results(spark, data):
    dfs = {name: read_table(spark, data, name) for name in TABLES}
    hours_df = calendars.get_working_hours(read_calendars(spark, data))
    monthly_df = bookings.aggregate_bookings_by_user_month(dfs["bookings"])
    latest_df = top_per_group(dfs["bookings"], ["booking_id"], ["updated_at"])
    capacity_df = capacity.with_capacity(
        monthly_df, staff.filter_leaders(dfs["staff_users"]), hours_df
    )
    excess_df = capacity_df.withColumn(
        "excess_hours", expr("booked_hours - available_hours")
    )
    return {
        "booked_hours": monthly_df,
        "corrected_hours": bookings.aggregate_bookings_by_user_month(
            latest_df
        ).withColumnRenamed("booking_rows", "booking_count"),
        "over_allocation": excess_df.filter("available_hours > 0 AND excess_hours > 0"),
        "enriched_bookings": bookings.enriched_bookings(
            dfs["bookings"], dfs["staff_users"], dfs["org_snapshot"]
        ),
        "current_org_units": staff.current_org_units(dfs["org_snapshot"]),
        "resolved_titles": titles.apply_title_overrides(
            dfs["comp_history"], dfs["title_history"]
        ),
        "leave_totals_202507": leave.aggregate_leave_by_person_month(
            dfs["leave_records"], months_forward(DEFAULT_AS_OF)
        ),
    }


def make_shuffled_batches(source: str, num_batches: int) -> list[list[dict]]:
    rows = [dict(row) for row in TABLES[source]]
    if source != "bookings":
        for row_id, row in enumerate(rows, start=1):
            row["row_id"] = row_id
    random.Random(0).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


@pytest.mark.parametrize(
    ("job", "source", "target", "stop"),
    [
        (streams.stream_booked_hours, "bookings", "booked_hours", stop_after_commit),
        (
            streams.stream_corrected_hours,
            "bookings",
            "corrected_hours",
            stop_before_commit,
        ),
        (
            streams.stream_corrected_hours,
            "bookings",
            "corrected_hours",
            stop_after_commit,
        ),
        (
            streams.stream_over_allocation,
            "bookings",
            "over_allocation",
            stop_before_commit,
        ),
        (
            streams.stream_org_snapshot,
            "org_snapshot",
            "current_org_units",
            stop_after_commit,
        ),
        (
            streams.stream_title_override,
            "title_history",
            "resolved_titles",
            stop_before_commit,
        ),
        (
            streams.stream_leave_totals,
            "leave_records",
            "leave_totals_202507",
            stop_before_commit,
        ),
    ],
)
def test_restarted_stream_matches_batch_result(
    spark, data, batch_results, tmp_path, monkeypatch, job, source, target, stop
):
    monkeypatch.setattr("crewledger.sources.keyed.RANGE_ROWS", 40)
    output = str(tmp_path / "out")
    input_dir = tmp_path / "inbox"
    file_source = FileStreamSource(str(input_dir), files_per_batch=1)
    *initial_batches, late_batch = make_shuffled_batches(source, 3)
    for index, rows in enumerate(initial_batches):
        write_file(input_dir / f"{index}.parquet", source, rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        stop(patch, f"{target}/_versions/00000002.json")
        job(spark, data, output=output, arrivals=file_source)

    write_file(input_dir / "late" / "2.parquet", source, late_batch)
    result_df = job(spark, data, output=output, arrivals=file_source)
    expected = batch_results[target].select(*result_df.columns).collect()
    assert expected
    assert_same_rows(result_df.collect(), expected)
    assert_same_rows(read_table(spark, output, target).collect(), expected)


def test_replayed_batch_does_not_duplicate_bookings(
    spark, data, batch_results, tmp_path
):
    output = str(tmp_path)
    source = FileStreamSource(str(tmp_path / "inbox"))
    commits_dir = tmp_path / "enriched_bookings.parquet" / "_checkpoint" / "commits"
    for index, rows in enumerate(make_shuffled_batches("bookings", 2)):
        # Delete the first batch's checkpoint commit so Spark treats it as interrupted.
        for commit_file in commits_dir.glob("*0*"):
            commit_file.unlink()
        write_file(tmp_path / "inbox" / f"{index}.parquet", "bookings", rows)
        result_df = streams.stream_enriched_bookings(
            spark, data, output=output, arrivals=source
        )
    expected_df = batch_results["enriched_bookings"].select(*result_df.columns)
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_correction_updates_totals_and_noop_update_skips_rewrite(spark, tmp_path):
    steps = [
        (1, 8, [(1, 1, 8)]),
        (1, 8, [(1, 1, 8)]),
        (2, None, [(2, 1, 0)]),
        (None, 5, []),
    ]
    data_dir, partitions = str(tmp_path), []
    for day, (user_id, hours, expected) in enumerate(steps, 1):
        version = {
            "booking_id": 1,
            "updated_at": f"2025-07-0{day} 00:00:00",
            "user_id": user_id,
        }
        booking = version | {"booking_date": "2025-06-09", "total_hours": hours}
        write_file(
            tmp_path / "incoming" / "bookings" / f"{day}.parquet", "bookings", [booking]
        )
        totals_df = streams.stream_corrected_hours(spark, data_dir, output=data_dir)
        assert (
            collect_rows(totals_df, "user_id", "booking_count", "booked_hours")
            == expected
        )
        partitions.append(
            output_table(spark, data_dir, "corrected_hours").latest().parts
        )
    assert partitions[0] == partitions[1] != partitions[2]


def test_correction_shuffles_each_stored_table_once(
    spark, tmp_path, configure, write_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for day in (1, 2):
        version = {
            "booking_id": 1,
            "updated_at": f"2025-07-0{day} 00:00:00",
            "user_id": day,
        }
        booking = version | {"booking_date": "2025-06-09", "total_hours": 8}
        write_file(
            tmp_path / "incoming" / "bookings" / f"{day}.parquet", "bookings", [booking]
        )
        totals_df = streams.stream_corrected_hours(
            spark, str(tmp_path), output=str(tmp_path)
        )
    assert collect_rows(totals_df, "user_id", "booking_count", "booked_hours") == [
        (2, 1, 8)
    ]
    shuffle_counts = {
        name: plan.count("Exchange") for name, plan in write_plans.items()
    }
    assert shuffle_counts == {"latest_bookings": 1, "corrected_hours": 1}


def test_micro_batch_aggregates_only_changed_bookings(spark, tmp_path, monkeypatch):
    def make_row(booking_id: int, day: int, hours: int | None) -> dict:
        version = {"booking_id": booking_id, "updated_at": f"2025-07-0{day} 00:00:00"}
        return version | {
            "user_id": 1,
            "booking_date": "2025-06-09",
            "total_hours": hours,
        }

    captured_changes = []
    original_ledger_entries = booking_streams._ledger_entries

    def spy_ledger_entries(changes_df):
        captured_changes.append(
            collect_rows(changes_df, "booking_id", "sign", "total_hours")
        )
        return original_ledger_entries(changes_df)

    monkeypatch.setattr(booking_streams, "_ledger_entries", spy_ledger_entries)
    updates = [
        make_row(1, 3, 5),
        make_row(1, 4, None),
        make_row(2, 2, 8),
        make_row(3, 1, 9),
    ]
    batches = [
        [make_row(i, 2, 8) for i in range(1, 51)],
        [*updates, make_row(51, 1, 2)],
    ]
    for index, rows in enumerate([*batches, [make_row(1, 5, 3)]]):
        write_file(
            tmp_path / "incoming" / "bookings" / f"{index}.parquet", "bookings", rows
        )
        totals_df = streams.stream_corrected_hours(
            spark, str(tmp_path), output=str(tmp_path)
        )
    assert collect_rows(totals_df, "user_id", "booking_count", "booked_hours") == [
        (1, 51, 397)
    ]
    assert captured_changes[1:] == [
        [(1, -1, 8), (1, 1, None), (51, 1, 2)],
        [(1, -1, None), (1, 1, 3)],
    ]


def test_over_allocation_warning_is_cleared_when_hours_are_reversed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        staff_users=[{"role": "Tech"}],
        work_hours_us=[{"month": "2025-07-01", "net_working_hours": 180}],
        work_hours_uae=[],
    )
    for index, (hours, expected_warnings) in enumerate([(200, [(20,)]), (-20, [])]):
        booking = {"user_id": 1, "booking_date": "2025-07-09", "total_hours": hours}
        write_file(
            tmp_path / "incoming" / "bookings" / f"{index}.parquet",
            "bookings",
            [booking],
        )
        warnings_df = streams.stream_over_allocation(
            spark, data_dir, output=str(tmp_path / "out")
        )
        assert collect_rows(warnings_df, "excess_hours") == expected_warnings


def test_stream_accepts_csv_and_tolerates_duplicate_delivery(spark, tmp_path):
    input_dir = tmp_path / "incoming" / "org_snapshot"
    input_dir.mkdir(parents=True)
    for name, row in {
        "a": "7,x@y,,New,",
        "b": "3, X@y,Old,Old,",
        "c": "7,x@y,,New,",
    }.items():
        (input_dir / f"{name}.csv").write_text(
            f"row_id,work_email,dept,division,office\n{row}\n"
        )
    data_dir = str(tmp_path)
    source = FileStreamSource(files_per_batch=1, file_format="csv")
    org_units_df = streams.stream_org_snapshot(
        spark, data_dir, output=data_dir, arrivals=source
    )
    assert collect_rows(org_units_df) == [("x@y", 7, None, "New", None)]


def test_stream_accepts_source_system_headers_and_formats(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    data_dir = str(tmp_path)
    input_dir.mkdir()
    headers = ["Total Hours", "No. of Rooms", "User ID", "Booking Date"]
    records = [
        '7.5,Room 5",1.0,7/9/2025',
        "N/A,,1,2025-07-31",
        "3,,1,8/1/2025",
        "9,,NULL,8/1/2025",
    ]
    (input_dir / "a.csv").write_text("\n".join([",".join(headers), *records]))
    parse_options = {
        "arrival_date_formats": ["M/d/yyyy"],
        "null_markers": ["N/A", "NULL"],
    }
    source = FileStreamSource(
        str(input_dir), file_format="csv", headers=headers, **parse_options
    )
    totals_df = streams.stream_booked_hours(
        spark, data_dir, output=data_dir, arrivals=source
    )
    assert collect_rows(totals_df) == [
        (1, date(2025, 7, 1), 2, 7.5),
        (1, date(2025, 8, 1), 1, 3),
    ]

    with pytest.raises(MissingColumnsError, match="booking_id, updated_at"):
        streams.stream_corrected_hours(
            spark, data_dir, output=data_dir, arrivals=source
        )
    with pytest.raises(RulesError, match="for CSV and JSON"):
        FileStreamSource(headers=headers)


def test_json_stream_rejects_values_that_require_rounding(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    data_dir = str(tmp_path)
    input_dir.mkdir()

    def ingest_booking(hours: str):
        record = (
            f'{{"user_id": 1.0, "booking_date": "2025-07-09", "total_hours": {hours}}}'
        )
        (input_dir / f"{hours}.json").write_text(record)
        source = FileStreamSource(str(input_dir), file_format="json")
        return streams.stream_booked_hours(
            spark, data_dir, output=data_dir, arrivals=source
        )

    assert collect_rows(ingest_booking("7.25"), "user_id", "booked_hours") == [
        (1, 7.25)
    ]
    with pytest.raises(StreamingQueryException, match="a cell in total_hours"):
        ingest_booking("7.125")
