"""Tests for table loading, versioning, upserts and archiving, including failures and reruns."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, raise_error
from pyspark.sql.types import StructType

from crewledger.jobs import quality, storage
from crewledger.operators.headers import MissingColumnsError
from crewledger.sources import keyed, workspace
from crewledger.sources.conforming import LossyCastError
from crewledger.sources.keyed import KeyedTable, NullMergeKeyError
from crewledger.sources.tables import (
    MissingTableError,
    output_table,
    publish,
    publish_all,
    read_table,
)
from tests.building import make_df, collect_rows, write_file, write_tables
from tests.comparing import assert_same_rows, physical_plan, query
from tests.stopping import Stop, stop_before_commit


def test_interrupted_write_leaves_previous_version_current(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path)
    publish(spark.range(3), output, "numbers")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_before_commit(patch, "00000002.json")
        publish(spark.range(5), output, "numbers")
    assert read_table(spark, output, "numbers").count() == 3
    publish(read_table(spark, output, "numbers").filter("id > 0"), output, "numbers")
    assert collect_rows(read_table(spark, output, "numbers")) == [(1,), (2,)]


def test_keyed_table_matches_reference_dict_across_range_splits_and_deletes(
    spark, tmp_path
):
    schema = "key int, value string"
    table_args = (["key"], StructType.fromDDL(schema))
    table = KeyedTable(spark, str(tmp_path / "t"), *table_args, range_rows=2)
    batches = [
        {5: "a", 6: "b", 7: None},
        dict.fromkeys(range(-3, 12), "c"),
        dict.fromkeys([-3, -2, 3, 4, 5, 6]),
        {-9: "d", 4: "e", 99: "f", 7: None},
        {},
        dict.fromkeys(range(-9, 100)),
        {2: "c", 3: "e"},
    ]
    expected, partition_counts = {}, []
    assert table.read().collect() == []
    for index, batch in enumerate(batches):
        args = (
            make_df(spark, list(batch.items()), schema),
            f"step {index}",
            isnotnull("value"),
        )
        version = table.apply(*args)
        assert table.apply(*args) == version
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert collect_rows(table.read()) == sorted(expected.items())
        partition_counts.append(len(version.parts))
    assert partition_counts == [1, 7, 4, 5, 5, 0, 1]
    assert collect_rows(read_table(spark, str(tmp_path), "t")) == [(2, "c"), (3, "e")]
    assert collect_rows(
        table.read(among=make_df(spark, [(3,), (3,), (1,)], "key int"))
    ) == [(3, "e")]


@pytest.mark.parametrize("key", ["id * id", "concat('a.', id, '@firm.example')"])
def test_single_row_upsert_cost_is_independent_of_table_size(spark, tmp_path, key):
    def make_batch(start: int, stop: int, saved_at: int):
        return spark.range(start, stop).selectExpr(
            f"{key} AS key", f"{saved_at} AS saved"
        )

    for size in (10_000, 100_000):
        df = make_batch(0, size, 0)
        batch_df = make_batch(7_777, 7_778, 1)
        table = KeyedTable(
            spark, str(tmp_path / str(size)), ["key"], df.schema, range_rows=2000
        )
        loaded = table.upsert(df, "saved", "load")
        assert size / 2500 <= len(loaded.parts) and max(loaded.notes["rows"]) < 5000
        assert len(table.read(among=batch_df.select("key")).inputFiles()) == 1

        merged = table.upsert(batch_df, "saved", "batch")
        assert (
            len(set(merged.parts) - set(loaded.parts)) == merged.notes["updated"] == 1
        )
        assert collect_rows(table.read().groupBy("saved").count()) == [
            (0, size - 1),
            (1, 1),
        ]


@pytest.mark.parametrize("detail", ["id", "date_add(DATE '0990-01-01', int(id))"])
def test_skewed_leading_key_is_split_across_normal_sized_ranges(
    spark, tmp_path, detail
):
    def make_keys(start: int, stop: int):
        person_expr = "if(id % 3 = 0, 4000, id) AS person"
        return spark.range(start, stop).selectExpr(person_expr, f"{detail} AS detail")

    df = make_keys(0, 9_000)
    table = KeyedTable(spark, str(tmp_path), df.columns, df.schema, range_rows=640)
    assert max(table.apply(df, "load").notes["rows"]) < 1500
    assert table.read(among=make_df(spark, [(4000,)], "person int")).count() == 3001
    assert table.read(among=df.select("person")).count() == 9_000

    for label, batch_df in {
        "hot": make_keys(4_500, 4_501),
        "neighbour": make_keys(4_001, 4_002),
    }.items():
        assert len(table.read(among=batch_df).inputFiles()) == 1
        assert (
            table.changes(table.apply(batch_df, label)).filter("sign = 1").count()
            < 1500
        )
    assert collect_rows(table.read()) == collect_rows(df)


def test_bounds_on_leading_key_only_are_read_and_refined(spark, tmp_path):
    df = spark.range(40).selectExpr("id div 2 AS person", "id AS detail")
    table = KeyedTable(spark, str(tmp_path), df.columns, df.schema, range_rows=10)
    loaded = table.apply(df, "load")
    assert loaded.notes["bounds"] == [[5, 10], [10, 20], [15, 30]]
    table.versions.commit(
        replace(loaded, number=2, notes=loaded.notes | {"bounds": [5, 10, 15]})
    )

    batch_df = spark.range(-30, 0).selectExpr("10L AS person", "id AS detail")
    assert table.apply(batch_df, "more").notes["rows"] == [10] * 7
    assert table.read(among=batch_df.select("person")).count() == 32
    assert collect_rows(table.read()) == collect_rows(df.union(batch_df))


def test_multi_range_batch_samples_only_the_oversized_range(
    spark, tmp_path, monkeypatch
):
    def make_batch(start: int, stop: int, step: int, saved_at: int):
        return spark.range(start, stop, step).withColumn("saved", lit(saved_at))

    df = make_batch(0, 10_000, 100, 0)
    table = KeyedTable(spark, str(tmp_path), ["id"], df.schema, range_rows=10)
    loaded = table.upsert(df, "saved", "load")
    assert loaded.notes["rows"] == [10] * 10

    sampled_files = []
    original_quantile_bounds = keyed.quantile_bounds

    def spy_quantile_bounds(keys_df, *args):
        sampled_files.extend(
            path for path in keys_df.inputFiles() if "key_range=" in path
        )
        return original_quantile_bounds(keys_df, *args)

    monkeypatch.setattr(keyed, "quantile_bounds", spy_quantile_bounds)
    batch_df = make_batch(0, 8_000, 500, 1).union(make_batch(3_001, 3_021, 1, 1))
    merged = table.upsert(batch_df, "saved", "batch")
    assert merged.notes["rows"] == [10] * 12
    assert [Path(path).parent.name for path in sampled_files] == ["key_range=3"]

    change_totals_df = (
        table.changes(merged).groupBy("sign").agg(count("*"), F.sum("saved"))
    )
    assert collect_rows(change_totals_df) == [(-1, 80, 0), (1, 100, 36)]


def test_upsert_needs_no_extra_scan_to_count_rows(spark, tmp_path, rows_read):
    def make_batch(name: str, start: int, stop: int, saved_at: int):
        df = spark.range(start, stop).withColumn("saved", lit(saved_at))
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    first_df = make_batch("first", 0, 100, 0)
    second_df = make_batch("second", 90, 120, 1)
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], first_df.schema)
    # The batch and the stored rows are each scanned twice: once to compare and once to merge.
    assert rows_read(lambda: table.upsert(first_df, "saved", "first")) == 2 * 100
    assert rows_read(lambda: table.upsert(second_df, "saved", "second")) == 2 * (
        30 + 100
    )
    assert table.before(None).notes["rows"] == [120]


def test_upsert_records_exact_row_count_per_range(spark, tmp_path):
    schema = "key int, saved int"
    table = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(schema), range_rows=4
    )
    batches = [
        [],
        [*range(0, 200, 10)] * 2,
        [*range(41, 60), 0, 191],
        [],
        [*range(-9, 1), 300],
    ]
    expected = {}
    for saved_at, keys in enumerate(batches):
        batch_df = make_df(spark, [(key, saved_at) for key in keys], schema)
        version = table.upsert(batch_df, "saved", f"batch {saved_at}")
        expected |= dict.fromkeys(keys, saved_at)
        row_counts = [pq.read_table(tmp_path / part).num_rows for part in version.parts]
        assert version.notes["rows"] == (row_counts if expected else [])
    assert collect_rows(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("stored", [0, 3, 20])
def test_upsert_reports_null_merge_key_count_and_commits_nothing(
    spark, tmp_path, stored
):
    schema = "key int, saved int"
    table = KeyedTable(
        spark, str(tmp_path), ["key"], StructType.fromDDL(schema), range_rows=4
    )
    loaded = table.upsert(
        make_df(spark, [(key, 0) for key in range(stored)], schema), "saved", "a"
    )
    batch_df = make_df(
        spark, [(1, 1), (1, None), (None, 1), (None, 1), (None, None)], schema
    )
    with pytest.raises(
        NullMergeKeyError, match=r"b has 4 row\(s\) without key or saved"
    ):
        table.upsert(batch_df, "saved", "b")
    assert table.before(None) == loaded


def test_upsert_shuffles_and_sorts_full_rows_once(
    spark, tmp_path, configure, write_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    schema = "key int, saved int, value string"
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], StructType.fromDDL(schema))
    table.upsert(
        make_df(spark, [(1, 5, "a"), (2, 5, "a"), (3, 5, "a")], schema), "saved", "load"
    )
    batch = [
        (1, 4, "z"),
        (2, 5, "z"),
        (3, 6, None),
        (4, 1, "b"),
        (4, 1, "c"),
        (4, 1, None),
    ]
    metrics = table.upsert(make_df(spark, batch, schema), "saved", "batch").notes
    assert collect_rows(table.read()) == [
        (1, 5, "a"),
        (2, 5, "a"),
        (3, 6, None),
        (4, 1, "c"),
    ]
    assert [metrics[name] for name in ("inserted", "updated", "unchanged")] == [1, 1, 2]
    assert [write_plans["t"].count(node) for node in ("Exchange", "Sort ", "Join")] == [
        1,
        1,
        0,
    ]


def test_hot_key_is_deduplicated_before_merge(spark, tmp_path, write_plans):
    df = spark.range(3000).selectExpr("if(id < 3, id, 3) AS key", "id AS saved")
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], df.schema, range_rows=100)
    table.upsert(df, "saved", "load")
    assert collect_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 2999)]
    assert "partial_max" in write_plans["t"]


@pytest.mark.parametrize("keys", [2000, 3000])
def test_revise_preaggregates_only_if_duplicates_overflow_range(
    spark, tmp_path, write_plans, keys
):
    df = spark.range(1, 3001).selectExpr(f"least(id, {keys}) AS key", "id AS saved")
    table = KeyedTable(spark, str(tmp_path / "t"), ["key"], df.schema, range_rows=100)
    changes_df = table.changes(table.revise(df, "saved", "load"))
    latest_rows = [*((key, key) for key in range(1, keys)), (keys, 3000)]
    assert collect_rows(table.read()) == latest_rows
    assert collect_rows(changes_df) == [(*row, 1) for row in latest_rows]
    assert ("partial_max" in write_plans["t"]) == (keys < 3000)


def test_add_is_idempotent_and_deletes_keys_whose_sum_fails_the_filter(spark, tmp_path):
    schema = "key int, amount int"
    table = KeyedTable(spark, str(tmp_path), ["key"], StructType.fromDDL(schema))
    batches = {"load": [(1, 2), (2, 2), (3, 2)], "batch": [(1, -2), (2, -1), (4, 5)]}
    for label in ("load", "batch", "batch"):
        table.add(make_df(spark, batches[label], schema), label, col("amount") > 0)
    assert collect_rows(table.read()) == [(2, 1), (3, 2), (4, 5)]


def test_upsert_accepts_source_system_headers_and_formats(spark, tmp_path):
    input_dir = tmp_path / "in"
    schema = "`Booking ID` int, `Updated At` string, `Total Hours` double"
    ts = "2025-01-05 00:00:00"
    make_df(spark, [(1, ts, 7.5), (2, ts, 8.0)], schema).write.parquet(
        str(input_dir / "a")
    )
    (input_dir / "b.csv").write_text(
        "BOOKING_ID,Booking Date,total hours,Updated At\n2.0,7/1/2025,4.25,2025-01-06 00:00:00\n"
    )
    merged_df = storage.bookings_upsert(
        spark, str(input_dir), output=str(tmp_path), date_formats=["M/d/yyyy"]
    )
    assert collect_rows(merged_df, "booking_id", "booking_date", "total_hours") == [
        (1, None, 7.5),
        (2, date(2025, 7, 1), 4.25),
    ]


@pytest.mark.parametrize(
    ("text", "error"),
    [
        (
            "booking_id,updated_at\n,2025-01-05 00:00:00\n,2025-01-06 00:00:00\n",
            NullMergeKeyError,
        ),
        ("booking_id,updated_at\n1,\n", NullMergeKeyError),
        ("booking_id,total_hours\n1,8\n", MissingColumnsError),
        (
            'booking_id,updated_at,total_hours\n1,2025-01-05 00:00:00,"7,5"\n',
            LossyCastError,
        ),
    ],
)
def test_upsert_rejects_extracts_that_would_lose_data(spark, tmp_path, text, error):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(error):
        storage.bookings_upsert(spark, str(tmp_path), output=str(tmp_path / "_out"))
    assert not (tmp_path / "_out").exists()


def test_extracts_are_merged_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch, reports
):
    def make_booking(booking_id: int, update_day: int) -> dict:
        updated_at = f"2025-01-{update_day:02d} 00:00:00"
        return {
            "booking_id": booking_id,
            "updated_at": updated_at,
            "total_hours": update_day,
        }

    extracts = {
        "a": [make_booking(1, 5), make_booking(2, 5), make_booking(2, 5)],
        "b": [
            make_booking(1, 4),
            make_booking(2, 6),
            make_booking(2, 7),
            make_booking(3, 1),
        ],
        "c": [make_booking(2, 7)],
    }
    for name, rows in extracts.items():
        write_file(tmp_path / "in" / name, "bookings", rows)
    job_kwargs = {"data_dir": str(tmp_path / "in"), "output": str(tmp_path)}

    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_before_commit(patch, "00000002.json")
        storage.bookings_upsert(spark, **job_kwargs)
    assert (
        collect_rows(read_table(spark, str(tmp_path), "bookings_latest"), "total_hours")
        == [(5,)] * 2
    )

    merged_df = storage.bookings_upsert(spark, **job_kwargs)
    assert collect_rows(merged_df, "booking_id", "total_hours") == [
        (1, 5),
        (2, 7),
        (3, 1),
    ]
    assert reports.messages == [
        "a: 2 inserted, 0 updated, 0 unchanged",
        "b: 1 inserted, 1 updated, 1 unchanged",
        "c: 0 inserted, 0 updated, 1 unchanged",
    ]


def test_later_archive_run_moves_months_without_losing_rows(
    spark, messy_data, tmp_path
):
    output = str(tmp_path)
    for as_of in (date(2025, 7, 1), date(2025, 10, 20)):
        storage.bookings_archive(spark, messy_data, output=output, as_of=as_of)
    archive_df = read_table(spark, output, "bookings_archive")
    current_df = read_table(spark, output, "bookings_current")
    assert archive_df.agg(F.max("booking_date")).first()[0] == date(2024, 9, 30)
    stored_rows = archive_df.union(current_df).drop("month").collect()
    assert_same_rows(stored_rows, query(messy_data, "SELECT * FROM bookings"))

    is_july = col("month") == date(2025, 7, 1)
    assert "PartitionFilters: [isnotnull(month" in physical_plan(
        current_df.filter(is_july)
    )
    table = output_table(spark, output, "bookings_current")
    table.publish(
        current_df.filter(is_july).limit(1),
        mode="replace_partitions",
        partition_by="month",
    )
    assert (
        table.read().count()
        == current_df.count() - current_df.filter(is_july).count() + 1
    )


@pytest.mark.parametrize(
    ("job", "source", "tables"),
    [
        (quality.comp_validation, "comp_history", ["comp_accepted", "comp_quarantine"]),
        (
            quality.booking_validation,
            "bookings",
            ["bookings_staging", "bookings_quarantine"],
        ),
    ],
)
def test_validation_stores_every_row_once(
    spark, messy_data, tmp_path, job, source, tables
):
    job(spark, messy_data, output=str(tmp_path))
    accepted_df, quarantined_df = (
        read_table(spark, str(tmp_path), name) for name in tables
    )
    assert accepted_df.count() and quarantined_df.count()
    stored_rows = accepted_df.union(
        quarantined_df.select(*accepted_df.columns)
    ).collect()
    assert_same_rows(stored_rows, query(messy_data, f"SELECT * FROM {source}"))


def test_archive_retains_or_warns_about_months_missing_from_source(
    spark, tmp_path, reports
):
    def run_archive(days: list[str], **options) -> list[tuple]:
        input_dir = tmp_path / "-".join(days)
        data_dir = write_tables(
            input_dir, bookings=[{"booking_date": day} for day in days]
        )
        stored_df = storage.bookings_archive(
            spark, data_dir, output=str(tmp_path), **options
        )
        return [month.month for (month,) in collect_rows(stored_df, "month")]

    assert run_archive(["2023-01-05", "2023-02-05"]) == [1, 2]
    assert run_archive(["2023-03-05"], keep_archived_months=True) == [1, 2, 3]
    assert "no longer holds" not in reports.text
    assert run_archive(["2023-02-06"]) == [2]
    assert "no longer holds 2023-01-01, 2023-03-01" in reports.text


def test_publish_all_commits_only_after_every_write_succeeds(spark, tmp_path):
    output = str(tmp_path)
    publish_all(spark, {"a": spark.range(1), "b": spark.range(1)}, output)
    with pytest.raises(PySparkException, match="on purpose"):
        failing_df = spark.range(1).select(
            raise_error("on purpose").cast("long").alias("id")
        )
        publish_all(spark, {"a": spark.range(5), "b": failing_df}, output)
    assert read_table(spark, output, "a").count() == 1


def test_publish_all_is_atomic_when_interrupted_between_commits(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path)

    def publish_tables(row_count: int) -> None:
        publish_all(spark, dict.fromkeys("ab", spark.range(row_count)), output)

    def get_row_counts() -> list[int]:
        return [read_table(spark, output, name).count() for name in "ab"]

    publish_tables(1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_before_commit(patch, "b/_versions/00000002.json")
        publish_tables(2)
    assert get_row_counts() == [1, 1]
    publish_tables(3)
    assert get_row_counts() == [3, 3]
    assert [
        version.number for version in output_table(spark, output, "a").newest_first()
    ] == [3, 1]


def test_reads_tables_from_catalog(spark):
    spark.range(4).write.saveAsTable("catalogued")
    assert read_table(spark, "catalog:default", "catalogued").count() == 4
    with pytest.raises(MissingTableError):
        read_table(spark, "catalog:default", "absent")


def test_cleanup_removes_only_temporary_tables_from_shared_directory(spark):
    def get_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    root = Path(workspace.new_folder(spark, "other").removeprefix("file:")).parent
    existing_file = get_input_file(workspace.materialize(spark.range(1), "earlier"))
    with workspace.temporary_tables(spark) as keep:
        temp_df = workspace.materialize(spark.range(1), "step")
        temp_file = get_input_file(temp_df)
        result_file = get_input_file(keep(temp_df, "result"))
        assert temp_file.exists() and root in temp_file.parents
    assert (
        existing_file.exists()
        and result_file.exists()
        and not temp_file.parent.exists()
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")
