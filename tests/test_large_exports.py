"""Tests that large multiline CSV exports are split across tasks and load the same as small ones.

All exports here are synthetic, and the malformed ones are corrupted on purpose.
"""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from crewledger.jobs import storage
from crewledger.sources import workspace
from crewledger.sources.csv_files import MalformedCsvError, read_csv
from crewledger.sources.exports import export
from crewledger.sources.tables import read_table
from tests.building import collect_rows


@pytest.fixture
def small_blocks(monkeypatch, configure):
    monkeypatch.setattr("crewledger.sources.csv_pieces.WHOLE_FILE_BYTES", 500)
    configure({"spark.sql.files.maxPartitionBytes": "128"})


@pytest.mark.parametrize(
    ("end", "odd_cell"), [("\n", '"\0"'), ("\r\n", " "), ("\r\n", '"cr\r"')]
)
def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, small_blocks, end, odd_cell
):
    cell_values = [
        '5"',
        'a""b',
        '"a,"',
        '",\n"',
        '"\n,"',
        '"a""\n\n""b"',
        "é",
        '"x\ny\nz"',
    ]
    rng = random.Random(odd_cell)
    multi_block_cell = '"' + "no quote\n" * 50 + '"'
    cell_pairs = [",".join(rng.choices(cell_values, k=2)) for _ in range(80)]
    cell_pairs[30:30] = [f"{multi_block_cell},{odd_cell}"]
    text = end.join(
        ['n,"a ""b""\nc",d', *(f"{n},{pair}" for n, pair in enumerate(cell_pairs))]
    )
    (tmp_path / "notes.csv").write_bytes(text.encode("utf-8-sig"))

    df = read_csv(spark, str(tmp_path / "notes.csv"))
    records = sorted(map(list, df.collect()), key=lambda record: int(record[0]))
    assert [df.columns, *records] == list(csv.reader(io.StringIO(text, newline="")))
    assert (
        max(size for _, size in df.groupBy(spark_partition_id()).count().collect()) < 15
    )


@pytest.mark.parametrize(
    ("header", "flaw", "problem"),
    [
        ("a,b", "3\n", r"2 record\(s\) that do not have 2 cells"),
        ("b,a", "", "not have the header"),
    ],
)
def test_malformed_split_error_names_source_file(
    spark, tmp_path, small_blocks, header, flaw, problem
):
    records = '1,"two\nlines"\n' * 40
    (tmp_path / "first.csv").write_text(f"a,b\n{records}")
    (tmp_path / "second.csv").write_text(f"{header}\n{flaw}{records}{flaw}")
    with pytest.raises(MalformedCsvError, match=rf"second\.csv.*{problem}"):
        read_csv(spark, str(tmp_path))


def test_data_dictionary_counts_each_record_once_and_cleans_up_splits(
    spark, tmp_path, small_blocks, monkeypatch
):
    shared_root = tmp_path / "shared"
    monkeypatch.setattr(workspace, "_shared_root", lambda _: str(shared_root))
    (tmp_path / "notes.csv").write_text(
        "n,text\n" + "".join(f'{n},"a\nb"\n' for n in range(90))
    )
    dictionary = storage.source_data_dictionary(
        spark, str(tmp_path), output=str(tmp_path / "out")
    )
    assert list(shared_root.iterdir()) == []
    assert collect_rows(dictionary, "kind", "row_count", "largest", "text_chars") == [
        ("integer", 90, 89, None),
        ("text", 90, None, 270),
    ]


def test_generated_row_ids_follow_source_order_across_splits(
    spark, tmp_path, small_blocks
):
    depts = [f"unit\n{number}" for number in range(120)]
    (tmp_path / "org_snapshot.csv").write_text(
        "Dept\n" + "".join(f'"{dept}"\n' for dept in depts)
    )
    output = str(tmp_path / "out")
    storage.source_files_load(
        spark, str(tmp_path), output=output, sources=["org_snapshot"]
    )
    stored_df = read_table(spark, output, "org_snapshot")
    assert collect_rows(stored_df, "row_id", "dept") == list(enumerate(depts, start=1))


def test_export_splits_large_partition_into_multiple_files(spark, tmp_path):
    result = export(
        spark.range(600_000, numPartitions=1), str(tmp_path / "numbers.csv")
    )
    rows_per_file = collect_rows(
        result.rows.groupBy("_metadata.file_name").count(), "count"
    )
    assert rows_per_file == [(250_000,), (250_000,), (100_000,)]
