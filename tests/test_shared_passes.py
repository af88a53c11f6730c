"""Loads validate CSV exports within an existing scan and still reject malformed input.

All exports here are synthetic, and the malformed ones are corrupted on purpose.
"""

import pytest

from crewledger.jobs import storage
from crewledger.operators.inference import with_inferred_types
from crewledger.sources.checks import deferred_checks
from crewledger.sources.csv_files import MalformedCsvError, read_csv
from crewledger.sources.tables import list_tables, read_table
from tests.building import make_df, collect_rows

RECORDS = 1000


def write_parts(directory, *parts: str) -> str:
    directory.mkdir()
    for index, text in enumerate(parts):
        (directory / f"{index}.csv").write_bytes(text.encode())
    return str(directory)


def write_bookings(directory, client: str) -> None:
    records = "".join(
        f"{n % 7},2025-01-05 00:00:00,{client}\n" for n in range(RECORDS // 2)
    )
    write_parts(
        directory / "bookings.csv", *[f"booking_id,updated_at,client\n{records}"] * 2
    )


@pytest.mark.parametrize("client", ["", '"Acme,\nInc"'])
def test_data_dictionary_validates_during_type_inference(
    spark, tmp_path, rows_read, client
):
    write_bookings(tmp_path, client)
    line_count = RECORDS * (client.count("\n") + 1)
    total = rows_read(
        lambda: storage.source_data_dictionary(spark, str(tmp_path)).collect()
    )
    # Three scans follow the raw line scan: type inference, write, and profiling the stored table.
    assert (total - line_count) // RECORDS == 3


@pytest.mark.parametrize(
    ("other", "problem"),
    [
        ("a,b,c,d,e\n1,2\n1,2,3,4,5,6\n", r"2 record\(s\) that do not have 5 cells"),
        (
            "Hours report\na,b,c,d,e\n1,2,3,4,5\n",
            r"1 record\(s\) that do not have 5 cells",
        ),
        ("e,d,c,b,a\n1,2,3,4,5\n", "does not have the header"),
        ('1,2,3,4,"x\na,b,c,d,e\ny"\n', "does not have the header"),
        ('a,b,c,d,e\n1,"open,3,4,5\n1,Room 5",3,4,5\n', "run on over other records"),
        ('a,b,c,d,e\n1,"open\n2,"Acme, Inc",3,4,5\n', "no cell's end closes"),
        ("a,b,c,d,e\n1,2,3,4,5\r\r\n", "line ends"),
    ],
)
def test_deferred_and_eager_checks_reject_the_same_input(
    spark, tmp_path, other, problem
):
    path = write_parts(
        tmp_path / "export.csv", "a,b,c,d,e\n" + "1,2,3,4,5\n" * 9, other
    )
    with pytest.raises(MalformedCsvError, match=problem):
        read_csv(spark, path)
    with pytest.raises(MalformedCsvError, match=problem), deferred_checks() as checks:
        read_csv(spark, path, checks=checks).collect()


def test_data_dictionary_keeps_edge_case_records_and_skips_malformed_exports(
    spark, tmp_path
):
    write_parts(tmp_path / "joined.csv", "n,b\n1,\n1,\nn,b\n,\n", "n,b\n")
    write_parts(tmp_path / "mixed.csv", "n,b\n1,\n1,\n", "N,B\r\n,\r\n", "")
    write_parts(tmp_path / "short.csv", "n,b\n1,2\n3\n")
    output = str(tmp_path / "out")
    profile_df = storage.source_data_dictionary(spark, str(tmp_path), output=output)
    assert collect_rows(
        profile_df, "source", "column_name", "kind", "row_count", "null_count"
    ) == [
        ("joined", "b", "text", 4, 3),
        ("joined", "n", "text", 4, 1),
        ("mixed", "b", "empty", 3, 3),
        ("mixed", "n", "integer", 3, 1),
    ]
    assert list_tables(spark, output) == ["joined", "mixed"]


def test_infers_double_only_without_precision_loss(spark):
    values = [
        "999999999999999",
        "-0.000000000001",
        "9007199254740992",
        "9007199254740993",
        None,
    ]
    schema = ", ".join(f"c{index} string" for index in range(len(values)))
    df = make_df(spark, [("1e3",) * len(values), tuple(values)], schema)
    inferred_types = [dtype for _, dtype in with_inferred_types(df).dtypes]
    assert inferred_types == ["double", "double", "double", "string", "double"]


@pytest.mark.parametrize("client", ["", '"Acme,\nInc"'])
def test_load_validates_records_and_values_during_write(
    spark, tmp_path, rows_read, client
):
    write_bookings(tmp_path, client)
    line_count = RECORDS * (client.count("\n") + 1)
    total = rows_read(
        lambda: storage.source_files_load(spark, str(tmp_path), sources=["bookings"])
    )
    # Two scans follow the raw line scan: write, and computing metrics on the stored table.
    assert (total - line_count) // RECORDS == 2


def test_load_keeps_null_and_duplicate_ids_and_empty_exports(spark, tmp_path):
    write_parts(
        tmp_path / "staff_users.csv", "id,email\n1,a\n1,a\n,\n ,b\n", "id,email\n"
    )
    write_parts(tmp_path / "work_hours_us.csv", "month\n")
    write_parts(tmp_path / "leave_records.csv", "used\n")
    sources = ["leave_records", "staff_users", "work_hours_us"]
    assert collect_rows(
        storage.source_files_load(spark, str(tmp_path), sources=sources)
    ) == [
        ("leave_records", "loaded", 0, 0, 0),
        ("staff_users", "loaded", 4, 5, 3),
        ("work_hours_us", "loaded", 0, 0, 0),
    ]


def test_load_assigns_row_ids_in_part_file_order(spark, tmp_path):
    write_parts(
        tmp_path / "leave_records.csv",
        "used\n1\n",
        "used\n2\n3\n4\n5\n",
        "used\n6\n7\n",
    )
    output = str(tmp_path / "out")
    storage.source_files_load(
        spark, str(tmp_path), output=output, sources=["leave_records"]
    )
    stored_df = read_table(spark, output, "leave_records")
    assert collect_rows(stored_df, "row_id", "used") == [
        (row_id, row_id) for row_id in range(1, 8)
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("id,email\n2,b\nx,c\n2.5,d\n", "2 in id (bigint)"),
        ("id,email\n2,b\nid,email\n", "1 in id (bigint)"),
        ("id,email\n2,b\nx\n", "1 record(s) that do not have 2 cells"),
        ("email,role\nb\n", "1 record(s) that do not have 2 cells"),
        ('id,email\n2,"open\n3,"Acme, Inc"\n', "no cell's end closes"),
    ],
)
def test_failed_load_leaves_previous_version_current(
    spark, tmp_path, reports, text, problem
):
    def load(csv_text: str) -> str:
        (tmp_path / "staff_users.csv").write_text(csv_text)
        options = {"output": str(tmp_path / "out"), "sources": ["staff_users"]}
        return storage.source_files_load(spark, str(tmp_path), **options).first().status

    assert [load("id,email\n1,a\n"), load(text)] == ["loaded", "failed"]
    assert problem in reports.text
    stored_df = read_table(spark, str(tmp_path / "out"), "staff_users")
    assert collect_rows(stored_df, "id", "email") == [(1, "a")]
