"""Tests for the job runner and database export CLIs."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from crewledger import cli
from crewledger.jobs import get_all_jobs
from crewledger.sources.csv_files import read_csv
from crewledger.sources.database import Database, read_jdbc
from crewledger.sources.exports import export
from crewledger.sources.schemas import HR_TABLES
from crewledger.sources.tables import read_as_stored, read_table
from tests.building import collect_rows
from tests.comparing import query

RUN_TIME = datetime(2025, 7, 1)

# Dummy credentials for these tests.
DB_CREDENTIALS = {"DB_USER": "tester", "DB_PASSWORD": "not-a-secret"}


def test_every_job_is_a_documented_command():
    parser = cli.build_parser()
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name in get_all_jobs():
        required = ["--batch-id", "7"] * (name == "leave_append_versioned")
        required += ["--left-before", "2020-01-01"] * (name == "leaver_data_erasure")
        assert (
            parser.parse_args([name, "--input", "in", "--output", "out", *required]).job
            == name
        )
        assert f"`{name}`" in jobs_doc


def test_leave_append_requires_batch_id(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["leave_append_versioned", "--input", "in", "--output", "out"])
    assert "--batch-id" in capsys.readouterr().err


def test_export_option_writes_result_as_csv(spark, messy_data, tmp_path):
    args = ["--input", messy_data, "--output", str(tmp_path), "--export", "csv"]
    assert cli.main(["salary_bands_typed", *args]) == 0
    (export_path,) = (tmp_path / "exports").glob("salary_bands_typed_*.csv")
    titles = collect_rows(read_csv(spark, str(export_path)), "titles")
    assert len(titles) == len(query(messy_data, "SELECT * FROM salary_bands"))
    assert ('["ANALYST","LEAD"]',) in titles


def test_report_is_published_when_output_is_set(spark, messy_data, tmp_path):
    args = ["--input", messy_data, "--output", str(tmp_path), "--as-of", "2025-02-14"]
    assert cli.main(["weighted_opportunities", *args]) == 0
    months = (
        read_table(spark, str(tmp_path), "weighted_opportunities")
        .select("month")
        .distinct()
    )
    assert collect_rows(months) == [(date(2025, month, 1),) for month in (2, 3, 4, 5)]


def test_policy_fields_are_exposed_as_cli_options(spark, messy_data, tmp_path):
    args = [
        "--input",
        messy_data,
        "--output",
        str(tmp_path),
        "--tables",
        "org_snapshot",
    ]
    policy_args = ["--extra-keywords", "dept, office", "--keep-keywords", "email"]
    assert (
        cli.main(["sanitize_tables", *args, *policy_args, "--include-divisions", "mlt"])
        == 0
    )
    stored_df = read_as_stored(spark, str(tmp_path), "org_snapshot")
    assert stored_df.columns == ["row_id", "work_email", "division"]
    assert set(collect_rows(stored_df, "division")) == {("MLT",)}


def test_missing_input_or_invalid_date_exits_with_status_2(spark, tmp_path):
    args = ["sanitize_tables", "--input", str(tmp_path), "--output", str(tmp_path)]
    assert cli.main(args) == 2
    with pytest.raises(SystemExit, match="2"):
        cli.main([*args, "--min-start-date", "2017-02-30"])
    assert list(tmp_path.iterdir()) == []


@pytest.fixture(scope="module")
def database(spark, messy_data) -> dict[str, str]:
    """Load the HR tables into an in-memory Derby database and return its connection settings."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = "jdbc:derby:memory:tests"
    for name in HR_TABLES:
        df = read_table(spark, messy_data, name)
        df.write.jdbc(
            f"{url};create=true", name, properties={"user": DB_CREDENTIALS["DB_USER"]}
        )
    return {"DB_URL": url, **DB_CREDENTIALS}


@pytest.mark.parametrize("split_on", [None, "salary_start_date"])
def test_partitioned_jdbc_read_returns_all_rows(spark, messy_data, database, split_on):
    df = read_jdbc(
        spark, Database.from_environment(database), "comp_history", split_on, 5
    )
    assert df.rdd.getNumPartitions() == 5
    assert collect_rows(df) == collect_rows(
        read_table(spark, messy_data, "comp_history")
    )


@pytest.mark.parametrize(
    ("table", "key"),
    [
        ("by_text", """concat("o'neil\\\\é.", id, '@firm.example')"""),
        ("by_day", "if(id = 5, DATE '9999-12-31', DATE '2020-01-01' + int(id))"),
        ("by_time", "TIMESTAMP '2020-01-01 00:00:00' + id * INTERVAL '1.5' SECOND"),
        ("by_hot_value", "if(id % 2 = 0, 'EMP-000000', concat('A-', id))"),
        ("by_nulls", "if(id % 2 = 0, NULL, CAST(id / 4 AS decimal(9, 2)))"),
    ],
)
def test_jdbc_partitions_are_balanced_for_any_key(spark, database, table, key):
    df = spark.range(600).selectExpr(f"{key} AS lead", "id")
    column_types = "lead VARCHAR(40)" if df.dtypes[0][1] == "string" else "id BIGINT"
    writer = df.write.options(
        user=DB_CREDENTIALS["DB_USER"], createTableColumnTypes=column_types
    )
    writer.jdbc(database["DB_URL"], table)
    jdbc_df = read_jdbc(
        spark, Database.from_environment(database), table, connections=6
    )
    assert collect_rows(jdbc_df) == collect_rows(df)
    assert (
        collect_rows(jdbc_df.groupBy(spark_partition_id()).count(), "count")
        == [(100,)] * 6
    )


def test_jdbc_partitions_are_balanced_for_clob_only_table(spark, database):
    df = spark.range(600).selectExpr("concat(id, repeat(' and so on', 50)) AS note")
    df.write.jdbc(
        database["DB_URL"], "notes", properties={"user": DB_CREDENTIALS["DB_USER"]}
    )
    jdbc_df = read_jdbc(
        spark, Database.from_environment(database), "notes", connections=6
    )
    assert collect_rows(jdbc_df) == collect_rows(df)
    assert (
        collect_rows(jdbc_df.groupBy(spark_partition_id()).count(), "count")
        == [(100,)] * 6
    )


def test_empty_query_and_mysql_dialect(spark, database):
    empty_query = "(SELECT * FROM comp_history WHERE 1 = 0) AS own"
    assert (
        read_jdbc(spark, Database.from_environment(database), empty_query).collect()
        == []
    )
    mysql = Database.from_environment(
        {"DB_HOST": "db.example", "DB_NAME": "hr", **DB_CREDENTIALS}
    )
    assert mysql.text_literal("'\\") == "_utf8mb4 X'275c'"
    assert mysql.row_after(5) == "LIMIT 1 OFFSET 5"


def test_builds_mysql_url_and_omits_password_from_repr():
    settings = Database.from_environment(
        {"DB_HOST": "db.example", "DB_NAME": "hr", **DB_CREDENTIALS}
    )
    assert settings.url.startswith("jdbc:mysql://db.example:3306/hr?")
    assert settings.quote("row_id") == "`row_id`"
    assert DB_CREDENTIALS["DB_PASSWORD"] not in repr(settings)
