"""Helpers for building small source tables, in memory or as Parquet files.

Rows are dictionaries. Omitted columns default to null, ``row_id`` and ``id`` auto-increment from 1,
and dates and amounts may be given as strings.
"""

import re
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewledger.sources.schemas import SCHEMAS, schema_of

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}

DAY_ZERO = date(2020, 6, 15)


def day(offset: int | None) -> date | None:
    """Return the date ``offset`` days after ``DAY_ZERO``."""
    return None if offset is None else DAY_ZERO + timedelta(days=offset)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def source_frame(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the named source table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows), schema_of(name))


def write_file(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows of a source table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write source tables to a directory and return its path as a data location."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by all of ``df``'s columns."""
    sorted_rows = sorted(
        df.collect(), key=lambda row: [(value is not None, value) for value in row]
    )
    return [tuple(row[name] for name in columns or df.columns) for row in sorted_rows]


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    types = dict(re.findall(r"(\w+) (decimal\(\d+,2\)|[a-z_]+)", SCHEMAS[name]))
    assert all(row.keys() <= types.keys() for row in rows), f"unknown column for {name}"
    id_columns = ("row_id", "id", "booking_id")
    rows_with_defaults = [
        {
            **dict.fromkeys(id_columns, row_number),
            "updated_at": "2025-01-01 00:00:00",
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]

    def build_array(column: str) -> pa.Array:
        values = [
            None if row.get(column) is None else str(row[column])
            for row in rows_with_defaults
        ]
        return pa.array(values, pa.string()).cast(_ARROW_TYPES[types[column]])

    return pa.table({column: build_array(column) for column in types})
