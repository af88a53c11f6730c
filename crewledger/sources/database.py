"""Parallel JDBC reads from a relational database."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from crewledger.session import run_concurrently

_DEFAULT_PORT = "3306"
_CONNECT_TIMEOUT_MS = 15_000
_FETCH_ROWS = 10_000
_ORDERED_TYPES = (
    IntegralType,
    DecimalType,
    DateType,
    TimestampType,
    TimestampNTZType,
    StringType,
)


class SettingsError(ValueError):
    """The connection settings are missing or invalid."""


@dataclass(frozen=True)
class Database:
    """JDBC URL and credentials. The password is kept out of logs and messages."""

    url: str
    user: str
    password: str = field(repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> "Database":
        """Read ``DB_USER``, ``DB_PASSWORD`` and the address from environment variables.

        The address is a full JDBC URL in ``DB_URL``, or a MySQL server in ``DB_HOST``,
        ``DB_NAME`` and optionally ``DB_PORT``.
        """
        url = environment.get("DB_URL")
        required_vars = [
            "DB_USER",
            "DB_PASSWORD",
            *([] if url else ["DB_HOST", "DB_NAME"]),
        ]
        errors = [
            f"{name} is not set" for name in required_vars if not environment.get(name)
        ]
        port = environment.get("DB_PORT") or _DEFAULT_PORT
        if not (port.isdecimal() and 0 < int(port) < 2**16):
            errors.append(f"DB_PORT must be a port number, not {port!r}")
        if url and not url.startswith("jdbc:"):
            errors.append("DB_URL must start with 'jdbc:'")
        if errors:
            raise SettingsError("; ".join(errors))
        url = url or (
            f"jdbc:mysql://{environment['DB_HOST']}:{port}/{environment['DB_NAME']}"
            f"?connectTimeout={_CONNECT_TIMEOUT_MS}&useCursorFetch=true"
        )
        return cls(url, environment["DB_USER"], environment["DB_PASSWORD"])

    @property
    def is_mysql(self) -> bool:
        """Whether the database uses the MySQL dialect rather than standard SQL."""
        return self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))

    def quote(self, column: str) -> str:
        """Quote a column identifier for this database's SQL dialect."""
        quote_char = "`" if self.is_mysql else '"'
        return f"{quote_char}{column.replace(quote_char, quote_char * 2)}{quote_char}"

    def sort_key(self, column: StructField) -> str:
        """Return a sortable SQL expression for a column. Large text objects sort by prefix."""
        name = self.quote(column.name)
        if not _is_long_text(column):
            return name
        return (
            f"LEFT({name}, 255)" if self.is_mysql else f"CAST({name} AS VARCHAR(255))"
        )

    def text_literal(self, text: str) -> str:
        """Return a SQL string literal, in hex for MySQL, where backslash escaping is configurable."""
        if self.is_mysql:
            return f"_utf8mb4 X'{text.encode().hex()}'"
        return "'" + text.replace("'", "''") + "'"

    def row_after(self, offset: int) -> str:
        """Return the clause that selects the single row at ``offset`` in an ordered query."""
        if self.is_mysql:
            return f"LIMIT 1 OFFSET {offset}"
        return f"OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY"

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a JDBC reader configured with credentials and a fetch size for streaming rows."""
        return spark.read.format("jdbc").options(
            url=self.url, user=self.user, password=self.password, fetchsize=_FETCH_ROWS
        )


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a table or aliased, parenthesised query in at most ``connections`` balanced partitions.

    Partition bounds are quantiles computed by the database in its own sort order, so neither an
    outlier such as 9999-12-31 nor a collation can cause skew. Nulls, or a value that would fill
    several partitions, are split further by the next column. Each predicate excludes all earlier
    ones, so every row matches exactly one even if the table changed while computing the quantiles.

    Args:
        partition_column: A numeric, date, timestamp or string column, ideally indexed. Defaults to
            the table's first such column, with unbounded text columns considered last.
    """
    unpartitioned_df = database.reader(spark).jdbc(database.url, table)
    sortable_fields = (
        field
        for field in unpartitioned_df.schema
        if isinstance(field.dataType, _ORDERED_TYPES)
    )
    columns = sorted(
        (field for field in sortable_fields if field.name != partition_column),
        key=_is_long_text,
    )
    if partition_column:
        columns.insert(0, unpartitioned_df.schema[partition_column])
    if not columns:
        return unpartitioned_df
    partitioner = _JdbcPartitioner(spark, database, table)
    (row_count,) = partitioner.counts(["*"], "1 = 1")
    candidate_predicates = partitioner.parts(
        "1 = 1", columns, max(math.ceil(row_count / connections), 1)
    )
    predicates = partitioner.at_most(connections, candidate_predicates)
    return database.reader(spark).jdbc(database.url, table, predicates=predicates)


@dataclass(frozen=True)
class _JdbcPartitioner:
    """Queries a database to build partition predicates for one of its tables."""

    spark: SparkSession
    database: Database
    table: str

    def parts(
        self, where: str, columns: Sequence[StructField], target_rows: int
    ) -> list[str]:
        """Return predicates that partition the rows matching ``where``, about ``target_rows`` each."""
        if not columns:
            return [where]
        field, *remaining_fields = columns
        column = self.database.sort_key(field)
        row_count, non_null_count = self.counts(["*", column], where)
        if row_count <= target_rows:
            return [where]

        predicates = []
        remainder = f"{where} AND {column} IS NOT NULL"
        null_predicate = f"{where} AND {column} IS NULL"
        has_few_nulls = row_count - non_null_count < target_rows
        offsets = range(
            target_rows - (row_count - non_null_count) * has_few_nulls,
            non_null_count,
            target_rows,
        )
        for bound, occurrences in Counter(
            self._literals_at(field, remainder, offsets)
        ).items():
            predicates.append(f"{remainder} AND {column} < {bound}")
            if occurrences > 1:
                predicates += self.parts(
                    f"{remainder} AND {column} = {bound}", remaining_fields, target_rows
                )
            remainder += f" AND {column} {'>' if occurrences > 1 else '>='} {bound}"
        predicates.append(remainder)
        if has_few_nulls:
            return [f"({predicates[0]}) OR ({null_predicate})", *predicates[1:]]
        return predicates + self.parts(null_predicate, remaining_fields, target_rows)

    def at_most(self, limit: int, predicates: list[str]) -> list[str]:
        """Merge the smallest partitions, such as those next to a hot key, down to ``limit``."""
        if len(predicates) <= limit:
            return predicates
        sizes = run_concurrently(
            self.spark, lambda predicate: self.counts(["*"], predicate)[0], predicates
        )
        partitions = sorted(zip(sizes, predicates))
        while len(partitions) > limit:
            (first_size, first), (second_size, second), *remaining = partitions
            partitions = sorted(
                [(first_size + second_size, f"({first}) OR ({second})"), *remaining]
            )
        return [predicate for _, predicate in partitions]

    def counts(self, expressions: Sequence[str], where: str) -> list[int]:
        """Return the ``COUNT`` of each expression over the rows matching ``where``."""
        select_list = ", ".join(
            f"COUNT({expr}) AS n{index}" for index, expr in enumerate(expressions)
        )
        return list(
            map(
                int,
                self._query(f"SELECT {select_list} FROM {self.table} WHERE {where}")[0],
            )
        )

    def _literals_at(
        self, field: StructField, where: str, offsets: Sequence[int]
    ) -> list[str]:
        column = self.database.sort_key(field)
        ordered_query = (
            f"SELECT {column} AS cut FROM {self.table} WHERE {where} ORDER BY {column}"
        )
        statements = [
            f"{ordered_query} {self.database.row_after(offset)}" for offset in offsets
        ]
        results = run_concurrently(self.spark, self._query, statements)
        values = [value for rows in results for (value,) in rows]
        is_numeric = isinstance(field.dataType, (IntegralType, DecimalType))
        return values if is_numeric else list(map(self.database.text_literal, values))

    def _query(self, statement: str) -> list[tuple[str, ...]]:
        df = self.database.reader(self.spark).option("query", statement).load()
        return df.select(*(df[name].cast("string") for name in df.columns)).collect()


def _is_long_text(column: StructField) -> bool:
    has_length = "__CHAR_VARCHAR_TYPE_STRING" in column.metadata
    return isinstance(column.dataType, StringType) and not has_length
