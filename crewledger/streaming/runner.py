"""Read incoming files as streams and run queries until all available data is processed."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from crewledger.functions.casts import replace_null_markers
from crewledger.functions.dates import date_format
from crewledger.rules import RulesError
from crewledger.sources.conforming import conform_stream
from crewledger.sources.csv_files import read_csv_stream, text_schema
from crewledger.sources.exports import READ_OPTIONS, check_format
from crewledger.sources.filesystem import join_path, escape_glob
from crewledger.sources.schemas import schema_of
from crewledger.sources.workspace import temporary_tables


@dataclass(frozen=True)
class FileStreamSource:
    """Location and format settings for a source table's incoming files.

    Attributes:
        arrivals_dir: The landing directory. Defaults to ``<data_dir>/incoming/<table>``.
        files_per_batch: The maximum number of files per micro-batch. Defaults to all available.
        file_format: ``parquet`` in the declared schema, or ``csv`` or ``json``, which are cast
            losslessly. The remaining attributes apply only to CSV and JSON.
        headers: The source system's column names. For CSV, list all of them in file order.
            Defaults to the declared column names.
        arrival_date_formats: Spark datetime patterns for non-ISO dates.
        null_markers: Strings that the source system uses for null, such as ``NULL`` or ``N/A``.
    """

    arrivals_dir: str | None = None
    files_per_batch: int | None = None
    file_format: str = "parquet"
    headers: Sequence[str] = ()
    arrival_date_formats: Sequence[str] = ()
    null_markers: Sequence[str] = ()

    def __post_init__(self):
        parsing_options = (self.headers, self.arrival_date_formats, self.null_markers)
        if self.file_format == "parquet" and any(parsing_options):
            raise RulesError(
                "headers, date formats and null markers are for CSV and JSON arrivals"
            )

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        required: Collection[str] = (),
    ) -> DataFrame:
        """Read the incoming files as a stream with the table's declared schema.

        Raises:
            MissingColumnsError: A ``required`` column has no match in ``headers``.
        """
        check_format(self.file_format)
        # Copied files may keep an old modification time, so the default maxFileAge would skip them.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        reader = spark.readStream.options(**options)
        input_dir = self.arrivals_dir or join_path(data_dir, "incoming", table)
        if self.file_format == "parquet":
            return reader.schema(schema_of(table)).parquet(escape_glob(input_dir))
        columns = self.headers or schema_of(table).names
        if self.file_format == "csv":
            raw_df = read_csv_stream(reader, input_dir, columns)
        else:
            raw_df = reader.json(
                escape_glob(input_dir), text_schema(columns), **READ_OPTIONS["json"]
            )
        date_formats = list(map(date_format, self.arrival_date_formats))
        return conform_stream(
            replace_null_markers(raw_df, self.null_markers),
            table,
            required,
            date_formats,
        )


def run_available_now(writer: DataStreamWriter, target: str) -> None:
    """Process all available data. The checkpoint is stored in the target to keep the two in sync."""
    writer = writer.option("checkpointLocation", join_path(target, "_checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame, target: str, write_batch: Callable[[DataFrame, str], object]
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a batch label.

    Uses ``run_available_now``. An interrupted batch is replayed with the same rows and label.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only for a fully evaluated batch, and ``write_batch`` may not consume it all.
        batch_df.persist().count()
        try:
            with temporary_tables(batch_df.sparkSession):
                write_batch(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch), target
    )
