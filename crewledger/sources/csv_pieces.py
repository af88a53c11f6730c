"""Split large CSV files with multiline fields at record boundaries.

Spark reads a multiline CSV file in a single task, since a task that starts mid-file cannot tell
whether it is inside a quoted field. The file can be read in blocks as plain text, though, and the
quote state of the preceding blocks then determines where each block's first record starts.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    when,
)

from crewledger.functions.columns import is_true
from crewledger.operators.skew import broadcast_if_small
from crewledger.sources.workspace import materialize, scratch_folder, temporary_tables

WHOLE_FILE_BYTES = 128 * 2**20

_BLOCK_KEYS = ["file_path", "file_block_start"]
# Fixed-width IDs make the split paths sort in record order.
_FIRST_SPLIT_ID = 10**9


def quote_state_flags() -> list[Column]:
    """Flag whether a line resets the quote state (``settles``) and then toggles it (``turns``).

    Escaped (doubled) quotes have no effect. An unescaped quote inside a field resets the state to
    unquoted, whether it is a closing quote or a literal. Only the quotes after the last reset
    matter, and each of those toggles the state.
    """
    without_escapes = replace("value", lit('""'))
    toggle_count = regexp_count(
        regexp_replace(without_escapes, r'(?s)\A.*[^,]"', ""), lit('"')
    )
    return [
        without_escapes.rlike('[^,]"').alias("settles"),
        (toggle_count % 2 == 1).alias("turns"),
    ]


def needs_splitting(lines_df: DataFrame) -> bool:
    """Return whether any file is too large for one task and is splittable (not gzipped)."""
    is_large = col("_metadata.file_size") > WHOLE_FILE_BYTES
    return not lines_df.filter(
        is_large & ~col("_metadata.file_name").endswith(".gz")
    ).isEmpty()


def split_at_record_boundaries(
    lines_df: DataFrame, header_line: str
) -> tuple[str, Column]:
    """Copy files to scratch storage, writing one split for the records that start in each block.

    Args:
        lines_df: The input files, read as text.
        header_line: Header prepended to each split. A file's first split keeps its original header.

    Returns:
        The output directory, and an expression mapping a split's ``file_path`` to its source file.
    """
    spark = lines_df.sparkSession
    line_id = monotonically_increasing_id().alias("line")
    output_dir = scratch_folder(spark, "csv-pieces")
    indexed_df = lines_df.select(
        *(f"_metadata.{name}" for name in _BLOCK_KEYS),
        line_id,
        "value",
        *quote_state_flags(),
    )
    with temporary_tables(spark):
        # A second scan could produce different blocks, as block size depends on the executor count.
        materialized_df = materialize(indexed_df, "lines")
        blocks_df = materialize(_summarize_blocks(materialized_df), "blocks")
        source_paths = [
            path for _, path in sorted(blocks_df.select("piece", "file_path").collect())
        ]

        is_continuation = col("begins_open") & ~is_true(
            col("line") > col("first_close")
        )
        split_id = when(is_continuation, col("earlier_piece")).otherwise(col("piece"))
        body_df = materialized_df.join(
            broadcast_if_small(blocks_df), _BLOCK_KEYS
        ).withColumn("piece", split_id)
        headers_df = blocks_df.dropna(subset=["earlier_piece"]).withColumn(
            "value", lit(header_line)
        )
        splits_df = (
            body_df.unionByName(headers_df, allowMissingColumns=True)
            .repartition(len(source_paths), "piece")
            .sortWithinPartitions("piece", "file_block_start", asc_nulls_first("line"))
        )
        splits_df.select("piece", "value").write.partitionBy("piece").text(output_dir)
    path_split_id = regexp_extract("file_path", r"piece=(\d+)/[^/]+\z", 1).cast("int")
    return output_dir, get(lit(source_paths), path_split_id - _FIRST_SPLIT_ID)


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Return one row per block with its split ID (``piece``).

    If a block starts inside quotes (``begins_open``), its lines up to ``first_close``, or all of
    them if that is null, continue a record from the ``earlier_piece`` split.
    """
    running_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    states = {
        "from_closed": _is_inside_quotes(running_window, False),
        "from_open": _is_inside_quotes(running_window, True),
    }
    line_states_df = lines_df.filter(col("settles") | col("turns")).withColumns(states)
    transitions_df = line_states_df.groupBy(*_BLOCK_KEYS).agg(
        bool_or("settles").alias("settles"),
        max_by("from_closed", "line").alias("turns"),
        F.min(when(~col("from_open"), col("line"))).alias("first_close"),
    )
    blocks_df = (
        lines_df.select(*_BLOCK_KEYS)
        .distinct()
        .join(transitions_df, _BLOCK_KEYS, "left")
        .fillna(False)
    )

    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    has_boundary = ~col("begins_open") | isnotnull("first_close")
    return (
        blocks_df.withColumn(
            "piece",
            row_number().over(Window.orderBy(*_BLOCK_KEYS)) - 1 + _FIRST_SPLIT_ID,
        )
        .withColumn("begins_open", _is_inside_quotes(preceding_window, False))
        .withColumn(
            "earlier_piece",
            F.max(when(has_boundary, col("piece"))).over(preceding_window),
        )
        .drop("settles", "turns")
    )


def _is_inside_quotes(window: WindowSpec, starts_in_quotes: bool) -> Column:
    """Return whether a quoted field is open after applying the window's ``quote_state_flags``."""
    toggle = col("turns").cast("int")
    running_toggles = F.sum(toggle).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    toggles_at_reset = F.max(when(col("settles"), running_toggles - toggle)).over(
        window
    )
    return is_true(
        (
            F.sum(toggle).over(window)
            + coalesce(toggles_at_reset, lit(int(starts_in_quotes)))
        )
        % 2
        == 1
    )
