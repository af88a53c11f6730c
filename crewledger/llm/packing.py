"""Pack documents into fixed-length training sequences, splitting only those that do not fit."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from crewledger.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)
from crewledger.llm.bin_plan import PlacementRun, plan_sequences
from crewledger.llm.documents import row_hash, prepare_texts
from crewledger.llm.encoding import BATCH_BYTES, Vocabulary, encoder_for
from crewledger.operators.running import with_prefix_sum
from crewledger.sources.workspace import materialize

SEQUENCE_TOKENS = 2048


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    A null or empty text yields one chunk containing just the end id. Duplicate rows are each
    tokenized.

    Returns:
        One row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` within the
        document, ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return prepare_texts(docs).mapInArrow(
        partial(_cut, vocabulary, capacity, end_id), schema
    )


def pack(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, overwriting those columns if present.

    All chunks form one global bin-packing problem, so sharding costs no packing efficiency. Spark
    aggregates them into a length histogram, from which ``plan_sequences`` fixes the dominating sets
    and packs the rest by best fit. Chunks are then numbered in length order, and each placement run
    is assigned a range of row numbers. Only the histogram and the plan pass through the driver, and
    both are bounded by ``capacity``; other columns, such as the ids, are shuffled once. Ties in
    length are broken by row hash, so the result is deterministic. Duplicate rows are each packed.

    Raises:
        ValueError: If a ``length`` is null, below 1 or above ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    tiebreakers = [
        row_hash(chunks).alias("lot"),
        monotonically_increasing_id().alias("serial"),
    ]
    materialized = materialize(
        chunks.select("length", *tiebreakers, struct("*").alias("row")), "pieces"
    )
    is_valid_length = col("length").between(1, capacity)
    histogram = dict(
        materialized.groupBy(when(is_valid_length, col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    runs = chunks.sparkSession.createDataFrame(
        _build_placement_table(plan_sequences(histogram, capacity))
    )
    numbered = with_prefix_sum(
        materialized.drop("row"), ["length", "lot", "serial"], lit(1), "number"
    )
    index_in_run = col("number") - col("first_number")
    sequence_id = col("first_sequence") + call_function(
        "div", index_in_run, col("each")
    )
    offset = col("offset") + index_in_run % col("each") * col("length")
    placements = (
        numbered.join(broadcast(runs), "length")
        .filter((index_in_run >= 0) & (index_in_run < col("sequences") * col("each")))
        .select("serial", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )
    return materialized.join(placements, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks by ``sequence_id`` into ``doc_ids``, ``offsets`` and ``ids``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda a, b: concat(a, b)).alias("ids"),
        )
    )


def _build_placement_table(runs: list[PlacementRun]) -> pa.Table:
    """Return the runs sorted by chunk length, each with the row number of its first chunk."""
    by_length = np.array(sorted(runs), np.int64).reshape(-1, len(PlacementRun._fields))
    columns = dict(zip(PlacementRun._fields, by_length.T))
    run_offsets = lengths_to_offsets(columns["sequences"] * columns["each"])
    return pa.table({**columns, "first_number": run_offsets[:-1]})


def _cut(
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slices_by_bytes(batch, "text", BATCH_BYTES):
            ids, token_counts = encoder_for(vocabulary).encode(
                batch_slice["text"], end_id
            )
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(
                token_counts[row_indices] - chunk_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch_slice["doc_id"].take(row_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": lengths,
                    "ids": binary_array(ids, lengths_to_offsets(lengths)),
                }
            )
