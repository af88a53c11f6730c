"""Store a corpus as a single stream of token ids in grammar-compressed shards.

A store is a Parquet table with one row per shard. Each shard holds whole documents totalling about
``shard_tokens`` tokens, compressed as an independent Re-Pair ``Grammar``:

======================  ============================================================================
``part``, ``offset``    The writer's partition id, and the shard's token offset in that partition
``n_tokens``            The number of tokens in the shard
``doc_ids``, ``sizes``  Document ids in order, and their token counts including the end id
``alphabet``            The first nonterminal (rule) symbol
``left``, ``right``     The two symbols of each rule
``lengths``             The expanded length of each rule, which lets readers skip it
``sequence``            The shard's compressed symbol sequence
======================  ============================================================================

The last four are uint32 arrays stored as byte planes: all lowest bytes, then all second bytes, and
so on. The upper planes are mostly zeros, so Parquet compresses them to almost nothing.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.arrays import binary_array, lengths_to_offsets, slices_by_bytes
from crewledger.llm.documents import prepare_texts
from crewledger.llm.encoding import BATCH_BYTES, ID_TYPE, Vocabulary, encoder_for
from crewledger.llm.grammar import Grammar, compress
from crewledger.llm.workers import ship_package
from crewledger.operators.running import long_array, compute_partition_offsets
from crewledger.sources.filesystem import escape_glob

SHARD_TOKENS = 2**19

_GRAMMAR_FIELDS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "alphabet": pa.int64(),
        **dict.fromkeys(_GRAMMAR_FIELDS, pa.binary()),
    }
)


@dataclass(frozen=True)
class TokenStore:
    """A token store in a directory. Token ids are returned as little-endian uint32 binary."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize ``docs`` into a new directory in ``doc_id`` order, appending ``end_id`` to each.

        A single shuffle range-partitions the corpus by id, and each task streams its partition
        through the tokenizer and compressor. Null ids sort first, and rows with duplicate ids are
        all stored, ordered by text hash. Rows with the same id and text are salted with their
        source partition id, so a heavily duplicated row is spread across partitions. A null or
        empty text is stored as just the end id, and a text longer than ``shard_tokens`` produces an
        oversized shard.
        """
        vocabulary = Vocabulary.load(self.spark, tokenizer_path)
        sorted_df = (
            prepare_texts(docs)
            .withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
            .repartitionByRange("doc_id", "tie", "origin")
            .sortWithinPartitions("doc_id", "tie")
            .select("doc_id", "text", spark_partition_id().alias("part"))
        )
        to_shards = partial(_write_shards, vocabulary, end_id, shard_tokens)
        shards_df = sorted_df.mapInArrow(to_shards, from_arrow_schema(_SHARD_SCHEMA))
        shards_df.write.parquet(self.path, compression="zstd")
        return self

    def shards(self) -> DataFrame:
        """Return the stored shards with ``start``, each shard's global token offset."""
        return self._placed()[0]

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self.shards().mapInArrow(_read_documents, schema)

    def span(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)`` as ``start`` and ``ids`` per overlapping shard.

        Only files that overlap the span are read, and only overlapping rules are expanded.
        """
        shards_df, partition_offsets = self._placed()
        first_part, last_part = (
            bisect_right(partition_offsets, position) - 1
            for position in (start, stop - 1)
        )
        shard_end = col("start") + col("n_tokens")
        overlaps = (col("start") < stop) & (shard_end > start)
        overlapping_df = shards_df.filter(
            col("part").between(first_part, last_part) & overlaps
        )
        return overlapping_df.mapInArrow(
            partial(_read_span, start, stop), "start long, ids binary"
        )

    def _placed(self) -> tuple[DataFrame, list[int]]:
        """Return the shards with their global ``start`` offsets, and each partition's offset."""
        ship_package(self.spark)
        shards_df = self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            escape_glob(self.path)
        )
        partition_offsets = compute_partition_offsets(
            shards_df, "part", col("n_tokens")
        )
        start = long_array(partition_offsets)[col("part")] + col("offset")
        return shards_df.withColumn("start", start), partition_offsets


def _write_shards(
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for partition_id, doc_ids, sizes, ids in _fill_shards(
        vocabulary, end_id, shard_tokens, batches
    ):
        grammar = compress(ids)
        shard = {
            "part": partition_id,
            "offset": offset,
            "n_tokens": len(ids),
            "doc_ids": doc_ids,
        }
        shard |= {"sizes": sizes, "alphabet": grammar.alphabet}
        shard |= {
            name: _to_byte_planes(getattr(grammar, name)) for name in _GRAMMAR_FIELDS
        }
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
        offset += len(ids)


def _fill_shards(
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list, list[int], np.ndarray]]:
    doc_ids, sizes, ids = [], [], np.zeros(0, ID_TYPE)
    for batch in batches:
        for batch_slice in slices_by_bytes(batch, "text", BATCH_BYTES):
            partition_id = batch_slice["part"][0].as_py()
            new_ids, new_sizes = encoder_for(vocabulary).encode(
                batch_slice["text"], end_id
            )
            doc_ids += batch_slice["doc_id"].to_pylist()
            sizes += new_sizes.tolist()
            ids = np.concatenate([ids, new_ids])
            while len(ids) >= shard_tokens:
                offsets = lengths_to_offsets(sizes)
                num_docs = np.searchsorted(offsets, shard_tokens)
                yield partition_id, doc_ids[:num_docs], sizes[:num_docs], ids[
                    : offsets[num_docs]
                ]
                doc_ids = doc_ids[num_docs:]
                sizes = sizes[num_docs:]
                ids = ids[offsets[num_docs] :]
    if doc_ids:
        yield partition_id, doc_ids, sizes, ids


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_shards(batches):
        offsets = lengths_to_offsets(shard["sizes"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(
                    grammar.expand().astype(ID_TYPE, copy=False), offsets
                ),
            }
        )


def _read_span(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _deserialize_shards(batches):
        overlap_start = max(start, shard["start"])
        ids = grammar.expand(overlap_start - shard["start"], stop - shard["start"])
        yield pa.record_batch(
            {"start": [overlap_start], "ids": [ids.astype(ID_TYPE).tobytes()]}
        )


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            arrays = {name: _from_byte_planes(shard[name]) for name in _GRAMMAR_FIELDS}
            yield shard, Grammar(shard["alphabet"], **arrays)


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype(ID_TYPE).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(data: bytes) -> np.ndarray:
    return (
        np.stack(np.frombuffer(data, np.uint8).reshape(4, -1), axis=1)
        .view(ID_TYPE)
        .ravel()
    )
