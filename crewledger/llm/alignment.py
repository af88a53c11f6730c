"""Token alignment between two tokenizers over a corpus, for transferring labels or embeddings.

A is a byte-level BPE file for ``tokenizers``, and B a SentencePiece BPE model with byte fallback.
Both encode the text with a leading space. A link connects an A token and a B token: by ``overlap``
if they share a byte, by ``group`` if they lie between the same two shared token boundaries.
The number of group links is quadratic in group size, which is large only in a run of one repeated
character.

Text that is null or empty, or that does not round-trip byte for byte through both tokenizers, has
no tokens. Duplicate rows are each counted. Very long texts are processed in blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    zeroifnull,
)

from crewledger.llm.arrays import lengths_to_offsets, slices_by_bytes
from crewledger.llm.documents import prepare_texts
from crewledger.llm.encoding import Vocabulary
from crewledger.llm.token_pairs import Aligner, Alignment, LinkKind
from crewledger.sources.workspace import materialize, temporary_tables

# Maximum number of id pairs to broadcast, at 17 bytes each.
MAX_COMMON_PAIRS = 2**21

_SLICE_BYTES = 2**20
_ID_COLUMNS = ("a_ids", "b_ids")
# Writers and readers buffer a whole row group, and dictionary encoding does not help id lists.
_ID_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.enable.dictionary": False,
}
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers and the ``kind`` of link to build between their tokens."""

    a: Vocabulary
    b: Vocabulary
    kind: LinkKind

    @classmethod
    def load(
        cls, spark: SparkSession, a_path: str, b_path: str, kind: LinkKind = "overlap"
    ) -> "TokenizerPair":
        """Load both tokenizer files, which only need to exist on the driver."""
        if kind not in get_args(LinkKind):
            raise ValueError(
                f"links go by {' or '.join(get_args(LinkKind))}, not by {kind!r}"
            )
        return cls(Vocabulary.load(spark, a_path), Vocabulary.load(spark, b_path), kind)


def build_token_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per token link, without a shuffle.

    Returns:
        ``doc_id``; ``a_place`` and ``b_place``, the zero-based token positions in the document;
        ``a_id``; ``b_id``; and ``shared``, the number of shared bytes or groups.
    """

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, alignment in _align_batches(tokenizers, batches):
            for links in alignment.links(tokenizers.kind):
                doc_indices = (
                    np.searchsorted(alignment.a.firsts, links.a, side="right") - 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_indices),
                        "a_place": links.a - alignment.a.firsts[doc_indices],
                        "b_place": links.b - alignment.b.firsts[doc_indices],
                        "a_id": alignment.a.ids[links.a].astype(np.int64),
                        "b_id": alignment.b.ids[links.b].astype(np.int64),
                        "shared": links.shared,
                    }
                )

    schema = (
        "doc_id long, a_place long, b_place long, a_id long, b_id long, shared long"
    )
    return prepare_texts(docs).mapInArrow(generate_links, schema)


def count_id_pairs(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the ``links`` count and ``is_best`` flag for each linked ``a_id``, ``b_id`` pair.

    A pair is best if no other pair with its B id has more links, so ties are all flagged. Links
    are pre-aggregated within each task, and a B id has at most one row per A id.
    """
    return _count_pairs(prepare_texts(docs), tokenizers)


def score_alignments(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    keep_of_groups: Callable[[Column], Column] = lambda groups: groups,
    common_pairs: int = MAX_COMMON_PAIRS,
) -> DataFrame:
    """Align every document and score its links by their corpus-wide frequency.

    Tokenization dominates the cost, so the ids are materialized and read twice: to count the id
    pairs and to look them up. Pairs with more than ``1 / common_pairs`` of all links are
    broadcast; there are always fewer than ``common_pairs`` of them. The remaining links are joined
    to their counts, and none of those pairs can be a hot key.

    Args:
        keep_of_groups: Transformation applied to the large ``groups`` column, such as a digest.

    Returns:
        Per row: ``doc_id``; token counts ``n_a`` and ``n_b``; ``n_groups``; ``n_links``;
        ``n_best``, the number of links whose pair ``is_best``; ``count_sum``, the sum of the
        corpus-wide counts of its links' pairs; and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``.
        All metrics are 0 or empty for a document with no tokens.
    """
    with temporary_tables(docs.sparkSession) as persist:
        schema = "doc_id long, a_ids binary, b_ids binary"
        ids_df = prepare_texts(docs).mapInArrow(
            partial(_tokenize_batches, tokenizers), schema
        )
        ids_df = materialize(ids_df, "ids", _ID_PARQUET_OPTIONS)
        counts_df = persist(_count_pairs(ids_df, tokenizers), "id_pairs")
        threshold = (counts_df.agg(F.sum("links")).first()[0] or 0) // common_pairs + 1
        aligned_df = _with_common_scores(
            ids_df, tokenizers, counts_df.filter(col("links") >= threshold)
        )
        derived_cols = {
            "groups": keep_of_groups(col("groups")),
            "row": monotonically_increasing_id(),
        }
        aligned_df = persist(aligned_df.withColumns(derived_cols), "alignments")

    rare_scores_df = (
        aligned_df.select("row", explode("rare_pairs").alias("pair"))
        .select("row", *_unpack_id_pair(col("pair")))
        .join(
            counts_df.filter(col("links") < threshold).hint("shuffle_hash"),
            ["a_id", "b_id"],
        )
        .groupBy("row")
        .agg(
            count_if("is_best").alias("rare_n_best"),
            F.sum("links").alias("rare_count_sum"),
        )
    )
    scores = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in _SCORE_COLUMNS
    ]
    return aligned_df.join(rare_scores_df, "row", "left").select(
        "doc_id", *_SIZE_COLUMNS, *scores, "groups"
    )


def _count_pairs(df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, alignment in _align_batches(tokenizers, batches):
            pairs = map(alignment.id_pairs, alignment.links(tokenizers.kind))
            pair_counts = pa.chunked_array(list(pairs), pa.int64()).value_counts()
            yield pa.record_batch(pair_counts.flatten(), names=["pair", "links"])

    partial_counts_df = df.mapInArrow(count_batches, "pair long, links long")
    totals_df = partial_counts_df.groupBy(*_unpack_id_pair(col("pair"))).agg(
        F.sum("links").alias("links")
    )
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return totals_df.withColumn("is_best", col("links") == max_links)


def _with_common_scores(
    ids_df: DataFrame, tokenizers: TokenizerPair, common_df: DataFrame
) -> DataFrame:
    """Score documents on the pairs in ``common_df`` and list all other links in ``rare_pairs``."""
    packed_pair = (shiftleft("a_id", 32) + col("b_id")).alias("pair")
    table = common_df.select(packed_pair, "links", "is_best").toArrow().sort_by("pair")
    # Append a sentinel greater than any pair so that binary search always returns a valid index.
    sentinel = (np.iinfo(np.int64).max, 0, False)
    lookup = ids_df.sparkSession.sparkContext.broadcast(
        [
            np.append(column.to_numpy(), value)
            for column, value in zip(table.columns, sentinel)
        ]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, alignment in _align_batches(tokenizers, batches):
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_a": np.diff(alignment.a.firsts),
                    "n_b": np.diff(alignment.b.firsts),
                    "n_groups": np.diff(alignment.a.groups[alignment.a.firsts]).astype(
                        np.int64
                    ),
                    **_sum_links(alignment, tokenizers.kind, *lookup.value),
                    "groups": _get_aligner(tokenizers.a, tokenizers.b).describe(
                        alignment
                    ),
                }
            )

    numeric_fields = ", ".join(
        f"{name} long" for name in ("doc_id", *_SIZE_COLUMNS, *_SCORE_COLUMNS)
    )
    return ids_df.mapInArrow(
        score_batches, f"{numeric_fields}, rare_pairs array<long>, groups string"
    )


def _sum_links(
    alignment: Alignment,
    kind: LinkKind,
    common_keys: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    sums = np.zeros((4, len(alignment.a.firsts) - 1), np.int64)
    rare_pairs = [np.zeros(0, np.int64)]
    for links in alignment.links(kind):
        pairs = alignment.id_pairs(links)
        encoded = pa.array(pairs).dictionary_encode()
        indices = np.searchsorted(common_keys, encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        is_common = common_keys[indices] == pairs
        doc_offsets = np.searchsorted(links.a, alignment.a.firsts)
        terms = (
            is_common,
            ~is_common,
            is_best[indices] & is_common,
            counts[indices] * is_common,
        )
        sums += [np.diff(lengths_to_offsets(term)[doc_offsets]) for term in terms]
        rare_pairs.append(pairs[~is_common])

    n_common, n_rare, n_best, count_sum = sums
    return {
        "n_links": n_common + n_rare,
        "n_best": n_best,
        "count_sum": count_sum,
        "rare_pairs": pa.ListArray.from_arrays(
            lengths_to_offsets(n_rare), np.concatenate(rare_pairs)
        ),
    }


def _tokenize_batches(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with both tokenizers' ids, passing already tokenized batches through."""
    for batch in batches:
        aligner = _get_aligner(tokenizers.a, tokenizers.b)
        if "text" not in batch.schema.names:
            aligner.release_encoders()
            yield batch
            continue
        for chunk in slices_by_bytes(batch, "text", _SLICE_BYTES):
            id_arrays = aligner.tokenize(chunk["text"])
            yield pa.record_batch(
                [chunk["doc_id"], *id_arrays], names=["doc_id", *_ID_COLUMNS]
            )


def _align_batches(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, Alignment]]:
    for batch in _tokenize_batches(tokenizers, batches):
        for chunk in slices_by_bytes(batch, _ID_COLUMNS[0], _SLICE_BYTES // 2):
            id_arrays = [chunk[name] for name in _ID_COLUMNS]
            yield chunk["doc_id"], _get_aligner(tokenizers.a, tokenizers.b).align_ids(
                id_arrays
            )


def _unpack_id_pair(pair: Column) -> tuple[Column, Column]:
    return shiftright(pair, 32).alias("a_id"), pair.bitwiseAND(0xFFFFFFFF).alias("b_id")


@lru_cache(maxsize=1)
def _get_aligner(a: Vocabulary, b: Vocabulary) -> Aligner:
    return Aligner(a.definition.value, b.definition.value)
