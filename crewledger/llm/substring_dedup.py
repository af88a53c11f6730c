"""Exact substring deduplication by level-wise doubling of word windows.

A window can be a duplicate only if both of its halves are. The search therefore starts with short
windows and doubles the length only where both halves are duplicates, until it reaches the target
length or runs out of candidates. For 35 words the levels are 9, 18 and 35, where the two halves of
the last level overlap by one word.

Documents are shuffled once into chunks of bounded size, and every level reuses that shuffle. Each
chunk partitions its candidate hashes (``names``) into buckets, each bucket returns the hashes it
received more than once, and the chunk extends the matching windows. A chunk emits each hash at most
twice, so even a passage that occurs in a third of all documents does not become a hot key.

With very many chunks, each would have only a few hashes per bucket. The hashes are then aggregated
through relays: a relay merges one list from each of several chunks and forwards the result as if it
were a chunk itself. No sender has more than ``fan_out`` receivers, so lists stay long at any corpus
size.

Only the last level removes words, and 64-bit hashes would collide among trillions of windows. At
that level a secondary hash selects the first bucket, which increases the effective hash width.
"""

import math
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, xxhash64

from crewledger.llm.arrays import hash_pairs, is_in, lengths_to_offsets, run_starts
from crewledger.llm.documents import (
    ROW_BYTES,
    collapse_duplicate_rows,
    expand_duplicate_rows,
)
from crewledger.llm.name_lists import (
    LIST_SCHEMA,
    delta_decode_lists,
    delta_encode_lists,
)
from crewledger.llm.words import hash_words
from crewledger.llm.workers import ship_package

WINDOW_WORDS = 35
CHUNK_BYTES = 4 * 2**20

# At this fan-out, a default-sized chunk still has about 40 hashes per receiver.
FAN_OUT = 2**14

# Nearly all shorter windows are duplicated somewhere, so such a level would prune nothing.
_MIN_LEVEL_WORDS = 6

# Before the last level a false positive only costs extra work, so hashes are truncated to the bit
# length of the corpus size in bytes, plus this margin.
_SPARE_BITS = 3
_NAME_BITS = 64

_HASH_LISTS_SCHEMA = f"chunk long, bucket long, {LIST_SCHEMA}"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_SPANS_DDL = "array<struct<start: long, stop: long>>"
_RESULT_SCHEMA = f"doc_id long, n_words long, n_removed long, spans {_SPANS_DDL}, text string, rows long"


@dataclass(frozen=True)
class _WindowLevel:
    """A search level: windows of ``words`` words, keyed by the top ``bits`` of their hash."""

    words: int
    bits: int
    is_last: bool = False


def remove_duplicate_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including the first, both across and within rows. Texts shorter
    than the window lose no words, and null texts have no words. Rows with the same id and text
    count as duplicates of each other, but a heavily duplicated row is processed only twice.
    Windows are compared by hash: even at 100 TB, the false positive rate is about one in 10**10.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
        (zero-based, half-open word ranges) and ``text``, the remaining words joined by single
        spaces.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, not {window_words}")
    if fan_out < 2:
        raise ValueError(f"a sender needs at least two receivers, not {fan_out}")
    ship_package(docs.sparkSession)
    collapsed_df = collapse_duplicate_rows(docs, chunk_bytes).withColumn(
        "text", col("text").cast("binary")
    )
    total_bytes = collapsed_df.agg(F.sum(length("text") + ROW_BYTES)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(math.ceil(total_bytes / chunk_bytes), 2 * parallelism)
    num_hops = next(hops for hops in count(1) if fan_out**hops >= num_chunks)
    num_buckets = math.ceil(num_chunks ** (1 / num_hops))
    levels = _build_levels(
        window_words, min(total_bytes.bit_length() + _SPARE_BITS, _NAME_BITS)
    )

    chunked_df = collapsed_df.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text"), lit(num_chunks))
    )
    by_chunk = chunked_df.groupBy("chunk")
    duplicates_df = _find_duplicate_hashes(
        _hash_all_windows(by_chunk, levels[0], num_buckets), num_buckets, num_hops
    )
    for prev_level, level in pairwise(levels):
        candidates_df = _hash_extended_windows(
            by_chunk, duplicates_df, prev_level, level, num_buckets
        )
        duplicates_df = _find_duplicate_hashes(candidates_df, num_buckets, num_hops)

    def remove_spans(docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _cut(docs, duplicates, levels[-1])

    result_df = by_chunk.cogroup(duplicates_df.groupBy("chunk")).applyInArrow(
        remove_spans, _RESULT_SCHEMA
    )
    return expand_duplicate_rows(result_df).drop("repeat")


def _build_levels(window_words: int, truncated_bits: int) -> list[_WindowLevel]:
    levels = [_WindowLevel(window_words, _NAME_BITS, is_last=True)]
    while (half_words := math.ceil(levels[0].words / 2)) >= _MIN_LEVEL_WORDS:
        levels.insert(0, _WindowLevel(half_words, truncated_bits))
    return levels


def _hash_all_windows(
    by_chunk: GroupedData, level: _WindowLevel, num_buckets: int
) -> DataFrame:
    def hash_candidates(docs: pa.Table) -> pa.Table:
        chunk = _Chunk(docs)
        return _bucket_candidate_hashes(
            chunk, chunk.has_room(level.words), level, num_buckets
        )

    return by_chunk.applyInArrow(hash_candidates, _HASH_LISTS_SCHEMA)


def _hash_extended_windows(
    by_chunk: GroupedData,
    duplicates_df: DataFrame,
    prev_level: _WindowLevel,
    level: _WindowLevel,
    num_buckets: int,
) -> DataFrame:
    def hash_candidates(docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        if not len(duplicates):
            return duplicates
        chunk = _Chunk(docs)
        first_half_repeats = chunk.is_repeated(prev_level, duplicates)
        second_half_repeats = np.roll(
            first_half_repeats, prev_level.words - level.words
        )
        is_candidate = (
            first_half_repeats & second_half_repeats & chunk.has_room(level.words)
        )
        return _bucket_candidate_hashes(chunk, is_candidate, level, num_buckets)

    return by_chunk.cogroup(duplicates_df.groupBy("chunk")).applyInArrow(
        hash_candidates, _HASH_LISTS_SCHEMA
    )


def _find_duplicate_hashes(
    lists: DataFrame, num_buckets: int, num_hops: int
) -> DataFrame:
    """Filter each (chunk, bucket) list to the hashes that occur more than once in that bucket."""
    if num_hops == 1:
        return lists.groupBy("bucket").applyInArrow(
            _find_bucket_duplicates, _HASH_LISTS_SCHEMA
        )

    def merge_and_rebucket(
        key: tuple[pa.Scalar, ...], relay_lists: pa.Table
    ) -> pa.Table:
        relay, bucket = (part.as_py() for part in key)
        hashes = delta_decode_lists(relay_lists)[0]
        sub_buckets = _assign_buckets(
            hash_pairs(hashes, np.uint64(num_hops)), 64, num_buckets
        )
        order = np.lexsort((hashes, sub_buckets))
        return _build_hash_lists(
            relay, hashes[order], bucket * num_buckets + sub_buckets[order]
        )

    def filter_to_duplicates(relay_lists: pa.Table, duplicates: pa.Table) -> pa.Table:
        return _filter_hash_lists(
            relay_lists,
            *delta_decode_lists(relay_lists),
            delta_decode_lists(duplicates)[0],
        )

    by_relay = lists.withColumn("relay", expr(f"chunk div {num_buckets}")).groupBy(
        "relay", "bucket"
    )
    duplicates_df = _find_duplicate_hashes(
        by_relay.applyInArrow(merge_and_rebucket, _HASH_LISTS_SCHEMA),
        num_buckets,
        num_hops - 1,
    )
    routed_df = duplicates_df.withColumn("asked", expr(f"bucket div {num_buckets}"))
    return by_relay.cogroup(routed_df.groupBy("chunk", "asked")).applyInArrow(
        filter_to_duplicates, _HASH_LISTS_SCHEMA
    )


class _Chunk:
    """A chunk's documents as a flat array of word hashes. Windows are indexed by start position."""

    def __init__(self, docs: pa.Table):
        self.number = docs["chunk"][0].as_py()
        hashes, self.offsets = hash_words(docs["text"])
        self._hashes = {1: hashes}

    def has_room(self, window_words: int) -> np.ndarray:
        """Return a mask of the start positions whose window fits within its document."""
        doc_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.arange(window_words, window_words + len(doc_ends)) <= doc_ends

    def names(self, level: _WindowLevel) -> np.ndarray:
        """Return the truncated window hash at each position, valid only where the window fits."""
        return self._window_hashes(level.words) >> np.uint64(64 - level.bits)

    def second_hashes(self, window_words: int, starts: np.ndarray) -> np.ndarray:
        """Return an independent secondary hash for the windows beginning at ``starts``."""
        half_hashes = self._window_hashes(math.ceil(window_words / 2))
        return hash_pairs(~half_hashes[starts + window_words // 2], half_hashes[starts])

    def is_repeated(self, level: _WindowLevel, duplicates: pa.Table) -> np.ndarray:
        """Return a mask of the start positions whose window hash is in ``duplicates``."""
        return self.has_room(level.words) & is_in(
            self.names(level), delta_decode_lists(duplicates)[0]
        )

    def _window_hashes(self, window_words: int) -> np.ndarray:
        if window_words not in self._hashes:
            half_hashes = self._window_hashes(math.ceil(window_words / 2))
            self._hashes[window_words] = hash_pairs(
                half_hashes, np.roll(half_hashes, -(window_words // 2))
            )
        return self._hashes[window_words]


def _bucket_candidate_hashes(
    chunk: _Chunk, is_candidate: np.ndarray, level: _WindowLevel, num_buckets: int
) -> pa.Table:
    """Partition a chunk's candidate hashes into one list per bucket."""
    hashes = chunk.names(level)[is_candidate]
    if level.is_last:
        routing_hashes = chunk.second_hashes(level.words, np.flatnonzero(is_candidate))
        bucket = _assign_buckets(routing_hashes, 64, num_buckets)
        order = np.lexsort((hashes, bucket))
        hashes, bucket = hashes[order], bucket[order]
    else:
        hashes = np.sort(hashes)
        bucket = _assign_buckets(hashes, level.bits, num_buckets)
    return _build_hash_lists(chunk.number, hashes, bucket)


def _build_hash_lists(
    sender_id: int, names: np.ndarray, bucket: np.ndarray
) -> pa.Table:
    """Build one row per bucket from hashes that are already sorted within each bucket.

    At most two copies of each hash are kept, which is enough to detect a duplicate.
    """
    redundant_indices = np.flatnonzero(
        (names[2:] == names[:-2]) & (bucket[2:] == bucket[:-2])
    )
    names = np.delete(names, redundant_indices)
    bucket = np.delete(bucket, redundant_indices)
    starts = run_starts(bucket)
    sender_ids = np.full(len(starts), sender_id)
    return pa.table(
        {
            "chunk": sender_ids,
            "bucket": bucket[starts],
            **delta_encode_lists(names, starts),
        }
    )


def _assign_buckets(hashes: np.ndarray, bits: int, num_buckets: int) -> np.ndarray:
    return (hashes // np.uint64((2**bits - 1) // num_buckets + 1)).view(np.int64)


def _find_bucket_duplicates(lists: pa.Table) -> pa.Table:
    """Filter each chunk's list to the hashes that occur more than once in this bucket."""
    hashes, lengths = delta_decode_lists(lists)
    sorted_hashes = np.sort(hashes)
    return _filter_hash_lists(
        lists,
        hashes,
        lengths,
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
    )


def _filter_hash_lists(
    lists: pa.Table, names: np.ndarray, lengths: np.ndarray, hashes_to_keep: np.ndarray
) -> pa.Table:
    match_indices = np.flatnonzero(is_in(names, hashes_to_keep))
    row_indices = (
        np.searchsorted(lengths_to_offsets(lengths), match_indices, side="right") - 1
    )
    starts = run_starts(row_indices)
    keys = lists.select(["chunk", "bucket"]).take(row_indices[starts])
    return pa.table(
        {
            **dict(zip(keys.column_names, keys)),
            **delta_encode_lists(names[match_indices], starts),
        }
    )


def _cut(docs: pa.Table, duplicates: pa.Table, level: _WindowLevel) -> pa.Table:
    chunk = _Chunk(docs)
    cumulative_matches = np.cumsum(chunk.is_repeated(level, duplicates))
    is_covered = (
        cumulative_matches
        > np.pad(cumulative_matches, (level.words, 0))[: len(cumulative_matches)]
    )

    spans, deduped_texts = [], []
    for text, doc_mask in zip(docs["text"], np.split(is_covered, chunk.offsets[1:-1])):
        words = text.as_py().split()
        spans.append(_mask_to_spans(doc_mask) if doc_mask.any() else [])
        for start, stop in reversed(spans[-1]):
            del words[start:stop]
        deduped_texts.append(b" ".join(words))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(chunk.offsets),
            "n_removed": np.diff(lengths_to_offsets(is_covered)[chunk.offsets]),
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
            "rows": docs["rows"],
        }
    )


def _mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))
