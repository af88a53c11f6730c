"""Detect periodic runs: spans where a document repeats the same word sequence consecutively.

Such repetition is typical of spam, broken scrapers and text generated by language models.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.functions.columns import ColumnOrName
from crewledger.llm.arrays import hash_pairs, is_in, slices_by_bytes
from crewledger.llm.documents import prepare_texts
from crewledger.llm.suffix_automaton import find_maximal_repetitions
from crewledger.llm.words import hash_words
from crewledger.llm.workers import ship_package

_SLICE_BYTES = 2**20
_SPACED_WORD_PATTERN = re.compile(rb"\s*\S*")
_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a run: ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError(
                f"a run needs at least one word and two periods, unlike {self}"
            )

    def shortest(self, period: int) -> int:
        """Return the minimum length of a run with the given period."""
        return max(self.min_words, self.min_repeats * period)

    def phrase_words(self) -> int:
        """Return n such that each n-gram of a run occurs in it ``min_repeats - 1`` or more times."""
        periods = range(1, self.min_words + 1)
        return 1 + min(
            self.shortest(period) - (self.min_repeats - 1) * period
            for period in periods
        )


def find_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds(), keep_layout: bool = False
) -> DataFrame:
    """Find every periodic run of words and collapse each to its first period.

    A run is a maximal span with smallest period ``q`` that meets the thresholds in ``rule``. Runs
    may overlap and nest; a word is removed if it lies past the first period of any run containing
    it. No shuffle is needed. A run consists only of n-grams that repeat within the document, so
    only spans of such n-grams are passed to the suffix automaton for exact word comparison.

    A null or empty text has no words and no runs, and duplicate rows each produce a result. Texts
    of any length are searched in full, using memory proportional to the individual text.

    Args:
        keep_layout: Remove each dropped word and its leading whitespace from the original text.
            This preserves lines and indentation, and a text without runs is returned unchanged.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``runs`` (zero-based ``start``, ``length``
        and ``period`` in words, ordered by start and then period) and ``text`` (the remaining
        words, joined by single spaces by default).
    """
    ship_package(docs.sparkSession)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices_by_bytes(batch, "text", _SLICE_BYTES):
                yield _search(batch_slice, rule, keep_layout)

    return prepare_texts(docs).mapInArrow(
        search_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def most_repeated_run(runs: ColumnOrName = "runs") -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _search(
    docs: pa.RecordBatch, rule: RunThresholds, keep_layout: bool
) -> pa.RecordBatch:
    word_counts = []
    all_runs = []
    collapsed_texts = []
    for text, ranges in zip(
        docs["text"].cast(pa.binary()), _find_candidate_ranges(docs["text"], rule)
    ):
        words = text.as_py().split()
        runs = [
            (range_start + start, length, period)
            for range_start, range_stop in ranges
            for start, length, period in find_maximal_repetitions(
                words[range_start:range_stop]
            )
            if length >= rule.shortest(period)
        ]
        word_counts.append(len(words))
        all_runs.append(sorted(runs, key=lambda run: (run[0], run[2])))
        if keep_layout:
            collapsed_texts.append(_collapse_runs_in_text(text.as_py(), runs))
        else:
            collapsed_texts.append(b" ".join(_collapse_runs_in_words(words, runs)))
    text_array = pa.array(collapsed_texts, pa.binary()).view(pa.string())
    return pa.record_batch(
        [docs["doc_id"], word_counts, all_runs, text_array], schema=_RESULT_SCHEMA
    )


def _find_candidate_ranges(
    texts: pa.Array, rule: RunThresholds
) -> list[list[tuple[int, int]]]:
    """Return each text's word ranges whose n-grams all occur often enough to be part of a run.

    N-grams are counted by hash, so a collision can only widen a range.
    """
    word_hashes, offsets = hash_words(texts)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    ngram_size = rule.phrase_words()
    ngram_hashes = row_indices.astype(np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = hash_pairs(ngram_hashes, np.roll(word_hashes, -shift))

    sorted_hashes = np.sort(ngram_hashes)
    shifted = sorted_hashes[rule.min_repeats - 2 :]
    is_frequent = is_in(ngram_hashes, shifted[shifted == sorted_hashes[: len(shifted)]])
    is_frequent &= (
        np.arange(ngram_size, ngram_size + len(word_hashes)) <= offsets[1:][row_indices]
    )

    boundaries = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
    starts = boundaries[::2]
    stops = boundaries[1::2] + ngram_size - 1
    meets_min_length = stops - starts >= rule.shortest(1)
    ranges = [[] for _ in range(len(texts))]
    for start, stop in zip(
        starts[meets_min_length].tolist(), stops[meets_min_length].tolist()
    ):
        row_offset = int(offsets[row_indices[start]])
        ranges[row_indices[start]].append((start - row_offset, stop - row_offset))
    return ranges


def _collapse_runs_in_text(text: bytes, runs: Sequence[tuple[int, int, int]]) -> bytes:
    return (
        b"".join(_collapse_runs_in_words(_SPACED_WORD_PATTERN.findall(text), runs))
        if runs
        else text
    )


def _collapse_runs_in_words(
    words: list[bytes], runs: Sequence[tuple[int, int, int]]
) -> list[bytes]:
    collapsed, cursor = [], 0
    for drop_start, drop_stop in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        collapsed += words[cursor:drop_start]
        cursor = max(cursor, drop_stop)
    return collapsed + words[cursor:]
