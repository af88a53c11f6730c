"""Tests that dominance reduction preserves optimality and packing keeps each token exactly once."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewledger.llm.bin_plan import (
    best_fit_decreasing,
    plan_sequences,
    reduce_by_dominance,
)
from crewledger.llm.jobs import WORD_TOKENIZER
from crewledger.llm.packing import assemble_sequences, chunk_documents, pack
from tests.building import make_df, collect_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    tokenizer_file,
    unpack_token_ids,
)

CAPACITY = 30
lengths_lists = st.lists(st.integers(1, CAPACITY), max_size=40)


def length_histogram(lengths, capacity=CAPACITY):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


@cache
def fewest_sequences(lengths: tuple, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    *remaining, length = lengths
    candidates = [
        (*loads[:i], load + length, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    feasible = (
        tuple(sorted(candidate))
        for candidate in candidates
        if max(candidate) <= CAPACITY
    )
    return min(fewest_sequences(tuple(remaining), candidate) for candidate in feasible)


def expand_runs(runs) -> dict:
    sequences = defaultdict(list)
    for run in runs:
        for sequence_id in range(
            run.first_sequence, run.first_sequence + run.sequences
        ):
            assert run.offset == sum(sequences[sequence_id])
            sequences[sequence_id] += [run.length] * run.each
    return sequences


@settings(max_examples=400)
@given(st.lists(st.integers(4, 22), max_size=10))
def test_dominance_reduction_preserves_optimal_sequence_count(lengths):
    counts = length_histogram(lengths)
    num_fixed = sum(copies for _, copies in reduce_by_dominance(counts))
    remaining = tuple(np.repeat(np.arange(len(counts)), counts).tolist())
    assert num_fixed + fewest_sequences(remaining) == fewest_sequences(
        tuple(sorted(lengths))
    )


def test_dominance_reduction_finds_singles_pairs_and_triples():
    counts = length_histogram(
        [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3], capacity=100
    )
    assert reduce_by_dominance(counts) == [((99,), 1), ((94, 6), 1)]
    assert reduce_by_dominance(length_histogram([16, 7, 6, 6, 5]))[0] == ((16, 7, 6), 1)


@settings(max_examples=200)
@given(lengths_lists)
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(sum, expand_runs(best_fit_decreasing(length_histogram(lengths))).values())
    ) == sorted(loads)


@settings(max_examples=200)
@given(lengths_lists)
def test_plan_assigns_all_pieces_within_capacity(lengths):
    sequences = expand_runs(plan_sequences(Counter(lengths), CAPACITY)).values()
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(sum(sequence) <= CAPACITY for sequence in sequences)


def test_plan_size_does_not_grow_with_piece_count():
    runs = plan_sequences({length: 10**10 // length for length in range(1, 513)}, 512)
    assert len(runs) < 5 * 512


def test_documents_round_trip_through_packed_sequences(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        *((n, generate_prose(n, n)) for n in range(60)),
        (77, generate_prose(77, 5000)),
    ]
    rows += [(78, "a " * 63), (79, "a " * 64)]
    packed_df = pack(
        chunk_documents(make_corpus(spark, rows), tokenizer_file(WORD_TOKENIZER), 64),
        64,
    )
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
    ):
        starts = range(0, len(ids) + 1, 64)
        expected.update(
            (doc_id, start // 64, start, *[*ids, 0][start : start + 64])
            for start in starts
        )
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    assert actual == expected
    total_tokens = sum(len(piece) - 3 for piece in expected.elements())
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.02 * total_tokens / 64


def test_pack_is_deterministic_and_preserves_extra_columns(spark):
    rows = [(n % 9 + 1, n, "old", "mine") for n in range(200)]
    pieces_df = make_df(
        spark, rows, "length long, number long, offset string, each string"
    )
    packed_df = pack(pieces_df, 10)
    assert packed_df.columns == ["length", "number", "each", "sequence_id", "offset"]
    assert collect_rows(packed_df) == collect_rows(pack(pieces_df.repartition(3), 10))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(make_df(spark, [(length,), (3,)], "length long"), 10)


def test_empty_corpus_returns_no_pieces(spark):
    assert (
        pack(
            chunk_documents(make_corpus(spark, []), tokenizer_file(WORD_TOKENIZER))
        ).collect()
        == []
    )
