"""Test token alignment against a brute-force pairwise comparison of token byte ranges."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crewledger.llm import jobs, sparse, token_pairs
from crewledger.llm.alignment import (
    TokenizerPair,
    count_id_pairs,
    score_alignments,
    build_token_links,
)
from crewledger.llm.piece_encoding import PieceEncoder
from crewledger.sources.tables import read_table
from tests.building import collect_rows
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    generate_prose,
    tokenizer_file,
)

TOKENIZER_NAMES = (jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER)
ROWS = [
    *make_edge_case_rows(),
    *((seed, generate_prose(seed, 80)) for seed in range(20)),
    (30, "the model's own ▁ mark"),
    (31, "<s> <unk> <0x41> </s>"),
    (32, "=" * 300 + "a" * 301),
]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = map(tokenizer_file, TOKENIZER_NAMES)
    tokenizer = Tokenizer.from_file(a_path)
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_file=b_path)


def reference_groups(text: str | None) -> list[list[list[tuple]]]:
    """Return each token's (position, id, start byte, end byte), by group and then tokenizer."""
    if not text or "▁" in text:
        return []
    tokenizer, model = libraries()
    a = tokenizer.encode(f" {text}", add_special_tokens=False)
    b = model.encode(text)
    pieces = (
        "x" if model.is_byte(token_id) else model.id_to_piece(token_id)
        for token_id in b
    )
    b_sizes = (len(piece.replace("▁", " ").encode()) for piece in pieces)
    offsets = [
        list(accumulate(sizes, initial=0)) for sizes in (map(len, a.tokens), b_sizes)
    ]
    boundaries = set(offsets[0]) & set(offsets[1])
    groups = [[[], []] for _ in range(len(boundaries) - 1)]
    for side, ids in enumerate([a.ids, b]):
        group_index = 0
        for position, (start, stop) in enumerate(pairwise(offsets[side])):
            groups[group_index][side].append((position, ids[position], start, stop))
            group_index += stop in boundaries
    return groups


def reference_links(text: str | None, kind: str) -> list[tuple]:
    pairs = [pair for group in reference_groups(text) for pair in product(*group)]
    overlaps = [
        1 if kind == "group" else min(a[3], b[3]) - max(a[2], b[2]) for a, b in pairs
    ]
    return [
        (a[0], b[0], a[1], b[1], size)
        for (a, b), size in zip(pairs, overlaps)
        if size > 0
    ]


def reference_scores(rows: list[tuple], kind: str) -> list[tuple]:
    pairs_by_doc = [
        [link[2:4] for link in reference_links(text, kind)] for _, text in rows
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    scores = []
    for (doc_id, text), pairs in zip(rows, pairs_by_doc):
        groups = reference_groups(text)
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        best_link_count = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
        sides = (
            [",".join(str(token[1]) for token in side) for side in group]
            for group in groups
        )
        serialized = ";".join(map("|".join, sides))
        count_sum = sum(map(counts.get, pairs))
        scores.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(pairs),
                best_link_count,
                count_sum,
                serialized,
            )
        )
    return scores


def load_tokenizer_pair(spark, kind: str = "overlap") -> TokenizerPair:
    return TokenizerPair.load(spark, *map(tokenizer_file, TOKENIZER_NAMES), kind)


@pytest.mark.parametrize("seed", range(5))
def test_sparse_product_matches_dense_product(monkeypatch, seed):
    monkeypatch.setattr(sparse, "STEP_ADDITIONS", 16)

    def to_csr(matrix: np.ndarray) -> sparse.Incidence:
        indptr = np.append(0, matrix.sum(axis=1).cumsum())
        return sparse.Incidence(indptr, matrix.nonzero()[1], matrix.shape[1])

    a, b = (
        np.random.default_rng([seed, n]).binomial(1, seed / 9, (n, 9)) for n in (14, 11)
    )
    actual = np.zeros((14, 11), int)
    for rows, columns, values in to_csr(a).times(to_csr(b).transposed()):
        assert values.all()
        actual[rows, columns] = values
    assert (actual == a @ b.T).all()


def test_piece_encoder_matches_sentencepiece_on_unsplit_text():
    encoder = PieceEncoder(Path(tokenizer_file(jobs.PIECE_TOKENIZER)).read_bytes())
    fragments = [*"the.,'1 \n\r\t\x00 ▁éя日😀-", "  ", "<s>", "ing", "ско"]

    def assert_matches_reference(texts: list[str]) -> None:
        ids, counts = encoder.ids(pa.array([f" {text}" for text in texts], pa.string()))
        expected = libraries()[1].encode(texts)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    texts = st.lists(st.sampled_from(fragments), min_size=1, max_size=30).map("".join)
    settings(max_examples=300)(
        given(st.lists(texts, min_size=1, max_size=4))(assert_matches_reference)
    )()
    letters = "".join(random.Random(1).choices("etan", k=200_000))
    assert_matches_reference(["a" * 200_001, letters, " " * 150_000])


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_links_are_independent_of_block_boundaries(monkeypatch, kind):
    monkeypatch.setattr(token_pairs, "BLOCK_TOKENS", 3)
    text = f"{generate_prose(1, 100)} 日本語😀 {'a' * 99}"
    aligner = token_pairs.Aligner(
        *(Path(tokenizer_file(name)).read_bytes() for name in TOKENIZER_NAMES)
    )
    actual = [
        link
        for links in aligner.align(pa.array([text])).links(kind)
        for link in zip(*links)
    ]
    assert actual == [
        (a, b, overlap) for a, b, _, _, overlap in reference_links(text, kind)
    ]


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_links_and_pair_counts_match_brute_force(spark, kind):
    docs = make_corpus(spark, ROWS)
    pair = load_tokenizer_pair(spark, kind)
    expected = [
        (doc_id, *link) for doc_id, text in ROWS for link in reference_links(text, kind)
    ]
    assert Counter(map(tuple, build_token_links(docs, pair).collect())) == Counter(
        expected
    )
    counts = {
        (row.a_id, row.b_id): row.links for row in count_id_pairs(docs, pair).collect()
    }
    assert counts == Counter(link[3:5] for link in expected)


@pytest.mark.parametrize(
    ("kind", "common_pairs"),
    [("overlap", 1), ("overlap", 500), ("overlap", 2**21), ("group", 500)],
)
def test_scores_match_brute_force_for_any_broadcast_size(spark, kind, common_pairs):
    docs = make_corpus(spark, ROWS)
    pair = load_tokenizer_pair(spark, kind)
    scored = score_alignments(docs, pair, common_pairs=common_pairs)
    assert Counter(map(tuple, scored.collect())) == Counter(
        reference_scores(ROWS, kind)
    )


def test_scoring_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_corpus(spark, ROWS).select("doc_id", "text")
    scored = score_alignments(
        docs.mapInArrow(count_rows, docs.schema), load_tokenizer_pair(spark)
    )
    assert scored.count() == rows_read.value == len(ROWS)


def test_scoring_handles_long_text_and_empty_corpus(spark):
    rows = [(1, generate_prose(1, 200_000))]
    scored = score_alignments(make_corpus(spark, rows), load_tokenizer_pair(spark))
    assert collect_rows(scored) == reference_scores(rows, "overlap")
    assert (
        score_alignments(make_corpus(spark, []), load_tokenizer_pair(spark)).collect()
        == []
    )


def test_alignment_report_hashes_groups_of_sample_documents(spark, small_data):
    rows = collect_rows(read_table(spark, small_data, "documents"), "doc_id", "text")
    assert collect_rows(jobs.tokenizer_alignment(spark, small_data)) == [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_scores(rows, "overlap")
    ]
