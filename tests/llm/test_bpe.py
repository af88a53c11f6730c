"""Test that streaming BPE matches the reference tokenizer however the input is chunked."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from crewledger.llm import transducers
from crewledger.llm.bpe import decode_documents, encode_documents, round_trip
from crewledger.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from crewledger.llm.merge_list import MergeList, compute_lookahead_bound
from crewledger.llm.transducers import PieceCodec, StreamDecoder, StreamEncoder
from tests.building import make_df, collect_rows
from tests.comparing import physical_plan
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    tokenizer_file,
    unpack_token_ids,
)

TEXT_FRAGMENTS = [
    *"aslrev'.1 \n\t\u00a0\u0085\u3000\u180e\u0301é日²😀\x1c\U000323b0",
    *[
        "<|endoftext|>",
        "<|end",
        "'re",
        "'ll",
        "  ",
        " " * 70,
        "\n" * 70,
        "the" * 30,
        "'" * 70,
    ],
]


@pytest.fixture(scope="module")
def codec() -> PieceCodec:
    return PieceCodec(MergeList(Path(tokenizer_file(BYTE_TOKENIZER)).read_bytes()))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


def encode_in_chunks(codec: PieceCodec, text: str, chunk_size: int) -> list[int]:
    encoder = StreamEncoder(codec)
    chunks = [
        encoder.feed(text[start : start + chunk_size])
        for start in range(0, len(text), chunk_size)
    ]
    return unpack_token_ids(b"".join(chunks) + encoder.feed("", final=True))


def make_bpe_tokenizer(merges: list[tuple[str, str]]) -> Tokenizer:
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    bpe = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    bpe.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return bpe


def test_chunked_encoding_matches_tokenizer(codec, tokenizer):
    @settings(max_examples=1500)
    @given(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        st.integers(1, 40),
    )
    def check(text, chunk_size):
        assert (
            encode_in_chunks(codec, text, chunk_size)
            == tokenizer.encode(text, add_special_tokens=False).ids
        )

    check()


@pytest.mark.parametrize(
    "letters", ["a", "etaoin", "0123", "-=_", "日本語", "ÃÂ", " ", "\n "]
)
def test_long_piece_is_streamed_with_bounded_buffering(codec, tokenizer, letters):
    text = "".join(random.Random(1).choices(letters, k=6000))
    encoder, ids = StreamEncoder(codec), []
    for stop in range(100, len(text) + 1, 100):
        ids += unpack_token_ids(encoder.feed(text[stop - 100 : stop]))
        emitted_bytes = sum(len(codec.merges.token_bytes[token]) for token in ids)
        assert len(text[:stop].encode()) - emitted_bytes < 700
    assert (
        ids + unpack_token_ids(encoder.feed("", final=True))
        == tokenizer.encode(text).ids
    )


@pytest.mark.parametrize("unit", ["a", "-=", "0123456", "日本語"])
def test_repeating_piece_reuses_cached_window_merges(
    codec, tokenizer, monkeypatch, unit
):
    calls, merge = [], codec.merges.merge
    monkeypatch.setattr(
        codec.merges, "merge", lambda data: calls.append(data) or merge(data)
    )
    text = unit * (100_000 // len(unit))
    assert encode_in_chunks(codec, text, 8_000) == tokenizer.encode(text).ids
    assert len(calls) < 20


@pytest.mark.parametrize(
    "letters", ["a", "ab", "ACGT", "etaoinshr", "01", "-=", "日本語"]
)
def test_merge_matches_tokenizer_for_any_piece_length(codec, tokenizer, letters):
    rng = random.Random(2)
    for size in [*range(120), 5_000]:
        piece = "".join(rng.choices(letters, k=size))
        assert codec.merges.merge(piece.encode()) == tokenizer.encode(piece).ids


def test_lookahead_bound_covers_full_merge_chain():
    merges = [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert make_bpe_tokenizer(merges).encode("abcde").tokens == ["a", "bc", "de"]
    assert make_bpe_tokenizer(merges).encode("abcdef").tokens == ["ab", "cd", "ef"]
    assert compute_lookahead_bound(merges) == 5
    assert compute_lookahead_bound(merges[::-1]) == 1


@pytest.mark.parametrize("seed", range(12))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 4:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    bpe = make_bpe_tokenizer(merges)
    lookahead = compute_lookahead_bound(merges)
    for text in map("".join, product("ab", repeat=11)):
        full_ids = bpe.encode(text).ids
        for prefix_length in range(lookahead, len(text)):
            prefix = bpe.encode(text[:prefix_length])
            stable_count = sum(
                stop <= prefix_length - lookahead for _, stop in prefix.offsets
            )
            assert prefix.ids[:stable_count] == full_ids[:stable_count]

    text = "".join(rng.choices("ab", k=3000))
    assert (
        encode_in_chunks(PieceCodec(MergeList(bpe.to_str().encode())), text, 7)
        == bpe.encode(text).ids
    )


def test_streaming_decoding_matches_tokenizer(codec, tokenizer):
    @settings(max_examples=500)
    @given(
        st.lists(
            st.integers(90, 260) | st.integers(50_250, 50_260) | st.integers(0, 50_000)
        )
    )
    def check(ids):
        decoder = StreamDecoder(codec.merges)
        text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
            [], final=True
        )
        assert text == tokenizer.decode(ids, skip_special_tokens=False)

    check()


def test_documents_round_trip_without_shuffle(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_prose(1, 60_000)),
        (2, "y" * 100_000),
        (3, "語" * 2**13),
    ]
    path = tokenizer_file(BYTE_TOKENIZER)
    decoded = decode_documents(encode_documents(make_corpus(spark, rows), path), path)
    ids_by_doc = reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, tuple(ids), text or "")
        for (doc_id, text), ids in zip(rows, ids_by_doc)
    ]
    actual = [
        (row.doc_id, tuple(unpack_token_ids(row.ids)), row.text)
        for row in decoded.collect()
    ]
    assert Counter(actual) == Counter(expected)
    assert "Exchange" not in physical_plan(decoded)
    assert collect_rows(round_trip(make_corpus(spark, rows), path)) == collect_rows(
        decoded
    )


def test_cache_eviction_bounds_memory_without_changing_output(
    codec, tokenizer, monkeypatch
):
    monkeypatch.setattr(transducers, "REMEMBERED_PIECES", 50)
    small_cache_codec = PieceCodec(codec.merges)
    text = generate_prose(1, 3000)
    assert encode_in_chunks(small_cache_codec, text, 500) == tokenizer.encode(text).ids
    assert len(small_cache_codec) <= 50


def test_decoding_handles_null_ids_truncated_ids_and_empty_corpus(spark, tokenizer):
    path = tokenizer_file(BYTE_TOKENIZER)
    truncated = np.array(tokenizer.encode("a😀").ids[:-1], "<u4").tobytes()
    df = make_df(
        spark,
        [(1, None, "x"), (2, truncated, "x")],
        "doc_id int, ids binary, text string",
    )
    assert collect_rows(decode_documents(df, path), "text") == [("",), ("a\ufffd",)]
    assert (
        decode_documents(encode_documents(make_corpus(spark, []), path), path).collect()
        == []
    )


def test_rejects_non_streamable_vocabularies(spark):
    with pytest.raises(ValueError, match="not plain byte-level"):
        encode_documents(make_corpus(spark, []), tokenizer_file(WORD_TOKENIZER))
    with pytest.raises(ValueError, match="out of order"):
        compute_lookahead_bound([("ab", "c"), ("a", "b")])
