"""Tests that batching, splitting and caching yield the same tokens as encoding the full text."""

import base64
import json
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from crewledger.llm import encoding, windows
from crewledger.llm.encoding import Encoder
from crewledger.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from crewledger.llm.token_counts import count_tokens
from tests.comparing import physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    tokenizer_file,
)

TOKENIZERS = [WORD_TOKENIZER, BYTE_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    *"as'.,1 \n\t\u00a0\u0085\u2028\u3000\u180e\u0301é日Σ\x1c",
    "<|endoftext|>",
    "  ",
]


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    ids, sizes = encoder.encode(sliced, end_id=7)
    assert ids.tolist() == [
        token for token_ids in expected for token in [*token_ids, 7]
    ]
    assert (
        (sizes - 1).tolist()
        == encoder.count(sliced).tolist()
        == list(map(len, expected))
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@pytest.mark.parametrize("batch_bytes", [3, 4096])
def test_encoder_matches_tokenizer_on_whitespace_and_special_characters(
    monkeypatch, name, batch_bytes
):
    monkeypatch.setattr(encoding, "BATCH_BYTES", batch_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer)

    @settings(max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    def check(texts):
        assert_same_ids(encoder, tokenizer, texts)

    check()


def test_cache_eviction_and_slot_collisions_preserve_token_ids(monkeypatch):
    for name, value in {
        "BATCH_BYTES": 500,
        "REMEMBERED_BYTES": 2000,
        "_SLOTS": 16,
    }.items():
        monkeypatch.setattr(encoding, name, value)
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    assert_same_ids(
        Encoder(tokenizer),
        tokenizer,
        [generate_prose(1, 2000), "x" * 3000, generate_prose(2, 300)],
    )


def test_encoder_falls_back_to_full_text_when_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        Encoder(tokenizer), tokenizer, [text or "" for text in EDGE_CASE_TEXTS]
    )


def generate_unspaced_texts(size: int) -> list[str]:
    """Generate synthetic Chinese, base64, minified JSON and runs of about ``size`` characters each."""
    rng = random.Random(1)
    cjk_chars = [*map(chr, range(0x4E00, 0x4E14)), "。"]
    records = [{"id": rng.random(), "tags": ["a", "it's"]} for _ in range(size // 40)]
    return [
        "".join(rng.choices(cjk_chars, k=size)),
        base64.b64encode(rng.randbytes(size)).decode(),
        json.dumps(records, separators=(",", ":")),
        "".join(rng.choices("etaoin", k=size)),
        "".join(
            rng.choices(
                [
                    fragment
                    for fragment in EDGE_CASE_FRAGMENTS
                    if fragment.strip(" \n\t.,")
                ],
                k=size,
            )
        ),
        *(f"x{char * size}y" for char in "a=7 \n"),
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_unspaced_text_is_tokenized_in_bounded_windows(monkeypatch, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    input_sizes = []
    encoder = Encoder(tokenizer)
    original_encode = encoder._encoded

    def encode_spy(lines, **kwargs):
        input_sizes.append(sum(map(len, lines)))
        return original_encode(lines, **kwargs)

    monkeypatch.setattr(encoder, "_encoded", encode_spy)
    assert_same_ids(
        encoder,
        tokenizer,
        ["short words", *generate_unspaced_texts(150_000), "and more"],
    )
    assert max(input_sizes) == windows.WINDOW_CHARS + windows.OVERLAP_CHARS


@pytest.mark.parametrize("name", TOKENIZERS)
def test_many_window_boundaries_and_failed_merges_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(windows, "WINDOW_CHARS", 301)
    monkeypatch.setattr(windows, "OVERLAP_CHARS", 270)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for text in [
        *generate_unspaced_texts(10_000),
        "e" + "\u0316" * 2000 + "\u0301" + "abc" * 900,
    ]:
        assert windows.encode_in_windows(text, encode).tolist() == encode(text)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference_without_shuffle(spark, name):
    rows = [*make_edge_case_rows(), (1, generate_prose(1, 60_000)), (2, "y" * 20_000)]
    counts_df = count_tokens(make_corpus(spark, rows), tokenizer_file(name))
    ids_per_doc = reference_token_ids(name, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, ids_per_doc)
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_empty_corpus_returns_no_counts(spark):
    assert (
        count_tokens(make_corpus(spark, []), tokenizer_file(WORD_TOKENIZER)).collect()
        == []
    )
