"""Tests that prefix doubling finds the same duplicate windows as brute-force counting."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crewledger.llm import substring_dedup
from crewledger.llm.documents import collapse_duplicate_rows
from crewledger.llm.name_lists import delta_decode_lists, delta_encode_lists
from crewledger.llm.substring_dedup import remove_duplicate_substrings
from tests.building import collect_rows
from tests.comparing import physical_plan
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose


def reference_substring_dedup(rows, window_size: int) -> Counter:
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    window_counts = Counter(
        words[i : i + window_size]
        for _, words in tokenized
        for i in range(len(words) - window_size + 1)
    )
    result = Counter()
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if window_counts[words[i : i + window_size]] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        cleaned_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), cleaned_text.decode()] += 1
    return result


def collect_results(cleaned_df) -> Counter:
    return Counter(map(tuple, cleaned_df.drop("spans").collect()))


def test_delta_encoded_lists_round_trip():
    names = np.array([5, 5, 2**64 - 1, 0, 2**63, 7], np.uint64)
    decoded, lengths = delta_decode_lists(
        pa.table(delta_encode_lists(names, np.array([0, 3, 5])))
    )
    assert decoded.tolist() == names.tolist() and lengths.tolist() == [3, 2, 1]


@pytest.mark.parametrize("size", [1, 12, 13])
def test_matches_reference_on_random_texts_with_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    cleaned_df = remove_duplicate_substrings(
        make_corpus(spark, rows), size, chunk_bytes=200
    )
    assert collect_results(cleaned_df) == reference_substring_dedup(rows, size)


@pytest.mark.parametrize("spare_bits", [3, -8])
def test_matches_reference_on_edge_cases_and_frequent_passage(
    spark, monkeypatch, spare_bits
):
    monkeypatch.setattr(substring_dedup, "_SPARE_BITS", spare_bits)
    passage = generate_prose(0, 60).split()
    rows = [
        (n, f"{generate_prose(n, n)} {' '.join(passage[n % 30 :])}\nend{n}")
        for n in range(1, 80)
    ]
    rows += [
        *make_edge_case_rows(),
        (90, "echo " * 36),
        (91, "solo " * 35),
        (92, generate_prose(92, 30_000)),
    ]
    rows += [
        (100 + n, f"{generate_prose(100 + n, n)} between {generate_prose(100 + n, n)}")
        for n in (34, 35)
    ]
    assert collect_results(
        remove_duplicate_substrings(make_corpus(spark, rows))
    ) == reference_substring_dedup(rows, 35)


def test_buckets_disambiguate_window_hash_collisions(spark, monkeypatch):
    # With 10-bit window hashes (names), about five pairs of these distinct windows collide.
    monkeypatch.setattr(substring_dedup, "_NAME_BITS", 10)
    rows = [(n, f"first{n} second{n} third{n}") for n in range(100)]
    rows += [(100, "said it twice"), (101, "said it twice")]
    cleaned_df = remove_duplicate_substrings(make_corpus(spark, rows), 3, chunk_bytes=2)
    assert collect_results(cleaned_df) == reference_substring_dedup(rows, 3)


@pytest.mark.parametrize("fan_out", [4, 8])
def test_results_are_independent_of_fan_out(spark, fan_out):
    rng = random.Random(fan_out)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(60)]
    cleaned_df = remove_duplicate_substrings(
        make_corpus(spark, rows), 12, chunk_bytes=100, fan_out=fan_out
    )
    assert collect_results(cleaned_df) == reference_substring_dedup(rows, 12)


def test_million_duplicate_rows_collapse_to_two_for_processing(spark):
    duplicates_df = spark.range(1_000_000).selectExpr(
        "7 AS doc_id", "'said once more' AS text"
    )
    unique_df = make_corpus(spark, [(7, "said once only"), (None, None)])
    docs = duplicates_df.union(unique_df.select("doc_id", "text"))
    assert collect_rows(collapse_duplicate_rows(docs), "rows") == [
        (1,),
        (1,),
        (999_999,),
        (1,),
    ]
    counts_df = remove_duplicate_substrings(docs, 2).groupBy("doc_id", "text").count()
    assert collect_rows(counts_df) == [
        (None, "", 1),
        (7, "", 1_000_000),
        (7, "only", 1),
    ]


def test_reports_spans_and_shuffles_text_once(spark):
    passage = generate_prose(1, 40)
    cleaned_df = remove_duplicate_substrings(
        make_corpus(spark, [(1, f"a b {passage} c {passage}"), (2, "a b c")])
    )
    rows = sorted(cleaned_df.collect())
    assert [row.spans for row in rows] == [[(2, 42), (43, 83)], []]
    assert [row.text for row in rows] == ["a b c"] * 2
    assert physical_plan(cleaned_df).count("ReusedExchange") == 3


def test_empty_corpus_returns_no_rows_and_zero_window_size_is_rejected(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        remove_duplicate_substrings(make_corpus(spark, []), 0)
