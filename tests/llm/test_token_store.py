"""Tests that token ids round-trip through grammar-compressed shards for full and range reads."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from crewledger.llm.grammar import MIN_PAIR_FREQUENCY, compress
from crewledger.llm.jobs import BYTE_TOKENIZER
from crewledger.llm.token_store import TokenStore
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    tokenizer_file,
    unpack_token_ids,
)


@settings(max_examples=300)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 9), st.data())
def test_grammar_round_trips_and_replaces_all_frequent_pairs(
    pattern, num_repeats, data
):
    ids = np.array(pattern * num_repeats, np.uint32)
    grammar = compress(ids)
    assert grammar.expand().tolist() == ids.tolist()
    assert (
        max(Counter(pairwise(grammar.sequence.tolist())).values(), default=0)
        < MIN_PAIR_FREQUENCY
    )

    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_more_frequent_overlapping_pair_is_replaced_first():
    ids = [token for filler in range(10, 14) for token in (1, 2, 3, filler)] + [2, 3]
    grammar = compress(np.array(ids))
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, 14, 3),
    ]
    assert grammar.sequence.tolist() == [15, 10, 15, 11, 15, 12, 15, 13, 14]


@pytest.mark.parametrize("ids", [np.zeros(100_000), np.tile(np.arange(5_000), 20)])
def test_long_repeats_compress_to_short_sequence(ids):
    grammar = compress(ids)
    assert len(grammar.sequence) < 30
    assert np.array_equal(grammar.expand(), ids)


def test_large_token_ids_round_trip():
    ids = np.random.default_rng(1).choice([5, 2**24, 2**24 + 1], 100_000)
    assert np.array_equal(compress(ids).expand(), ids)


@pytest.fixture(scope="module")
def rows():
    return [
        *make_edge_case_rows(),
        *((-n, generate_prose(n % 7, 150)) for n in range(60)),
        (5, generate_prose(99, 20_000)),
    ]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("tokens") / "store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = make_corpus(spark, rows)
        return TokenStore(spark, store_dir).write(
            docs, tokenizer_file(BYTE_TOKENIZER), 0, 3000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_documents_are_stored_contiguously_in_doc_id_order(store, rows):
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)
    ids_per_doc = reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    expected = Counter((doc_id, *ids, 0) for (doc_id, _), ids in zip(rows, ids_per_doc))
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in stored_rows)
        == expected
    )
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in rows),
        key=lambda doc_id: (doc_id is not None, doc_id or 0),
    )
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    assert store.shards().count() > store.shards().select("part").distinct().count() > 1


def test_span_reads_across_shard_boundaries(store):
    all_token_ids = unpack_token_ids(
        b"".join(row.ids for row in store.documents().orderBy("start").collect())
    )
    span_rows = sorted(store.span(2_500, 9_001).collect())
    assert 1 < len(span_rows) < store.shards().count()
    assert (
        unpack_token_ids(b"".join(row.ids for row in span_rows))
        == all_token_ids[2_500:9_001]
    )


def test_empty_corpus_writes_empty_store_and_overwrite_is_rejected(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    assert (
        store.write(make_corpus(spark, []), tokenizer_file(BYTE_TOKENIZER))
        .documents()
        .count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(make_corpus(spark, []), tokenizer_file(BYTE_TOKENIZER))


def test_heavily_duplicated_row_does_not_skew_partitions(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(0, 8_000, 1, 16).selectExpr("7L AS doc_id", "'the same' AS text")
    store = TokenStore(spark, str(tmp_path / "ids [1]")).write(
        docs, tokenizer_file(BYTE_TOKENIZER)
    )
    partition_sizes = [
        size for _, size in store.shards().groupBy("part").sum("n_tokens").collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < sum(partition_sizes) / 2
    assert sorted(row.start for row in store.documents().collect()) == list(
        range(0, 24_000, 3)
    )
