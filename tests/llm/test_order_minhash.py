"""Test that Order MinHash matches its definition and detects edits that a bag of words misses."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id, when
from xxhash import xxh64_intdigest

from crewledger.llm.jobs import build_revision_report
from crewledger.llm.order_minhash import OrderMinHash
from crewledger.llm.successors import with_next_document
from tests.building import make_df, collect_rows
from tests.comparing import physical_plan
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose


def chained_hash(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64`` over multiple values."""
    state = 42
    for part in parts:
        state = xxh64_intdigest(part, state)
    return state


def reference_fingerprint(text: str | None, minhash: OrderMinHash) -> str:
    words = (text or "").encode().split()
    occurrences = Counter()
    ranked = []
    for position in range(max(len(words) - minhash.kmer_words, 0) + 1):
        kmer = (
            chained_hash(*words[position : position + minhash.kmer_words]) >> 31
        ).to_bytes(8, "little")
        occurrences[kmer] += 1
        ranked.append(
            (
                chained_hash(kmer, occurrences[kmer].to_bytes(4, "little")) >> 31,
                position,
            )
        )

    fingerprint = ""
    for tuple_index in range(minhash.tuples):
        start = tuple_index * (2**33 // minhash.tuples)
        ring = (
            sorted(ranked, key=lambda kmer: (kmer[0] - start) % 2**33)
            * minhash.tuple_size
        )
        selected = sorted(ring[: minhash.tuple_size], key=lambda kmer: kmer[1])
        fingerprint += f"{chained_hash(*(rank.to_bytes(8, 'little') for rank, _ in selected)) >> 32:08x}"
    return fingerprint


def compute_similarities(
    spark, original: str, others: list[str], minhash=OrderMinHash()
) -> list[float]:
    pairs = make_df(
        spark, [(original, other) for other in others], "a string, b string"
    )
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    return [row[0] for row in pairs.select(similarity).collect()]


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(1, 3, 5), OrderMinHash(3, 1, 16)]
)
def test_fingerprints_match_reference(spark, method):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_prose(n, n)) for n in range(20)),
        (50, "again and " * 300),
    ]
    actual = (
        make_corpus(spark, rows).select("text", method.fingerprint("text")).collect()
    )
    assert [row[1] for row in actual] == [
        reference_fingerprint(row.text, method) for row in actual
    ]
    assert len(actual) == len(rows)


def test_similarity_decreases_with_more_edits(spark):
    words = generate_prose(1, 2000).split()
    edited = [
        " ".join(f"new{i}" if i % step == 1 else word for i, word in enumerate(words))
        for step in (1, 50, 10, 4)
    ]
    identical, few_edits, some_edits, many_edits, unrelated = compute_similarities(
        spark, edited[0], [*edited, generate_prose(2, 2000)]
    )
    assert 1 == identical > few_edits > some_edits > many_edits >= unrelated == 0


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{n}" for n in range(500)]
    shuffled = random.Random(1).sample(words, len(words))
    others = [" ".join(variant) for variant in (words[::-1], shuffled, words * 3)]
    reversed_score, shuffled_score, tripled_score = compute_similarities(
        spark, " ".join(words), others, OrderMinHash(1)
    )
    assert reversed_score == 0 and 0.3 < shuffled_score < 0.7 and tripled_score < 0.3


def test_character_kmers_tolerate_small_edits_in_text_without_spaces(spark):
    text = "".join(map(chr, range(0x4E00, 0x4F00)))
    edited = [f"{text[:100]}x{text[100:]}"]
    assert compute_similarities(spark, text, edited) == [0]
    assert (
        compute_similarities(spark, text, edited, OrderMinHash(4, word=r"\S"))[0] > 0.8
    )


def test_fingerprints_long_repetitive_text_without_python_udf_or_shuffle(spark):
    text = concat(repeat(lit("over and over "), 100_000), col("id").cast("string"))
    fingerprints = spark.range(1).select(OrderMinHash().fingerprint(text))
    assert len(fingerprints.first()[0]) == 512
    assert not any(
        node in physical_plan(fingerprints) for node in ("Python", "Exchange")
    )


def test_handles_empty_corpus_null_fingerprints_and_invalid_parameters(spark):
    minhash = OrderMinHash()
    assert make_corpus(spark, []).select(minhash.fingerprint("text")).collect() == []
    null_similarity = minhash.likeness(
        lit(None).cast("string"), minhash.fingerprint(lit("a"))
    )
    assert spark.range(1).select(null_similarity).first()[0] is None
    with pytest.raises(ValueError, match="at least 1"):
        OrderMinHash(tuples=0)


def test_successors_form_single_cycle_without_null_id_skew(spark):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, id, NULL) doc_id", "string(id) text"
    )
    paired = with_next_document(docs, {"task": spark_partition_id()}).collect()
    assert max(Counter(row.task for row in paired).values()) < 12_000

    def sort_key(row) -> tuple:
        return (
            row.doc_id is not None,
            row.doc_id,
            xxh64_intdigest(row.text.encode(), 42) ^ 2**63,
        )

    texts, next_texts = zip(
        *((row.text, row.next.text) for row in sorted(paired, key=sort_key))
    )
    assert len(texts) == 30_000 and next_texts == texts[1:] + texts[:1]


def test_report_compares_each_text_with_its_revision_and_successor(spark):
    rows = [
        (1, generate_prose(1, 200)),
        (2, generate_prose(1, 200)),
        (3, generate_prose(3, 200)),
    ]
    paired = OrderMinHash().neighbours(make_corpus(spark, rows))
    edited = when(col("doc_id") == 1, lit("other words")).otherwise(col("text"))
    report = build_revision_report(paired.withColumn("edited", edited))
    assert collect_rows(report, "near_edited", "near_next") == [(0, 1), (1, 0), (1, 0)]
    assert OrderMinHash().neighbours(make_corpus(spark, [])).collect() == []
