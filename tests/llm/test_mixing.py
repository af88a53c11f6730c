"""Test that sources reach their target sizes through full epochs plus a quality-weighted sample."""

import math
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from crewledger.llm.jobs import mix_with_cyclic_weights
from crewledger.llm.mixing import (
    MIN_QUALITY,
    measure_documents,
    mix_sources,
    repeat_documents,
    compute_source_targets,
    assign_cyclic_weights,
)
from tests.building import make_df, collect_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose


def make_corpus_with_source(spark, rows, extra_schema=""):
    return make_corpus(spark, rows, f"source string{extra_schema}")


def weights(spark, *rows):
    return make_df(spark, rows, "source string, weight double")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "é", "\uffff", "😀", None]
    measured = measure_documents(
        make_corpus_with_source(spark, [(1, "x", source) for source in sources[::-1]])
    )
    source_weights = dict(assign_cyclic_weights(measured, (5, 2, 1)).collect())
    assert [source_weights[source] for source in sources] == [5, 2, 1, 5, 2, 1, 5, 2]


def test_excess_target_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = {
        "tiny": 10,
        "small": 100,
        None: 400,
        "large": 440,
        "blank": 0,
        "unweighted": 50,
    }
    measured = measure_documents(
        make_corpus_with_source(
            spark, [(1, "w " * n, source) for source, n in sizes.items()]
        )
    )
    source_weights = weights(
        spark, ("tiny", 5), ("small", 2), (None, 1), ("large", 1), ("blank", 9)
    )
    targets = {
        row.source: row.target
        for row in compute_source_targets(measured, source_weights).collect()
    }
    assert [targets[source] for source in sizes] == [30, 300, 335, 335, 0, 0]


def test_mix_matches_python_reference(spark):
    rows = [
        (n, "w " * (1 + n * 7 % 23), "ab"[n % 3 == 0], 0.1 + n % 5) for n in range(150)
    ]
    measured = measure_documents(
        make_corpus_with_source(spark, rows, ", grade double"), quality="grade"
    )
    targets = compute_source_targets(measured, weights(spark, ("a", 1), ("b", 3)))
    mixed = mix_sources(measured, targets, seed=5, tolerance=1)

    def sampling_key(row: tuple) -> float:
        hash_value = 42
        checksum = xxh64_intdigest(row[1].encode(), 42)
        for part, size in [(5, 4), (row[0], 8), (checksum, 8)]:
            hash_value = xxh64_intdigest(part.to_bytes(size, "little"), hash_value)
        return -math.log(((hash_value >> 12) + 0.5) / 2**52) / row[3]

    sizes = {row[0]: len(row[1].split()) for row in rows}
    expected = {}
    for source, share in {"a": 0.25, "b": 0.75}.items():
        ranked_ids = [
            row[0] for row in sorted(rows, key=sampling_key) if row[2] == source
        ]
        epochs, budget = divmod(
            share * sum(sizes.values()), sum(map(sizes.get, ranked_ids))
        )
        for doc_id in ranked_ids:
            expected[doc_id] = epochs + (sizes[doc_id] / 2 < budget)
            budget -= sizes[doc_id]
    assert dict(mixed.select("doc_id", "copies").collect()) == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_source_totals_are_within_half_a_document_of_target(
    spark, configure, low_skew_limits
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources = ["hot"] * 12 + ["b", "b", "c", "c", "c", "a", None, None]
    rows = [
        (n, generate_prose(n, 5 + n % 40), sources[n % len(sources)])
        for n in range(400)
    ]
    docs = make_corpus_with_source(
        spark, [*rows, *((*row, "odd") for row in make_edge_case_rows())]
    )
    mixed = mix_with_cyclic_weights(docs)

    by_source = defaultdict(list)
    for row in mixed.collect():
        by_source[row.source].append(row)
    for group in by_source.values():
        epochs = math.floor(group[0].target / group[0].source_size)
        assert {row.copies for row in group} <= {epochs, min(epochs + 1, 3)}
        assert (
            abs(sum(row.taken for row in group) - group[0].target)
            <= max(r.size for r in group) / 2
        )
    assert (
        abs(sum(group[0].target - group[0].source_size for group in by_source.values()))
        < 1e-6
    )
    assert mixed.count() == docs.count()
    assert collect_rows(mixed) == collect_rows(
        mix_with_cyclic_weights(docs.repartition(7, "doc_id"))
    )

    repeated = repeat_documents(docs, mixed)
    assert repeated.dtypes == docs.dtypes
    expected = Counter(row.doc_id for row in mixed.collect() for _ in range(row.copies))
    assert Counter(row.doc_id for row in repeated.collect()) == expected


def test_small_sample_selects_documents_in_proportion_to_quality(spark):
    rows = [(n, "word", "web", 0.8 if n % 2 else 0.2) for n in range(10_000)]
    measured = measure_documents(
        make_corpus_with_source(spark, rows, ", score double"), quality="score"
    )
    targets = compute_source_targets(measured, weights(spark, ("web", 1)), share=0.05)
    mixes = [mix_sources(measured, targets, seed).collect() for seed in (0, 1)]
    sampled_ids = [{row.doc_id for row in mixed if row.copies} for mixed in mixes]
    assert len(sampled_ids[0]) == 500 and sampled_ids[0] != sampled_ids[1]
    assert sum(doc_id % 2 for doc_id in sampled_ids[0]) == pytest.approx(400, abs=30)


@pytest.mark.parametrize(("target", "giants"), [(700, 0), (1300, 1)])
def test_short_documents_correct_target_error_from_oversized_document(
    spark, low_skew_limits, target, giants
):
    # The quality scores rank the oversized document between two equal groups of short documents.
    rows = [(n, "x", None, 10, 1e12 if n < 50 else 1e-6) for n in range(100)]
    rows += [
        (100, "x", None, 1000, 1e3),
        *((n, "x", "even", 10, 1.0) for n in range(200, 400)),
    ]
    docs = make_corpus_with_source(spark, rows, ", n_tokens long, score double")
    measured = measure_documents(docs, size="n_tokens", quality="score")
    targets = compute_source_targets(
        measured, weights(spark, (None, 1), ("even", 1)), target / 2000
    )

    def get_sampled_sizes(**options) -> dict[int, int]:
        mixed = mix_sources(measured, targets, **options).collect()
        assert len(mixed) == len(rows)
        return {row.doc_id: row.taken for row in mixed if row.taken}

    baseline = get_sampled_sizes(tolerance=1.0)
    corrected = get_sampled_sizes()
    assert abs(sum(baseline.values()) - 2 * target) == 200
    assert (
        sum(corrected.values()) == 2 * target and corrected.get(100, 0) == 1000 * giants
    )
    assert baseline.keys() ^ corrected.keys() <= set(
        range(50) if giants else range(50, 100)
    )


def test_target_error_remains_when_no_document_fits(spark):
    measured = measure_documents(
        make_corpus_with_source(spark, [(n, "w " * 100, "a") for n in range(2)])
    )
    targets = compute_source_targets(measured, weights(spark, ("a", 1)), share=0.4)
    assert sorted(collect_rows(mix_sources(measured, targets), "target", "taken")) == [
        (80, 0),
        (80, 100),
    ]


def test_invalid_size_and_quality_default_to_minimum(spark):
    rows = [
        (1, "x", "a", None, None),
        (2, "x", "a", -4, math.nan),
        (3, "x", "a", 7, -1.0),
    ]
    docs = make_corpus_with_source(spark, rows, ", n_tokens long, score double")
    measured = measure_documents(docs, size="n_tokens", quality="score")
    assert collect_rows(measured, "size", "quality") == [
        (n, MIN_QUALITY) for n in (0, 0, 7)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_corpus_samples_nothing(spark, rows):
    assert collect_rows(
        mix_with_cyclic_weights(make_corpus_with_source(spark, rows)),
        "target",
        "copies",
    ) == [(0, 0)] * len(rows)
