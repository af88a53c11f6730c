"""Tests that the quality classifier trains only on labelled text and generalizes to unseen data."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from crewledger.llm import quality
from crewledger.llm.jobs import quality_scores
from crewledger.llm.quality import Ftrl, features, train_quality_model
from crewledger.sources.tables import read_table
from tests.building import make_df, collect_rows
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose


def generate_text(seed: int) -> str:
    """Generate prose, deliberately corrupting every fourth text with all caps or repeated words."""
    words = generate_prose(seed, 60).split()
    if seed % 4:
        return " ".join(words)
    return "!! ".join(words).upper() if seed % 8 else " ".join(sorted(words[:4] * 15))


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def test_ftrl_updates_match_published_algorithm():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.05, l2=0.1, epochs=2)
    examples = [features(generate_text(n).encode()) for n in range(12)]
    labels = [int(n % 4 > 0) for n in range(12)]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        if abs(z[i]) <= optimizer.l1:
            return 0
        denominator = (
            optimizer.beta + math.sqrt(n[i])
        ) / optimizer.alpha + optimizer.l2
        return -(z[i] - math.copysign(optimizer.l1, z[i])) / denominator

    for (indices, values), label in list(zip(examples, labels)) * optimizer.epochs:
        vector = dict(zip(indices.tolist(), values.tolist()))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in vector.items())))
            - label
        )
        for i, x in vector.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / optimizer.alpha
            z[i] += error * x - sigma * compute_weight(i)
            n[i] += (error * x) ** 2

    fitted_weights = optimizer.fit(examples, labels)
    assert fitted_weights[list(z)] == pytest.approx(
        [compute_weight(i) for i in z], abs=1e-5
    )
    assert 0 < np.count_nonzero(fitted_weights) < len(z) / 2


def test_model_filters_unseen_documents_by_quality(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_LEARNER", 40)
    docs = make_corpus(spark, [(n, generate_text(n)) for n in range(300)])
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(200)])
    model = train_quality_model(docs, labels_df, max_examples=120)
    filtered_df = model.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_rows(filtered_df.select("doc_id")) == [
        (n,) for n in range(300) if n % 4
    ]

    retrained_model = train_quality_model(
        docs.repartition(5, "text"), labels_df, max_examples=120
    )
    assert np.array_equal(model.weights.value, retrained_model.weights.value)


def test_scores_stay_in_unit_interval_for_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(4)),
        (2, generate_prose(1, 100_000)),
    ]
    label_rows = [(1, 0), (1, 1), (2, 1), (1000, 1), (2000, 1)]
    label_rows += [(2001, None), (None, 0), (77, 0), (1003, 5)]
    docs = make_corpus(spark, rows)
    model = train_quality_model(docs, make_labels_df(spark, label_rows))
    scores = docs.select("doc_id", model.score()).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        dict(scores)[1]
        < dict(scores)[1000]
        == dict(scores)[1001]
        == 0.5
        < dict(scores)[2]
    )


@pytest.mark.parametrize("rows", [[], [(1, "a text"), (2, None)]])
def test_scores_default_to_half_without_training_examples(spark, rows):
    docs = make_corpus(spark, rows)
    model = train_quality_model(docs, make_labels_df(spark, [(9, 0)]))
    assert collect_rows(docs.select(model.score())) == [(0.5,)] * len(rows)


def test_held_out_sample_documents_are_classified_correctly(spark, large_data):
    held_out_df = quality_scores(spark, large_data).filter("held_out")
    labelled_rows = held_out_df.join(
        read_table(spark, large_data, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in labelled_rows
                    if row.quality == label
                ]
            )
            > 0.97
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    scores_df = quality_scores(spark, small_data)
    labels_df = read_table(spark, small_data, "labels").join(scores_df, "doc_id")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, small_data, "documents").select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_rows(quality_scores(spark, str(tmp_path))) == collect_rows(scores_df)


def test_features_and_scores_match_python_ngram_reference(spark):
    def reference_features(text: str) -> dict:
        def get_word_shape(word: str) -> str:
            for pattern, symbol in [
                ("[a-z\x80-\uffff]", "a"),
                ("[A-Z]", "A"),
                ("[0-9]", "0"),
            ]:
                word = re.sub(pattern, symbol, word)
            return "".join(symbol for symbol, _ in groupby(word))

        words = text.split()
        shapes = [
            ("again" if a == b else get_word_shape(b),)
            for a, b in pairwise([None, *words])
        ]
        ngram_counts = Counter([*words, *pairwise(words), *shapes, *pairwise(shapes)])
        return {
            ngram: math.sqrt(count / ngram_counts.total())
            for ngram, count in ngram_counts.items()
        }

    # Use the first text's features as weights so each margin is a dot product with that text.
    texts = [generate_text(seed) for seed in (1, 2, 4, 8)] + ["Room 101, 101 NOW", ""]
    weights = np.zeros(2**20, np.float32)
    np.put(weights, *features(texts[0].encode()))
    model = quality.QualityModel(spark.sparkContext.broadcast(weights))
    quality.ship_package(spark)
    scores_df = make_corpus(spark, list(enumerate(texts))).select(
        "doc_id", model.score()
    )

    reference_weights = reference_features(texts[0])
    margins = [
        sum(
            v * reference_weights.get(g, 0) for g, v in reference_features(text).items()
        )
        for text in texts
    ]
    expected = [1 / (1 + math.exp(-margin)) for margin in margins]
    assert [score for _, score in collect_rows(scores_df)] == pytest.approx(
        expected, abs=1e-6
    )
