"""Tests that vantage-point trees find the same groups as an all-pairs fingerprint comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from crewledger.llm.hamming_join import link_fingerprints
from crewledger.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from crewledger.llm.vantage_tree import build_tree, build_forest_metrics
from tests.building import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_rows,
    generate_prose,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_clustered_points(seed: int, num_walks: int) -> np.ndarray:
    """Generate random walks of up to six bit flips per step, plus a cluster varying in few bits."""
    rng = random.Random(seed)
    points = {rng.getrandbits(64) & 0x9249249249 for _ in range(300)}
    for _ in range(num_walks):
        point = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 5, 20])):
            point ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            points.add(point)
    return np.array(sorted(points), np.uint64)


def reference_near_pairs(points: np.ndarray, max_distance: int) -> set:
    pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= max_distance)
    return set(map(tuple, pairs.tolist()))


def reference_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS, "a b c d e", "a " * 70_000], ids=range(13)
)
def test_simhash_matches_reference(text):
    assert simhash((text or "").encode()) == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_forest_near_pairs_match_reference(max_distance):
    points = generate_clustered_points(max_distance, 150)
    actual = set()
    for metrics in build_forest_metrics(max_distance):
        tree = build_tree(points, metrics, 8)
        for _, leaf, query_indices in tree.route(
            points, np.arange(len(points)), overlap=True
        ):
            queries, members = leaf.near_pairs(
                points, points, query_indices, max_distance
            )
            actual.update(zip(queries.tolist(), members.tolist()))
    assert actual == reference_near_pairs(points, max_distance)


def test_triangle_inequality_prunes_most_pairs():
    points = np.random.default_rng(1).integers(0, 2**64, 20_000, np.uint64)
    tree = build_tree(points, build_forest_metrics(4)[0], 32)
    leaf_visits = tree.route(points, np.arange(len(points)), overlap=True)
    num_comparisons = sum(
        len(leaf.members) * len(query_indices) for _, leaf, query_indices in leaf_visits
    )
    assert num_comparisons < 0.03 * len(points) ** 2


def test_overlapping_shards_preserve_components_with_fewer_edges(spark):
    points = generate_clustered_points(9, 300)
    signed_points = points.view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, [(point,) for point in signed_points], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, 4, shard_points=100).collect()
    pairs = [
        (signed_points[a], signed_points[b]) for a, b in reference_near_pairs(points, 4)
    ]
    assert reference_connected_components(
        signed_points, edges
    ) == reference_connected_components(signed_points, pairs)
    assert len(edges) < len(pairs)


def test_component_id_is_min_doc_id_of_connected_near_duplicates(
    spark, low_skew_limits
):
    rows = make_edge_case_rows() + [
        (n, generate_prose(n % 12, 400) + " tail" * (n % 5) + f" {n}")
        for n in range(90)
    ]
    rows += [(n, generate_prose(50, 100)) for n in range(100, 160)] + [
        (None, generate_prose(50, 100).upper())
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        range(len(rows)), reference_near_pairs(np.array(fingerprints, np.uint64), 4)
    )

    def get_min_doc_id(row_index: int) -> int | None:
        doc_ids = (
            rows[i][0] for i in components if components[i] == components[row_index]
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    actual = find_near_duplicates(make_corpus(spark, rows), shard_points=10).collect()
    expected = Counter(
        (rows[i][0], fingerprints[i], get_min_doc_id(i)) for i in components
    )
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected
    )
    assert len(set(components.values())) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_prose(1, 2000)
    other_text = generate_prose(2, 50)
    rows = [
        (7, text),
        (4, text + " more"),
        (None, text),
        (9, other_text),
        (9, other_text),
    ]
    docs = make_corpus(spark, [*rows, (2, None), (3, " ")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        (2, None),
        (4, text + " more"),
        (9, other_text),
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []
