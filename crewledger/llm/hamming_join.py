"""Similarity self-join of fingerprints by Hamming distance, sharded with vantage-point trees.

The top levels of each tree are fitted to a sample, and their leaves are the shards. A fingerprint
is indexed in one home shard per tree, and replicated as a probe to the later shards whose
boundaries it overlaps, so every matching pair is co-located in some shard. Each shard builds and
searches a subtree over its indexed points. The sample affects only shard balance; the links are
exact.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from crewledger.llm.arrays import run_starts
from crewledger.llm.vantage_tree import (
    MaskedHammingMetric,
    build_tree,
    build_forest_metrics,
)
from crewledger.llm.workers import ship_package

SHARD_POINTS = 500_000

# The top-level trees are fitted to about this many fingerprints per shard, up to the limit.
SAMPLE_PER_SHARD = 32
SAMPLE_LIMIT = 4_000_000

_LEAF_POINTS = 128
_QUERIES_PER_SEARCH = 2**15


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return links ``a``, ``b`` with the same connected components as the set of matching pairs.

    Each shard merges pairs within ``max_distance`` incrementally and emits one link per
    fingerprint, to its group's representative. This avoids emitting every pair of a large group of
    near-duplicates.

    Args:
        fingerprints: A materialized table with a ``fingerprint`` column of distinct longs.
        shard_points: About how many fingerprints a task holds in memory. Probes are streamed.
    """
    sc = fingerprints.sparkSession.sparkContext
    ship_package(fingerprints.sparkSession)
    views = build_forest_metrics(max_distance)
    total = fingerprints.count()
    n_shards = max(math.ceil(total / shard_points), sc.defaultParallelism)
    sample = _sample_fingerprints(
        fingerprints, total, min(n_shards * SAMPLE_PER_SHARD, SAMPLE_LIMIT)
    )
    top_trees = [
        build_tree(sample, metrics, max(math.ceil(len(sample) / n_shards), 1))
        for metrics in views
    ]

    sharded = fingerprints.select("fingerprint").mapInArrow(
        partial(_assign_shards, sc.broadcast(top_trees)),
        "shard long, visits boolean, fingerprint long",
    )
    return (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "visits", "fingerprint")
        .mapInArrow(partial(_search_shards, views, max_distance), "a long, b long")
    )


def _sample_fingerprints(
    fingerprints: DataFrame, total: int, sample_size: int
) -> np.ndarray:
    bucket = pmod(xxhash64("fingerprint"), lit(total // sample_size + 1))
    sample = fingerprints.select("fingerprint").filter(bucket == 0).limit(SAMPLE_LIMIT)
    return _to_uint64(sample.toArrow()["fingerprint"])


def _assign_shards(
    tops: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each tree, assign every fingerprint to its home shard and the shards that it probes."""
    for batch in batches:
        points = _to_uint64(batch["fingerprint"])
        all_indices = np.arange(len(points))
        for tree_id, top_tree in enumerate(tops.value):
            home_leaf = np.empty(len(points), np.int64)
            for leaf, _, indices in top_tree.route(points, all_indices, overlap=False):
                home_leaf[indices] = leaf
            # Matching points overlap each other's shards, so probing in one direction is enough.
            rows_by_leaf = {
                leaf: indices[home_leaf[indices] <= leaf]
                for leaf, _, indices in top_tree.route(
                    points, all_indices, overlap=True
                )
            }
            rows = np.concatenate(list(rows_by_leaf.values()))
            leaves = np.repeat(
                list(rows_by_leaf), list(map(len, rows_by_leaf.values()))
            )
            yield pa.record_batch(
                {
                    "shard": leaves * len(tops.value) + tree_id,
                    "visits": leaves != home_leaf[rows],
                    "fingerprint": points[rows].view(np.int64),
                }
            )


def _search_shards(
    views: Sequence[Sequence[MaskedHammingMetric]],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_id, runs in groupby(_iter_shard_runs(batches), itemgetter(0)):
        shard = None
        for is_probe, chunks in groupby(runs, itemgetter(1)):
            points = map(itemgetter(2), chunks)
            if not is_probe:
                indexed_points = np.concatenate(list(points))
                shard = _Shard(
                    indexed_points, views[shard_id % len(views)], max_distance
                )
            elif shard:
                yield from map(shard.receive, _rebatch(points, _QUERIES_PER_SEARCH))
        if shard:
            yield shard.links_of_residents()


def _iter_shard_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_probe = batch["visits"].to_numpy(zero_copy_only=False)
        starts = run_starts(2 * shard_ids + is_probe)
        chunks = np.split(_to_uint64(batch["fingerprint"]), starts[1:])
        yield from zip(shard_ids[starts].tolist(), is_probe[starts].tolist(), chunks)


def _rebatch(chunks: Iterable[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    buffer = np.zeros(0, np.uint64)
    for chunk in chunks:
        buffer = np.concatenate([buffer, chunk])
        while len(buffer) > batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    yield buffer


class _Shard:
    """The fingerprints indexed in one shard, their tree, and a union-find forest over them."""

    def __init__(
        self,
        points: np.ndarray,
        views: Sequence[MaskedHammingMetric],
        max_distance: int,
    ):
        self._points = points
        self._parent = np.arange(len(points))
        self._tree = build_tree(points, views, _LEAF_POINTS)
        self._max_distance = max_distance
        for indices in np.array_split(
            np.arange(len(points)), len(points) // _QUERIES_PER_SEARCH + 1
        ):
            self._search(points[indices], hosts=indices)

    def receive(self, probes: np.ndarray) -> pa.RecordBatch:
        """Merge the groups that each probe matches, and link the probe to their representative."""
        hosts = self._search(probes, hosts=np.full(len(probes), -1))
        return _build_link_batch(
            probes[hosts >= 0], self._points[self._roots(hosts[hosts >= 0])]
        )

    def links_of_residents(self) -> pa.RecordBatch:
        """Link each indexed point to the representative of its group."""
        roots = self._roots(np.arange(len(self._points)))
        is_linked = roots != np.arange(len(roots))
        return _build_link_batch(
            self._points[is_linked], self._points[roots[is_linked]]
        )

    def _search(self, queries: np.ndarray, hosts: np.ndarray) -> np.ndarray:
        """Union each query's matches with the indexed point that ``hosts`` maps the query to.

        An entry of -1 means unassigned, and is set to one of the query's matches if it has any.
        """
        for _, leaf, indices in self._tree.route(
            queries, np.arange(len(queries)), overlap=True
        ):
            roots = self._roots(leaf.members)
            if (roots == roots[0]).all():
                # Skip queries already in this group: nearly all, in a large near-duplicate group.
                query_hosts = hosts[indices]
                indices = indices[
                    (query_hosts < 0) | (self._roots(query_hosts) != roots[0])
                ]
            query_idx, match_idx = leaf.near_pairs(
                self._points, queries, indices, self._max_distance
            )
            is_unassigned = hosts[query_idx] < 0
            hosts[query_idx[is_unassigned]] = match_idx[is_unassigned]
            self._unite(hosts[query_idx], match_idx)
        return hosts

    def _unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while (parents_differ := self._parent[a] != self._parent[b]).any():
            a = self._roots(a[parents_differ])
            b = self._roots(b[parents_differ])
            np.minimum.at(self._parent, np.maximum(a, b), np.minimum(a, b))

    def _roots(self, members: np.ndarray) -> np.ndarray:
        while True:
            parents = self._parent[members]
            roots = self._parent[members] = self._parent[parents]
            if np.array_equal(roots, parents):
                return roots


def _build_link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
