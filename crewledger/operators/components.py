"""Connected components for graphs of any size and topology."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from crewledger.operators.joins import lookup_join
from crewledger.sources.workspace import materialize, temporary_tables


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by one of the member nodes.

    ``raw_edges`` has columns ``a`` and ``b``. Direction, duplicates and self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every
    node into the minimum of itself and its neighbours, under a new random ordering. The graph
    shrinks geometrically, so a chain of ``n`` nodes takes about ``log n`` iterations, and completed
    components drop out immediately. High-degree nodes use partial aggregation, so their neighbours
    are never collected. Each iteration is written to the shared checkpoint directory to survive
    executor loss.
    """
    with temporary_tables(raw_edges.sparkSession) as materialize_result:
        edges = materialize(_normalize_edges(raw_edges, col("a"), col("b")), "edges")
        mappings = []
        while True:
            mapping = _find_min_neighbours(edges, seed=len(mappings))
            mappings.append(mapping)
            edges = materialize(_contract_edges(edges, mapping), "edges")
            if edges.isEmpty():
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            roots = labels.select(
                col("node").alias("component"), col("component").alias("_to")
            )
            labels = lookup_join(mapping, roots, ["component"]).select(
                "node", coalesce("_to", "component").alias("component")
            )
        return materialize_result(labels, "components")


def _normalize_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    endpoints = [least(a, b).alias("a"), greatest(a, b).alias("b")]
    return edges.filter(a != b).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("node")
        )

    min_endpoint = least(rank_node("a"), rank_node("b")).alias("_lower")
    return (
        edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
        .groupBy("node")
        .agg(F.min("_lower")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, mapping.toDF(endpoint, f"_new_{endpoint}"), [endpoint], "inner"
        )
    return _normalize_edges(edges, col("_new_a"), col("_new_b"))
