"""Tests for joins, rankings, medians, sampling and connected components against plain Python."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from crewledger.operators.components import connected_components
from crewledger.operators.joins import lookup_join, semi_join_any
from crewledger.operators.medians import exact_median
from crewledger.operators.profiling import profile_measures
from crewledger.operators.ranking import rank_and_total, top_per_group
from crewledger.operators.running import with_prefix_sum
from crewledger.operators.sampling import sample_exact
from tests.building import make_df, collect_rows


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    left = make_df(
        spark, [(1, "a", None), (2, None, None)], "id int, key string, part int"
    )
    right = make_df(
        spark, [("a", None, 8), (None, None, 9)], "key string, part int, found int"
    )
    join_keys = ["key", "part"]
    assert collect_rows(lookup_join(left, right, join_keys), "found") == [
        (None,),
        (None,),
    ]
    assert collect_rows(
        lookup_join(left, right, join_keys, null_safe=["part"]), "found"
    ) == [(8,), (None,)]


def test_lookup_join_matches_int_and_long_keys(spark):
    int_df = make_df(spark, [(1,), (2,)], "key int")
    long_df = make_df(spark, [(1, "x"), (2**32 + 2, "y")], "key long, found string")
    assert collect_rows(lookup_join(int_df, long_df, ["key"])) == [(1, "x"), (2, None)]


def test_semi_join_any_does_not_duplicate_rows_with_multiple_matches(spark):
    schema = "name string, number string"
    df = make_df(
        spark, [("a", "1"), ("a", None), ("z", "1"), ("z", "9"), (None, None)], schema
    )
    keys_df = make_df(spark, [("a", "1"), ("a", "1"), (None, None)], schema)
    matched_df = semi_join_any(df, keys_df, ["name", "number"])
    assert collect_rows(matched_df) == [("a", None), ("a", "1"), ("z", "1")]


def test_top_per_group_keeps_one_or_all_ties(spark):
    rows = [(1, "a", 5), (2, "a", 5), (3, "a", 4), (4, None, None), (5, None, 1)]
    df = make_df(spark, rows, "row_id int, key string, score int")
    assert collect_rows(top_per_group(df, ["key"], ["score", "row_id"])) == [
        rows[1],
        rows[4],
    ]
    assert collect_rows(top_per_group(df, ["key"], ["score"], "all"), "row_id") == [
        (1,),
        (2,),
        (5,),
    ]
    with pytest.raises(ValueError, match="ties"):
        top_per_group(df, ["key"], ["score"], "some")


def test_equal_amounts_share_a_rank(spark):
    rows = [(1, "a", 5), (2, "a", 9), (3, "a", 9), (4, "a", 1), (5, None, 2)]
    ranked = rank_and_total(
        make_df(spark, rows, "id int, key string, n long"), ["key"], "n"
    )
    assert collect_rows(ranked, "rank", "group_total") == [
        (3, 24),
        (1, 24),
        (1, 24),
        (4, 24),
        (1, 2),
    ]


def test_text_measures_are_counted_but_not_summed(spark):
    df = make_df(
        spark,
        [(1, "x", 7), (2, None, 7)],
        "`Net.Hours` int, hours_by string, other int",
    )
    assert collect_rows(profile_measures(df, "hours")) == [
        ("Net.Hours", 2, 3),
        ("hours_by", 1, None),
    ]


@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", "c", "d", None]),
            st.none()
            | st.floats(-1e12, 1e12)
            | st.sampled_from([0.0, 1.0, 1.00001, 1.00002]),
        ),
        min_size=30,
        max_size=90,
    )
)
def test_exact_median_matches_python_reference(spark, rows):
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    medians = exact_median(
        make_df(spark, rows, "key string, value double"), ["key"], "value", "m"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(groups[key]) for key in groups
    }


@pytest.mark.parametrize(
    ("population", "size"), [(0, 0), (7, 7), (69, 20), (70, 21), (1000, 300)]
)
def test_sample_exact_returns_expected_size(spark, population, size):
    sample = sample_exact(spark.range(population), "id", 0.3, at_least=20).collect()
    assert len(sample) == len(set(sample)) == size


def test_sample_is_uniform_and_depends_only_on_seed_and_keys(spark):
    def sample_ids(df, seed):
        return {row.id for row in sample_exact(df, "id", 0.29, seed=seed).collect()}

    population = spark.range(200_000)
    sample = sample_ids(population, seed=0)
    assert len(sample) == 58_000
    assert (
        sample
        == sample_ids(population.repartition(5), seed=0)
        != sample_ids(population, seed=1)
    )
    decile_counts = Counter(key // 20_000 for key in sample)
    assert all(abs(count - 5800) < 300 for count in decile_counts.values())


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1001, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges += [(5, 4), (5, 4), (3000, 3000), (3001, None)]

    expected = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, edges, "a int, b int")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_prefix_sum_accumulates_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = with_prefix_sum(spark.range(500), [desc("id")], col("id"), "before")
    assert collect_rows(totals) == [(n, sum(range(n + 1, 500))) for n in range(500)]
