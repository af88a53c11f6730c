"""Test that block-based deduplication groups texts if and only if they are identical."""

import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from crewledger.llm import exact_dedup
from crewledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.building import collect_rows
from tests.comparing import physical_plan
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_exact_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        groups[text or ""].append(doc_id)
    return Counter(
        (doc_id, doc_ids[-1], len(doc_ids), position == len(doc_ids))
        for doc_ids in groups.values()
        for position, doc_id in enumerate(doc_ids, start=1)
    )


def test_distinguishes_short_strings_with_skewed_blocks(
    spark, monkeypatch, low_skew_limits
):
    monkeypatch.setattr(exact_dedup, "SCOUT_ONE_IN", 8)
    strings = [
        "".join(letters) for size in range(8) for letters in product("ab", repeat=size)
    ]
    rows = list(enumerate([*strings, *strings[::3], *["abababa"] * 200]))
    groups = find_exact_duplicates(make_corpus(spark, rows), block_bytes=2)
    assert Counter(
        map(tuple, groups.select(COLUMNS).collect())
    ) == reference_exact_dedup(rows)


@pytest.mark.parametrize(("block_bytes", "words"), [(64, 70), (4096, 5_000)])
def test_handles_edge_cases_and_long_near_duplicates(
    spark, written_plans, block_bytes, words
):
    text = generate_prose(1, words)
    variants = [text, text, text + " ", text[:-1], "X" + text[1:], text.upper(), text]
    rows = [
        *make_edge_case_rows(),
        *enumerate(variants),
        (None, text),
        (3, text),
        (6, text),
    ]
    groups = find_exact_duplicates(make_corpus(spark, rows), block_bytes)
    assert Counter(
        map(tuple, groups.select(COLUMNS).collect())
    ) == reference_exact_dedup(rows)
    plans = "".join([*written_plans, physical_plan(groups)])
    assert "Python" not in plans and "InArrow" not in plans


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    rows = [
        (1, "a"),
        (3, "a"),
        (None, "a"),
        (2, None),
        (4, ""),
        (5, "b"),
        (5, "b"),
        (None, "c"),
    ]
    docs = make_corpus(spark, [*rows, (3, "d")])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(None, "c"), (3, "a"), (3, "d"), (4, ""), (5, "b")]
    assert collect_rows(deduplicated.select("doc_id", "text")) == expected


def test_drop_duplicates_shuffles_full_rows_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = physical_plan(
        drop_exact_duplicates(make_corpus(spark, make_edge_case_rows()))
    )
    docs_side_plan = plan[: re.search(r"LocalTableScan|ExistingRDD", plan).start()]
    assert "Join" in docs_side_plan and docs_side_plan.count("Exchange") == 1


def test_keeps_one_copy_of_heavily_duplicated_row(spark):
    docs = spark.range(200_000).selectExpr(
        "CAST(NULL AS long) AS doc_id", "'same' AS text"
    )
    counts = find_exact_duplicates(docs).groupBy("kept", "group_size").count()
    assert collect_rows(counts) == [(False, 200_000, 199_999), (True, 200_000, 1)]


def test_empty_corpus_has_no_groups(spark):
    assert find_exact_duplicates(make_corpus(spark, [])).collect() == []
