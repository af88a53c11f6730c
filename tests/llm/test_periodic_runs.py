"""Tests that periodic run detection matches a brute-force search over all periods."""

import hashlib
import random
from collections import Counter
from itertools import product

import pytest

from crewledger.llm.jobs import summarize_periodic_runs
from crewledger.llm.periodic_runs import RunThresholds, find_runs
from crewledger.llm.suffix_automaton import SuffixAutomaton, find_maximal_repetitions
from tests.building import collect_rows
from tests.comparing import physical_plan
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose


def reference_runs(
    words, thresholds: RunThresholds = RunThresholds(1, 2)
) -> list[tuple[int, int, int]]:
    """Find all maximal runs by brute force, as (start, length, smallest period) tuples."""
    period_by_span = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if pos + period - start >= thresholds.shortest(period):
                    period_by_span.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_result(
    doc_id: int | None, text: str | None, thresholds: RunThresholds
) -> tuple:
    words = (text or "").encode().split()
    runs = reference_runs(words, thresholds)
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    cleaned_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in removed_positions
    )
    return doc_id, len(words), tuple(runs), cleaned_text.decode()


def generate_nested_repeats(seed: int) -> str:
    rng, words = random.Random(seed), ["a"]
    while len(words) < 120:
        pattern = words[-rng.randint(1, 9) :] + rng.choices("abcd", k=rng.randint(0, 2))
        words += (pattern * 6)[: rng.randint(1, 6 * len(pattern))]
    return " ".join(words)


def test_automaton_matches_reference_on_short_sequences():
    for letters in [*product("ab", repeat=12), *product("abc", repeat=7), (), ("a",)]:
        assert sorted(find_maximal_repetitions(letters)) == sorted(
            reference_runs(letters)
        )


def test_automaton_matches_reference_on_fibonacci_word():
    previous, word = "a", "ab"
    while len(word) < 900:
        previous, word = word, word + previous
    assert sorted(find_maximal_repetitions(word)) == sorted(reference_runs(word))


def test_append_returns_longest_suffix_per_last_occurrence():
    text = generate_nested_repeats(3).replace(" ", "")
    automaton = SuffixAutomaton(text)
    for end in range(1, len(text) + 1):
        max_length_by_end = {}
        for length in range(end):
            if (start := text.rfind(text[end - length : end], 0, end - 1)) >= 0:
                max_length_by_end[start + length] = length
        assert sorted(automaton.append()) == sorted(
            zip(max_length_by_end.values(), max_length_by_end)
        )


@pytest.mark.parametrize(
    "rule",
    [RunThresholds(), RunThresholds(2, 2), RunThresholds(1, 3), RunThresholds(15, 3)],
    ids=str,
)
def test_find_runs_matches_reference_without_shuffle(spark, rule):
    rows = [
        *make_edge_case_rows(),
        *((seed, generate_nested_repeats(seed)) for seed in range(200)),
    ]
    rows += [(300, "x x x"), (301, "x x x"), (302, "é " * 6)]
    rows += [(303, generate_prose(1, 300) + "\ngo on,\t" * 9)]
    runs_df = find_runs(make_corpus(spark, rows), rule)
    actual = [
        (*row[:2], tuple(map(tuple, row.runs)), row.text) for row in runs_df.collect()
    ]
    assert Counter(actual) == Counter(reference_result(*row, rule) for row in rows)
    assert "Exchange" not in physical_plan(runs_df)


def test_long_repetition_is_detected_as_single_run(spark):
    pattern = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, "same " * 300_000), (2, f"start {' '.join([pattern] * 5)} end")]
    assert collect_rows(find_runs(make_corpus(spark, rows)), "runs", "text") == [
        ([(0, 300_000, 1)], "same"),
        ([(1, 250_000, 50_000)], f"start {pattern} end"),
    ]


def test_summary_reports_densest_run_and_breaks_ties_by_position(spark):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = ["a b " * 6 + "c " * 6, "a b c " * 4 + "a x " + "a b c " * 4 + "a b", None]
    rows = list(enumerate(texts, start=1))
    assert collect_rows(summarize_periodic_runs(make_corpus(spark, rows))) == [
        (1, 2, 0, 12, 2, 6000, sha256_hex("0,12,2\n12,6,1\n"), sha256_hex("a b c")),
        (
            2,
            2,
            14,
            14,
            3,
            4666,
            sha256_hex("0,13,3\n14,14,3\n"),
            sha256_hex("a b c x a b c"),
        ),
        (3, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]


def test_empty_corpus_returns_no_runs_and_min_repeats_of_one_is_rejected(spark):
    assert summarize_periodic_runs(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two periods"):
        RunThresholds(min_repeats=1)


def test_keep_layout_preserves_whitespace_when_removing_runs(spark):
    expected_by_input = {
        " Title\n\n\tbuy now buy  now buy now\nbuy now\n\nEnd\n": " Title\n\n\tbuy now\n\nEnd\n",
        "def f():\r\n    return 1\r\n": "def f():\r\n    return 1\r\n",
        "é\u00a0x " * 9: "é\u00a0x ",
        " \n": " \n",
        None: "",
    }
    runs_df = find_runs(
        make_corpus(spark, list(enumerate(expected_by_input))), keep_layout=True
    )
    assert [row.text for row in runs_df.orderBy("doc_id").collect()] == list(
        expected_by_input.values()
    )

    docs = make_corpus(spark, make_edge_case_rows())
    with_layout, without_layout = (
        find_runs(docs, keep_layout=keep_layout).collect()
        for keep_layout in (True, False)
    )
    assert sorted(row.text.encode().split() for row in with_layout) == sorted(
        row.text.encode().split() for row in without_layout
    )
