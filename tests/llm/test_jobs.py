"""Test the job entry points on the sample tables, and the five-stage corpus pipeline."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from crewledger.llm import jobs
from crewledger.sources.tables import read_table
from crewledger.sources.workspace import materialize
from tests.building import make_df, collect_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    reference_token_ids,
    generate_prose,
    unpack_token_ids,
)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicate_groups, jobs.EXACT_DUPLICATE_GROUPS_SQL),
        (jobs.repeated_passages, jobs.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact_duplicate_groups", "repeated_passages"],
)
def test_jobs_match_reference_sql(spark, small_data, job, sql):
    query = f"WITH documents AS (FROM '{small_data}/documents.parquet') FROM ({sql})"
    assert_matches_sql(job(spark, small_data), small_data, query)


def test_token_reports_match_tokenizers(spark, small_data):
    doc_ids, texts = zip(
        *collect_rows(read_table(spark, small_data, "documents"), "doc_id", "text")
    )
    word_ids = reference_token_ids(jobs.WORD_TOKENIZER, texts)
    counts = collect_rows(
        jobs.token_counts(spark, small_data), "n_tokens", "over_limit"
    )
    assert counts == [(len(ids), len(ids) > 2048) for ids in word_ids]

    pieces = collect_rows(
        jobs.packed_pieces(spark, small_data), "doc_id", "start", "ids_crc32"
    )
    assert pieces == [
        (doc_id, start, checksum([*ids, 0][start : start + 2048]))
        for doc_id, ids in zip(doc_ids, word_ids)
        for start in range(0, len(ids) + 1, 2048)
    ]

    stored = collect_rows(
        jobs.token_id_files(spark, small_data), "n_tokens", "ids_crc32"
    )
    byte_ids = reference_token_ids(jobs.BYTE_TOKENIZER, texts)
    assert stored == [(len(ids) + 1, checksum([*ids, 0])) for ids in byte_ids]


def write_data_dir(spark, data_dir, rows, labels) -> str:
    make_corpus(spark, rows, "source string").write.parquet(
        str(data_dir / "documents.parquet")
    )
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_prose(n, 60) for n in range(60)} | {
        60: generate_prose(60, 2000)
    }
    # Synthetic low-quality documents: uppercase words separated by exclamation marks.
    low_quality = {
        n: "!! ".join(generate_prose(n, 60).upper().split()) for n in range(100, 120)
    }
    texts = clean | low_quality | {200: clean[1], 201: f"{clean[60]} more"}
    rows = [
        (doc_id, text, ["web", "web", "books", None][doc_id % 4])
        for doc_id, text in texts.items()
    ]
    rows += [(*row, "odd") for row in make_edge_case_rows()]
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*range(40), *range(100, 112)]
    ]
    data_dir = write_data_dir(spark, tmp_path, rows, labels)

    docs, id_counts_by_stage = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs = result
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    filtered, exact_deduped, near_deduped, mixed = (
        set(ids) & set(texts) for ids in id_counts_by_stage
    )
    assert filtered == set(texts) - set(low_quality)
    assert exact_deduped == filtered - {1}
    assert near_deduped == exact_deduped - {201}
    assert mixed < near_deduped and max(id_counts_by_stage[-1].values()) > 1

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert (
        Counter(row.doc_id for row in pieces if row.piece == 0)
        == id_counts_by_stage[-1]
    )


def test_pipeline_does_not_truncate_long_texts(spark, tmp_path):
    spaced = generate_prose(1, 100_000)
    unspaced = "".join(generate_prose(2, 40_000).replace(".", "。").split())
    rows = [
        (1, spaced, "web"),
        (2, spaced, "web"),
        (3, unspaced.replace(",", ""), "web"),
    ]
    pieces = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, rows, []))
    ids = reference_token_ids(jobs.WORD_TOKENIZER, [text for _, text, _ in rows[1:]])
    packed = b"".join(piece_ids for (piece_ids,) in collect_rows(pieces, "ids"))
    assert unpack_token_ids(packed) == [*ids[0], 0, *ids[1], 0]


def test_round_trip_report_matches_tokenizer(spark, small_data):
    doc_ids, texts = zip(
        *collect_rows(read_table(spark, small_data, "documents"), "doc_id", "text")
    )
    assert collect_rows(jobs.token_round_trip(spark, small_data)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, reference_token_ids(jobs.BYTE_TOKENIZER, texts)
        )
    ]


def test_pipeline_writes_no_sequences_for_empty_tables(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [], [])
    corpus_pipeline.main(["--input", data_dir, "--output", data_dir])
    sequences = read_table(spark, data_dir, "training_sequences")
    assert sequences.columns == ["sequence_id", "doc_ids", "offsets", "ids"]
    assert sequences.collect() == []
