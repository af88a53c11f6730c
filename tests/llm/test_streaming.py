"""Tests that shuffle-free operators return the same rows in streaming and batch mode."""

from collections import Counter

import pytest

from crewledger.llm.alignment import TokenizerPair, build_token_links
from crewledger.llm.bpe import round_trip
from crewledger.llm.jobs import BYTE_TOKENIZER, PIECE_TOKENIZER
from crewledger.llm.periodic_runs import find_runs
from tests.llm.corpora import make_corpus, generate_prose, tokenizer_file


def encoded_and_decoded(docs):
    return round_trip(docs, tokenizer_file(BYTE_TOKENIZER))


def linked(docs):
    paths = map(tokenizer_file, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    return build_token_links(docs, TokenizerPair.load(docs.sparkSession, *paths))


@pytest.mark.parametrize("operator", [find_runs, encoded_and_decoded, linked])
def test_restarted_stream_matches_batch_output(spark, tmp_path, operator):
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "target", "progress")
    )
    for rows in (
        [(1, generate_prose(1, 50)), (2, None)],
        [(3, "spam and " * 9), (3, "spam and " * 9)],
    ):
        docs = make_corpus(spark, rows).coalesce(1)
        docs.write.parquet(input_dir, "append")
        writer = operator(
            spark.readStream.schema(docs.schema).parquet(input_dir)
        ).writeStream
        query = writer.trigger(availableNow=True).start(
            output_dir, checkpointLocation=checkpoint_dir
        )
        query.awaitTermination()

    expected = operator(spark.read.parquet(input_dir)).collect()
    assert expected
    assert Counter(map(repr, spark.read.parquet(output_dir).collect())) == Counter(
        map(repr, expected)
    )
