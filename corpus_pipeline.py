"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data location. All stages
except the last preserve their input columns. Null text is treated as empty, empty input produces
empty output, and rows with a null or duplicate ``doc_id`` get no special handling. Long documents
are never truncated: they are scored, deduplicated and weighted in full, and only the packing stage
splits them into chunks, preserving every token.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crewledger.llm import exact_dedup, jobs, mixing, packing, simhash
from crewledger.session import build_session
from crewledger.sources.tables import publish, read_table
from crewledger.sources.workspace import materialize, temporary_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    return jobs.fit_quality_model(spark, docs, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ``doc_id``."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest ``doc_id`` per group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled rows keep their ID."""
    return mixing.repeat_documents(docs, jobs.mix_with_cyclic_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk every row, including duplicates, and pack the chunks and their IDs into sequences."""
    return packing.pack(jobs.chunk_with_word_tokenizer(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as persist_result:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return persist_result(last_stage(spark, docs, sf_dir), last_name)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its sequences as the table ``training_sequences``."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the location of documents and labels"
    )
    parser.add_argument("--output", required=True, help="the folder to publish into")
    options = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    with temporary_tables(spark):
        sequences = packing.assemble_sequences(run(spark, options.input))
        publish(sequences, options.output, "training_sequences")


if __name__ == "__main__":
    main()
