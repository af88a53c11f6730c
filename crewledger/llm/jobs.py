"""Entry points that apply one operator to the ``documents`` table in a data directory.

Each returns a compact report, with checksums in place of texts and token ids. Tokenizer files are
read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    crc32,
    expr,
    format_string,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from crewledger.llm import (
    alignment,
    bpe,
    exact_dedup,
    mixing,
    packing,
    periodic_runs,
    quality,
    simhash,
    substring_dedup,
)
from crewledger.llm.documents import document_key, prepare_texts
from crewledger.llm.encoding import ID_TYPE
from crewledger.llm.order_minhash import OrderMinHash
from crewledger.llm.token_counts import count_tokens
from crewledger.llm.token_store import TokenStore
from crewledger.sources.filesystem import join_path
from crewledger.sources.tables import output_folder, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) END AS passage
    FROM placed
), judged AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out from training. Null ids never are."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a quality classifier on ``docs`` and the ``labels`` table, excluding held-out rows."""
    labels = read_table(spark, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~is_held_out()))


def mix_with_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Run ``mix_sources`` by word count, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    measured = mixing.measure_documents(docs)
    weights = mixing.assign_cyclic_weights(measured, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        measured, mixing.compute_source_targets(measured, weights)
    )


def chunk_with_word_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``chunk_documents`` with ``WORD_TOKENIZER`` and add an ``ids_crc32`` checksum column."""
    chunks = packing.chunk_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def build_revision_report(
    revised_docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Report each document's similarity to its edit and, as a baseline, to the next document.

    Args:
        revised_docs: The output of ``minhash.neighbours``, with an added ``edited`` text column.
    """
    return revised_docs.withColumn(
        "edited_fingerprint", minhash.fingerprint("edited")
    ).select(
        "doc_id",
        char_length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        minhash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        "near_next",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than ``limit`` tokens."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix the size of the corpus."""
    mixed = mix_with_cyclic_weights(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Score each document's quality, and flag the held-out documents for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_model(spark, docs, data_dir).score()
    scored = prepare_texts(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a ``TokenStore``, then read it back and summarize it."""
    store = TokenStore(spark, join_path(output_folder(spark, output), "token_ids"))
    docs = read_table(spark, data_dir, "documents")
    stored = store.write(
        docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).documents()
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few sequences as possible, splitting long ones into chunks."""
    chunks = chunk_with_word_tokenizer(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack(chunks.drop("ids"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which member is kept."""
    docs = read_table(spark, data_dir, "documents")
    digests = prepare_texts(docs).select(
        document_key(), sha2("text", 256).alias("text_sha256")
    )
    return (
        exact_dedup.find_exact_duplicates(docs)
        .join(digests.distinct(), "key")
        .drop("key")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Count each document's periodic runs and report the most repeated one, if any."""

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    with_runs = periodic_runs.find_runs(docs).withColumn(
        "best", periodic_runs.most_repeated_run()
    )
    return with_runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("text", 256).alias("collapsed_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score the alignment of each document's ``BYTE_TOKENIZER`` and ``PIECE_TOKENIZER`` tokens."""

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    paths = (
        get_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    tokenizers = alignment.TokenizerPair.load(spark, *paths)
    docs = read_table(spark, data_dir, "documents")
    scored = alignment.score_alignments(docs, tokenizers, keep_of_groups=hash_groups)
    return scored.withColumnRenamed("groups", "groups_sha256")
