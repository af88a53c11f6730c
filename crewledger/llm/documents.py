"""Helpers for extracting a document's text, words and join key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from crewledger.functions.columns import ColumnOrName, header
from crewledger.operators.skew import broadcast_if_small
from crewledger.sources.filesystem import is_input_smaller_than
from crewledger.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_DUPLICATE_BYTES = 4 * 2**20
# Per-row overhead in bytes, excluding the text.
ROW_BYTES = 16

_COPIES_PER_CHUNK = 2**16
_MIN_FILE_BYTES_PER_CORE = 4 * 2**20


def null_to_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace, matching ``bytes.split``."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build the ``key`` column from ``doc_id`` and a text checksum that disambiguates shared ids.

    The key is never null, so rows with a null ``doc_id`` still match in joins. Rows with the same
    id and the same text have the same key.
    """
    checksum = xxhash64(null_to_empty()).alias("checksum")
    return struct(col("doc_id").cast("long").alias("doc_id"), checksum).alias("key")


def prepare_texts(docs: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_cols``; repartition small inputs."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return repartition_small_input(
        docs.select(doc_id, null_to_empty().alias("text"), *extra_cols)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose input files are too small to give every core a task."""
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = is_input_smaller_than(df, n_cores * _MIN_FILE_BYTES_PER_CORE)
    return df.repartition(n_cores) if is_small else df


def filter_documents_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each ``document_key`` in ``keys_df``."""
    return join_by_key(docs, document_key(), keys_df.select("key"), "left_semi").select(
        "row.*"
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns that Spark can hash, for deterministic tie-breaking."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*map(header, hashable_cols))


def join_by_key(
    docs: DataFrame, key: Column, right_df: DataFrame, how: str
) -> DataFrame:
    """Deduplicate ``docs`` by ``key`` and join each document, as struct ``row``, to ``right_df``.

    A row hash picks which duplicate to keep, so reruns are deterministic. Deduplication and the
    join share one shuffle, which requires serializing the key to JSON: a stored struct is read back
    with different nullability, and the resulting cast would trigger another shuffle.
    """
    json_key = to_json(key).alias("key")
    keyed_df = docs.select(
        json_key, row_hash(docs).alias("lot"), struct("*").alias("row")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy("lot"))
    deduped_df = (
        keyed_df.withColumn("rank", rank).filter(col("rank") == 1).select("key", "row")
    )
    return deduped_df.join(right_df.withColumn("key", to_json("key")), "key", how)


def collapse_duplicate_rows(
    docs: DataFrame, max_bytes: int = MAX_DUPLICATE_BYTES
) -> DataFrame:
    """Collapse heavily duplicated rows, returning ``doc_id``, ``text`` and a ``rows`` count.

    Hash partitioning sends identical rows to one partition, causing skew. A row whose copies exceed
    ``max_bytes`` in total is therefore counted before any shuffle and emitted as two rows: one for
    the first copy and one for the rest. All other rows pass through with a count of 1.
    """
    texts_df = docs.select(col("doc_id").cast("long"), null_to_empty().alias("text"))
    content_hash = xxhash64("doc_id", "text").alias("lot")
    row_size = octet_length("text") + ROW_BYTES
    is_hot_key = (count("*") > 2) & (F.sum(row_size) > max_bytes)
    hot_keys_df = materialize(
        texts_df.groupBy(content_hash).agg(is_hot_key.alias("heavy")).filter("heavy"),
        "repeats",
    )
    one = lit(1).cast("long")
    if hot_keys_df.isEmpty():
        return texts_df.withColumn("rows", one)

    flagged_df = texts_df.select("*", content_hash).join(
        broadcast_if_small(hot_keys_df), "lot", "left"
    )
    counts_df = flagged_df.filter("heavy").groupBy(*texts_df.columns).count()
    collapsed_df = counts_df.select(
        *texts_df.columns, explode(array(one, col("count") - 1))
    )
    return (
        flagged_df.filter("heavy IS NULL")
        .select(*texts_df.columns, one.alias("rows"))
        .union(collapsed_df)
    )


def expand_duplicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``rows`` times, numbered in ``repeat``, in chunks to avoid large arrays."""
    chunk_start = explode(sequence(lit(1), "rows", lit(_COPIES_PER_CHUNK)))
    chunk_end = least(col("_first") + (_COPIES_PER_CHUNK - 1), "rows")
    repeat = explode(sequence("_first", chunk_end))
    return (
        df.withColumn("_first", chunk_start)
        .withColumn("repeat", repeat)
        .drop("rows", "_first")
    )
