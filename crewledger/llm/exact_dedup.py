"""Exact deduplication by deterministic block ids, using only built-in Spark functions.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the
``name`` column). Adjacent ids are then paired and the pairs assigned ids in the same way, level by
level, until each text has a single id. Every step compares the values themselves, so two texts end
with the same level and id if and only if they are equal: hashes are used only for partitioning.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    spark_partition_id,
    substring,
    transform,
    when,
    xxhash64,
)

from crewledger.llm.documents import (
    document_key,
    filter_documents_by_key,
    prepare_texts,
    expand_duplicate_rows,
)
from crewledger.llm.expressions import bind
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.sources.workspace import materialize, temporary_tables

BLOCK_BYTES = 4096

# One row in this many is sampled to detect hot values, which are too frequent for one task.
# A value gets a correct id either way, so this affects the plan but never the result.
SCOUT_ONE_IN = 256
_HOT_VALUE_SAMPLE_HITS = 4

# Above this size, hot values use a shuffle join, where adaptive execution splits the skewed keys.
_BROADCAST_BYTES = 64 * 2**20
_ENTRY_BYTES = 100

_IDENTITY_COLUMNS = ["level", "name"]


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the text id (``level``, ``name``) and row count (``rows``) per ``document_key``.

    The texts are shuffled once. Each later level shuffles only integers, half as many as the last.
    """
    with temporary_tables(docs.sparkSession) as materialize_result:
        levels = [_assign_value_ids(_split_into_blocks(docs, block_bytes), block_bytes)]
        max_width = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_width - 1).bit_length()):
            levels.append(
                _assign_value_ids(_pair_adjacent_blocks(levels[-1]), value_bytes=16)
            )

        roots = [
            block_ids.filter(col("width") == 1).withColumn("level", lit(level))
            for level, block_ids in enumerate(levels)
        ]
        text_ids = reduce(DataFrame.union, roots).groupBy("key", *_IDENTITY_COLUMNS)
        return materialize_result(
            text_ids.agg(F.sum("rows").alias("rows")), "identities"
        )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the rows of ``docs`` whose texts are identical, byte for byte.

    A null text is treated as empty. Exactly one row per group is kept: the one with the largest
    ``doc_id``, with null ranked lowest. If several rows share that id and text, only one is kept.

    Returns:
        One row per input row, with its ``key`` and ``doc_id``, the ``keep_id`` of its group, the
        ``group_size`` in rows, and a ``kept`` flag.
    """
    text_ids = assign_text_ids(docs, block_bytes)
    groups = text_ids.groupBy(*_IDENTITY_COLUMNS).agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    is_kept = col("key.doc_id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    joined = lookup_join(
        text_ids,
        groups,
        _IDENTITY_COLUMNS,
        salts=compute_salts(text_ids, _IDENTITY_COLUMNS),
    )
    return expand_duplicate_rows(joined).select(
        "key", "key.doc_id", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` keeps, with all their columns."""
    groups = assign_text_ids(docs, block_bytes).groupBy(*_IDENTITY_COLUMNS)
    return filter_documents_by_key(docs, groups.agg(F.max("key").alias("key")))


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Return each block's ``place`` and ``value``, with its text's ``key`` and block count."""
    n_blocks = greatest(ceil(octet_length("text") / size), lit(1)).cast("int")

    def slice_blocks(content: Column) -> Column:
        indices = sequence(lit(0), n_blocks - 1)
        return transform(indices, lambda i: substring(content, i * size + 1, size))

    keyed = prepare_texts(docs).select(document_key(), n_blocks.alias("width"), "text")
    blocks = posexplode(bind(col("text").cast("binary"), slice_blocks)).alias(
        "place", "value"
    )
    return keyed.select("key", "width", lit(1).cast("long").alias("rows"), blocks)


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids in texts with multiple blocks. An unpaired last id is padded with -1."""
    is_left = col("place") % 2 == 0
    left = F.max(when(is_left, col("name")))
    right = coalesce(F.max(when(~is_left, col("name"))), lit(-1))
    width = shiftright(col("width") + 1, 1).alias("width")
    row_count = F.sum(when(is_left, col("rows"))).alias("rows")
    return (
        block_ids.filter(col("width") > 1)
        .groupBy("key", width, shiftright("place", 1).alias("place"))
        .agg(row_count, array(left, right).alias("value"))
    )


def _assign_value_ids(rows: DataFrame, value_bytes: int) -> DataFrame:
    """Replace each distinct ``value`` with a unique integer id, ``name``, and materialize the rows.

    A hot value would send all its rows to one sort task. To avoid that skew, hot values are sorted
    once each and get odd ids, which are joined back to their rows. All other values get even ids.
    """
    # Sample by row position rather than by key, so that fully duplicated rows are detected too.
    sample_hash = xxhash64(monotonically_increasing_id())
    sample = rows.filter(pmod(sample_hash, lit(SCOUT_ONE_IN)) == 0)
    hot_values = (
        sample.groupBy("value").count().filter(col("count") >= _HOT_VALUE_SAMPLE_HITS)
    )
    hot_values = _number_by_sorting(hot_values, xxhash64("value"))
    hot_values = materialize(
        hot_values.select("value", (2 * col("number") + 1).alias("odd")), "common"
    )
    if hot_values.count() * (value_bytes + _ENTRY_BYTES) <= _BROADCAST_BYTES:
        hot_values = broadcast(hot_values)

    is_hot = col("odd").isNotNull()
    joined = rows.join(hot_values, "value", "left")
    masked = joined.withColumn("value", when(~is_hot, col("value")))
    salt = xxhash64("key", "place", spark_partition_id())
    partition_key = when(is_hot, salt).otherwise(xxhash64("value"))
    value_id = coalesce("odd", 2 * col("number")).alias("name")
    with_ids = _number_by_sorting(masked, partition_key).select(
        "key", "width", "place", "rows", value_id
    )
    return materialize(with_ids, "names")


def _number_by_sorting(rows: DataFrame, partition_key: Column) -> DataFrame:
    """Add ``number``: the sorted position of each value's first row, including the partition id.

    The position does not depend on input row order, so it is deterministic across task retries.
    """
    return (
        rows.withColumn("route", partition_key)
        .repartition("route")
        .sortWithinPartitions("route", "value")
        .withColumn("position", monotonically_increasing_id())
        .withColumn(
            "number", F.min("position").over(Window.partitionBy("route", "value"))
        )
    )
