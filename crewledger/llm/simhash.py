"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct
from xxhash import xxh64_intdigest

from crewledger.llm.documents import (
    document_key,
    filter_documents_by_key,
    prepare_texts,
)
from crewledger.llm.hamming_join import SHARD_POINTS, link_fingerprints
from crewledger.llm.workers import ship_package
from crewledger.operators.components import connected_components
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import compute_salts
from crewledger.sources.workspace import materialize, temporary_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int = SHARD_POINTS,
) -> DataFrame:
    """Group documents into connected components of near-duplicate fingerprints.

    Two fingerprints are linked if their Hamming distance is at most ``max_distance``. They are
    deduplicated first, so exact duplicates add no search cost. Null, empty and blank texts have
    fingerprint 0, which is matched like any other. Null ids are skipped when choosing the
    ``component_id``, so it is null only if every id in the component is null.

    Returns:
        One row per input row: ``key``, ``doc_id``, ``fingerprint`` as a long, ``component_id`` (the
        smallest ``doc_id`` in the component) and ``keeper`` (the ``key`` of that document).
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        fingerprints = materialize(
            _compute_fingerprints(docs, shingle_words), "fingerprints"
        )
        sort_key = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("senior")
        )
        distinct = materialize(distinct, "distinct-fingerprints")

        edges = link_fingerprints(distinct, max_distance, shard_points)
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        assignments = distinct.join(components, "fingerprint", "left").select(
            "fingerprint",
            "senior",
            coalesce("component", "fingerprint").alias("component"),
        )
        canonical_keys = assignments.groupBy("component").agg(
            F.min("senior")["key"].alias("keeper")
        )
        component_salts = compute_salts(components, ["component"])
        assignments = lookup_join(
            assignments, canonical_keys, ["component"], salts=component_salts
        )

        grouped = lookup_join(
            fingerprints,
            assignments,
            ["fingerprint"],
            salts=compute_salts(fingerprints, ["fingerprint"]),
        )
        component_id = col("keeper.doc_id").alias("component_id")
        result = grouped.select(
            "key", "key.doc_id", "fingerprint", component_id, "keeper"
        )
        return persist_result(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, with all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents_by_key(docs, groups.filter(col("key") == col("keeper")))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.array(
            [simhash(text.as_py(), shingle_words) for text in texts], np.uint64
        )
        return pa.array(fingerprints.view(np.int64))

    text_bytes = col("text").cast("binary")
    return prepare_texts(docs).select(
        document_key(), fingerprint(text_bytes).alias("fingerprint")
    )
