"""Streaming byte-level BPE encoding and decoding of a corpus."""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from crewledger.llm.arrays import slices_by_bytes
from crewledger.llm.documents import prepare_texts
from crewledger.llm.encoding import ID_TYPE, Vocabulary
from crewledger.llm.merge_list import MergeList
from crewledger.llm.transducers import PieceCodec, StreamDecoder, StreamEncoder

# Number of characters or ids passed to the encoder or decoder per call.
FEED_SIZE = 2**13

_SLICE_BYTES = 2**20
_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each document, returning ``doc_id`` and ``ids`` packed as little-endian uint32.

    The ids match the ``tokenizers`` file at ``tokenizer_path``. No special tokens are added, but
    one that appears literally in the text maps to its id. There is no shuffle, and memory use
    beyond a row and its result is constant, even for very long text with no spaces. Null or
    empty text produces no ids, and duplicate rows are each encoded.

    Raises:
        ValueError: The file is not plain byte-level BPE with merges in training order.
    """
    return prepare_texts(docs).mapInArrow(
        partial(_encode_batches, _load(docs, tokenizer_path)), _ENCODED_SCHEMA
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's packed ``ids``, returning ``doc_id``, ``ids`` and the decoded ``text``.

    Special tokens are decoded literally. Null or empty ids produce empty text, unknown ids are
    skipped, and an incomplete character, as at the end of a truncated chunk, decodes to U+FFFD.
    """
    ids = coalesce("ids", lit(b"")).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(
        partial(_decode_batches, _load(encoded_df, tokenizer_path)), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` into one pass in the Python worker."""
    vocabulary = _load(docs, tokenizer_path)
    return prepare_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            vocabulary, _encode_batches(vocabulary, batches)
        ),
        _DECODED_SCHEMA,
    )


def _encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = StreamEncoder(_get_codec(vocabulary))
    for batch in batches:
        for chunk in slices_by_bytes(batch, "text", _SLICE_BYTES):
            ids = [
                b"".join(_feed_in_chunks(encoder.feed, text))
                for text in chunk["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = StreamDecoder(_get_codec(vocabulary).merges)
    for batch in batches:
        for chunk in slices_by_bytes(batch, "ids", _SLICE_BYTES):
            id_buffers = (
                np.frombuffer(ids, ID_TYPE).data for ids in chunk["ids"].to_pylist()
            )
            texts = ["".join(_feed_in_chunks(decoder.feed, ids)) for ids in id_buffers]
            yield chunk.append_column("text", pa.array(texts, pa.string()))


def _feed_in_chunks(feed: Callable, items: Sequence) -> Iterator:
    for start in range(0, len(items), FEED_SIZE):
        yield feed(
            items[start : start + FEED_SIZE], final=start + FEED_SIZE >= len(items)
        )


def _load(df: DataFrame, tokenizer_path: str) -> Vocabulary:
    """Load and validate the vocabulary on the driver so a bad file fails before any task starts."""
    vocabulary = Vocabulary.load(df.sparkSession, tokenizer_path)
    _get_codec(vocabulary)
    return vocabulary


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> PieceCodec:
    return PieceCodec(MergeList(vocabulary.definition.value))
