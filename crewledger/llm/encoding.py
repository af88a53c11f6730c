"""Encode Arrow batches of text with a ``tokenizers`` vocabulary, in bounded memory.

The texts of a batch are treated as one byte stream and processed in chunks of ``BATCH_BYTES``, so
a chunk costs the same whether it holds thousands of short texts or part of a single long one. The
stream is split only between texts and at safe boundaries (see ``find_safe_boundaries``). No token
spans such a boundary, so splitting does not change the token ids.

That also makes the words between boundaries independent of each other. Most of them recur, so an
encoder caches their ids and sends only cache misses to the tokenizer. A very long word, such as a
text in a script without spaces, is encoded with ``encode_in_windows``.
"""

import hashlib
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from crewledger.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    hash_values,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from crewledger.llm.windows import WINDOW_CHARS, encode_in_windows
from crewledger.llm.workers import ship_package

BATCH_BYTES = 4 * 2**20
ID_TYPE = np.dtype("<u4")

# An encoder evicts half of its cached words once they exceed this size.
REMEMBERED_BYTES = 24 * 2**20
_SLOTS = 2**23

# The tokenizer has a high per-input overhead, so uncached words are joined into lines and batched.
_WORDS_PER_LINE = 100
_BYTES_PER_LINE = 2**14
_LINES_PER_CALL = 16

# Non-ASCII whitespace, as UTF-8. The position after one of these is not a safe boundary.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode(), "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or chr(code) == "\N{MONGOLIAN VOWEL SEPARATOR}"
]

_PROBE_TEXT = (
    " It's 2 o'clock,  \tisn't it?\n\nNo.\r\n  Ça va, e.g. a.m. 1000 000 日本語 ΟΣ  "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. Its size is independent of the data."""

    digest: str
    definition: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read and broadcast a tokenizer file, which only needs to exist on the driver."""
        ship_package(spark)
        content = Path(path).read_bytes()
        return cls(
            hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)
        )


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> "Encoder":
    """Return this Python worker's cached encoder, which is reused across tasks."""
    return Encoder(Tokenizer.from_buffer(vocabulary.definition.value))


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions, 0 to ``len(data)``, where UTF-8 text can be split safely.

    A position is safe where ASCII whitespace follows anything but whitespace, and where a full
    stop or a comma follows a letter from a to z.
    """
    is_safe = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_safe[1:-1] = (before > 0x20) & (
        (after == 0x20) | ((after >= 0x09) & (after <= 0x0D))
    )

    after_multibyte = np.flatnonzero(is_safe[1:-1] & (before >= 0x80)) + 1
    third_last, second_last, last = (
        data.take(after_multibyte - lag, mode="clip").astype(np.int32)
        for lag in (3, 2, 1)
    )
    two_bytes = second_last << 8 | last
    is_space = np.isin(two_bytes, _MULTIBYTE_SPACES) | np.isin(
        third_last << 16 | two_bytes, _MULTIBYTE_SPACES
    )
    is_safe[after_multibyte[is_space]] = False

    is_letter = (before >= ord("a")) & (before <= ord("z"))
    is_safe[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    return is_safe


class WordEncoder(ABC):
    """Base class that encodes Arrow texts word by word and caches each word's token ids."""

    def __init__(self):
        # Entry 0 is the empty word, to which all unused slots point.
        self._slots = np.zeros(_SLOTS, np.int32)
        self._words = pa.array([b""])
        self._offsets = np.zeros(2, np.int64)
        self._ids = np.zeros(0, ID_TYPE)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text without materializing its token ids."""
        counts = np.zeros(len(texts), np.int64)
        for _, _, chunk_counts in self._steps(texts):
            counts += chunk_counts
        return counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        counts = np.zeros(len(texts), np.int64)
        id_chunks = [np.zeros(0, ID_TYPE)]
        for starts, lengths, chunk_counts in self._steps(texts):
            counts += chunk_counts
            id_chunks.append(self._ids[concat_ranges(starts, lengths)])
        return np.concatenate(id_chunks), counts

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``ids``, but append ``end_id`` to each text."""
        ids, counts = self.ids(texts)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    @abstractmethod
    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions, 0 to ``len(data)``, that no token can span."""

    @abstractmethod
    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the per-word offsets into them."""

    def _steps(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per chunk each word's start and length in the id cache, and the tokens per text."""
        data, offsets = bytes_and_offsets(texts)
        consumed = 0
        for low in range(0, len(data), BATCH_BYTES):
            splits = self._cuts(data, offsets, low, min(low + BATCH_BYTES, len(data)))
            if not len(splits):
                continue
            bounds = np.concatenate([[0], splits - consumed])
            words = binary_array(
                data[consumed : splits[-1]], bounds
            ).dictionary_encode()
            entries = self._entries(words.dictionary)
            indices = words.indices.to_numpy()
            starts = self._offsets[entries]
            lengths = (self._offsets[entries + 1] - starts).take(indices)
            words_before = np.searchsorted(bounds[:-1], offsets - consumed)
            yield starts.take(indices), lengths, np.diff(
                lengths_to_offsets(lengths)[words_before]
            )
            consumed = splits[-1]

    def _cuts(
        self, data: np.ndarray, offsets: np.ndarray, low: int, high: int
    ) -> np.ndarray:
        """Return the split points in ``(low, high]``: text ends and safe boundaries."""
        start = max(low - 2, 0)
        is_split = self._boundaries(data[start : high + 1])[
            low + 1 - start : high + 1 - start
        ]
        is_split[offsets[(offsets > low) & (offsets <= high)] - low - 1] = True
        return np.flatnonzero(is_split) + low + 1

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses.

        A slot points to the last word that hashed to it. Words are compared in full, so a hash
        collision only costs an extra encoding.
        """
        while self._words.nbytes > REMEMBERED_BYTES:
            self._forget_later_half()
        slots = (hash_values(words.to_numpy(zero_copy_only=False)) % _SLOTS).view(
            np.int64
        )
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            ids, offsets = self._tokenize(words.take(misses))
            entries[misses] = self._slots[slots[misses]] = len(self._words) + np.arange(
                len(misses)
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + offsets[1:]]
            )
            self._ids = np.concatenate([self._ids, ids])
        return entries

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        n_kept = max(len(self._words) // 2, 1)
        self._slots[self._slots >= n_kept] = 0
        self._words, self._offsets = self._words[:n_kept], self._offsets[: n_kept + 1]
        self._ids = self._ids[: self._offsets[-1]]


class Encoder(WordEncoder):
    """Encodes Arrow texts to the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled, and special tokens in a text are matched according to the
    tokenizer's settings. A probe text detects tokenizers whose tokens span the positions from
    ``find_safe_boundaries``; those fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cuts_texts = self._cuts_change_nothing()
        self._cuts_words = self._cuts_texts and isinstance(tokenizer.model, BPE)
        self._token_bytes = _bytes_per_token(tokenizer) if self._cuts_texts else None

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        return find_safe_boundaries(data) & self._cuts_texts

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_long = (pc.binary_length(words).to_numpy() > WINDOW_CHARS) & self._cuts_words
        splits = np.flatnonzero(is_long[:-1] | is_long[1:]) + 1
        ids, lengths = [], []
        for start, stop in pairwise([0, *splits, len(words)]):
            if is_long[start]:
                segment_ids = encode_in_windows(
                    words[start].as_py().decode(), self._encoded_alone
                )
                offsets = [0, len(segment_ids)]
            else:
                segment_ids, offsets = self._tokenize_in_lines(words[start:stop])
            ids.append(segment_ids)
            lengths.append(np.diff(offsets))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _tokenize_in_lines(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize short words, joining them into lines where the boundary between them is safe."""
        data, offsets = bytes_and_offsets(words)
        can_join = self._boundaries(data)[offsets]
        can_join[::_WORDS_PER_LINE] = False
        can_join[run_starts(offsets // _BYTES_PER_LINE)] = False
        breaks = np.flatnonzero(~can_join)
        lines = binary_array(data, offsets[breaks]).cast(pa.string()).to_pylist()

        if self._token_bytes is not None:
            ids = np.concatenate(
                [np.array(line.ids, ID_TYPE) for line in self._encoded(lines)]
            )
            starts = lengths_to_offsets(self._token_bytes.take(ids))
            if starts[-1] == len(data):
                return ids, np.searchsorted(starts, offsets)

        ids, positions = [], []
        for line in self._encoded(lines, with_offsets=True):
            ids.append(np.array(line.ids, ID_TYPE))
            positions.append(np.fromiter(map(itemgetter(0), line.offsets), np.int64))

        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.string())).to_numpy()
        )
        tokens_per_line = list(map(len, ids))
        starts = np.concatenate(positions) + np.repeat(
            char_offsets[breaks[:-1]], tokens_per_line
        )
        # A token trimmed to zero length at the end of a line still belongs to that line.
        starts = np.minimum(
            starts, np.repeat(char_offsets[breaks[1:]] - 1, tokens_per_line)
        )
        return np.concatenate(ids), np.searchsorted(starts, char_offsets)

    def _encoded(
        self, lines: list[str], with_offsets: bool = False
    ) -> Iterator[Encoding]:
        encode = (
            self._tokenizer.encode_batch
            if with_offsets
            else self._tokenizer.encode_batch_fast
        )
        for start in range(0, len(lines), _LINES_PER_CALL):
            yield from encode(
                lines[start : start + _LINES_PER_CALL], add_special_tokens=False
            )

    def _encoded_alone(self, text: str) -> list[int]:
        return next(self._encoded([text])).ids

    def _cuts_change_nothing(self) -> bool:
        special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        text = " x ".join([*special, _PROBE_TEXT])
        data = np.frombuffer(text.encode(), np.uint8)
        bounds = np.concatenate(
            [[0], np.flatnonzero(find_safe_boundaries(data)), [len(data)]]
        )
        words = binary_array(data, bounds).cast(pa.string()).to_pylist()
        text_encoding, *word_encodings = self._encoded([text, *words])
        return text_encoding.ids == [
            token for encoding in word_encodings for token in encoding.ids
        ]


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's length in bytes, indexed by id, or ``None`` if lengths are not fixed.

    They are fixed for a plain byte-level tokenizer, which can then skip offset tracking, a third of
    its work.
    """
    is_plain = tokenizer.normalizer is None and isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    )
    if not is_plain:
        return None
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes
