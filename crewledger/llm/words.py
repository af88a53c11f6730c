"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa

from crewledger.llm.arrays import bytes_and_offsets, hash_pairs, hash_values

# Words are read in 8-byte blocks. The few that exceed this length are hashed individually.
_LONG_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Sized so that the intermediate arrays fit in the CPU cache.
_WORDS_PER_BATCH = 2**14


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and each text's offset into the hashes.

    Words are delimited as in ``bytes.split``. The texts must not be null.
    """
    data, offsets = bytes_and_offsets(texts)
    starts, stops = _find_word_bounds(data, offsets)
    padded = np.append(data, np.zeros(8, np.uint8))
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WORDS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
        hashes[batch] = _hash_ranges(padded, starts[batch], stops[batch])
    return hashes, np.searchsorted(starts, offsets)


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
        is_boundary & prev_in_word
    )


def _hash_ranges(
    padded: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = stops - starts
    hashes = lengths.astype(np.uint64)
    pending = slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        byte_masks = _PREFIX_BYTE_MASKS.take(
            lengths[pending] - byte_offset, mode="clip"
        )
        blocks = uint64_view[starts[pending] + byte_offset] & byte_masks
        hashes[pending] = hash_pairs(hashes[pending], blocks)
        pending = np.flatnonzero(lengths > byte_offset + 8)
    hashes[pending] = hash_values([padded[starts[i] : stops[i]] for i in pending])
    return hashes
