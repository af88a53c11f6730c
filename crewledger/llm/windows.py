"""Windowed tokenization of long text that has no safe split point.

A tokenizer needs on the order of a hundred bytes of memory per input byte, so a few megabytes of
Chinese, base64 or minified JSON can take gigabytes to encode.

A token sequence is the BPE encoding of its text if and only if every adjacent pair of tokens is
the encoding of that pair's text. Two windows can therefore be merged wherever they share a token
boundary and continue with the same tokens.
"""

import unicodedata
from collections.abc import Callable

import numpy as np

WINDOW_CHARS = 2**16

# Half the overlap must be longer than the longest token, so that it contains a token boundary.
OVERLAP_CHARS = 2**10


def encode_in_windows(text: str, encode: Callable[[str], list[int]]) -> np.ndarray:
    """Compute ``encode(text)`` for a BPE tokenizer by encoding overlapping windows.

    Every window boundary is verified. If none is valid, the window doubles, so the result is exact.
    """
    chunks, start, stop = [], 0, WINDOW_CHARS
    ids = encode(text[:stop])
    while stop < len(text):
        if boundary := _find_window_boundary(text, stop, ids, encode):
            start, prefix_len, next_ids = boundary
            chunks.append(np.array(ids[:prefix_len], np.uint32))
            ids, stop = next_ids, stop + WINDOW_CHARS
        else:
            stop += stop - start
            ids = encode(text[start:stop])
    return np.concatenate([*chunks, np.array(ids, np.uint32)])


def _find_window_boundary(
    text: str, stop: int, ids: list[int], encode: Callable[[str], list[int]]
) -> tuple[int, int, list[int]] | None:
    """Return the next window's start, the count of ``ids`` before it and its token ids, or None."""
    for start in range(stop - OVERLAP_CHARS, stop - OVERLAP_CHARS // 2):
        # Never split at a combining mark: normalisation reorders runs of them, whatever the length.
        if unicodedata.combining(text[start]):
            continue
        overlap_ids = encode(text[start:stop])
        prefix_len = len(ids) - len(overlap_ids)
        if prefix_len >= 0 and ids[prefix_len:] == overlap_ids:
            next_ids = encode(text[start : stop + WINDOW_CHARS])
            check_len = len(overlap_ids) // 2
            return (
                (start, prefix_len, next_ids)
                if next_ids[:check_len] == overlap_ids[:check_len]
                else None
            )
    return None
