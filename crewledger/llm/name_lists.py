"""Delta encoding for sorted lists of 64-bit ids, compact enough to shuffle billions of them.

Each row stores a list's ``first`` id and the deltas between consecutive ids, with one column per
byte plane. Deltas in a long sorted list are small, so the high-order columns are all zeros and
shuffle compression removes them.
"""

import numpy as np
import pyarrow as pa

from crewledger.llm.arrays import binary_array, bytes_and_offsets

_DELTA_COLUMNS = [f"gap{byte}" for byte in range(8)]

LIST_SCHEMA = ", ".join(["first long", *(f"{name} binary" for name in _DELTA_COLUMNS)])


def delta_encode_lists(ids: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
    """Encode the lists beginning at ``starts`` as columns. Each must be ascending and non-empty."""
    deltas = np.diff(ids, prepend=ids[:1]).astype("<u8", copy=False)
    deltas[starts] = 0
    offsets = np.append(starts, len(ids))
    planes = deltas.view(np.uint8).reshape(-1, 8).T
    columns = {
        name: binary_array(plane, offsets)
        for name, plane in zip(_DELTA_COLUMNS, planes)
    }
    return {"first": pa.array(ids[starts].view(np.int64)), **columns}


def delta_decode_lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode all rows and return the concatenated ids and the length of each list."""
    planes = [bytes_and_offsets(table[name]) for name in _DELTA_COLUMNS]
    offsets = planes[0][1]
    deltas = np.stack([plane for plane, _ in planes], axis=1).view("<u8").ravel()
    ids = np.cumsum(deltas, dtype=np.uint64)
    lengths = np.diff(offsets)
    ids += np.repeat(
        table["first"].to_numpy().view(np.uint64) - ids[offsets[:-1]], lengths
    )
    return ids, lengths
