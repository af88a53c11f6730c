"""Binary matrices in compressed sparse row (CSR) format, and their multiplication."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from crewledger.llm.arrays import lengths_to_offsets, concat_ranges, run_starts

# Products are computed in blocks of rows that each take roughly this many additions.
STEP_ADDITIONS = 2**18


@dataclass(frozen=True)
class Incidence:
    """A binary CSR matrix with ``width`` columns.

    Row ``i`` has ones at ``columns[pointers[i] : pointers[i + 1]]``.
    """

    pointers: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_ranges(
        cls, starts: np.ndarray, stops: np.ndarray, width: int
    ) -> "Incidence":
        """Build a matrix with one row per ``[start, stop)`` range of columns."""
        return cls(
            lengths_to_offsets(stops - starts),
            concat_ranges(starts, stops - starts),
            width,
        )

    def transposed(self) -> "Incidence":
        """Return the transpose of this matrix."""
        num_rows = len(self.pointers) - 1
        row_indices = np.repeat(np.arange(num_rows), np.diff(self.pointers))
        pointers = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Incidence(
            pointers, row_indices[np.argsort(self.columns, kind="stable")], num_rows
        )

    def times(
        self, other: "Incidence"
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the product's non-zero entries in order, as blocks of (rows, columns, values).

        Uses Gustavson's algorithm: each output row is the sum of the rows of ``other`` selected by
        the column indices of this matrix's row. Only non-zero entries are visited.
        """
        row_lengths = np.diff(other.pointers)[self.columns]
        addition_offsets = lengths_to_offsets(row_lengths)[self.pointers]
        block_starts = run_starts(addition_offsets[:-1] // STEP_ADDITIONS).tolist()
        for start, stop in pairwise([*block_starts, len(self.pointers) - 1]):
            block = slice(self.pointers[start], self.pointers[stop])
            coords = np.repeat(
                np.arange(start, stop) << 32,
                np.diff(addition_offsets[start : stop + 1]),
            )
            coords |= other.columns[
                concat_ranges(other.pointers[self.columns[block]], row_lengths[block])
            ]
            coords.sort(kind="stable")
            unique_indices = run_starts(coords)
            unique_coords = coords[unique_indices]
            yield unique_coords >> 32, unique_coords & 0xFFFFFFFF, np.diff(
                unique_indices, append=len(coords)
            )
