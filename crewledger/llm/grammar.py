"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000)."""

from dataclasses import dataclass

import numpy as np

from crewledger.llm.arrays import HASH_MULTIPLIER, lengths_to_offsets, run_starts

# A rule stores two symbols and a length, so it breaks even at about four occurrences of its pair.
MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols, and the rules that expand it to token ids.

    Symbols below ``alphabet`` are token ids. The nonterminal ``alphabet + i`` represents
    ``left[i]`` followed by ``right[i]``, and expands to ``lengths[i]`` ids.
    """

    alphabet: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``. Rules outside that range are never expanded."""
        sizes = np.concatenate([np.ones(self.alphabet, np.int64), self.lengths])
        offsets = lengths_to_offsets(sizes.take(self.sequence))
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        is_partial = start > 0 or stop < offsets[-1]
        ids = np.empty(max(stop - start, 0), np.uint32)

        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if is_partial:
                in_range = (positions < len(ids)) & (positions + sizes[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            # A nonterminal written here is a placeholder, later overwritten by the actual token id.
            ids[positions.clip(0) if is_partial else positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.alphabet)
            rules = symbols[nonterminals] - self.alphabet
            positions = positions[nonterminals]
            left = self.left.take(rules)
            symbols = np.concatenate([left, self.right.take(rules)])
            positions = np.concatenate([positions, positions + sizes.take(left)])
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs of adjacent symbols with new symbols, until no pair is frequent.

    Each pass creates many rules at once. An occurrence is replaced when its pair is more frequent
    than the two that overlap it, which matches the order of replacing one pair at a time. A rare
    pair never becomes frequent, so each pass scans only the ranges that are still active.
    """
    alphabet_size = next_symbol = int(ids.max(initial=0)) + 1
    sequence = ids.astype(np.uint32)
    output_mask = np.ones(len(ids), bool)
    sizes = np.ones(alphabet_size, np.uint32)
    lefts, rights = [sizes[:0]], [sizes[:0]]

    symbols = sequence.copy()
    positions = np.arange(len(ids))
    is_active = np.ones(len(ids), bool)
    is_active[-1:] = False
    while is_active.any():
        pairs, rank = _rank_frequent_pairs(symbols, is_active, next_symbol)
        is_active = rank > 0
        selected = _find_local_maxima(rank)
        has_rule = np.bincount(rank[selected], minlength=len(pairs) + 1) >= 2
        selected = selected[has_rule.take(rank[selected])]

        left, right = np.divmod(pairs[has_rule[1:]], next_symbol)
        lefts.append(left.astype(np.uint32))
        rights.append(right.astype(np.uint32))
        sizes = np.concatenate([sizes, sizes[left] + sizes[right]])
        new_symbols = (next_symbol - 1 + np.cumsum(has_rule, dtype=np.uint32)).take(
            rank[selected]
        )
        next_symbol += len(left)

        symbols[selected] = sequence[positions[selected]] = new_symbols
        output_mask[positions[selected + 1]] = False
        is_active[selected] = is_active[selected + 1]
        is_pending = is_active.copy()
        is_pending[1:] |= is_active[:-1]
        is_pending[selected + 1] = False
        pending = np.flatnonzero(is_pending)
        symbols = symbols[pending]
        positions = positions[pending]
        is_active = is_active[pending]

    rules = np.concatenate(lefts), np.concatenate(rights)
    return Grammar(
        alphabet_size,
        *rules,
        sizes[alphabet_size:],
        sequence[np.flatnonzero(output_mask)]
    )


def _rank_frequent_pairs(
    symbols: np.ndarray, is_active: np.ndarray, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent active pairs by ascending frequency, and the pair rank at each position.

    A pair is encoded as ``left * base + right``. Ranks start at 1; all other positions get 0.
    """
    pairs = symbols.astype(np.int64)
    pairs *= base
    pairs[:-1] += symbols[1:]
    pairs[~is_active] = -1
    positions = _sort_in_place(pairs)
    starts = run_starts(pairs)
    pairs, counts = pairs[starts], np.diff(starts, append=len(pairs))

    frequent = np.flatnonzero((counts >= MIN_PAIR_FREQUENCY) & (pairs >= 0))
    # Break ties by hash, so that a long repeat shrinks along its whole length in every pass.
    frequent = frequent[
        np.lexsort(
            [pairs[frequent].view(np.uint64) * HASH_MULTIPLIER, counts[frequent]]
        )
    ]
    rank_of_pair = np.zeros(len(pairs), np.int32)
    rank_of_pair[frequent] = np.arange(1, len(frequent) + 1)
    rank = np.empty(len(symbols), np.int32)
    rank[positions] = np.repeat(rank_of_pair, counts)
    return pairs[frequent], rank


def _sort_in_place(pairs: np.ndarray) -> np.ndarray:
    """Sort ``pairs`` in place and return the original position of each element."""
    index_bits = len(pairs).bit_length()
    if int(pairs.max()).bit_length() + index_bits > 63:
        positions = np.argsort(pairs)
        pairs[:] = pairs[positions]
        return positions
    # Sorting value and index packed into one integer is several times faster than argsort.
    pairs <<= index_bits
    pairs |= np.arange(len(pairs), dtype=np.uint32)
    pairs.sort()
    positions = pairs & (2**index_bits - 1)
    pairs >>= index_bits
    return positions


def _find_local_maxima(rank: np.ndarray) -> np.ndarray:
    """Return the positions whose pair outranks both overlapping pairs. No two are adjacent."""
    rank = np.pad(rank, 1)
    # In a run of one symbol the same pair overlaps itself, so skip every second occurrence.
    repeats = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] > 0)) + 1
    runs = run_starts(repeats - np.arange(len(repeats)))
    run_start = np.repeat(repeats[runs], np.diff(runs, append=len(repeats)))
    rank[repeats[(repeats - run_start) % 2 == 0]] = 0
    return np.flatnonzero((rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:]))
