"""Find the maximal repetitions of a sequence using a suffix automaton and a link-cut tree.

Each automaton state is coloured with the last end position of its strings. Appending a symbol
recolours the whole suffix-link path from the new state to the root, and the single-colour segments
of that path are exactly the preferred paths traversed by a link-cut *access*. A segment's deepest
state is the longest suffix that also ended at the position given by the segment's colour. If the
distance between the two end positions is at most that suffix's length, the occurrences are adjacent
or overlap, and form a square (tandem repeat).

This takes O(n log n) time and a few dozen bytes per symbol, plus the explicitly stored transitions.
"""

from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

# Sentinel for a missing state. Arrays have a spare last slot, so writes to this index are harmless.
_NONE = -1


def find_maximal_repetitions(
    symbols: Sequence[Hashable],
) -> Iterator[tuple[int, int, int]]:
    """Yield the ``start``, ``length`` and smallest ``period`` of every run of at least two periods.

    Once a run completes its second period, a square with that period ends at each of its symbols.
    The run therefore ends as soon as a symbol has no such square.
    """
    automaton = SuffixAutomaton(symbols)
    active_runs: dict[int, int] = {}
    for end in range(1, len(symbols) + 1):
        squares = {
            end - last_end: last_end - length
            for length, last_end in automaton.append()
            if end - last_end <= length
        }
        for period, start in active_runs.items():
            if period not in squares:
                yield start, end - 1 - start, period
        active_runs = squares
    for period, start in active_runs.items():
        yield start, len(symbols) - start, period


class SuffixAutomaton:
    """A suffix automaton built incrementally over ``symbols``.

    State ``i`` represents the prefix of length ``i``, so its transition to ``i + 1`` is implicit.
    Clones are numbered after all prefix states.
    """

    def __init__(self, symbols: Sequence[Hashable]):
        self._symbols = symbols
        self._end = 0
        self._length = array("i", range(len(symbols) + 1))
        self._link = array("i", [_NONE]) * (2 * len(symbols) + 2)
        self._side_moves: dict[int, dict[Hashable, int]] = defaultdict(dict)
        self._tree = ColouredLinkCutTree(len(self._link))

    def append(self) -> list[tuple[int, int]]:
        """Extend the automaton with the next symbol.

        Returns:
            A ``(length, last_end)`` pair for each position where some suffix last ended: the length
            of the longest such suffix, and that position as a symbol offset from the start.
        """
        symbol = self._symbols[self._end]
        link = self._link
        state, target = link[self._end], None
        self._end = new_state = self._end + 1
        while state != _NONE and (target := self._move(state, symbol)) is None:
            self._side_moves[state][symbol] = new_state
            state = link[state]

        if target is None:
            link[new_state] = 0
        elif self._length[target] == self._length[state] + 1:
            link[new_state] = target
        else:
            link[new_state] = self._clone(state, symbol, target)
        segments = self._tree.attach(new_state, link[new_state], colour=new_state)
        return [
            (self._length[deepest_state], colour) for deepest_state, colour in segments
        ]

    def _move(self, state: int, symbol: Hashable) -> int | None:
        if state < self._end and self._symbols[state] == symbol:
            return state + 1
        return self._side_moves[state].get(symbol)

    def _clone(self, state: int, symbol: Hashable, target: int) -> int:
        """Split ``target``, moving the strings that end at the current position into a clone."""
        clone, link = len(self._length), self._link
        self._length.append(self._length[state] + 1)
        self._side_moves[clone].update(self._side_moves.get(target, ()))
        if target < self._end:
            self._side_moves[clone][self._symbols[target]] = target + 1
        link[clone], link[target] = link[target], clone
        self._tree.insert_above(clone, target)
        while state != _NONE and self._move(state, symbol) == target:
            self._side_moves[state][symbol] = clone
            state = link[state]
        return clone


class ColouredLinkCutTree:
    """A link-cut tree rooted at node 0, in which each preferred path has one colour.

    Each path is a splay tree ordered by depth. The splay root stores the colour, and its parent
    pointer is the path-parent pointer.
    """

    def __init__(self, size: int):
        self._left, self._right, self._parent = (
            array("i", [_NONE]) * size for _ in range(3)
        )
        self._colour = array("i", [0]) * size

    def attach(self, leaf: int, node: int, colour: int) -> list[tuple[int, int]]:
        """Link a new leaf under ``node`` and recolour its path to the root with ``colour``.

        Returns:
            The deepest node and previous colour of each recoloured segment, in bottom-up order.
        """
        right = self._right
        parent = self._parent
        colours = self._colour
        parent[leaf], child, segments = node, leaf, []
        while node != _NONE:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, parent[node]
        colours[child] = colour
        return segments

    def insert_above(self, new_node: int, node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on the same preferred path."""
        self._splay(node)
        self._left[new_node] = self._left[node]
        self._parent[self._left[new_node]] = new_node
        self._left[node], self._parent[new_node] = new_node, node

    def _splay(self, node: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        while left[parent_node := parent[node]] == node or right[parent_node] == node:
            grandparent = parent[parent_node]
            if left[grandparent] == parent_node or right[grandparent] == parent_node:
                self._rotate(
                    parent_node
                    if (left[grandparent] == parent_node) == (left[parent_node] == node)
                    else node
                )
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        parent_node = parent[node]
        grandparent = parent[parent_node]
        if left[grandparent] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent_node] == node else (right, left)
        )
        same_side[parent_node] = opposite_side[node]
        parent[opposite_side[node]] = parent_node
        opposite_side[node], parent[parent_node], parent[node] = (
            parent_node,
            node,
            grandparent,
        )
        self._colour[node] = self._colour[parent_node]
