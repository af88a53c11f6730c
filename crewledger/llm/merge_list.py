"""A byte-level BPE vocabulary with its tokens, merge rules and lookahead bound."""

import json
from collections import defaultdict
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

# Vocabulary files encode these bytes as the Latin-1 character with the same code point. All other
# bytes map, in order, to the characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")

# Up to this many bytes, a linear scan for the lowest-rank merge is faster than maintaining a heap.
_MAX_SCAN_LENGTH = 48


def compute_lookahead_bound(merges: Sequence[Sequence[str]]) -> int:
    """Return a lookahead, in symbols, that guarantees appending text cannot change a token.

    Consider applying the merges in order to a text and to an extension of it. The results agree up
    to a boundary, initially the end of the text. A merge ``(left, right)`` moves the boundary back
    over ``left`` only if ``right`` can start at the boundary, after which ``left`` or the merged
    token starts there. A single pass therefore finds, for each token, how far back the boundary can
    be when that token starts at it.

    Raises:
        ValueError: A merge produces a token that an earlier merge produced or consumed, so applying
            the merges in order would not match the tokenizer.
    """
    max_offsets: dict[str, int] = defaultdict(int)
    for left, right in merges:
        if left + right in max_offsets:
            raise ValueError(f"the merges are out of order at {left!r} + {right!r}")
        max_offsets[left] = max_offsets[left + right] = max(
            max_offsets[left], max_offsets[right] + len(left)
        )
    return max(max_offsets.values(), default=0)


class MergeList:
    """A plain byte-level BPE vocabulary and its merges, parsed from a ``tokenizers`` JSON file.

    Attributes:
        added: Mapping of added tokens, which are matched before any merging, to their ids.
        token_bytes: The bytes of each token, indexed by id. Unused ids map to empty bytes.
        lookahead: The result of ``compute_lookahead_bound``, in bytes.
    """

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        raw_merges = config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]

        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.added).items()
        }
        self.token_bytes = [
            _bytes_of(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)
        ]
        self.lookahead = compute_lookahead_bound(merges)
        self._byte_ids = [
            vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]

    def merge(self, data: bytes) -> list[int]:
        """Encode bytes as token ids, applying the lowest-rank merge first, leftmost on ties."""
        ids = [self._byte_ids[byte] for byte in data]
        return (
            self._merge_by_heap(ids)
            if len(ids) > _MAX_SCAN_LENGTH
            else self._merge_by_scan(ids)
        )

    def _merge_by_scan(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._products)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(min_rank)
            ids[pos] = merged_id = self._products[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged_id), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged_id, ids[pos + 1]), no_merge_rank)
        return ids

    def _merge_by_heap(self, byte_ids: list[int]) -> list[int]:
        """Merge tokens using a min-heap and a circular doubly linked list with a sentinel node."""
        get_rank, ids = self._ranks.get, [*byte_ids, None]
        prev_pos = list(range(-1, len(byte_ids)))
        next_pos = [*range(1, len(ids)), 0]
        ranks = [*map(get_rank, pairwise(ids)), None]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = self._products[rank], None, None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                ranks[left] = rank = get_rank((ids[left], ids[next_pos[left]]))
                if rank is not None:
                    heappush(heap, (rank, left))
        return [token for token in ids if token is not None]


def _bytes_of(token: str) -> bytes:
    is_byte_level = all(char in _CHAR_TO_BYTE for char in token)
    return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    options += [model.get(name) for name in _MODEL_OPTIONS]
    options += [
        token[name] for token in config["added_tokens"] for name in _ADDED_TOKEN_OPTIONS
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(options):
        raise ValueError("the tokenizer is not plain byte-level BPE")
