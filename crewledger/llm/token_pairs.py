"""Align two tokenizations of the same texts into groups and token-level links."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from crewledger.llm.arrays import (
    binary_array,
    bytes_and_offsets,
    lengths_to_offsets,
    run_starts,
)
from crewledger.llm.encoding import ID_TYPE, Encoder
from crewledger.llm.merge_list import MergeList
from crewledger.llm.piece_encoding import PieceEncoder
from crewledger.llm.sparse import Incidence

LinkKind = Literal["overlap", "group"]

# Number of A tokens per incidence matrix block, regardless of text boundaries.
BLOCK_TOKENS = 2**14

# Separator after an id: within one side of a group, after side A, after side B, and at end of text.
_SEPARATORS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """Indices of linked tokens on each side, and the number of bytes or groups they share."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray


@dataclass(frozen=True)
class TokenizedBatch:
    """One tokenizer's concatenated tokens for a batch of texts.

    Attributes:
        firsts: The index of each text's first token, followed by the total token count.
        offsets: The byte offset of each token, followed by the total byte count.
        groups: The group index of each token, followed by the total group count.
    """

    ids: np.ndarray
    firsts: np.ndarray
    offsets: np.ndarray
    groups: np.ndarray

    def columns(self, kind: LinkKind) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte or group range that each token covers in the incidence matrix."""
        if kind == "overlap":
            return self.offsets[:-1], self.offsets[1:]
        return self.groups[:-1], self.groups[:-1] + 1


@dataclass(frozen=True)
class Alignment:
    """Two tokenizations of a batch of texts. A group ends at each shared token boundary."""

    a: TokenizedBatch
    b: TokenizedBatch

    def links(self, kind: LinkKind) -> Iterator[TokenLinks]:
        """Yield the non-zero entries of the incidence matrix product ``A @ B.T``, in order."""
        (a_starts, a_stops), (b_starts, b_stops) = self.a.columns(kind), self.b.columns(
            kind
        )
        for block_start in range(0, len(a_starts), BLOCK_TOKENS):
            block = slice(block_start, block_start + BLOCK_TOKENS)
            starts, stops = a_starts[block], a_stops[block]
            low = np.searchsorted(b_stops, starts[0], side="right")
            high = np.searchsorted(b_starts, stops[-1])
            origin = min(starts[0], b_starts[low])
            width = max(stops[-1], b_stops[high - 1]) - origin
            a_matrix = Incidence.of_ranges(starts - origin, stops - origin, width)
            b_matrix = Incidence.of_ranges(
                b_starts[low:high] - origin, b_stops[low:high] - origin, width
            )
            for rows, columns, values in a_matrix.times(b_matrix.transposed()):
                yield TokenLinks(rows + block_start, columns + low, values)

    def id_pairs(self, links: TokenLinks) -> np.ndarray:
        """Pack each link's A and B ids into the high and low 32 bits of an int64."""
        return self.a.ids[links.a].astype(np.int64) << 32 | self.b.ids[links.b]


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer (A) and a SentencePiece model (B).

    B prepends a space to every text, so A's input gets one too. Special tokens are encoded as plain
    text.
    """

    def __init__(self, a_definition: bytes, b_model: bytes):
        vocabs = (
            MergeList(a_definition).token_bytes,
            PieceEncoder(b_model).token_bytes,
        )
        self._a_definition = a_definition
        self._b_model = b_model
        self._encoders = ()
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        token_ids = range(max(map(len, vocabs)))
        self._packed_type = np.min_scalar_type(token_ids[-1]).newbyteorder("<")
        self._labels = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ]
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Tokenize ``texts`` with both tokenizers and align the results."""
        return self.align_ids(self.tokenize(texts))

    def tokenize(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's A and B ids, packed in the smallest dtype that fits both vocabularies.

        A text gets no tokens if it is empty or fails to round-trip through either tokenizer.
        """
        self._encoders = self._encoders or self._new_encoders()
        prefixed_texts = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        encoded = [encoder.ids(prefixed_texts) for encoder in self._encoders]
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for (ids, counts), vocab in zip(encoded, self._spellings):
            decoded = _join_segments(vocab.take(ids), lengths_to_offsets(counts))
            is_valid &= pc.equal(decoded, prefixed_texts).to_numpy(zero_copy_only=False)

        def pack_valid_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
            valid_ids = ids.astype(self._packed_type)[np.repeat(is_valid, counts)]
            return binary_array(valid_ids, lengths_to_offsets(counts * is_valid))

        return [pack_valid_ids(*side) for side in encoded]

    def release_encoders(self) -> None:
        """Free the tokenizers and their word caches. ``tokenize`` recreates them on demand."""
        if self._encoders:
            self._encoders = ()
            pa.default_memory_pool().release_unused()

    def _new_encoders(self) -> tuple[Encoder, PieceEncoder]:
        tokenizer = Tokenizer.from_buffer(self._a_definition)
        tokenizer.encode_special_tokens = True
        return Encoder(tokenizer), PieceEncoder(self._b_model)

    def align_ids(self, tokenized: Sequence[pa.Array]) -> Alignment:
        """Compute byte offsets and alignment groups from the output of ``tokenize``."""
        sides = []
        for packed, vocab in zip(tokenized, self._spellings):
            data, starts = bytes_and_offsets(packed)
            ids = data.view(self._packed_type).astype(ID_TYPE)
            byte_lengths = pc.binary_length(vocab).take(ids).to_numpy()
            sides.append(
                (
                    ids,
                    starts // self._packed_type.itemsize,
                    lengths_to_offsets(byte_lengths, np.int32),
                )
            )
        groups = _compute_group_indices([offsets for _, _, offsets in sides])
        return Alignment(
            *(
                TokenizedBatch(*side, side_groups)
                for side, side_groups in zip(sides, groups)
            )
        )

    def describe(self, alignment: Alignment) -> pa.Array:
        """Format each text's token ids by group, for example ``a1,a2|b1;a3|b2,b3``."""
        a, b = alignment.a, alignment.b
        label_indices = np.empty(len(a.ids) + len(b.ids), np.uint32)
        for is_b, (side, other) in enumerate([(a, b), (b, a)]):
            other_offsets = run_starts(other.groups)[is_b:]
            for block_start in range(0, len(side.ids), BLOCK_TOKENS):
                groups = side.groups[block_start : block_start + BLOCK_TOKENS + 1]
                positions = np.arange(block_start, block_start + len(groups) - 1)
                sep_indices = np.diff(groups) * (1 + is_b)
                label_indices[positions + other_offsets[groups[:-1]]] = (
                    side.ids[positions] * len(_SEPARATORS) + sep_indices
                )

        text_offsets = a.firsts + b.firsts
        label_indices[np.unique(text_offsets)[1:] - 1] += 1
        return _join_segments(self._labels.take(label_indices), text_offsets).view(
            pa.string()
        )


def _compute_group_indices(side_offsets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """For each side, return the number of complete groups before each of its token offsets."""
    boundary_counts = np.zeros(side_offsets[0][-1] + 1, np.uint8)
    for offsets in side_offsets:
        boundary_counts[offsets] += 1
    return [
        lengths_to_offsets(boundary_counts[offsets[1:]] == len(side_offsets), np.int32)
        for offsets in side_offsets
    ]


def _join_segments(values: pa.Array, boundaries: np.ndarray) -> pa.Array:
    """Concatenate the values between consecutive ``boundaries`` of a new, unsliced array."""
    _, offsets, data = values.buffers()
    return binary_array(
        np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int32)[boundaries]
    )
