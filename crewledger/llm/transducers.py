"""Streaming byte-level BPE encoding and decoding with constant-size state."""

import codecs
import re
import struct
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import accumulate, islice, pairwise

from tokenizers.pre_tokenizers import ByteLevel

from crewledger.llm.merge_list import MergeList

# Matches the pieces within which byte-level BPE merges: contractions, letters, digits, punctuation
# and whitespace. Non-ASCII characters are mapped to ASCII placeholders before matching.
_PRETOKENIZE_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_MAX_CONTRACTION_LENGTH = 3

# A full piece cache uses about 100 MB.
REMEMBERED_PIECES = 2**19
_MAX_CACHED_LENGTH = 32
# Long runs of one character or a short pattern produce the same windows repeatedly.
_WINDOW_CACHE_SIZE = 2**10


class _AsciiTranslationTable(dict):
    """A ``str.translate`` table mapping non-ASCII characters to ASCII ones of the same class.

    Classification uses the tokenizer's pre-tokenizer, whose Unicode version may not match Python's.
    """

    def __missing__(self, code_point: int) -> str:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        char = chr(code_point)
        matches = (
            placeholder
            for placeholder in "a0!"
            if len(pre_tokenize(placeholder + char)) == 1
        )
        self[code_point] = char if char.isascii() else next(matches, "\n")
        return self[code_point]


class PieceCodec(dict):
    """A cache from complete pieces to packed ids, shared by all streams of one vocabulary.

    Attributes:
        margin: The number of trailing characters in which more input can change piece boundaries.
    """

    def __init__(self, merges: MergeList):
        super().__init__()
        self.merges = merges
        self.margin = max(map(len, merges.added), default=0) + _MAX_CONTRACTION_LENGTH
        self._window = 2 * (merges.lookahead + max(map(len, merges.token_bytes)))
        self._stable_start = lru_cache(_WINDOW_CACHE_SIZE)(self._find_stable_start)
        self._stand_ins = _AsciiTranslationTable()
        added_tokens = sorted(merges.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text`` into pieces. Each added token is a separate piece."""
        pieces = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                pieces.append(part)
            elif part.isascii():
                pieces += _PRETOKENIZE_PATTERN.findall(part)
            else:
                lengths = map(
                    len, _PRETOKENIZE_PATTERN.findall(part.translate(self._stand_ins))
                )
                pieces += [
                    part[start:stop]
                    for start, stop in pairwise(accumulate(lengths, initial=0))
                ]
        return pieces

    def advance(self, data: bytes, ends_piece: bool) -> tuple[bytes, bytes]:
        """Encode a piece with a sliding window. Return the stable packed ids and leftover bytes."""
        stable_ids, offset = [], 0
        while len(data) - offset >= self._window:
            ids, consumed = self._stable_start(data[offset : offset + self._window])
            stable_ids.append(ids)
            offset += consumed
        if ends_piece:
            return (
                b"".join(stable_ids) + _pack_ids(self.merges.merge(data[offset:])),
                b"",
            )
        return b"".join(stable_ids), data[offset:]

    def _find_stable_start(self, window: bytes) -> tuple[bytes, int]:
        """Return the packed ids of the window's stable prefix and the number of bytes consumed.

        A token is stable if it ends at least ``lookahead`` bytes before the end of the window.
        """
        stable_ids, consumed = [], 0
        for token_id in self.merges.merge(window):
            end = consumed + len(self.merges.token_bytes[token_id])
            if end > len(window) - self.merges.lookahead:
                break
            stable_ids.append(token_id)
            consumed = end
        return _pack_ids(stable_ids), consumed

    def __missing__(self, piece: str) -> bytes:
        if piece in self.merges.added:
            return _pack_ids([self.merges.added[piece]])
        ids, _ = self.advance(piece.encode(), ends_piece=True)
        if len(piece) <= _MAX_CACHED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self._forget_later_half()
            self[piece] = ids
        return ids

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be inserted first."""
        oldest_entries = list(islice(self.items(), len(self) // 2))
        self.clear()
        self.update(oldest_entries)


class StreamEncoder:
    """Incrementally encodes text chunks into the same ids as tokenizing the full text.

    Ids are packed as little-endian uint32 and are never retracted once emitted. Between calls, the
    state is a few characters with unresolved piece boundaries plus less than one window of the
    preceding bytes, regardless of piece length.
    """

    def __init__(self, codec: PieceCodec):
        self._codec = codec
        self._unmerged = b""
        self._unsplit = ""

    def feed(self, text: str, final: bool = False) -> bytes:
        """Encode a chunk and return newly stable ids. ``final`` ends the text, flushing the rest."""
        codec, ids = self._codec, []
        pieces = codec.split(self._unsplit + text)
        pending = ""
        while pieces and not final and len(pending) < codec.margin:
            pending = pieces.pop() + pending

        if pieces and self._unmerged:
            ids.append(self._merge(pieces.pop(0), ends_piece=True))
        ids += map(codec.__getitem__, pieces)
        # A piece this long is a run of one character class, so its suffix alone splits identically.
        if (stable_length := len(pending) - 2 * codec.margin) > 0:
            ids.append(self._merge(pending[:stable_length], ends_piece=False))
            pending = pending[stable_length:]
        self._unsplit = pending
        return b"".join(ids)

    def _merge(self, text: str, ends_piece: bool) -> bytes:
        ids, self._unmerged = self._codec.advance(
            self._unmerged + text.encode(), ends_piece
        )
        return ids


class StreamDecoder:
    """Incrementally decodes token ids into text, handling tokens that end mid-character.

    The state is an incomplete UTF-8 sequence of at most three bytes. Invalid bytes decode to U+FFFD
    and unknown ids are skipped, matching the tokenizer's own decoder.
    """

    def __init__(self, merges: MergeList):
        self._token_bytes = merges.token_bytes
        self._unfinished = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Decode ``ids`` and return the completed characters. ``final`` ends the text."""
        token_bytes = self._token_bytes
        vocab_size = len(self._token_bytes)
        data = self._unfinished + b"".join(
            [token_bytes[token_id] for token_id in ids if token_id < vocab_size]
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
