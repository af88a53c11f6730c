"""Encode Arrow batches of text with a SentencePiece BPE model in bounded memory."""

from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from crewledger.llm.arrays import lengths_to_offsets
from crewledger.llm.encoding import ID_TYPE, WordEncoder
from crewledger.llm.windows import WINDOW_CHARS, encode_in_windows

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Prepended to each word so it cannot merge with the dummy prefix space the model adds to its input.
_SENTINEL = "\x00"
_WORDS_PER_CALL = 2**12

_PROBE_TEXT = "  Two  spaces,\ta \N{LATIN SMALL LIGATURE FI}ne\n\N{SNOWMAN} \U00010348 "


class PieceEncoder(WordEncoder):
    """SentencePiece encoder for texts that already start with the model's dummy prefix space.

    BPE only merges adjacent symbols, so a text can be split between any two characters that are
    never adjacent within a piece. Split points come from the vocabulary and work for any script.

    Attributes:
        token_bytes: The bytes each piece represents, indexed by token id.

    Raises:
        ValueError: If the model alters its input, so pieces cannot be aligned to the original text.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        self.token_bytes = list(
            map(self._bytes_of, range(self._processor.get_piece_size()))
        )
        decoded = b"".join(
            self.token_bytes[token_id]
            for token_id in self._processor.encode(_PROBE_TEXT)
        )
        if decoded != f" {_PROBE_TEXT}".encode():
            raise ValueError(
                "the model must add a space to a text and keep all of its bytes"
            )
        self._guard_ids = len(self._processor.encode(_SENTINEL))

        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        marker_bytes = _SPACE_MARK.encode()
        for piece in self.token_bytes:
            self._can_cut[list(piece[:-1]), list(piece[1:])] = False
        # The model treats a literal space marker in the input as a space.
        self._can_cut[:, marker_bytes[0]] &= self._can_cut[:, ord(" ")]
        self._can_cut[marker_bytes[-1]] &= self._can_cut[ord(" ")]

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        return piece.replace(_SPACE_MARK, " ").encode()

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.pad(self._can_cut.ravel()[byte_pairs], 1)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            if max(map(len, batch)) <= WINDOW_CHARS:
                encoded = self._encoded(batch)
            else:
                encoded = [
                    encode_in_windows(word, self._encoded_alone) for word in batch
                ]
            ids.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encoded(self, words: list[str]) -> list[list[int]]:
        prefixed_ids = self._processor.encode(
            [_SENTINEL + word for word in words], num_threads=1
        )
        return [ids[self._guard_ids :] for ids in prefixed_ids]

    def _encoded_alone(self, word: str) -> list[int]:
        return self._encoded([word])[0]
