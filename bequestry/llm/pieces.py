"""SentencePiece vocabulary loading, and pre-tokenization at boundaries that no piece spans."""

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

from bequestry.llm.arrays import lengths_to_offsets
from bequestry.llm.texts import Texts

DEFAULT_MODEL = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def default_model_path() -> str:
    """Return the path of the default model under the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "give the path of a SentencePiece model, or set TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class Vocabulary(NamedTuple):
    """A lossless SentencePiece model, with no normalization and byte fallback for rare characters.

    ``spellings`` maps each token id to its bytes, which are empty for control tokens.
    """

    serialized: bytes
    spellings: list[bytes]
    ordinary_ids: list[int]
    byte_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file on the driver. The model is shipped to executors with the job."""
        serialized = Path(path or default_model_path()).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        test_text = " ﬁ  Ａ\tA "
        preserves_text = model.normalize(test_text) == f" {test_text}".replace(
            " ", SPACE_MARK
        )
        if not preserves_text or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "the model must keep texts as they are, and fall back on bytes"
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        bytes_by_id = {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in ordinary_ids
        }
        bytes_by_id |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        piece_bytes = [bytes_by_id.get(piece_id, b"") for piece_id in ids]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        return cls(
            serialized, piece_bytes, ordinary_ids, np.array(byte_ids, np.int32), scores
        )

    def cut_table(self) -> np.ndarray:
        """Return a lookup table marking byte pairs at a character boundary that no piece spans."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        pieces = [self.spellings[piece_id] for piece_id in self.ordinary_ids]
        left_bytes = np.frombuffer(b"".join(piece[:-1] for piece in pieces), np.uint8)
        right_bytes = np.frombuffer(b"".join(piece[1:] for piece in pieces), np.uint8)
        can_split[left_bytes, right_bytes] = False
        return can_split.ravel()


def pre_tokenize(texts: Texts, split_table: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Return pre-tokens that can be tokenized independently, and each text's offsets into them.

    A pre-token is roughly a word with its leading space. As in SentencePiece, a space is prepended
    to every non-empty text.
    """
    is_nonempty = texts.lengths > 0
    data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
    text_offsets = texts.offsets + lengths_to_offsets(is_nonempty)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Texts(data, offsets), np.searchsorted(offsets, text_offsets)
