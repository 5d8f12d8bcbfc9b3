"""Load the vocabulary and scores of a pretrained SentencePiece model."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import sentencepiece

# The character SentencePiece uses to represent a space within a piece.
SPACE_MARK = "\u2581"
DEFAULT_MODEL = "piece_bpe_32k.model"


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and scores, indexed by token ID. Control pieces have an empty surface.

    `pieces` maps the text of each regular piece, with space markers replaced by spaces, to its ID.
    `byte_ids` holds the IDs of the 256 byte-fallback pieces.
    """

    surfaces: Sequence[bytes]
    scores: Sequence[float]
    pieces: Mapping[str, int]
    byte_ids: Sequence[int]
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file on the submitting machine, by default from `TOKENIZER_DIR`.

        The model must have an EOS token, and byte fallback so that any text can be encoded.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)) or model.eos_id() < 0:
            raise ValueError(f"{path} lacks byte fallback or an end piece")
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in piece_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        surfaces = {piece_id: text.encode() for text, piece_id in pieces.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        return cls(
            [surfaces.get(piece_id, b"") for piece_id in piece_ids],
            [model.get_score(piece_id) for piece_id in piece_ids],
            pieces,
            byte_ids,
            model.eos_id(),
        )
