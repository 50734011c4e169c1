"""Parser for SentencePiece model files, which use the protobuf format."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by id, and its normalisation settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    merges: bool
    byte_fallback: bool
    character_rules: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Load a model file. Raises ``ValueError`` for unsupported features, which would produce incorrect ids."""
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        kinds = [entry.get(_PIECE_KIND, PieceType.NORMAL.value) for entry in entries]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
            "does not mark the start of words": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(kinds),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"The model {path} {' and '.join(reasons)}.")
        return cls(
            pieces=[entry[_PIECE_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ],
            kinds=kinds,
            merges=model_type == _BPE,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_rules=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
        )

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def byte_ids(self) -> list[int]:
        """Return the piece ids for byte values 0 to 255."""
        ids = self.ids_of(PieceType.BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs. Values are integers for varints and raw bytes otherwise."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
