"""Load the vocabulary from a SentencePiece model file."""

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


class PieceModel(NamedTuple):
    """A BPE vocabulary. Pieces are stored with plain spaces instead of ``SPACE_MARK``."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    control_ids: list[int]
    surfaces: list[bytes]
    dummy_prefix: bool


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a BPE model with byte fallback and no normalization. Raise ``ValueError`` for other models."""
    fields = list(_fields(Path(path).read_bytes()))
    fields_by_number = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_fields(fields_by_number.get(field, b"")))
        for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    ids = {}
    scores = {}
    byte_ids = {}
    control_ids = []
    surfaces = []
    for token_id, piece in enumerate(
        dict(_fields(value)) for field, value in fields if field == _PIECE
    ):
        text, piece_type = piece[_TEXT].decode().replace(SPACE_MARK, " "), piece.get(
            _KIND, _NORMAL
        )
        if piece_type == _NORMAL:
            ids[text], scores[text], surface = (
                token_id,
                piece.get(_SCORE, 0.0),
                text.encode(),
            )
        elif piece_type == _BYTE:
            surface = bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
            byte_ids[surface[0]] = token_id
        elif piece_type == _CONTROL:
            surface = b""
            control_ids.append(token_id)
        elif piece_type == _UNKNOWN:
            surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        else:
            raise ValueError(f"{path} has user-defined or unused pieces")
        surfaces.append(surface)

    requirements = {
        "be a BPE model": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
        "have byte fallback": len(byte_ids) == 256,
        "map no characters": not normalizer.get(_CHARACTER_MAP)
        and not denormalizer.get(_CHARACTER_MAP),
        "keep runs of spaces": not normalizer.get(_SQUEEZE_SPACES, 1),
        "mark spaces": normalizer.get(_ESCAPE_SPACES, 1),
        "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
        "have no piece across words": not any(re.search("[^ ] ", text) for text in ids),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} must {' and '.join(unmet)}")
    ids_by_byte = [byte_ids[value] for value in range(256)]
    return PieceModel(
        ids,
        scores,
        ids_by_byte,
        control_ids,
        surfaces,
        bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type == 2:
            length, start = _read_varint(message, offset)
            value = message[start : start + length]
            offset = start + length
        elif wire_type == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
