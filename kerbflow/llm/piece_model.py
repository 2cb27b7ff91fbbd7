"""Load the vocabulary from a SentencePiece BPE model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# SentencePiece's whitespace marker, and its enum values for piece types and the BPE model type.
SPACE_MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for encoding and decoding. Pieces use plain spaces, not `SPACE_MARKER`."""

    ids: dict[str, int]
    ranks: dict[
        str, float
    ]  # Merge priority by resulting piece; lower ranks merge first.
    byte_ids: list[int]  # Byte fallback token IDs for out-of-vocabulary characters.
    surfaces: list[bytes]  # Decoded bytes, indexed by token ID.
    adds_space: bool  # Whether to prepend a space to the text before encoding.


def read_piece_model(path: str) -> PieceModel:
    """Read a model file from the machine that submits the job.

    Raises ``ValueError`` if the model's encoding cannot be reproduced exactly: it is not BPE with
    byte fallback, it normalises its input, or it has user-defined pieces.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer_spec, normaliser_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b""))) for number in (2, 3)
    )
    pieces = [
        dict(_iter_protobuf_fields(value)) for number, value in fields if number == 1
    ]

    ids, ranks, byte_ids, surfaces = {}, {}, {}, []
    for token_id, piece in enumerate(pieces):
        text = piece[1].decode().replace(SPACE_MARKER, " ")
        piece_type = piece.get(3, NORMAL)
        if piece_type == NORMAL:
            ids[text], ranks[text] = (
                token_id,
                -struct.unpack("<f", piece.get(2, bytes(4)))[0],
            )
            surfaces.append(text.encode())
        elif piece_type == BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif piece_type in (UNKNOWN, CONTROL):
            surfaces.append(
                trainer_spec.get(44, " ⁇ ".encode()) if piece_type == UNKNOWN else b""
            )
        else:
            raise ValueError(f"{path} has a user-defined or unused piece: {text!r}")

    requirements = {
        "the merge type": trainer_spec.get(3) == BPE_MODEL_TYPE,
        "byte fallback": len(byte_ids) == 256,
        "spaces that lead their words": not trainer_spec.get(24)
        and normaliser_spec.get(5, True),
        "no normalisation": not normaliser_spec.get(2)
        and not normaliser_spec.get(4, True),
        "a piece for each character of its pieces": set("".join(ids)) <= ids.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} must be a model with {', '.join(unmet)}")
    ordered_byte_ids = [byte_ids[byte] for byte in range(256)]
    return PieceModel(
        ids,
        ranks,
        ordered_byte_ids,
        surfaces,
        adds_space=bool(normaliser_spec.get(3, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
