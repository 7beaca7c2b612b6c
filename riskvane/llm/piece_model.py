"""Parse the vocabulary and options from a SentencePiece model file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values from the SentencePiece protobuf schema: piece types and the two score-based model types.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
        if data[position - 1] < 0x80:
            return value, position


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[start : start + size]
            position = start + size
        yield field_number, value


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id, and its text normalisation options."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a serialised unigram or BPE model with byte fallback.

        Raises ValueError for models with normalisation rules, user-defined pieces or trailing whitespace markers.
        """
        fields = list(_iter_fields(content))
        entries = [dict(_iter_fields(value)) for number, value in fields if number == 1]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_fields(
                    b"".join(value for number, value in fields if number == section)
                )
            )
            for section in (2, 3)
        )
        model = cls(
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(3, NORMAL) for entry in entries),
            algorithm=trainer_spec.get(3, UNIGRAM),
            add_dummy_prefix=bool(normalizer_spec.get(3, True)),
            remove_extra_spaces=bool(normalizer_spec.get(4, True)),
        )
        unsupported = {
            "an algorithm other than unigram or BPE": model.algorithm
            not in (UNIGRAM, BPE),
            "no byte fallback": model.kinds.count(BYTE) != 256,
            "user-defined or unused pieces": not set(model.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "normalisation rules": normalizer_spec.get(2),
            "unescaped or trailing space marks": not normalizer_spec.get(5, True)
            or trainer_spec.get(24),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(
                f"The model is not supported, as it has {' and '.join(found)}."
            )
        return model

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for the given piece type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def normalize(self, text: str) -> str:
        """Apply the model's whitespace options and replace spaces with the `SPACE` marker."""
        if self.remove_extra_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(f" {SPACE}")
        return (f" {text}" if text and self.add_dummy_prefix else text).replace(
            " ", SPACE
        )

    def surface(self, piece_id: int) -> bytes:
        """Decode a piece id to bytes."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {
            NORMAL: piece.replace(SPACE, " "),
            UNKNOWN: " \N{DOUBLE QUESTION MARK} ",
            CONTROL: "",
        }[kind].encode()
