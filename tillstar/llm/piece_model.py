"""Parse a SentencePiece model file without the SentencePiece library and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Field numbers from the SentencePiece protobuf schema, grouped by message.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2

# Append this to a serialised model to disable its character map, dummy prefix and whitespace collapsing.
IDENTITY_NORMALISER_SPEC = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _DUMMY_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
)


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encode/decode settings of a unigram or BPE model. A piece's ID is its index in ``pieces``."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: bytes

    def normaliser(self) -> normalizers.Normalizer | None:
        """The character map and the squeezing of spaces, or None if the model has neither."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that expects normalised text with the dummy prefix already applied."""
        tokenizer = Tokenizer(
            self._unigram() if self.is_unigram else self._byte_pairs()
        )
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        unknown = "".join(
            sorted(set("<>x0123456789ABCDEF") - {piece.text for piece in self.pieces})
        )
        if self.is_unigram and self.byte_fallback and unknown:
            # Any piece outscores an unknown character, so split on those to stop literal text from matching a byte piece.
            steps.append(pre_tokenizers.Split(Regex(f"[{unknown}]"), "isolated"))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        return tokenizer

    def stays_within_words(self) -> bool:
        """Return True if no piece crosses a word boundary, so words can be encoded independently."""
        return not any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token ID."""
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface,
        }
        return [
            (
                bytes([int(text[1:-1], 16)])
                if kind == PieceType.BYTE
                else special_surfaces.get(
                    kind, text.replace(SPACE_MARKER, " ").encode()
                )
            )
            for text, _, kind in self.pieces
        ]

    def _unigram(self) -> models.Model:
        # Literal "<s>" or "<0x41>" must encode as ordinary text. The model never sees spaces, so a space-prefixed
        # piece never matches. Byte pieces must keep their names, so score them below any six characters instead.
        penalty_score = 6 * min(piece.score for piece in self.pieces) - 1
        vocabulary = [
            (
                (text, score)
                if kind == PieceType.NORMAL
                else (text if kind == PieceType.BYTE else f" {text}", penalty_score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocabulary, self._unknown_id(), self.byte_fallback)

    def _byte_pairs(self) -> models.Model:
        # Two pieces can merge if their concatenation is also a piece, highest score first. SentencePiece breaks
        # ties by merging the leftmost pair; sorting longer left parts first has the same effect.
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        candidate_pairs = (
            (text[:index], text[index:])
            for text in scores
            for index in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in candidate_pairs
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocabulary = {
            piece.text: token_id for token_id, piece in enumerate(self.pieces)
        }
        unk_token = self.pieces[self._unknown_id()].text
        return models.BPE(
            vocabulary,
            merges,
            unk_token=unk_token,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)


def parse_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse a serialised model. Raises ValueError if it is corrupt or uses a feature that cannot be converted exactly."""
    model = _parse_protobuf_fields(model_bytes)
    trainer_spec, normaliser_spec = (
        _parse_singular_fields(b"".join(model[field_number]))
        for field_number in (_TRAINER, _NORMALISER)
    )
    pieces = [
        Piece(
            fields[_TEXT].decode(),
            struct.unpack("<f", fields.get(_SCORE, bytes(4)))[0],
            PieceType(fields.get(_KIND, PieceType.NORMAL)),
        )
        for fields in map(_parse_singular_fields, model[_PIECES])
    ]
    piece_types = {piece.kind for piece in pieces}
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if PieceType.UNKNOWN not in piece_types:
        raise ValueError(
            "This is no SentencePiece model: it has no piece for unknown text."
        )
    if model_type not in (_UNIGRAM, _BPE) or piece_types & {
        PieceType.USER_DEFINED,
        PieceType.UNUSED,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported."
        )
    if trainer_spec.get(_MARKER_AS_SUFFIX) or not normaliser_spec.get(
        _ESCAPE_SPACES, True
    ):
        raise ValueError(
            f"Only models that start a word with {SPACE_MARKER} are supported."
        )
    return PieceModel(
        pieces,
        is_unigram=model_type == _UNIGRAM,
        byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
        character_map=normaliser_spec.get(_CHARACTER_MAP, b""),
        dummy_prefix=bool(normaliser_spec.get(_DUMMY_PREFIX, True)),
        squeeze_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )


def _parse_singular_fields(message: bytes) -> dict[int, int | bytes]:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Map each field number in a protobuf message to its values: ints for varints, bytes for other wire types."""
    fields = defaultdict(list)
    offset = 0
    fixed_lengths = {1: 8, 5: 4}
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        value, offset = (
            (fixed_lengths[wire_type], offset)
            if wire_type in fixed_lengths
            else _read_varint(message, offset)
        )
        if wire_type != 0:
            value, offset = message[offset : offset + value], offset + value
        if wire_type not in (0, 1, 2, 5) or offset > len(message):
            raise ValueError("The model file is damaged.")
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("The model file is damaged.")
