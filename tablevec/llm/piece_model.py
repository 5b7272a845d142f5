"""Parse a SentencePiece model file and rebuild it with `tokenizers` library components."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from tablevec.llm.character_map import apply_character_map

WORD_BOUNDARY_MARKER = "▁"

# Enum values and field numbers from SentencePiece's public protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary (pieces, scores and types, indexed by id) and encoding settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialized unigram or BPE model that uses the word boundary marker as a prefix."""
        fields = list(_fields(model_proto))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec = dict(_fields(dict(fields).get(_TRAINER, b"")))
        normalizer_spec = dict(_fields(dict(fields).get(_NORMALIZER, b"")))
        if not entries or trainer_spec.get(_ALGORITHM, UNIGRAM) not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("only models that mark the starts of words are supported")
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=[entry.get(_KIND, NORMAL) for entry in entries],
            algorithm=trainer_spec.get(_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the character map, whitespace collapsing and dummy prefix, as configured.

        Word boundary markers are represented as spaces in the result.
        """
        lengths = pc.binary_length(texts)
        if self.character_map:
            texts = apply_character_map(self.character_map, texts)
        if self.squeeze_spaces:
            trimmed = pc.utf8_rtrim(
                pc.utf8_ltrim(texts, " "), f" {WORD_BOUNDARY_MARKER}"
            )
            texts = pc.replace_substring_regex(trimmed, "  +", " ")
            lengths = pc.binary_length(texts)
        if self.dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.greater(lengths, 0), prefixed, texts)
        return pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for normalized text that already has its dummy prefix."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, "never", split=False
        )
        user_defined = [
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(piece, normalized=False) for piece in user_defined]
        )
        return tokenizer

    def safe_cuts(self) -> np.ndarray:
        """Return a lookup table of byte pairs where text can be split without changing its token ids.

        A split is safe between characters that are never adjacent within a piece. Without byte
        fallback, consecutive unknown characters are fused into one id, so only splits before a
        space are safe.
        """
        is_safe = np.full((256, 256), self.byte_fallback)
        is_safe[:, ord(" ")] = WORD_BOUNDARY_MARKER in self.pieces
        is_safe[:, 0x80:0xC0] = False
        for surface in map(list, self.surfaces()):
            is_safe[surface[:-1], surface[1:]] = False
        return is_safe

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token id decodes to."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _unigram(self) -> models.Unigram:
        # `tokenizers` matches every vocabulary entry against the text. Prefixing special pieces with
        # a space prevents that, because input spaces are replaced by the marker. Byte pieces must
        # keep their names, so they get a score too low to be selected instead.
        penalty_score = min(self.scores) * len("<0x00>") - 1
        vocabulary = [
            (
                (f" {piece}" if kind in (UNKNOWN, CONTROL, UNUSED) else piece, score)
                if kind != BYTE
                else (piece, penalty_score)
            )
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocabulary, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        # The model file has no merge list, so derive one: any two pieces that concatenate to a third
        # form a merge, ranked by that piece's score. SentencePiece breaks ties by taking the leftmost
        # merge, which is the one with the longer left part.
        entries = zip(self.pieces, self.scores, self.kinds)
        scores = {piece: score for piece, score, kind in entries if kind == NORMAL}
        ranked_merges = sorted(
            (-score, -split, piece[:split], piece[split:])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in scores and piece[split:] in scores
        )
        return models.BPE(
            {piece: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in ranked_merges],
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def without_normalizer(model_proto: bytes) -> bytes:
    """Return the serialized model with normalization disabled.

    The overrides are appended, because later protobuf fields take precedence over earlier ones.
    """
    empty_character_map = [_CHARACTER_MAP << 3 | 2, 0]
    overrides = bytes(
        [*empty_character_map, _DUMMY_PREFIX << 3, False, _SQUEEZE_SPACES << 3, False]
    )
    return model_proto + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            fixed_length = {1: 8, 5: 4}.get(wire_type)
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (fixed_length, offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError("the model file is damaged")
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * index)
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("the model file is damaged")
