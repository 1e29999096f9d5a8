"""SentencePiece text normalization that tracks the source offset of every output byte."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")
# Protobuf field numbers and enum values in a SentencePiece model file.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_MODEL_TYPE, _BPE, _SPACE_AS_SUFFIX = 3, 2, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
# Appending these fields to a model clears its character map and disables its whitespace handling.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class CharacterMap:
    """Compiled rules: a double-array trie of source strings and null-terminated replacements."""

    units: np.ndarray
    replacements: bytes

    @classmethod
    def parse(cls, charsmap: bytes) -> Self:
        """Parse a model's `precompiled_charsmap`."""
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        return cls(units, charsmap[4 + trie_size :])

    def longest_rules(self, text: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each offset where a rule matches to the longest match's length and replacement.

        Trie traversal is vectorized over all character offsets and advances one byte per step.
        """
        if not len(self.units):
            return {}
        data = np.frombuffer(text, np.uint8)
        rules = {}
        depth = 0
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._child_offsets(self.units[0]))
        while len(starts):
            labels = data[starts + depth]
            nodes ^= labels
            units = self.units[nodes]
            is_match = units & 0x800000FF == labels
            starts, units = starts[is_match], units[is_match]
            nodes = nodes[is_match] ^ self._child_offsets(units)
            depth += 1
            is_terminal = units & 0x100 != 0
            replacement_offsets = self.units[nodes[is_terminal]] & 0x7FFFFFFF
            for start, offset in zip(
                starts[is_terminal].tolist(), replacement_offsets.tolist()
            ):
                rules[start] = (
                    depth,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
            has_more = starts + depth < len(data)
            starts, nodes = starts[has_more], nodes[has_more]
        return rules

    @staticmethod
    def _child_offsets(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)


@dataclass(frozen=True)
class PieceNormalizer:
    """The normalization a model applies before tokenizing. Spaces stay unescaped, one byte each."""

    rules: CharacterMap
    protected: Sequence[bytes]
    dummy_space: bool
    space_as_suffix: bool
    trim_spaces: bool
    escape_spaces: bool
    is_bpe: bool

    @classmethod
    def of(cls, model: bytes) -> Self:
        """Build a normalizer from the settings in a serialized model."""
        fields = _parse_protobuf_fields(model)
        trainer_spec, normalizer_spec = (
            _parse_protobuf_fields(b"".join(fields[field_number]))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        pieces = map(_parse_protobuf_fields, fields[_PIECES])
        user_symbols = (
            piece[_PIECE_TEXT][-1]
            for piece in pieces
            if _USER_DEFINED in piece[_PIECE_TYPE]
        )
        return cls(
            CharacterMap.parse(normalizer_spec.get(_CHARACTER_MAP, [b""])[-1]),
            sorted(user_symbols, key=len),
            dummy_space=bool(normalizer_spec.get(_DUMMY_PREFIX, [1])[-1]),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX, [0])[-1]),
            trim_spaces=bool(normalizer_spec.get(_TRIM_SPACES, [1])[-1]),
            escape_spaces=bool(normalizer_spec.get(_ESCAPE_SPACES, [1])[-1]),
            is_bpe=trainer_spec.get(_MODEL_TYPE, [1])[-1] == _BPE,
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized UTF-8 text and each byte's source offset, plus an end offset."""
        rules = self._rules_in(text)
        start = _skip_leading_spaces(text, rules) if self.trim_spaces else 0
        if start == len(text):
            return b"", np.array([start], np.int32)
        data, offsets = _apply_rules(text, rules)
        if self.trim_spaces:
            is_space = np.frombuffer(b" " + data + b"\0", np.uint8) == _SPACE
            data, offsets = _drop_bytes(data, offsets, is_space[1:] & is_space[:-1])
        if self.escape_spaces and SPACE_MARK in data:
            data = data.replace(SPACE_MARK, b" \xff\xff")
            data, offsets = _drop_bytes(
                data, offsets, np.frombuffer(data + b"\0", np.uint8) == 0xFF
            )
        if self.dummy_space and not self.space_as_suffix:
            data = b" " + data
            offsets = np.concatenate([np.int32([start]), offsets])
        if self.trim_spaces:
            data = data.rstrip(b" ")
            offsets = offsets[: len(data) + 1]
        if self.dummy_space and self.space_as_suffix:
            data = data + b" "
            offsets = np.concatenate([offsets, offsets[-1:]])
        return data, offsets

    def _rules_in(self, text: bytes) -> list[tuple[int, int, bytes]]:
        """Return (start, end, replacement) for each non-overlapping rule match, left to right."""
        rules = self.rules.longest_rules(text)
        for symbol in self.protected:
            offset = -1
            while (offset := text.find(symbol, offset + 1)) >= 0:
                rules[offset] = len(symbol), symbol
        matches, end = [], 0
        for start, (length, replacement) in sorted(rules.items()):
            if start >= end:
                end = start + length
                matches.append((start, end, replacement))
        return matches


def _apply_rules(
    text: bytes, rules: list[tuple[int, int, bytes]]
) -> tuple[bytes, np.ndarray]:
    """Apply `rules`, mapping each output byte to the start of its source character or match."""
    char_offsets = np.arange(len(text) + 1, dtype=np.int32)
    if not text.isascii():
        is_char_start = np.frombuffer(text + b"\0", np.uint8) & 0xC0 != 0x80
        char_offsets = np.maximum.accumulate(char_offsets * is_char_start)
    parts, offsets, prev_end = [], [], 0
    for start, end, replacement in rules:
        parts += text[prev_end:start], replacement
        offsets += char_offsets[prev_end:start], np.full(
            len(replacement), start, np.int32
        )
        prev_end = end
    return b"".join([*parts, text[prev_end:]]), np.concatenate(
        [*offsets, char_offsets[prev_end:]]
    )


def _skip_leading_spaces(text: bytes, rules: list[tuple[int, int, bytes]]) -> int:
    """Return the offset of the first character or match that does not normalize to one space."""
    rules_by_start = {start: (end, replacement) for start, end, replacement in rules}
    offset = 0
    while (rule := rules_by_start.get(offset, (offset + 1, text[offset : offset + 1])))[
        1
    ] == b" ":
        offset = rule[0]
    return offset


def _drop_bytes(
    data: bytes, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[bytes, np.ndarray]:
    return np.frombuffer(data, np.uint8)[~drop_mask[:-1]].tobytes(), offsets[~drop_mask]


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, bytes otherwise."""
    fields, offset = defaultdict(list), 0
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
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
