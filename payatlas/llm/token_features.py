"""Feature extraction for the secret tagger: token shape, context words and file kind."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits, whitespace
from typing import Self

import numpy as np

WORD_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
SHAPE_OFFSETS = (-2, -1, 0, 1, 2, 4)
# 0xFF never occurs in UTF-8. Four separator tokens keep context windows from reaching another text.
_TEXT_SEPARATOR = b"\xff" * 4
_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX, _MARK = (1 << bit for bit in range(6))
_LENGTH_BUCKETS = np.digitize(
    np.arange(65), (2, 3, 4, 5, 7, 9, 12, 16, 17, 20, 24, 32, 40, 64)
)
_CHANGE_BUCKETS = np.digitize(np.arange(65), (1, 2, 3, 4, 6, 9, 14))
_NUM_SHAPES = 2**14
_CODE_PUNCTUATION = b"=:;{}_"
_NUM_FILE_KINDS = 6
_SLOT_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HEAD_MASKS = np.array([2 ** (8 * min(size, 8)) - 1 for size in range(65)], np.uint64)


def _byte_class(byte: int) -> int:
    character = chr(byte)
    for charset, flag in (
        (ascii_lowercase, _LOWER),
        (ascii_uppercase, _UPPER),
        (digits, _DIGIT),
    ):
        if character in charset:
            return flag if character in hexdigits else flag | _NOT_HEX
    if 0x80 <= byte < 0xFF:
        return _LOWER | _FOREIGN | _NOT_HEX
    return 0 if character in whitespace else _MARK


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


def file_kind(text: bytes) -> int:
    """Classify a text as prose, mixed or code by punctuation density, and as single- or multi-line."""
    punctuation_count = len(text) - len(text.translate(None, _CODE_PUNCTUATION))
    return 2 * (
        (200 * punctuation_count > len(text)) + (30 * punctuation_count > len(text))
    ) + (b"\n" in text)


@dataclass(frozen=True)
class TokenStream:
    """Tokens for a batch of texts: alphanumeric runs and individual punctuation characters.

    `starts` and `ends` are byte offsets into the concatenated texts, which begin at `text_starts`.
    """

    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    shapes: np.ndarray
    is_border: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Self:
        """Tokenize UTF-8 texts in a single vectorized pass."""
        joined = b" " + _TEXT_SEPARATOR.join([b"", *texts, b""]) + b" " * 8
        sizes = np.array([len(text) + len(_TEXT_SEPARATOR) for text in texts], np.int64)
        byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        alnum_classes = byte_classes & (_LOWER | _UPPER | _DIGIT)
        is_boundary = (alnum_classes[1:] == 0) | (alnum_classes[:-1] == 0)
        starts = np.flatnonzero(is_boundary & (byte_classes[1:] != 0)) + 1
        ends = np.flatnonzero(is_boundary & (byte_classes[:-1] != 0)) + 1
        lengths = np.minimum(ends - starts, 64)

        # Random strings switch between lowercase, uppercase and digits far more often than words do.
        transitions = np.flatnonzero(
            ~is_boundary & (alnum_classes[1:] != alnum_classes[:-1])
        )
        transitions = np.bincount(
            np.searchsorted(ends, transitions, "right"), minlength=len(starts)
        )
        shapes = np.bitwise_or.reduceat(byte_classes, starts).astype(np.int64)
        shapes |= (
            _LENGTH_BUCKETS[lengths] << 6
            | _CHANGE_BUCKETS.take(transitions, mode="clip") << 10
        )
        shapes |= (byte_classes[starts - 1] != 0) << 13

        # Hash each word by its length and its lowercased eight-byte prefix.
        prefixes = np.ndarray(len(joined) - 7, "<u8", joined.lower(), strides=1)[starts]
        prefixes &= _HEAD_MASKS[lengths]
        word_hashes = (
            prefixes * _HASH_MULTIPLIER + lengths.view(np.uint64)
        ) * _HASH_MULTIPLIER
        text_starts = np.cumsum(sizes) - sizes + 1 + len(_TEXT_SEPARATOR)
        return cls(
            text_starts,
            starts,
            ends,
            word_hashes,
            shapes,
            prefixes == _TEXT_SEPARATOR[0],
        )


@dataclass(frozen=True)
class FeatureSpace:
    """Assigns indices to the features of all templates. Word id 0 means out of vocabulary."""

    words: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, stream: TokenStream, min_count: int = 8) -> Self:
        """Index words seen at least `min_count` times, keeping the most frequent on a hash collision."""
        words, counts = np.unique(stream.words, return_counts=True)
        order = np.argsort(counts, kind="stable")[-(2**16 - 1) :]
        words = np.append(np.uint64(0), words[order][counts[order] >= min_count])
        slots = np.zeros(2**_SLOT_BITS, np.uint16)
        slots[words >> 64 - _SLOT_BITS] = np.arange(len(words))
        return cls(words, slots)

    @property
    def size(self) -> int:
        """The number of features."""
        return (
            len(WORD_OFFSETS) * len(self.words) + (len(SHAPE_OFFSETS) + 1) * _NUM_SHAPES
        )

    def features(self, stream: TokenStream, file_kinds: list[int]) -> list[np.ndarray]:
        """Return one array per template, holding each token's feature index."""
        word_ids = self.slots.take(
            (stream.words >> 64 - _SLOT_BITS).view(np.int64)
        ).astype(np.int64)
        word_ids *= self.words.take(word_ids) == stream.words
        first_tokens = np.searchsorted(stream.starts, stream.text_starts)
        token_file_kinds = np.repeat(
            [0, *file_kinds], np.diff(first_tokens, prepend=0, append=len(word_ids))
        )
        templates = [(word_ids, offset, len(self.words)) for offset in WORD_OFFSETS]
        templates += [(stream.shapes, offset, _NUM_SHAPES) for offset in SHAPE_OFFSETS]
        templates.append(
            (
                (stream.shapes & 2 * _MARK - 1) * _NUM_FILE_KINDS + token_file_kinds,
                0,
                _NUM_SHAPES,
            )
        )
        features, base_index = [], 0
        for values, offset, size in templates:
            features.append(np.roll(values, -offset))
            features[-1] += base_index
            base_index += size
        return features
