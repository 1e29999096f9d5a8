"""Content-defined chunking of UTF-8 text, with digests of the surrounding passages."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**16 for byte in range(256)], np.uint16
)
# A 16-bit gear hash depends on the last 16 bytes, which contain at most this many words.
_HASH_CONTEXT_WORDS = 8
_SPACES = b" \t\n\v\f\r"
# UTF-8 lead bytes of kana and Han characters, which are written without spaces and count as words.
_IDEOGRAPH_LEAD_BYTES = range(0xE3, 0xEA)
_SPACE, _IDEOGRAPH = 0, 2
_BYTE_CLASSES = bytes(
    (byte not in _SPACES) + (byte in _IDEOGRAPH_LEAD_BYTES) for byte in range(256)
)


def gear_hashes(text: bytes) -> np.ndarray:
    """Compute the rolling `hash = 2 * hash + GEAR[byte]` at each byte by window doubling."""
    hashes = GEAR.take(np.frombuffer(text, np.uint8))
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] * np.uint16(1 << width)
    return hashes


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word."""
    byte_classes = np.frombuffer((b" " + text).translate(_BYTE_CLASSES), np.uint8)
    after_space = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] != _SPACE)
    return np.flatnonzero(after_space | (byte_classes[1:] == _IDEOGRAPH))


@dataclass(frozen=True)
class Chunker:
    """Splits text before each word with the minimum gear hash among `window` consecutive words.

    Boundaries depend only on local content, so an insertion affects only nearby boundaries. Unlike
    bit-mask chunking, this bounds the chunk length: two copies of a passage of `min_words` words
    are guaranteed to share a complete chunk.
    """

    min_words: int

    def __post_init__(self):
        if self.window < 1:
            raise ValueError(
                f"Passages must have at least {_HASH_CONTEXT_WORDS + 4} words."
            )

    @property
    def window(self) -> int:
        """The maximum number of words in a chunk."""
        return (self.min_words - _HASH_CONTEXT_WORDS - 2) // 2

    def chunks(self, text: bytes) -> tuple:
        """Return chunk digests, context digests, and context start and end offsets.

        Each passage of `min_words` words maps to one chunk inside it, chosen using only the
        passage's bytes, so identical passages map to identical chunks. A chunk's context is the
        span covered by its passages. Short chunks are hashed together with the following bytes,
        because short phrases are too common. Text shorter than one passage has no chunks.
        """
        word_offsets = word_starts(text)
        num_passages = len(word_offsets) - self.min_words + 1
        if num_passages < 1:
            return None, None, None, None
        # Skip a passage's first words, since their hashes depend on the preceding text.
        candidates = word_offsets[_HASH_CONTEXT_WORDS:]
        min_indices = sliding_window_view(
            gear_hashes(text)[candidates], self.window
        ).argmin(axis=1)
        minimizers = candidates[min_indices + np.arange(len(min_indices))]
        run_starts = np.append(0, np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1)
        num_chunks = run_starts.searchsorted(num_passages)
        first_indices = run_starts[:num_chunks]
        next_indices = run_starts[1 : num_chunks + 1]
        boundaries = minimizers[first_indices]
        chunks = _slice_spans(
            text,
            boundaries,
            np.maximum(minimizers[next_indices], boundaries + 2 * self.window),
        )
        offsets = np.append(word_offsets, len(text)).astype(np.int32)
        starts = offsets[first_indices]
        ends = offsets.take(next_indices - 1 + self.min_words, mode="clip")
        return (
            _hash_spans(chunks),
            _hash_spans(_slice_spans(text, starts, ends)),
            starts,
            ends,
        )

    def passages(self, text: bytes) -> tuple:
        """Return the 128-bit digest halves and start/end offsets of each `min_words` passage."""
        offsets = np.append(word_starts(text), len(text)).astype(np.int32)
        starts = offsets[: -self.min_words]
        ends = offsets[self.min_words :]
        digests = b"".join(map(xxh3_128_digest, _slice_spans(text, starts, ends)))
        halves = np.frombuffer(digests, np.int64)
        return halves[::2].copy(), halves[1::2].copy(), starts, ends


def _slice_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Yield each span, stripping trailing whitespace so that it does not affect matching."""
    return (
        text[start:end].rstrip() for start, end in zip(starts.tolist(), ends.tolist())
    )


def _hash_spans(spans: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, spans), np.uint64).view(np.int64)
