"""Locate tokenizer files and encode text as packed token ids for training data loaders."""

import os
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from itertools import compress
from pathlib import Path
from string import ascii_lowercase, punctuation, whitespace
from struct import pack
from unicodedata import is_normalized
from weakref import proxy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_SPACES = whitespace.encode()
_LETTERS = ascii_lowercase.encode()
_MARKS = punctuation.encode()
_BYTE_CLASSES = bytes.maketrans(
    _SPACES + _LETTERS + _MARKS,
    b" " * len(_SPACES) + b"a" * len(_LETTERS) + b"." * len(_MARKS),
)
_PROBE_TEXTS = [
    "It's  One\ttest,\n\n12 MORE wörds., Unquestionably . İstanbul ΟΔΟΣ 日本語 ".encode(),
    *(f"We{mark}ll Été{mark}".encode() for mark in punctuation),
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Resolve `name` in `directory` (default: `$TOKENIZER_DIR`). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return pack(f"<{len(ids)}I", *ids)


class WordCache(dict):
    """Cache of packed token ids by word, cleared when full to bound memory use."""

    def __init__(self, encode_word: Callable[[bytes], bytes]):
        self._encode_word = encode_word

    def encode(self, words: Iterable[bytes]) -> bytes:
        """Return the packed ids of all `words`, concatenated in order."""
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode_word(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes UTF-8 text as packed ids using a `tokenizers` definition, adding no special tokens.

    If the tokenizer drops whitespace, ignores case and splits on punctuation, word encodings are
    context-independent and can be cached. This is checked with probe texts; other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spell = cache(partial(_normalize_letter, self._tokenizer))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_token_bytes = [token.content.encode() for token in added_tokens]
        # Added tokens only match verbatim. 0xCC and 0xCD are the lead bytes of combining accents,
        # some of which compose with a lowercase letter but not with its uppercase form.
        self._verbatim = [b"\xcc", b"\xcd", *map(bytes.lower, added_token_bytes)]
        # Avoid a reference cycle so that the cache is freed when its task ends.
        weak_self = proxy(self)
        self._cache = WordCache(lambda word: weak_self._encode_word(word))
        probes = [*_PROBE_TEXTS, b" ".join(added_token_bytes)]
        self._by_word = self._encode_by_word(probes) == list(
            map(self._encode_whole, probes)
        )

    def encode(self, text: bytes) -> bytes:
        """Encode one text as packed ids, replacing invalid UTF-8 with U+FFFD."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Encode a batch of texts as in `encode`, deduplicating word lookups across the batch."""
        if self._by_word:
            return self._encode_by_word(texts)
        return list(map(self._encode_whole, texts))

    def _encode_whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return pack_ids(encoding.ids)

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        """Encode by word. Case and punctuation variants share a cache entry if ids are unaffected."""
        lowercased = [text.lower() for text in texts]
        normalizable_mask = [
            not any(pattern in text for pattern in self._verbatim)
            for text in lowercased
        ]
        encoded = iter(
            self._look_up(_split_words(list(compress(lowercased, normalizable_mask))))
        )
        return [
            next(encoded) if is_normalizable else self._cache.encode(text.split())
            for text, is_normalizable in zip(texts, normalizable_mask)
        ]

    def _look_up(self, words: pa.LargeListArray) -> list[bytes]:
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self._cache.__getitem__, distinct_words)), pa.large_binary()
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _encode_word(self, word: bytes) -> bytes:
        """Encode a word. Alphabetic words use the model directly to skip the costly full pipeline."""
        if word.isalpha():
            normalized = word.lower().decode()
        else:
            stem = word.rstrip(_MARKS)
            letters = stem.decode(errors="replace")
            is_nfc_alpha = letters.isalpha() and is_normalized("NFC", letters)
            if not is_nfc_alpha or not all(
                normalized_letters := list(map(self._spell, letters))
            ):
                return self._encode_whole(word)
            if stem != word:
                return self._cache[stem] + self._cache[word[len(stem) :]]
            normalized = "".join(normalized_letters)
        return pack_ids([token.id for token in self._model.tokenize(normalized)])


def _normalize_letter(tokenizer: Tokenizer, letter: str) -> str | None:
    """Return a letter's normalized mid-word form, or None if the pre-tokenizer splits on it."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None
    normalized = tokenizer.normalizer.normalize_str(f"q{letter}q")
    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
    return pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else None


def _split_words(texts: list[bytes]) -> pa.LargeListArray:
    """Split each text on whitespace and wherever punctuation follows a lowercase ASCII letter."""
    byte_classes = np.frombuffer(
        b" ".join([b"", *texts]).translate(_BYTE_CLASSES), np.uint8
    )
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_word_start = (previous == ord(" ")) | (
        (previous == ord("a")) & (current == ord("."))
    )
    compact_texts = [text.translate(None, _SPACES) for text in texts]
    text_offsets = np.cumsum([0, *map(len, compact_texts)])
    word_offsets = np.append(
        np.flatnonzero(is_word_start[current != ord(" ")]), text_offsets[-1]
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(b"".join(compact_texts))]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )
