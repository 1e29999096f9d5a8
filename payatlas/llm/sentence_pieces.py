"""SentencePiece encoding and decoding, with piece offsets into the original text.

Texts are normalized here to track alignment, so the library only tokenizes the normalized form.
The resulting ids match those the library produces for the original text.
"""

import re
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from payatlas.llm.frames import (
    BatchWorker,
    with_computed_columns,
    make_elementwise_worker,
)
from payatlas.llm.piece_normalizer import (
    SPACE_MARK,
    IDENTITY_NORMALIZER_SPEC,
    PieceNormalizer,
)
from payatlas.llm.tokens import ID_TYPE, WordCache, pack_ids

_WORD_PATTERN = re.compile(rb" *[^ ]+| +")


def encode_texts(
    docs: DataFrame, model_path: str | Path, round_trip: bool = False
) -> DataFrame:
    """Add the packed `ids` of the full `text`, including BOS and EOS, and their `offsets`.

    Piece i covers the UTF-8 bytes from `offsets[i]` up to `offsets[i + 1]`. The range is empty for
    BOS and EOS, and for all but the last piece of a character. With `round_trip`, also decode the
    ids into a `decoded` column. Null text is treated as empty, and invalid UTF-8 is replaced with
    U+FFFD. Rows are encoded independently, without a shuffle.
    """
    model = Path(model_path).read_bytes()
    normalizer = PieceNormalizer.of(model)

    def make_worker() -> BatchWorker:
        codec = PieceCodec(model, normalizer)

        def encode(text: bytes) -> tuple:
            ids, offsets = codec.encode(text.decode(errors="replace").encode())
            return (
                (ids, offsets, _decode(codec.original, ids))
                if round_trip
                else (ids, offsets)
            )

        return make_elementwise_worker(encode)

    output_schema = "ids binary, offsets array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs, "text", output_schema, make_worker)


def decode_ids(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode the packed `ids` into a `decoded` column. Null ids decode to an empty string."""
    model = Path(model_path).read_bytes()

    def make_worker() -> BatchWorker:
        processor = SentencePieceProcessor(model_proto=model)
        return make_elementwise_worker(lambda ids: (_decode(processor, ids),))

    return with_computed_columns(df, "ids", "decoded string", make_worker)


class PieceCodec:
    """Per-task encoder built from a serialized SentencePiece model."""

    def __init__(self, model: bytes, normalizer: PieceNormalizer):
        self.original = original = SentencePieceProcessor(model_proto=model)
        splitter = SentencePieceProcessor(model_proto=model + IDENTITY_NORMALIZER_SPEC)
        self._splitter = splitter
        self._normalizer = normalizer
        self._cache = WordCache(lambda word: pack_ids(splitter.encode(word)))
        ids = list(range(original.vocab_size()))
        pieces = [_piece_to_bytes(piece) for piece in original.id_to_piece(ids)]
        self._widths = np.where(original.is_byte(ids), 1, list(map(len, pieces)))
        self._unknown = original.unk_id()
        self._begin, self._end = (
            [token_id] if token_id >= 0 else []
            for token_id in (original.bos_id(), original.eos_id())
        )
        # BPE merges cannot cross a word boundary unless a vocabulary piece does.
        has_multiword_pieces = any(b" " in piece.lstrip(b" ") for piece in pieces)
        self._by_word = (
            normalizer.is_bpe and b" " in pieces and not has_multiword_pieces
        )

    def encode(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the packed ids of a UTF-8 text and the byte offsets of its piece boundaries."""
        normalized, source_offsets = self._normalizer.normalize(text)
        if self._by_word:
            packed = self._cache.encode(_WORD_PATTERN.findall(normalized))
        else:
            packed = pack_ids(self._splitter.encode(normalized))
        ids = np.frombuffer(packed, ID_TYPE)
        if self._unknown in ids:
            pieces = self._splitter.encode_as_pieces(normalized.decode())
            widths = np.array([len(_piece_to_bytes(piece)) for piece in pieces])
        else:
            widths = self._widths.take(ids)
        padded_widths = np.zeros(
            1 + len(self._begin) + len(ids) + len(self._end), np.int64
        )
        padded_widths[1 + len(self._begin) :][: len(ids)] = widths
        return pack_ids(self._begin) + packed + pack_ids(
            self._end
        ), source_offsets.take(padded_widths.cumsum())


def _piece_to_bytes(piece: str) -> bytes:
    return piece.encode().replace(SPACE_MARK, b" ")


def _decode(processor: SentencePieceProcessor, ids: bytes) -> str:
    return processor.decode(np.frombuffer(ids, ID_TYPE).tolist()) if ids else ""
