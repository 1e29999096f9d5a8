"""Test token IDs, offsets and decoding against the SentencePiece library."""

from functools import cache
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from payatlas.llm.piece_normalizer import PieceNormalizer
from payatlas.llm.queries import PIECE_MODEL
from payatlas.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from payatlas.llm.tokens import pack_ids, resolve_tokenizer_path
from tests.llm.support import documents, make_text, with_edge_case_rows

EDGE_CASE_CHARS = "  aAé̈¨ \t\n\x00\x01▁ﬁ①㍿ｶﾞ각ﷺ\U0001f9ea<s>"
TEXT_STRATEGY = st.text(EDGE_CASE_CHARS, max_size=12) | st.text(
    st.characters(codec="utf-8"), max_size=20
)


@cache
def codec(rules: str | None, trim: bool) -> PieceCodec:
    """Build a codec from the public model, optionally with precompiled normalization rules."""
    model = resolve_tokenizer_path(PIECE_MODEL).read_bytes()
    if rules:
        whitespace_options = {"add_dummy_prefix": True, "escape_whitespaces": True}
        normalizer = SentencePieceNormalizer(
            rule_name=rules, remove_extra_whitespaces=trim, **whitespace_options
        )
        model += normalizer.serialized_model_proto()
    return PieceCodec(model, PieceNormalizer.of(model))


@pytest.mark.parametrize(
    "model", [(None, False), ("nmt_nfkc", True), ("nfkc_cf", False)]
)
@settings(deadline=None, max_examples=400, database=None)
@given(TEXT_STRATEGY)
def test_ids_and_spans_match_sentencepiece(model, text):
    pytest.importorskip("google.protobuf")
    ids, offsets = codec(*model).encode(text.encode())
    pieces = codec(*model).original.encode_as_proto(text.encode()).pieces
    assert ids == pack_ids([1, *(piece.id for piece in pieces), 2])
    assert list(pairwise(offsets))[1:-1] == [
        (piece.begin, piece.end) for piece in pieces
    ]


def test_document_round_trip_matches_sentencepiece(spark):
    path = resolve_tokenizer_path(PIECE_MODEL)
    rows = with_edge_case_rows([(1, make_text(1, 50_000))])
    processor = SentencePieceProcessor(model_file=str(path))
    encoded = encode_texts(documents(spark, rows), path, round_trip=True)
    results = decode_ids(
        encoded.withColumnRenamed("decoded", "at_once"), path
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        text = row.text or ""
        ids = processor.encode(text, add_bos=True, add_eos=True)
        assert row.ids == pack_ids(ids)
        assert row.decoded == row.at_once == processor.decode(ids)
        assert len(row.offsets) == len(ids) + 1 and row.offsets == sorted(row.offsets)
        assert (row.offsets[0], row.offsets[-1]) == (0, len(text.encode()))


def test_empty_input_returns_no_ids(spark):
    assert (
        encode_texts(
            documents(spark, []), resolve_tokenizer_path(PIECE_MODEL)
        ).collect()
        == []
    )
