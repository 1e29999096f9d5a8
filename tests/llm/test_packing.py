"""Test packing against reference token IDs and local search against known optima."""

from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payatlas.llm.bin_search import (
    best_fit_decreasing,
    bin_count_lower_bound,
    improve_by_swaps,
)
from payatlas.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from payatlas.llm.queries import WORD_TOKENIZER
from payatlas.llm.tokens import TextEncoder, pack_ids, resolve_tokenizer_path
from payatlas.storage import stored_bytes
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    make_text,
    table,
    with_edge_case_rows,
    words,
)

ROWS = with_edge_case_rows([(i, make_text(i, 1 + i % 40)) for i in range(300)])
# Synthetic test data: characters that compose or decompose under normalization, and invalid UTF-8.
BYTE_FRAGMENTS = [
    *map(
        str.encode,
        "aJsÉßΣİ日²'.$=1 \n\x0b\x00\x85\u030c\u0338\u0341\u0958\u1100\u1161\u212a",
    ),
    *(b"<|endoftext|>", b"<|EndOfText|>", b"\xff", b"\xc3"),
]


def optimal_bin_count(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    states = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    ]
    states = {
        tuple(sorted(state))
        for state in [*states, (*free_space, capacity - first)]
        if min(state) >= 0
    }
    return min(optimal_bin_count(rest, capacity, state) for state in states)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_with_eos(spark, name):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 64):
            piece = ids[start : start + 64]
            expected.append((doc_id, start // 64, start, len(piece), pack_ids(piece)))
    pieces = tokenize_pieces(
        documents(spark, ROWS), resolve_tokenizer_path(name), capacity=64
    )
    assert sort_rows(pieces.collect()) == sort_rows(expected)


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = resolve_tokenizer_path(WORD_TOKENIZER).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from([*"aJsΣİ'.,!1 \n\x1c\u00a0\u030c", "<|endoftext|>"]),
        max_size=12,
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, parts):
    (encoder, tokenizer), text = encoders, "".join(parts)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == pack_ids(expected)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=8).map(b"".join), max_size=6
    )
)
def test_batch_encoding_matches_per_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    decoded = [text.decode(errors="replace") for text in texts]
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in decoded
    ]
    assert encoder.encode_all(texts) == list(map(pack_ids, expected))


def test_word_is_encoded_once_across_case_and_punctuation_variants(
    encoders, monkeypatch
):
    tokenizer = encoders[1]
    encoder = TextEncoder(tokenizer.to_str())
    encode_word_spy = Mock(wraps=encoder._encode_word)
    encode_whole_spy = Mock(wraps=encoder._encode_whole)
    monkeypatch.setattr(encoder, "_encode_word", encode_word_spy)
    monkeypatch.setattr(encoder, "_encode_whole", encode_whole_spy)
    stems = {f"{word}{suffix}" for word in words(1, 100) for suffix in ("", "és")}
    punctuation = ".,!"
    text = " ".join(
        f"{stem} {stem.title()}{mark}" for stem in stems for mark in punctuation
    )
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == pack_ids(expected)
    assert (encode_word_spy.call_count, encode_whole_spy.call_count) == (len(stems), 0)


def test_word_like_added_token_keeps_its_id():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    text = "Say olé! or olé."
    tokenizer.add_tokens(["olé!"])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("olé!") in expected
    assert TextEncoder(tokenizer.to_str()).encode(text.encode()) == pack_ids(expected)


def test_sequences_are_contiguous_nearly_full_and_contain_all_pieces(spark):
    pieces = tokenize_pieces(
        documents(spark, ROWS), resolve_tokenizer_path(WORD_TOKENIZER), capacity=128
    )
    packed = pack_pieces(pieces, capacity=128, pool_size=120)
    packed_rows = packed.collect()
    sequences = assemble_sequences(packed).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(pieces.collect())
    ids_by_sequence = {row.sequence_id: row.ids for row in sequences}
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert max(map(len, ids_by_sequence.values())) == 4 * 128
    assert (
        len(ids_by_sequence) <= 1.02 * sum(row.length for row in packed_rows) / 128 + 3
    )


def test_packing_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [None, 0, 11, 10, 5, 5, 5, 5]
    packed = pack_pieces(
        table(spark, [(n,) for n in lengths], {"length": pa.int32()}), 10
    )
    assert packed.columns == [
        "length",
        *CONFLICTING_COLUMN_NAMES,
        "sequence_id",
        "offset",
    ]
    offsets = defaultdict(list)
    for row in packed.collect():
        offsets[row.sequence_id].append(row.offset)
    assert offsets.pop(None) == [None] * 3
    assert sorted(map(sorted, offsets.values())) == [[0], [0, 5], [0, 5]]


def test_intermediate_files_use_under_two_bytes_per_token(spark):
    # Synthetic token IDs, skewed towards small values as in real text.
    ids = (49_000 ** np.random.default_rng(1).random((300, 1000))).astype(int)
    rows = [(len(piece), pack_ids(piece)) for piece in ids.tolist()]
    packed = pack_pieces(table(spark, rows, {"length": pa.int64(), "ids": pa.binary()}))
    assert sorted((row.length, bytes(row.ids)) for row in packed.collect()) == sorted(
        rows
    )
    assert (
        0
        < sum(stored_bytes(spark, file) for file in packed.inputFiles())
        < 2 * ids.size
    )


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenize_pieces(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    assert pack_pieces(pieces).collect() == []


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([4, 4, 3, 3, 3, 3], 10), ([5, 4, 4, 3, 2, 2], 10)]
)
def test_swaps_reduce_best_fit_bin_count(lengths, capacity):
    lengths = np.array(lengths)
    greedy_bins = best_fit_decreasing(lengths, capacity)
    assert len(set(greedy_bins)) == 3
    assert len(set(improve_by_swaps(lengths, greedy_bins, capacity))) == 2


@settings(deadline=None, max_examples=150, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.sampled_from([20, 21]))
def test_local_search_bin_count_is_between_lower_bound_and_best_fit(items, capacity):
    lengths = np.array(items)
    greedy_bins = best_fit_decreasing(lengths, capacity)
    bins = improve_by_swaps(lengths, greedy_bins, capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    optimum = optimal_bin_count(items, capacity)
    assert (
        bin_count_lower_bound(lengths, capacity)
        <= optimum
        <= len(set(bins))
        <= len(set(greedy_bins))
    )
