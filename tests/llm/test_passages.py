"""Test passage deduplication against a brute-force search over 50-word sliding windows."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from payatlas.llm import frames
from payatlas.llm.chunking import GEAR, Chunker, gear_hashes
from payatlas.llm.passages import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, sort_rows, make_text, words


def remove_duplicate_windows(texts):
    seen, results = set(), []
    for text in texts:
        duplicate_positions = set()
        for start in range(len(text) - 49):
            if (window := tuple(text[start : start + 50])) in seen:
                duplicate_positions.update(range(start, start + 50))
            seen.add(window)
        results.append(
            [word for i, word in enumerate(text) if i not in duplicate_positions]
        )
    return results


def test_removes_duplicate_passages_at_any_offset_and_keeps_short_ones(spark):
    rng = Random(9)
    passages = [
        words(seed, size) for seed, size in enumerate([30, 49, 50, 50, 51, 51, 60, 300])
    ]
    texts = []
    for i in range(200):
        text = words(1000 + i, rng.choice([0, 1, 40]))
        for passage in rng.choices(passages, k=rng.randrange(3)):
            text += [*passage, f"{i}own{len(text)}"]
        texts.append(text[: len(text) - i % 2])
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    cleaned = sorted(remove_repeated_passages(documents(spark, rows)).collect())
    assert [row.text.split() for row in cleaned] == remove_duplicate_windows(texts)
    for row, (_, original) in zip(cleaned, rows):
        assert row.removed_bytes == sum(end - start for start, end in row.removed_spans)
        assert row.removed_bytes == len(original) - len(row.text)


def test_partial_matches_cause_no_false_positives_or_negatives(spark):
    texts = []
    for seed in range(30):
        passage, long_passage = words(seed, 52 + seed), words(100 + seed, 300)
        texts += [
            [*words(200 + seed, 30), *passage[3:40], f"{seed}one"],
            [*words(300 + seed, 40), *passage[38:], f"{seed}two"],
            [*words(400 + seed, 9), *passage, f"{seed}first"],
            [*words(500 + seed, 9), *passage, f"{seed}copy"],
            [
                f"{i}edit" if i % 45 == 0 else word
                for i, word in enumerate(long_passage)
            ],
            long_passage,
            long_passage,
        ]
    texts.append(["ha"] * 40 + ["ho"] * 40)
    docs = documents(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    cleaned = sorted(remove_repeated_passages(docs).collect())
    assert [row.text.split() for row in cleaned] == remove_duplicate_windows(texts)


def test_removes_exact_duplicate_preceded_by_near_duplicates(spark):
    texts = []
    for seed in range(5):
        original = words(seed, 120)
        for edit_offset in range(45):
            texts.append(
                [
                    f"{i}edit" if i % 45 == edit_offset else word
                    for i, word in enumerate(original)
                ]
            )
        texts += [original, original]
    docs = documents(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    cleaned = sorted(remove_repeated_passages(docs).collect())
    assert [row.text.split() for row in cleaned] == remove_duplicate_windows(texts)
    assert sum(not row.text for row in cleaned) == 5


def test_removes_shared_passage_preceded_by_variants(spark):
    # The edited passages are synthetic test data.
    texts = []
    for seed in range(20):
        original = words(seed, 60)
        variants = [[*original[:i], "edit", *original[i + 1 :]] for i in (12, 48)]
        for passage in [*variants, original, original, original]:
            unique_word = f"{len(texts)}own"
            texts.append(
                [*words(1000 + len(texts), 20), unique_word, *passage, unique_word]
            )
    docs = documents(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    cleaned = sorted(remove_repeated_passages(docs).collect())
    assert [len(row.text.split()) for row in cleaned] == [82, 82, 82, 22, 22] * 20
    assert [row.text.split() for row in cleaned] == remove_duplicate_windows(texts)


def test_matches_brute_force_on_edited_fragments_and_repetitive_text(spark):
    # The edited fragments are synthetic test data.
    rng, texts = Random(4), []
    sources = [words(1, 300), words(2, 300), words(3, 7) * 40, rng.choices("ab", k=300)]
    for i in range(300):
        start = rng.randrange(200)
        fragment = rng.choice(sources)[start : start + rng.randint(30, 200)]
        edited = [f"{i}edit" if rng.random() < 0.02 else word for word in fragment]
        texts.append(words(1000 + i, rng.choice([0, 3, 30])) + edited)
    docs = documents(spark, [(i, " ".join(text)) for i, text in enumerate(texts)])
    cleaned = sorted(remove_repeated_passages(docs).collect())
    assert [row.text.split() for row in cleaned] == remove_duplicate_windows(texts)


def test_texts_without_duplicates_are_not_shuffled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(i, make_text(i % 90, 100)) for i in reversed(range(100))]
    pq.write_table(
        pa.table(list(zip(*rows)), ["doc_id", "text"]), tmp_path / "texts.parquet"
    )
    cleaned = remove_repeated_passages(session.read.parquet(str(tmp_path))).collect()
    assert sorted(row.doc_id for row in cleaned if not row.text) == list(range(90, 100))
    # A shuffle join would not preserve the input file's row order.
    assert [row[:2] for row in cleaned if row.text] == rows[10:]


@pytest.mark.parametrize(
    ("blocks", "most_strays"), [(2**18, 400), (8, 10_000), (1, 18_000)]
)
def test_candidate_split_preserves_rows_at_any_filter_saturation(
    spark, monkeypatch, blocks, most_strays
):
    monkeypatch.setattr(frames, "_MAX_BLOCKS", blocks)
    splits = frames.split_by_candidate_keys(
        spark.range(20_000), spark.range(0, 20_000, 10), "id"
    )
    candidates, non_candidates = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidates + non_candidates) == list(range(20_000))
    assert (
        all(key % 10 for key in non_candidates)
        and len(candidates) - 2000 <= most_strays
    )


def test_handles_edge_case_rows(spark):
    text = make_text(1, 80).replace("u", "ü")
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E50)))
    unchanged_rows = [
        (1, text),
        (1, text),
        (1, cjk_text),
        *enumerate(EDGE_CASE_TEXTS[:-1] * 2, 10),
    ]
    expected_changes = {
        (None, text): "",
        (2, f"é {text} è"): "é è",
        (3, f"あ{cjk_text}い"): "あい",
    }
    expected_changes[4, "la " * 50_000] = "la "
    docs = documents(spark, [*unchanged_rows, *expected_changes])
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed_spans", "removed_bytes"]
    expected = unchanged_rows + [
        (doc_id, cleaned_text) for (doc_id, _), cleaned_text in expected_changes.items()
    ]
    assert sort_rows(row[:2] for row in cleaned.collect()) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_gear_hashes_match_reference_rolling_hash():
    text = make_text(2, 30).encode()
    rolling_hash = 0
    expected = []
    for byte in text:
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(text).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = make_text(3, 2000)
    shifted = f"{text[:900]} some more {text[900:]}"
    before, after = (
        set(Chunker(50).chunks(version.encode())[0]) for version in (text, shifted)
    )
    assert len(before) > 150 and len(before - after) <= 5


def test_chunker_rejects_passage_length_too_short_for_a_chunk():
    with pytest.raises(ValueError):
        Chunker(11)
