"""Tests for language identification, including held-out accuracy and the FTRL trainer."""

from zlib import crc32

import numpy as np
import pytest

from payatlas.llm.ftrl import Ftrl, fit_temperature, softmax
from payatlas.llm.language import LanguageIdentifier
from payatlas.llm.queries import document_languages, read_documents
from tests.llm.support import (
    documents,
    sort_rows,
    make_labelled_documents,
    make_text,
    with_edge_case_rows,
)
from tests.support import data_folder

LATIN_TO_GREEK = str.maketrans("ghiklmnoprstu", "γηικλμνοπρστυ")
TRAINING_ROWS = [(i, make_text(i, 30), "latin") for i in range(60)]
TRAINING_ROWS += [
    (i, make_text(i, 30).translate(LATIN_TO_GREEK), "greek") for i in range(60, 80)
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(1, None, "void"), (2, "123", "void"), (3, "words", None)]
    return LanguageIdentifier.fit(
        make_labelled_documents(spark, TRAINING_ROWS + invalid_rows), max_examples=50
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = data_folder("sf0.01")
    rows = (
        document_languages(spark, data_dir)
        .join(read_documents(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out_rows])
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.05
    )


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == ("greek", "latin")
    rows = with_edge_case_rows(
        [
            (
                1,
                make_text(1000, 20)
                + " "
                + make_text(1001, 9000).translate(LATIN_TO_GREEK),
            )
        ]
    )
    predictions = identifier.predict(documents(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        assert row.text != rows[0][1] or row.lang_pred == "greek"


def test_filter_returns_rows_in_requested_languages_unchanged(spark, identifier):
    rows = [
        (1, make_text(500, 20)),
        (2, make_text(501, 20).translate(LATIN_TO_GREEK)),
        (3, None),
        (4, "42"),
    ]
    docs = documents(spark, rows * 2)
    filtered = identifier.keep_identified(docs, languages=["greek"])
    assert filtered.columns == docs.columns
    assert filtered.collect() == docs.filter("doc_id = 2").collect()


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageIdentifier.fit(make_labelled_documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, None)])
    assert (
        sort_rows(empty_model.predict(docs).select("lang_pred").collect())
        == [("und",)] * 2
    )
    assert [row.doc_id for row in empty_model.keep_identified(docs).collect()] == [1]
    assert empty_model.predict(documents(spark, [])).collect() == []


def test_l1_zeroes_weak_features_and_l2_shrinks_strong_ones():
    examples = [(np.array([i % 2, 2 + i]), np.array([1.0, 0.01])) for i in range(20)]
    labels = [i % 2 for i in range(20)]
    baseline_weights, l1_weights, l2_weights = (
        Ftrl(l1=l1, l2=l2).fit(examples, labels, (22, 2))
        for l1, l2 in ((0, 0), (0.05, 0), (0, 5))
    )
    assert baseline_weights[2:].all() and not l1_weights[2:].any()
    assert l1_weights[0, 0] > 0 > l1_weights[0, 1]
    assert 0 < l2_weights[0, 0] < baseline_weights[0, 0]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(4)
    logits = rng.normal(0, 2, (4000, 3))
    labels = [rng.choice(3, p=probs) for probs in softmax(logits)]
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
