"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from payatlas.llm.crf import ChainCrf, viterbi
from payatlas.llm.queries import document_secrets, read_documents
from payatlas.llm.secret_scan import SecretScanner
from tests.llm.support import documents, make_text, with_edge_case_rows
from tests.support import data_folder

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
MATCHED_TEXTS = [
    f'é\U0001f680 Token = "{"0a1b" * 8}" and API_KEY:{FAKE_ACCESS_KEY}',
    f"token=token:abcdefgh secret=abc paſſword=abcdefg {FAKE_ACCESS_KEY[:-1]} {'f' * 23}",
    f"{make_text(1, 60_000)} passwd='é' passwd='at-the-very-end'",
]
UNMATCHED_CASES = [
    ("Authorization: Bearer {}", "q8Zr2LmX0vB7nK4tYw1Ep9Hs"),
    ("{}", "ghp_" + "Xk3Fq9Zt7Lm2Vb8Rn5Wc1Yd4Hs6Jp0Ga"),
    ("postgres://admin:{}@db.example.com/app", "Tq7mZ2xLp9Rv"),
    ("pwd = {}", "Marmot1984"),
    ("the passphrase is {}", "n4Kd8Wq1Zx7Cv3"),
]


def reference_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end(), match.start(1))
        for rule_index, (kind, pattern, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(spans)
    ]


def path_score(scores, transitions, path):
    return scores[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.fit(
        read_documents(spark, data_folder("sf0.01")).filter("doc_id % 2 = 0")
    )


def test_reports_all_regex_matches_with_code_point_offsets(spark, scanner):
    rows = with_edge_case_rows(list(enumerate(MATCHED_TEXTS)))
    scanned = scanner.scan(documents(spark, rows)).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        assert [
            tuple(span) for span in row.secrets if span.kind != "crf"
        ] == reference_spans(row.text)


def test_query_counts_and_hashes_regex_matches(spark, tmp_path):
    texts = [*MATCHED_TEXTS[:2], None, ""]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = sorted(document_secrets(spark, str(tmp_path)).collect())
    for row, text in zip(results, texts, strict=True):
        spans = reference_spans(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        )
        value_starts = dict(
            zip(row.spans.split(","), row.value_starts.split(","), strict=True)
        )
        assert [int(value_starts[span]) for span in serialized_spans] == [
            span[3] for span in spans
        ]


@pytest.mark.parametrize(("form", "secret"), UNMATCHED_CASES)
def test_crf_detects_secrets_missed_by_regexes(scanner, form, secret):
    text = f"{make_text(2, 200)} {form.format(secret)} {make_text(3, 200)}".encode()
    [_, spans, _] = scanner.find([b"password =", text, b"plain"])
    assert [(kind, text[start:end].decode()) for kind, start, end, _ in spans] == [
        ("crf", secret)
    ]


def test_low_false_positive_rate_and_high_recall_on_held_out_documents(spark, scanner):
    held_out = (
        read_documents(spark, data_folder("sf0.01")).filter("doc_id % 2 = 1").collect()
    )
    predicted_spans = scanner.tag([row.text.encode() for row in held_out])
    outcomes = [
        (bool(reference_spans(row.text)), bool(spans))
        for row, spans in zip(held_out, predicted_spans)
    ]
    assert (
        np.mean([flagged for has_secret, flagged in outcomes if not has_secret])
        <= 0.005
    )
    assert np.mean([flagged for has_secret, flagged in outcomes if has_secret]) >= 0.9


def test_redaction_replaces_only_secrets(spark, scanner):
    text_with_secret = f'né token = "{"0a1b" * 8}" and on'
    docs = documents(
        spark, [(1, text_with_secret), (2, None), (3, ""), (None, "plain words")]
    )
    redacted = scanner.redact(docs)
    assert redacted.columns == [*docs.columns, "n_secrets"]
    assert {row.doc_id: (row.text, row.n_secrets) for row in redacted.collect()} == {
        1: ('né token = "[SECRET]" and on', 1),
        2: (None, 0),
        3: ("", 0),
        None: ("plain words", 0),
    }


def test_scanner_fits_on_empty_input(spark):
    empty_df = documents(spark, [])
    assert SecretScanner.fit(empty_df, examples=200).scan(empty_df).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_decoding_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    scores = np.column_stack([np.zeros(400), rng.normal(-5, 4, (400, 2))])
    padded = np.vstack([np.zeros(3), scores[:6], np.zeros(3)])
    paths = product(range(3), repeat=6)
    best_path = max(
        paths, key=lambda path: path_score(padded, transitions, [0, *path, 0])
    )
    assert viterbi(scores[:6], transitions) == list(best_path)
    pruned_path = ChainCrf(np.zeros((1, 2)), transitions).decode(scores[:, 1:])
    assert pruned_path.tolist() == viterbi(scores, transitions)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    crf = ChainCrf(rng.normal(size=(4, 2)), rng.normal(size=(3, 3)))
    feature_ids = rng.integers(4, size=(4, 1, 2))
    tags = [0, 1, 2, 0]

    def compute_loss():
        scores = np.column_stack(
            [np.zeros(4), crf.weights[feature_ids[:, 0]].sum(axis=1)]
        )
        path_scores = [
            path_score(scores, crf.transitions, list(p))
            for p in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, crf.transitions, tags
        )

    gradients = crf.gradients(feature_ids, np.array(tags)[:, None])
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
