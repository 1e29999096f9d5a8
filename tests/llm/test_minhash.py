"""Tests for MinHash near-duplicate detection against exact pairwise Jaccard similarity."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from payatlas.llm.components import connected_components
from payatlas.llm.minhash import drop_near_duplicates, near_duplicates
from payatlas.llm.scratch import ScratchSpace
from payatlas.llm.shingles import JaccardSimilarity
from tests.llm.support import (
    components_of,
    documents,
    sort_rows,
    make_text,
    min_component_ids,
    with_edge_case_rows,
    words,
)


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**6)}"
    return edited


def make_synthetic_rows():
    """Generate a near-duplicate cluster, edit chains, borderline groups and shared boilerplate."""
    rng = Random(7)
    texts = [
        apply_random_edits(words(1, 150), rng.randint(0, 6), rng) for _ in range(120)
    ]
    for seed in range(10, 16):
        texts.append(words(seed, 100))
        for _ in range(20):
            texts.append(apply_random_edits(texts[-1], rng.randint(1, 3), rng))
    texts += [words(2, 80) + words(100 + i, rng.randint(4, 30)) for i in range(80)]
    texts += [["Two", "WORDS"], ["two\t\nwords"], ["two"], ["É"], ["é"]]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [(i, " ".join(tokens)) for i, tokens in enumerate(texts)]
    )


def shingles(text, size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))
    } - {()}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 85, 8000), (5, 80, 2**18)])
def test_components_match_brute_force(spark, size, percent, block):
    rows = make_synthetic_rows()
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], size) for row in rows]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    groups = zip(ids, shingle_sets, min_component_ids(ids, edges))
    expected = [
        (doc_id, len(ngrams), min_id, doc_id == min_id)
        for doc_id, ngrams, min_id in groups
    ]
    result = near_duplicates(
        documents(spark, rows), JaccardSimilarity(size, percent), block
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = make_text(1, 100)
    other_text = make_text(2, 100)
    expected = [
        (1, text),
        (1, other_text),
        (5, None),
        (6, None),
        (7, ""),
        (None, make_text(3, 9)),
    ]
    duplicates = [(1, text), (2, f"{text} more"), (None, other_text), (5, None)]
    docs = documents(spark, expected + duplicates)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_rows(deduplicated.collect()) == sort_rows(
        documents(spark, expected).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_signature_agreement_estimates_jaccard_similarity():
    similarity = JaccardSimilarity(words=1)
    agreements = []
    for seed in range(300):
        tokens = [f"{seed}-{i}" for i in range(100)]
        shingle_sets = (
            similarity.shingles(" ".join(part).encode())
            for part in (tokens[:90], tokens[10:])
        )
        agreements.append(np.equal(*map(similarity.signature, shingle_sets)).sum())
    assert np.mean(agreements) == pytest.approx(0.8 * 128, rel=0.01)
    assert np.std(agreements) == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.15)
    assert min(agreements) >= similarity.min_agreement


def test_connected_components_handles_long_chain_and_high_degree_node(spark):
    chain = Random(8).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 99)),
        (45, 45),
        (99, 50),
    ]
    with ScratchSpace(spark) as scratch:
        edges_df = spark.createDataFrame([*edges, (46, None)], "a long, b long")
        component_by_node = dict(connected_components(edges_df, scratch).collect())
    assert [component_by_node.get(node, node) for node in range(100)] == components_of(
        100, edges
    )
