"""Tests for embedding deduplication against a brute-force pairwise reference."""

import numpy as np
import pytest

from payatlas.llm.cells import NO_CORE, VoronoiCells
from payatlas.llm.embedding_dedup import (
    CellSettings,
    build_cell_tiles,
    embedding_duplicates,
)
from payatlas.llm.scratch import ScratchSpace
from payatlas.llm.vectors import normalize_rows
from tests.llm.support import make_embeddings, sort_rows, min_component_ids


def make_synthetic_rows():
    """Generate loose clusters near the threshold and a dense one with about a third of the rows."""
    rng = np.random.default_rng(3)
    loose = np.repeat(rng.normal(size=(100, 24)), 4, axis=0) + rng.normal(
        0, 0.26, (400, 24)
    )
    dense = rng.normal(size=24) + rng.normal(0, 0.05, (200, 24))
    rows = [(i, list(point), i // 4 % 2) for i, point in enumerate([*loose, *dense])]
    rows += [(1000 + i, rows[0][1], 0) for i in range(30)]
    border_points = dense[:20] + rng.normal(0, 0.35, (20, 24))
    rows += [
        (1500 + i, list(point), 0) for i, point in enumerate([*border_points, dense[0]])
    ]
    rows += [
        rows[5],
        (None, rows[9][1], 0),
        (2000, rows[0][1], None),
        (2001, rows[0][1], 7),
    ]
    rows += [(2002, [1e200, 0.0], 0), (2003, [1e-200, 0.0], 0)]
    invalid = [
        None,
        [],
        [0.0] * 24,
        [None] * 24,
        [float("nan")] * 24,
        [float("inf")] * 24,
    ]
    return rows + [(3000 + i, vector, 0) for i, vector in enumerate(invalid * 2)]


def brute_force_dedup(rows):
    unit_vectors = {}
    for i, (_, vector, label) in enumerate(rows):
        point = np.array(vector or [0], float)
        if label is not None and np.isfinite(point).all() and point.any():
            point /= np.abs(point).max()
            unit_vectors[i] = (label, len(point)), point / np.linalg.norm(point)
    edges = [
        (a, b)
        for a, (scope_a, vector_a) in unit_vectors.items()
        for b, (scope_b, vector_b) in unit_vectors.items()
        if a != b and scope_a == scope_b and vector_a @ vector_b >= 0.93
    ]
    ids = [row[0] for row in rows]
    counts = np.bincount([a for a, _ in edges], minlength=len(rows))
    groups = zip(ids, counts.tolist(), min_component_ids(ids, edges))
    return [
        (vec_id, count, min_id, vec_id == min_id) for vec_id, count, min_id in groups
    ]


@pytest.mark.parametrize("border", [CellSettings().border, float("inf")])
def test_pairs_across_cells_and_blocks_are_counted_once(spark, border):
    rows = make_synthetic_rows()
    settings = CellSettings(cell_rows=40, border=border, sample_size=300, block_rows=64)
    result = embedding_duplicates(make_embeddings(spark, rows), 0.93, "label", settings)
    assert sort_rows(result.collect()) == sort_rows(brute_force_dedup(rows))


def test_empty_input_returns_no_groups(spark):
    assert embedding_duplicates(make_embeddings(spark, [])).collect() == []


def test_dense_near_duplicate_cluster_forms_single_cell_core():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 64))
    points[::3] = points[0] + rng.normal(0, 0.08, (1000, 64))
    points = normalize_rows(points)
    membership, cores = VoronoiCells.fit(points, 60, 10, 0.93, 3.0).place(points)
    assert set(cores[::3]) == {0} and set(cores[1::3]) == {NO_CORE}
    assert membership[::3].sum() == 1000


def test_large_core_is_compared_only_with_non_core_rows_in_its_cell(spark):
    core_expr = f"if(id < 10, {NO_CORE}, 0) AS core"
    columns = "id AS node", "0 AS scope", "8 AS length", "array(0) AS cells", core_expr
    with ScratchSpace(spark) as scratch:
        tiles = build_cell_tiles(spark.range(5010).selectExpr(*columns), 100, scratch)
        assert dict(tiles.groupBy("core").count().collect()) == {
            0: 5000,
            NO_CORE: 10 * 51,
        }


def test_anisotropic_vectors_have_high_recall_with_few_cell_assignments():
    rng = np.random.default_rng(5)
    points = 1.5 * rng.normal(size=64) + rng.normal(size=(6000, 64))
    points, perturbed = normalize_rows(points), normalize_rows(
        points + rng.normal(0, 0.65, points.shape)
    )
    cells = VoronoiCells.fit(points, 40, 10, 0.93, 3.0)
    (point_cells, _), (perturbed_cells, _) = cells.place(points), cells.place(perturbed)
    is_match = (points * perturbed).sum(axis=1) >= 0.93
    assert (
        is_match.sum() > 1000
        and (point_cells & perturbed_cells).any(axis=1)[is_match].mean() >= 0.999
    )
    assert point_cells.sum(axis=1).mean() < 10
