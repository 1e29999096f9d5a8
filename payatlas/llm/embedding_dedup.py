"""Near-duplicate detection for embeddings, partitioned into spherical k-means cells.

See Abbas et al., "SemDeDup" (2023). Here, vectors near a boundary are also assigned to the adjacent
cells so that cross-boundary pairs are compared. Pairs are never materialised: each task emits only
per-vector match counts and connectivity. Vectors in a cell's core are guaranteed to match each
other, so large clusters of near-duplicates are counted rather than compared pairwise.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from payatlas.llm.cells import NO_CORE, VoronoiCells, row_blocks
from payatlas.llm.components import with_component_minima, connected_components
from payatlas.llm.frames import explode_block_pairs
from payatlas.llm.scratch import ScratchSpace, store
from payatlas.llm.vectors import (
    as_matrix,
    collect_sample,
    hash_key,
    is_valid_vector,
    normalize_rows,
)

_CELL_ASSIGNMENT_TYPE = pa.struct(
    [("cells", pa.list_(pa.int32())), ("core", pa.int32())]
)


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells and blocks.

    Centroids are fitted on at most `sample_size` vectors, targeting about `cell_rows` vectors per
    cell for each `within` value. A pair at the threshold shares a cell unless its difference across
    the boundary exceeds `border` standard deviations. Closer pairs are less likely to be missed,
    and an infinite `border` compares all pairs. Each task compares about `block_rows` by
    `block_rows` vectors, regardless of cell size.
    """

    cell_rows: int = 256
    border: float = 3.0
    sample_size: int = 32_768
    iterations: int = 10
    block_rows: int = 1024


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    settings: CellSettings = CellSettings(),
) -> DataFrame:
    """Match vectors with cosine similarity >= `threshold` and mark one per component to keep.

    Returns one row per input row, with `vec_id`, `n_links` (the match count), `component_id` (the
    smallest id in the connected component) and `kept` (whether `vec_id` is that id). Vectors match
    only if they have the same dimension and, if `within` is given, the same value in that column.
    Rows with a null `within` value or a null, zero or non-finite vector never match. Each row is
    treated as a separate vector, so duplicate rows match each other. A null id is kept only if all
    ids in its component are null. Other columns are ignored.
    """
    scope = F.col(within) if within else F.lit(0)
    digest = F.when(
        is_valid_vector("embedding") & scope.isNotNull(), hash_key(scope, "embedding")
    )
    hashed_vectors = vectors.select(
        "vec_id", "embedding", scope.alias("scope"), digest.alias("digest")
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        nodes = scratch.store(_deduplicate_vectors(hashed_vectors))
        assignments = scratch.store(_with_cells(nodes, threshold, settings))
        tile_matches = _compare_tiles(
            build_cell_tiles(assignments, settings.block_rows, scratch), threshold
        )
        matches = scratch.store(
            tile_matches.unionByName(_find_core_links(assignments, scratch))
        )
        components = connected_components(matches.select("node", "root"), scratch)
        node_metadata = nodes.select("node", "digest", "copies", "vec_id")
        labelled_nodes = with_component_minima(
            node_metadata, components, scratch, component_id="vec_id"
        )
        match_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
        labelled_nodes = labelled_nodes.join(match_counts, "node", "left").withColumn(
            "n_links", n_links
        )
        labelled_nodes = scratch.store(
            labelled_nodes.select("digest", "n_links", "component_id")
        )
        component_id = F.coalesce("component_id", "vec_id").cast("long")
        result = hashed_vectors.join(labelled_nodes, "digest", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
        return store(result, "embedding-duplicates")


def build_cell_tiles(
    assignments: DataFrame, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Split cells into blocks and replicate each vector once per block it must be compared with.

    A core larger than one block is assigned to the cell's last blocks, which are not compared with
    each other.
    """
    cell_keys = ["scope", "length", "cell"]
    members = assignments.withColumn("cell", F.explode("cells"))
    in_core = F.col("core") == F.col("cell")
    large_core_size = F.when(
        F.count_if(in_core) > block_rows, F.count_if(in_core)
    ).otherwise(0)
    block_counts = members.groupBy(*cell_keys).agg(
        F.ceil(large_core_size / block_rows).alias("core_blocks"),
        F.ceil((F.count("*") - large_core_size) / block_rows).alias("other_blocks"),
    )
    members = members.join(
        scratch.store(block_counts.where("other_blocks > 0")), cell_keys
    )
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    in_large_core = in_core & (core_blocks > 0)
    block = F.when(
        in_large_core, other_blocks + F.pmod(node_hash, core_blocks)
    ).otherwise(F.pmod(node_hash, other_blocks))
    num_candidate_blocks = F.when(in_large_core, other_blocks).otherwise(
        other_blocks + core_blocks
    )
    return members.select(
        "*", block.alias("block"), explode_block_pairs(block, num_candidate_blocks)
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one `node`, so a group of any size costs one comparison."""
    grouped = df.where(F.col("digest").isNotNull()).groupBy("digest", "scope")
    nodes = grouped.agg(
        F.first("embedding").alias("embedding"),
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
    )
    nodes_with_ids = nodes.withColumn("node", F.monotonically_increasing_id())
    return nodes_with_ids.withColumn("length", F.size("embedding"))


def _fit_cells(
    nodes: DataFrame, threshold: float, settings: CellSettings
) -> dict[int, VoronoiCells]:
    """Fit a separate set of cells for each embedding dimension."""
    scope_counts = nodes.groupBy("length", "scope").count()
    dim_counts = (
        scope_counts.groupBy("length").agg(F.sum("count"), F.max("count")).collect()
    )
    cells_by_dim = {}
    for dim, num_vectors, max_scope_size in dim_counts:
        vectors = nodes.where(F.col("length") == dim).select("digest", "embedding")
        sample = collect_sample(vectors, "digest", num_vectors, settings.sample_size)
        points = normalize_rows(as_matrix(sample["embedding"]))
        num_cells = min(
            ceil(max_scope_size / settings.cell_rows), ceil(len(points) / 8)
        )
        cells_by_dim[dim] = VoronoiCells.fit(
            points, num_cells, settings.iterations, threshold, settings.border
        )
    return cells_by_dim


def _with_cells(
    nodes: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Add each vector's `cells` and `core` assignments."""
    cells_by_dim = _fit_cells(nodes, threshold, settings)

    @F.arrow_udf(from_arrow_type(_CELL_ASSIGNMENT_TYPE))
    def assign_cells(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        assignments = [None] * len(vectors)
        for dim in np.unique(dims).tolist():
            for row_indices in row_blocks(np.flatnonzero(dims == dim)):
                cell_masks, cores = cells_by_dim[dim].place(
                    normalize_rows(as_matrix(vectors.take(row_indices)))
                )
                for i, cell_mask, core in zip(
                    row_indices.tolist(), cell_masks, cores.tolist()
                ):
                    assignments[i] = np.flatnonzero(cell_mask).astype(np.int32), core
        return pa.array(assignments, _CELL_ASSIGNMENT_TYPE)

    passthrough_cols = "node", "scope", "length", "copies", "embedding"
    return nodes.withColumn("place", assign_cells("embedding")).select(
        *passthrough_cols, "place.*"
    )


def _find_core_links(assignments: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """For each core node, return the row count of the core's other nodes and its smallest node."""
    core_keys = ["scope", "length", "core"]
    members = assignments.where(F.col("core") != NO_CORE)
    core_stats = members.groupBy(*core_keys).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    match_count = (F.col("rows") - F.col("copies")).alias("links")
    return members.join(scratch.store(core_stats), core_keys).select(
        "node", match_count, "root"
    )


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    grouped = tiles.groupBy("scope", "length", "cell", "low", "high")
    return grouped.applyInArrow(compare, "node long, links long, root long")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched node's count of matching rows and smallest reachable node in the tile."""
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    points = normalize_rows(as_matrix(tile["embedding"]))
    adjacency = points[left] @ points[right].T >= threshold
    cores = tile["core"].to_numpy()
    adjacency &= (cores[left, None] != cores[right]) | (cores[right] == NO_CORE)
    if low == high:
        adjacency = np.triu(adjacency, 1)
    left_matched = adjacency.any(axis=1)
    right_matched = adjacency.any(axis=0)
    left = left[left_matched]
    right = right[right_matched]
    adjacency = adjacency[left_matched][:, right_matched]
    # Count each pair only in its first shared cell to avoid double counting.
    earlier_cells = _earlier_cell_membership(tile)
    adjacency &= earlier_cells[left] @ earlier_cells[right].T == 0

    match_counts = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    match_counts[left] += adjacency @ copies[right]
    match_counts[right] += copies[left] @ adjacency
    for i, neighbour_mask in zip(left, adjacency):
        neighbour_roots = roots[right[neighbour_mask]]
        if (neighbour_roots != roots[i]).any():
            roots_to_merge = np.append(neighbour_roots, roots[i])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "links": match_counts, "root": roots}).filter(
        match_counts > 0
    )


def _earlier_cell_membership(tile: pa.Table) -> np.ndarray:
    """Return a 0/1 row-by-cell membership matrix for cells numbered below the tile's own."""
    cell_lists = tile["cells"].combine_chunks()
    cells = cell_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    is_earlier = cells < tile["cell"][0].as_py()
    unique_cells, col_indices = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((tile.num_rows, len(unique_cells)), np.float32)
    membership[row_indices[is_earlier], col_indices] = 1
    return membership
