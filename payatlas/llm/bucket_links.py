"""Find connected components of matches within MinHash buckets without enumerating all pairs.

1. Compare each bucket member with the bucket's pivot, its most central member. This resolves
   near-duplicate groups of any size in linear time.
2. A bucket is unresolved if its non-pivot members still span multiple components. Prune members
   with too many unique shingles to match anything, which empties buckets of shared boilerplate.
3. Compare the remaining members block by block, checking each pair only in its first shared band.
   Skip pairs within a bucket's largest component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payatlas.llm.components import connected_components, with_component
from payatlas.llm.frames import explode_block_pairs
from payatlas.llm.scratch import ScratchSpace
from payatlas.llm.shingles import JaccardSimilarity

# Fixed overhead added to each member's shingle count, to bound block size for very short texts.
_MEMBER_WEIGHT = 1024


def link_buckets(
    members: DataFrame,
    features: DataFrame,
    similarity: JaccardSimilarity,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find components from `members` (bucket, node, count) and `features` (node, signature, shingles)."""
    non_pivots = scratch.store(_get_non_pivot_members(members, scratch))
    edges = _link_to_pivots(non_pivots, features, similarity, scratch)
    components = connected_components(edges, scratch)
    labelled = scratch.store(with_component(non_pivots.drop("pivot"), components))
    is_unresolved = (F.min("component") != F.max("component")).alias("is_open")
    unresolved_buckets = scratch.store(
        labelled.groupBy("bucket").agg(is_unresolved).filter("is_open")
    )
    if unresolved_buckets.isEmpty():
        return components
    unresolved_members = scratch.store(
        labelled.join(unresolved_buckets, "bucket", "left_semi")
    )
    candidates = features.join(unresolved_members.select("node").distinct(), "node")
    viable = scratch.store(
        _filter_by_shingle_overlap(scratch.store(candidates), similarity.percent)
    )
    weighted = scratch.store(
        unresolved_members.join(viable.select("node", "weight"), "node")
    )
    tiles = _build_tiles(weighted, block_shingles, scratch).join(
        viable.drop("weight"), "node"
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, similarity)

    grouped = tiles.groupBy("bucket", "low", "high")
    edges = scratch.store(grouped.applyInArrow(find_links, "node long, component long"))
    if edges.isEmpty():
        return components
    return connected_components(components.unionByName(edges), scratch)


def _get_non_pivot_members(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return all members except each bucket's `pivot`, the one with the largest total bucket size."""
    scored = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("node"))
    )
    pivot = F.max(F.struct("company", "node"))["node"].alias("pivot")
    pivots = scratch.store(scored.groupBy("bucket").agg(pivot))
    return (
        members.join(pivots, "bucket")
        .filter(F.col("node") != F.col("pivot"))
        .drop("count")
    )


def _link_to_pivots(
    non_pivots: DataFrame,
    features: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Match nodes to pivots, checking signatures first so only likely pairs join to shingle sets.

    Each check is materialized separately; otherwise every task would start two Python workers.
    """

    @F.arrow_udf("boolean")
    def signatures_match(left: pa.Array, right: pa.Array) -> pa.Array:
        hash_matches = _unpack_signatures(left) == _unpack_signatures(right)
        return pa.array(hash_matches.sum(axis=1) >= similarity.min_agreement)

    @F.arrow_udf("boolean")
    def shingles_match(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(_unpack_shingle_sets(left), _unpack_shingle_sets(right))
        return pa.array(
            [bool(similarity.confirm(a, [b])[0]) for a, b in pairs], pa.bool_()
        )

    pairs = non_pivots.select("node", "pivot").distinct()
    for column, predicate in (
        ("signature", signatures_match),
        ("shingles", shingles_match),
    ):
        node_features = features.select("node", F.col(column).alias("own"))
        pivot_features = features.select(
            F.col("node").alias("pivot"), F.col(column).alias("other")
        )
        joined = pairs.join(node_features, "node").join(pivot_features, "pivot")
        pairs = scratch.store(
            joined.filter(predicate("own", "other")).select("node", "pivot")
        )
    return pairs


def _filter_by_shingle_overlap(candidates: DataFrame, percent: int) -> DataFrame:
    """Keep candidates that share at least `percent`% of their shingles, and add their `weight`."""
    by_shingle = candidates.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    doc_freqs = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_freqs.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    size = F.size("shingles").cast("long")
    with_counts = candidates.join(unique_counts, "node", "left")
    viable = with_counts.filter(
        100 * (size - F.coalesce("private", F.lit(0))) >= percent * size
    )
    return viable.drop("private").withColumn("weight", size + _MEMBER_WEIGHT)


def _build_tiles(
    members: DataFrame, block_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Hash-partition members into blocks and generate the block pairs to compare.

    The largest component's blocks come last and are paired only with those of other components.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    layout = component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_shingles).alias("largest_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
    )
    with_layout = members.join(
        scratch.store(layout.filter("other_blocks > 0")), "bucket"
    )
    n_largest = F.col("largest_blocks")
    n_other = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_other + F.pmod(node_hash, n_largest)).otherwise(
        F.pmod(node_hash, n_other)
    )
    n_pairs = F.when(in_largest, n_other).otherwise(n_other + n_largest)
    key_cols = "bucket", "node", "component"
    return with_layout.select(
        *key_cols, block.alias("block"), explode_block_pairs(block, n_pairs)
    )


def _find_tile_links(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return edges between the components of two blocks, at most one per member."""
    bucket, low, high = (tile[name][0].as_py() for name in ("bucket", "low", "high"))
    components = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    signatures = _unpack_signatures(tile["signature"])
    shingles = _unpack_shingle_sets(tile["shingles"])
    right_rows = np.flatnonzero(blocks == high)
    roots = components.copy()
    for row in np.flatnonzero(blocks == low):
        candidates = right_rows[
            (roots[right_rows] != roots[row]) & ((right_rows > row) | (low != high))
        ]
        hash_matches = signatures[candidates] == signatures[row]
        is_likely = hash_matches.sum(axis=1) >= similarity.min_agreement
        is_first_band = (
            similarity.first_shared_band(hash_matches[is_likely])
            == bucket % similarity.bands
        )
        candidates = candidates[is_likely][is_first_band]
        if len(candidates):
            matched = candidates[
                similarity.confirm(shingles[row], [shingles[i] for i in candidates])
            ]
            merged_roots = roots[np.append(matched, row)]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return pa.table({"node": components, "component": roots}).filter(
        roots != components
    )


def _unpack_signatures(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint32).reshape(
        len(packed), -1
    )


def _unpack_shingle_sets(shingle_lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [shingles.values.to_numpy() for shingles in shingle_lists]
