"""Approximate nearest neighbour search by Euclidean distance.

A forest of random-projection trees is fitted on a sample, and every vector is indexed in one leaf
per tree. Each query probes leaves from a priority queue shared by all trees, is joined to their
vectors, and reranks them by exact distance. The number of leaves to probe is calibrated against a
brute-force search, so unstructured data increases runtime instead of reducing recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payatlas.llm.frames import broadcast_if_small
from payatlas.llm.projection_forest import ProjectionForest
from payatlas.llm.scratch import ScratchSpace, store
from payatlas.llm.vectors import as_matrix, collect_sample, hash_key, is_valid_vector

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_MIN_SAMPLE_PER_LEAF = 8


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the forest index.

    The trees are fitted on up to `sample_size` vectors, and the leaf budget is calibrated on up to
    `recall_queries` queries. Each of the `trees` shuffles the vectors once. A task compares about
    `block_rows` queries with `block_rows` vectors at a time, regardless of leaf skew.
    """

    trees: int = 8
    recall: float = 0.96
    sample_size: int = 32_768
    recall_queries: int = 256
    block_rows: int = 1024


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    distance, ties are broken by smallest id, and a query never matches its own id. Only vectors of
    the same dimension are compared. Null ids and null, zero or non-finite vectors are filtered out.
    Duplicate ids are deduplicated to the vector that sorts first. Empty inputs return no rows.
    """
    spark = vectors.sparkSession
    with ScratchSpace(spark) as scratch:
        vectors, queries = scratch.store(_deduplicate_by_id(vectors)), scratch.store(
            _deduplicate_by_id(queries)
        )
        counts = [
            dict(df.groupBy("length").count().collect()) for df in (vectors, queries)
        ]
        results = [spark.createDataFrame([], _NEIGHBOUR_SCHEMA).limit(0)]
        for dim in sorted(counts[0].keys() & counts[1].keys()):
            dim_vectors, dim_queries = (
                df.filter(F.col("length") == dim) for df in (vectors, queries)
            )
            forest = _fit_forest(dim_vectors, counts[0][dim], settings)
            query_sample = collect_sample(
                dim_queries, "vec_id", counts[1][dim], settings.recall_queries
            )
            index = scratch.store(_assign_index_leaves(dim_vectors, forest))
            leaf_budget = _calibrate_leaf_budget(
                forest, index, query_sample, k, settings
            )
            probes = scratch.store(
                _assign_probe_leaves(dim_queries, forest, leaf_budget, k)
            )
            candidates = limit_duplicate_vectors(index, k, scratch)
            results.append(_search_leaves(candidates, probes, k, settings.block_rows))
        return store(
            _select_top_k(reduce(DataFrame.unionByName, results), k), "neighbours"
        )


def limit_duplicate_vectors(
    vectors: DataFrame, k: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep the `k` + 1 smallest ids per distinct vector, to avoid breaking the same ties per query.

    Ties are broken by smallest id and a query excludes its own id, so no other duplicate can be in
    any query's top `k`. Search results are unchanged, regardless of the number of duplicates.
    """
    keyed = vectors.withColumn("digest", hash_key("embedding"))
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    ranked = keyed.select(
        "digest", F.col("vec_id").alias("last_id"), row_number.alias("turn")
    )
    cutoff_ids = scratch.store(ranked.filter(F.col("turn") == k + 1).drop("turn"))
    joined = keyed.join(broadcast_if_small(cutoff_ids), "digest", "left")
    return joined.filter(F.col("vec_id") <= F.coalesce("last_id", "vec_id")).select(
        vectors.columns
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_rows = df.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    vectors = by_id.agg(F.min("embedding").alias("embedding"))
    return vectors.withColumn("length", F.size("embedding"))


def _fit_forest(
    vectors: DataFrame, n_vectors: int, settings: ForestSettings
) -> ProjectionForest:
    """Fit trees with about sqrt(n_vectors) leaves each, balancing leaf selection and scan cost."""
    sample = as_matrix(
        collect_sample(vectors, "vec_id", n_vectors, settings.sample_size)["embedding"]
    )
    n_leaves = max(1, min(isqrt(n_vectors), len(sample) // _MIN_SAMPLE_PER_LEAF))
    return ProjectionForest.fit(sample, settings.trees, n_leaves.bit_length() - 1)


def _assign_index_leaves(vectors: DataFrame, forest: ProjectionForest) -> DataFrame:
    @F.arrow_udf("array<int>")
    def find_leaves(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(forest.leaves_of(as_matrix(embeddings))), pa.list_(pa.int32())
        )

    return vectors.select(
        "vec_id", "embedding", find_leaves("embedding").alias("leaves")
    )


def _assign_probe_leaves(
    queries: DataFrame, forest: ProjectionForest, leaf_budget: int, k: int
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def find_leaves(embeddings: pa.Array) -> pa.Array:
        probe_leaves = [
            forest.probe(query, leaf_budget, k + 1) for query in as_matrix(embeddings)
        ]
        return pa.array(probe_leaves, pa.list_(pa.int32()))

    return queries.select(
        "vec_id", "embedding", find_leaves("embedding").alias("leaves")
    )


def _calibrate_leaf_budget(
    forest: ProjectionForest,
    index: DataFrame,
    query_sample: pa.Table,
    k: int,
    settings: ForestSettings,
) -> int:
    """Return the leaves per query needed for `query_sample` to reach target recall vs. brute force."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, settings.block_rows):
                yield from _find_nearest(
                    query_sample, batch.slice(offset, settings.block_rows), k
                ).to_batches()

    ground_truth = _select_top_k(
        index.select("vec_id", "embedding").mapInArrow(scan_batches, _NEIGHBOUR_SCHEMA),
        k,
    )
    neighbour_leaves = index.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id"
    )
    neighbour_leaves = dict(neighbour_leaves.agg(F.collect_list("leaves")).collect())
    probe_counts = []
    for query_id, query in zip(
        query_sample["vec_id"].to_pylist(), as_matrix(query_sample["embedding"])
    ):
        remaining = neighbour_leaves.get(query_id, [])
        for n_probes, leaf in enumerate(forest.search_order(query), 1):
            probe_counts += [n_probes for leaves in remaining if leaf in leaves]
            remaining = [leaves for leaves in remaining if leaf not in leaves]
            if not remaining:
                break
    return max(
        settings.trees,
        int(np.quantile(probe_counts or [0], settings.recall, method="higher")),
    )


def _search_leaves(
    index: DataFrame, probes: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Find each query's nearest vectors per probed leaf, splitting both sides into blocks."""
    vectors, queries = (
        df.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
        for df in (index, probes)
    )
    n_blocks = F.ceil(F.count("*") / block_rows)
    row_blocks = vectors.groupBy("leaf").agg(n_blocks.alias("row_blocks"))
    # Safe to broadcast: one row per leaf, and the sample size bounds the number of leaves.
    block_counts = row_blocks.join(
        queries.groupBy("leaf").agg(n_blocks.alias("query_blocks")), "leaf"
    )

    def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
        with_counts = df.join(F.broadcast(block_counts), "leaf")
        salted = with_counts.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.col(f"{block_col}s"))
        )
        replicated = salted.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)),
        )
        return replicated.drop("row_blocks", "query_blocks").groupBy(
            "leaf", "row_block", "query_block"
        )

    def rerank(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_nearest(query_block, candidates, k)

    queries = group_by_block_pair(queries, "query_block", "row_block")
    vectors = group_by_block_pair(vectors, "row_block", "query_block")
    return queries.cogroup(vectors).applyInArrow(rerank, _NEIGHBOUR_SCHEMA)


def _find_nearest(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's top `k`, shortlisted by matrix product and ranked by exact distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and candidates.num_rows:
        query_ids = queries["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_matrix = as_matrix(queries["embedding"])
        candidate_matrix = as_matrix(candidates["embedding"])
        squared_norms = (candidate_matrix**2).sum(axis=1)
        is_self_match = query_ids[:, None] == candidate_ids
        approx_scores = np.where(
            is_self_match, np.inf, squared_norms - 2 * query_matrix @ candidate_matrix.T
        )
        kth = min(k, len(candidate_ids)) - 1
        tolerance = 1e-9 * (squared_norms.max() + (query_matrix**2).sum(axis=1))
        thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance
        shortlist_masks = ~(is_self_match | (approx_scores > thresholds[:, None]))
        for query_id, query, mask in zip(query_ids, query_matrix, shortlist_masks):
            shortlist = np.flatnonzero(mask)
            distances = np.sqrt(
                ((candidate_matrix[shortlist] - query) ** 2).sum(axis=1)
            )
            top_k = np.lexsort((candidate_ids[shortlist], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    candidate_ids[shortlist[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches per query, deduplicating vectors found by multiple trees."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
