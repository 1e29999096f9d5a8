"""Near-duplicate document detection using MinHash, LSH banding and connected components.

Documents with identical shingle sets are collapsed into one node. Nodes that share a bucket are
candidates, and `bucket_links` finds their components without enumerating all pairs. Only candidates
are read a second time, to compute the signatures and full shingle sets used to verify an edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.llm.bucket_links import link_buckets
from payatlas.llm.components import with_component_minima
from payatlas.llm.frames import (
    with_computed_columns,
    broadcast_if_small,
    document_key,
    make_elementwise_worker,
    unwrap_records,
    wrap_records,
)
from payatlas.llm.scratch import ScratchSpace, store
from payatlas.llm.shingles import JaccardSimilarity

BLOCK_SHINGLES = 2**18


def near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` per row.

    Text that is null or has no words never matches. Rows are compared by text even if they share an
    id, and every row whose id equals its component id is `kept`. A null id is kept only if all ids
    in its component are null. Other columns are ignored. Each task holds two blocks of about
    `block_shingles` shingles in memory at a time, regardless of bucket size.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    grouped = _group_documents(docs, similarity, block_shingles)
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return exactly one unchanged row per component, choosing the smallest id (nulls last).

    Rows with the same id and text count as one document; the choice among them is arbitrary.
    """
    grouped = _group_documents(docs, similarity, block_shingles)
    rows_per_doc = grouped.groupBy("doc", "is_first").count()
    duplicate_docs = store(
        rows_per_doc.filter("count > 1 OR NOT is_first"), "contested-documents"
    )
    keyed = wrap_records(docs, doc=document_key())
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_docs.select("doc")), "doc", "left_anti"
    )
    repeated_canonical_docs = duplicate_docs.filter("is_first").select("doc")
    if not repeated_canonical_docs.isEmpty():
        exact_duplicates = keyed.join(
            broadcast_if_small(repeated_canonical_docs), "doc", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["doc"])
        )
    return unwrap_records(deduplicated)


def _group_documents(
    docs: DataFrame, similarity: JaccardSimilarity, block_shingles: int
) -> DataFrame:
    texts = docs.select("doc_id", document_key().alias("doc"), "text")
    schema = "n_shingles long, digest binary, buckets array<long>"
    with ScratchSpace(docs.sparkSession) as scratch:
        with_sketches = with_computed_columns(
            texts, "text", schema, lambda: make_elementwise_worker(similarity.sketch)
        )
        sketches = scratch.store(with_sketches.drop("text"))
        nodes = scratch.store(_deduplicate_shingle_sets(sketches))
        bucket_members = scratch.store(_find_shared_buckets(nodes, scratch))
        candidates = nodes.select("node", "doc").join(
            bucket_members.select("node").distinct(), "node"
        )
        features = scratch.store(
            _compute_signatures_and_shingles(
                texts, scratch.store(candidates), similarity
            )
        )
        components = link_buckets(
            bucket_members, features, similarity, block_shingles, scratch
        )
        min_cols = {"component_id": "doc_id", "first_doc": "doc"}
        groups = with_component_minima(
            nodes.drop("buckets"), components, scratch, **min_cols
        )
        groups = scratch.store(groups.select("digest", *min_cols))
        result = sketches.join(groups, "digest", "left").select(
            "doc_id",
            "doc",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("first_doc", "doc") == F.col("doc")).alias("is_first"),
        )
        return store(result, "near-duplicates")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a `node` id and its first document."""
    min_exprs = [F.min(name).alias(name) for name in ("doc", "doc_id")]
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    deduplicated = by_digest.agg(*min_exprs, F.first("buckets").alias("buckets"))
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `count` for buckets with more than one member."""
    bucket_members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = scratch.store(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    return bucket_members.join(broadcast_if_small(bucket_sizes), "bucket")


def _compute_signatures_and_shingles(
    texts: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    candidate_texts = texts.join(broadcast_if_small(candidates), "doc").select(
        "node", "text"
    )
    schema = "signature binary, shingles array<long>"
    deduplicated = candidate_texts.dropDuplicates(["node"])
    return with_computed_columns(
        deduplicated,
        "text",
        schema,
        lambda: make_elementwise_worker(similarity.evidence),
    ).drop("text")
