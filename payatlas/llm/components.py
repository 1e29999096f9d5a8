"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a partial
aggregation and a join, so no task has to hold a node's adjacency list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.llm.scratch import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each `node` in a two-column edge list with its smallest reachable node, as `component`.

    The smallest node of each component is omitted from the result. Duplicate edges, self-loops and
    edges with a null endpoint are ignored.
    """
    endpoints = F.greatest(*input_edges.columns).alias("node"), F.least(
        *input_edges.columns
    ).alias("parent")
    edges = scratch.store(
        input_edges.select(*endpoints).filter("node != parent").distinct()
    )
    while True:
        min_parents = scratch.store(_aggregate_min_parents(edges))
        if _is_star_forest(min_parents):
            return min_parents.select("node", F.col("smallest").alias("component"))
        edges = scratch.store(_large_star(edges, min_parents))
        edges = scratch.store(
            _small_star(edges, scratch.store(_aggregate_min_parents(edges)))
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node itself."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_component_minima(
    nodes: DataFrame, components: DataFrame, scratch: ScratchSpace, **source_cols: str
) -> DataFrame:
    """Add the per-component minimum of each source column to `nodes`, named by its keyword."""
    labelled = scratch.store(with_component(nodes, components))
    min_exprs = [
        F.min(source_col).alias(name) for name, source_col in source_cols.items()
    ]
    minima = scratch.store(labelled.groupBy("component").agg(*min_exprs))
    return labelled.join(minima, "component")


def _aggregate_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("parent").alias("smallest"), F.count("*").alias("ways")
    )


def _is_star_forest(min_parents: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    parents = min_parents.select(F.col("smallest").alias("node")).distinct()
    internal_nodes = min_parents.join(parents, "node", "left_semi")
    return min_parents.filter("ways > 1").unionByName(internal_nodes).count() == 0


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        min_parents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(min_parents, "node")
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()
