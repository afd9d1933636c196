"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from zonecast.llm.frames import written


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b)`` a ``label``: its component's representative.

    Each iteration draws a new pseudo-random ordering, relabels every node with the minimum of
    itself and its neighbours, and drops the resulting self-loops. The graph shrinks by a constant
    factor per iteration, even for a chain. Neighbours are aggregated, never collected into lists,
    and both sides of each join are materialised so that Spark can split partitions skewed by
    high-degree nodes.
    """
    edges = written(_to_undirected_edges(input_edges))
    label_mappings = []
    while not edges.isEmpty():
        mapping = written(_min_neighbour_labels(edges, seed=len(label_mappings)))
        label_mappings.append(mapping)
        edges = written(
            _to_undirected_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "label", labels)
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    a_sorts_first = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    min_endpoint = when(a_sorts_first, col("a")).otherwise(col("b")).alias("label")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    label = min_by("label", xxhash64(lit(seed), "label"))
    return endpoints.groupBy("node").agg(label.alias("label"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(col("node").alias(column), col("label").alias("new_name"))
    joined = df.join(mapping.hint("merge"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
