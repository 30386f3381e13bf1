"""Connected components: group nodes that are linked directly or transitively by shared keys."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfsift.operators.skew import salted_join
from shelfsift.settings import max_group_rows
from shelfsift.workspace import materialize


def with_component(df: DataFrame, node_column: str, link_column: str) -> DataFrame:
    """Add a ``component`` ID that nodes share if and only if they are connected through non-null link keys.

    Each node is connected only to the minimum node with the same key, so a hot key produces a star rather than
    a clique. ``df`` is read several times and should be materialized.
    """
    linked = df.select(col(node_column).alias("node"), link_column).filter(
        col(link_column).isNotNull()
    )
    hubs = linked.groupBy(link_column).agg(F.min("node").alias("neighbor"))
    labels = connected_components(salted_join(linked, hubs, [link_column]))
    return _relabel(df.withColumn("component", col(node_column)), ["component"], labels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a ``neighbor`` other than itself, with its component's minimum node as ``label``.

    Randomized contraction (Bögeholz, Brand and Todor, 2020) removes a constant fraction of the nodes per
    iteration until the remaining graph fits in a single task.
    """
    edges = _distinct_edges(edges)
    contractions = []
    while edges.count() > max_group_rows(edges.sparkSession):
        contractions.append(
            materialize(_choose_representatives(edges, seed=len(contractions)))
        )
        edges = _distinct_edges(_relabel(edges, ["node", "neighbor"], contractions[-1]))
    labels = _union_find(edges)
    if not contractions:
        return labels
    for representatives in reversed(contractions):
        labels = materialize(_relabel(representatives, ["label"], labels))
    min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
    return salted_join(labels, min_nodes, ["label"]).select(
        "node", col("least").alias("label")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbor").alias("node"), greatest(
        "node", "neighbor"
    ).alias("neighbor")
    return materialize(
        edges.filter(col("node") != col("neighbor")).select(*endpoints).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest seeded hash among itself and its neighbors."""
    ranked = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("label")
        )
        for endpoint in edges.columns
    ]
    candidates = edges.select(
        explode(array(*edges.columns)).alias("node"), least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _relabel(df: DataFrame, columns: list[str], labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabeled nodes unchanged."""
    result = df
    for column in columns:
        lookup = labels.select(col("node").alias(column), col("label").alias("_new"))
        joined = salted_join(result, lookup, [column], "left", sized_by=df)
        result = joined.withColumn(column, coalesce("_new", column)).drop("_new")
    return result


def _union_find(edges: DataFrame) -> DataFrame:
    """Label each node with its component's minimum node, so task retries are deterministic.

    The caller must check that the graph fits in a single task.
    """

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}

        def find_root(node: Hashable) -> Hashable:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for edge in batch.to_pylist():
                min_root, max_root = sorted(map(find_root, edge.values()))
                parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                {"node": list(parent), "label": [find_root(node) for node in parent]}
            )

    node_type = dict(edges.dtypes)["node"]
    return edges.repartition(1).mapInArrow(
        label_nodes, f"node {node_type}, label {node_type}"
    )
