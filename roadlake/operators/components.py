"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass draws a new random ordering and contracts every node into the first of itself and its neighbours.
On average this shrinks the graph by a constant factor regardless of topology, so a chain of a million cells
takes a few progressively cheaper passes, where label propagation would take a million. Once the edge count
fits in a single task, the remaining passes run in memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from roadlake.operators.joins import join_salted, rows_per_task
from roadlake.workspace import (
    materialize,
    materialize_with_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)


def min_component_labels(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes`` - 1 with the smallest node in their component, given edges ``a``-``b``."""
    labels = np.arange(n_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        a, b = labels[a], labels[b]
    return labels


def _label_in_memory(batches):
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
        )
        labels = min_component_labels(*node_indices.reshape(2, -1), len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _distinct_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_contractions(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` in the edges with the ``component`` it contracts into and its ``degree``."""
    candidate = when(
        xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b"), col("a")
    ).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), candidate.alias("offer")
    )
    representative = min_by("offer", xxhash64(lit(seed), "offer"))
    return candidates.groupBy("node").agg(
        representative.alias("component"), count("*").alias("degree")
    )


def _relabel_nodes(
    df: DataFrame, column: str, contractions: DataFrame, size_col: str | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component, if any; ``size_col`` bounds its row count for salting."""
    mapping = contractions.select(
        col("node").alias(column), col("component").alias("_into")
    )
    key_sizes = (
        contractions.select(col("node").alias(column), size_col) if size_col else None
    )
    joined = join_salted(df, mapping, [column], "left", key_sizes)
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each integer ``node`` in the undirected edges ``a``-``b``.

    Each component is labelled with one of its own nodes. Nodes that only have self-loops are omitted.
    """
    non_loop_edges = edges.where(col("a") != col("b")).select(
        col("a").cast("long"), col("b").cast("long")
    )
    remaining, n_edges = materialize_with_count(non_loop_edges)
    contraction_stack = []
    while n_edges > rows_per_task(edges):
        contractions = materialize(
            _compute_contractions(remaining, seed=len(contraction_stack))
        )
        contraction_stack.append(contractions.drop("degree"))
        contracted = _relabel_nodes(
            _relabel_nodes(remaining, "a", contractions, "degree"),
            "b",
            contractions,
            "degree",
        )
        remaining, n_edges = materialize_with_count(_distinct_edges(contracted))
    labels = materialize(
        remaining.coalesce(1).mapInArrow(_label_in_memory, "node long, component long")
    )
    while contraction_stack:
        labels = materialize(
            _relabel_nodes(contraction_stack.pop(), "component", labels)
        )
    return labels


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node; an isolated node forms its own component."""
    return _relabel_nodes(
        df.withColumn("component", col(node_col)),
        "component",
        connected_components(edges),
    )
