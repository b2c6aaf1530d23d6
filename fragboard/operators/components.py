"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the neighbour with the lowest random priority, unless its
own is lower. This removes a constant fraction of the nodes regardless of topology, so a path of a
million edges takes a few dozen iterations where label propagation would take a million. Like a
partial aggregate, each batch of edges is reduced to star graphs before the shuffle.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, when

from fragboard.functions.draws import Draws
from fragboard.operators.skew import SaltedLookup
from fragboard.workspace import materialize_counted, ship_package


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, a representative node.

    A node with only a self-loop forms a singleton component.
    """
    parent_tables = []
    for iteration in count():
        priorities = Draws(iteration, "contraction")
        star_edges, nb_edges = materialize_counted(_to_star_edges(edges, priorities))
        if parent_tables and not nb_edges:
            break
        parents = SaltedLookup(
            _choose_parents(star_edges, priorities), ["node"], weight="degree"
        )
        parent_tables.append(parents.table)
        edges = _contract_edges(star_edges, parents)
    labels = None
    for parents in reversed(parent_tables):
        labels = _propagate_labels(parents, labels)
    return labels


def find_local_components(nb_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest reachable node index for each node 0, 1, ... in one batch of edges."""
    roots = np.arange(nb_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_star_edges(edges: DataFrame, priorities: Draws) -> DataFrame:
    """Within each batch, link every node directly to the reachable node of lowest priority."""

    def reduce_batches(batches):
        for batch in batches:
            endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
            nodes = endpoints.dictionary
            codes = endpoints.indices.to_numpy()
            priority = np.empty(len(nodes), np.int64)
            priority[codes] = np.concatenate(batch.columns[2:])
            order = np.argsort(priority)
            roots = find_local_components(
                len(nodes), *np.split(np.argsort(order)[codes], 2)
            )
            yield pa.record_batch(
                {"a": nodes.take(order), "b": nodes.take(order[roots])}
            )

    ship_package(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    prioritised = edges.select(
        "a", "b", *(priorities.bits(end).alias(f"of_{end}") for end in "ab")
    )
    return prioritised.mapInArrow(reduce_batches, f"a {node_type}, b {node_type}")


def _choose_parents(edges: DataFrame, priorities: Draws) -> DataFrame:
    """Return each node's ``degree`` and parent (``host``).

    The parent has the lowest priority among the node and its neighbours.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    prefers_self = priorities.bits("node") <= priorities.bits("other")
    candidates = symmetric_edges.withColumn(
        "host", when(prefers_self, col("node")).otherwise(col("other"))
    )
    return candidates.groupBy("node").agg(
        min_by("host", priorities.bits("host")).alias("host"),
        F.count("*").alias("degree"),
    )


def _contract_edges(edges: DataFrame, parents: SaltedLookup) -> DataFrame:
    """Replace each edge's endpoints with their parents, then drop self-loops and duplicates."""
    for end, other_end in (("a", "b"), ("b", "a")):
        joined = parents.attach(edges.withColumn("node", col(end)), spread=other_end)
        edges = joined.select(*edges.columns, col("host").alias(f"host_{end}"))
    parent_cols = ("host_a", "host_b")
    ordered = edges.select(
        least(*parent_cols).alias("a"), greatest(*parent_cols).alias("b")
    )
    return ordered.filter(col("a") != col("b")).distinct()


def _propagate_labels(parents: DataFrame, parent_labels: DataFrame | None) -> DataFrame:
    """Assign each node its parent's label; a parent with no edges left is its own component."""
    if parent_labels is None:
        return parents.select("node", col("host").alias("component"))
    parent_components = (
        parents.groupBy("host")
        .agg(F.count("*").alias("nb_guests"))
        .join(parent_labels.withColumnRenamed("node", "host"), "host", "left")
        .withColumn("component", coalesce("component", "host"))
    )
    labelled = SaltedLookup(parent_components, ["host"], weight="nb_guests").attach(
        parents, spread="node"
    )
    return labelled.select("node", "component")
