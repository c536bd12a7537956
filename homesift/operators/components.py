"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homesift.operators.shipping import runs_in_tasks
from homesift.operators.skew import HotKeys, join_salted
from homesift.session import TASK_EDGES
from homesift.sources.scratch import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge columns ``a`` and ``b`` with the id of its connected ``component``.

    The graph is contracted iteratively: each node is relabelled to the node with the lowest hash among
    itself and its neighbours. Each contraction removes a constant fraction of the nodes regardless of the
    graph's shape, so even long chains take a logarithmic number of iterations. Once at most ``TASK_EDGES``
    edges remain, they are processed in a single task.
    """
    max_task_edges = TASK_EDGES.of(edges.sparkSession)
    edges = edges.select("a", "b")
    mappings = []
    while edges.count() > max_task_edges:
        mapping = materialize(
            _find_min_neighbours(edges, seed=len(mappings)), "contraction"
        )
        mappings.append(mapping)
        contracted = materialize(_relabel_edges(edges, mapping), "contracted-edges")
        release_materialized(edges)
        edges = contracted

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.repartition(1).mapInPandas(
        _label_small_graph, f"node {node_type}, component {node_type}"
    )
    for mapping in reversed(mappings):
        joined = join_salted(
            mapping, labels.withColumnRenamed("node", "renamed"), ["renamed"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, renamed) AS component")
    if mappings:
        labels = materialize(labels, "components")
        release_materialized(edges, *mappings)
    return labels


@runs_in_tasks
def least_roots(count: int, ends: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorized union-find.

    ``count`` is the number of nodes, and each row of ``ends`` holds the two endpoints of an edge.
    """
    root = np.arange(count)
    while len(ends := ends[root[ends[:, 0]] != root[ends[:, 1]]]):
        np.minimum.at(root, root[ends].max(axis=1), root[ends].min(axis=1))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = f"least(struct(xxhash64({seed}, a) AS lot, a AS node), struct(xxhash64({seed}, b) AS lot, b AS node))"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS renamed"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        endpoint_mapping = mapping.selectExpr(
            f"node AS {endpoint}", f"renamed AS new_{endpoint}"
        )
        joined = join_salted(
            joined, endpoint_mapping, [endpoint], hot=HotKeys.find(edges, [endpoint])
        )
    without_self_loops = joined.where("new_a <> new_b")
    return without_self_loops.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


@runs_in_tasks
def _label_small_graph(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    frames = list(batches)
    if not frames:
        return
    codes, nodes = pd.factorize(pd.concat(frames).to_numpy().ravel())
    yield pd.DataFrame(
        {
            "node": nodes,
            "component": nodes[least_roots(len(nodes), codes.reshape(-1, 2))],
        }
    )
