"""Connected components and union-find helpers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.llm.tables import materialize_to_shared_folder
from qrelmill.operators.graphs import connected_components
from qrelmill.operators.joins import skew_join
from qrelmill.workspace import enable_shuffle_cleanup


def materialize_components(edges: DataFrame) -> DataFrame:
    """Materialize the `component` of each `node` connected to another by an edge (`node`, `neighbour`)."""
    with enable_shuffle_cleanup(edges.sparkSession):
        return materialize_to_shared_folder(connected_components(edges))


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to the `smallest` node in its component, which may be itself."""
    components = materialize_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return skew_join(components, min_nodes, ["component"], spread_by=["node"]).select(
        "node", "smallest"
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge index pairs in place in a task-local union-find. `roots` maps each index to the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
