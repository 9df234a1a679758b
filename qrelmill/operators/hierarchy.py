"""Roll up counts through a class hierarchy that may have multiple parents, cycles and arbitrary depth.

Enumerating every class's ancestors would be quadratic in the length of a cycle or chain. Instead, each cycle is
collapsed into one class and each unbranched chain into one node, with classes identified by their position in it.
The transitive closure is computed only between chains, and counts within a chain use a running total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.operators.graphs import (
    follow_pointers,
    strongly_connected_components,
    transitive_closure,
)
from qrelmill.operators.joins import skew_join
from qrelmill.operators.ordering import assign_unique_ids, with_running_totals
from qrelmill.workspace import materialize

# A depth greater than that of any node in a chain.
_MAX_DEPTH_SENTINEL = 2**62


def roll_up(groups: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Sum the groups' integer columns for each `class_id` they belong to, counting each group once per class.

    A group belongs to its `classes` and to all their ancestors in `parent_edges` (`node`, `target`).
    """
    count_cols = groups.drop("classes").columns
    members = materialize(
        assign_unique_ids(groups, "group")
        .withColumn("node", F.explode("classes"))
        .drop("classes")
    )
    # A class that no group or edge references is unreachable, so its parent edges can be skipped.
    referenced = members.select("node").union(parent_edges.select("target")).distinct()
    edges = materialize(parent_edges.join(referenced, "node", "left_semi"))

    cycles = materialize(strongly_connected_components(edges))
    edges = _collapse_cycles(_collapse_cycles(edges, "node", cycles), "target", cycles)
    edges = materialize(edges.filter(F.col("node") != F.col("target")).distinct())
    out_degree_one = _filter_degree_one_edges(edges, "node", "target")
    in_degree_one = _filter_degree_one_edges(edges, "target", "node")
    chain_edges = materialize(out_degree_one.join(in_degree_one, ["node", "target"]))
    positions = follow_pointers(chain_edges).toDF("node", "chain", "below_top")

    # Every other edge connects the top of one chain to the bottom of another.
    branches = edges.join(chain_edges, "node", "left_anti").withColumnsRenamed(
        {"node": "origin", "target": "node"}
    )
    ancestors = transitive_closure(
        _with_chain_positions(branches, positions)
        .select("origin", "chain")
        .toDF("node", "target")
    )
    direct = materialize(
        _with_chain_positions(
            _collapse_cycles(members, "node", cycles), positions
        ).drop("node")
    )
    inherited = skew_join(
        direct, ancestors.toDF("chain", "target"), ["chain"], spread_by=["group"]
    )
    inherited = inherited.withColumns(
        {"chain": F.col("target"), "below_top": F.lit(_MAX_DEPTH_SENTINEL)}
    )
    entries = direct.unionByName(inherited.drop("target"))

    classes = _with_chain_positions(
        _collapse_cycles(
            referenced.withColumn("class_id", F.col("node")), "node", cycles
        ),
        positions,
    )
    return _aggregate_along_chains(entries, classes, count_cols)


def _collapse_cycles(df: DataFrame, column: str, cycles: DataFrame) -> DataFrame:
    """Replace each class in `column` with the representative of its strongly connected component."""
    labelled = skew_join(
        df, cycles.withColumnRenamed("node", column), [column], df.columns, "left"
    )
    return labelled.withColumn(column, F.coalesce("component", column)).select(
        *df.columns
    )


def _filter_degree_one_edges(
    edges: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    """Keep edges whose value in the `endpoint` column occurs exactly once."""
    degrees = edges.groupBy(endpoint).agg(
        F.count("*").alias("steps"), F.min(other_endpoint).alias(other_endpoint)
    )
    return degrees.filter(F.col("steps") == 1).drop("steps")


def _with_chain_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each node's `chain`, identified by its top node, and its depth in that chain as `below_top`."""
    joined = skew_join(df, positions, ["node"], df.columns, "left")
    return joined.withColumns(
        {
            "chain": F.coalesce("chain", "node"),
            "below_top": F.coalesce("below_top", F.lit(0)),
        }
    )


def _aggregate_along_chains(
    entries: DataFrame, classes: DataFrame, count_cols: list[str]
) -> DataFrame:
    """Compute per-class sums with a single running total across all chains.

    Each group is added at its deepest entry in a chain and subtracted above the top, resetting the total per chain.
    """
    deepest_entries = entries.groupBy("group", "chain", *count_cols).agg(
        F.max("below_top").alias("below_top")
    )
    signed = deepest_entries.withColumns(
        {"groups": F.lit(1), "sign": F.explode(F.lit([1, -1]))}
    )
    depth = F.when(F.col("sign") > 0, F.col("below_top")).otherwise(-1)
    sum_cols = ["groups", *count_cols]
    deltas = (
        signed.select(
            "chain",
            depth.alias("below_top"),
            *((F.col("sign") * F.col(c)).alias(c) for c in sum_cols),
        )
        .unionByName(classes.select("chain", "below_top"), allowMissingColumns=True)
        .groupBy("chain", "below_top")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols))
    )
    totals = with_running_totals(
        materialize(deltas), ["chain", F.desc("below_top")], sum_cols
    )
    class_totals = skew_join(
        classes,
        totals.filter(F.col("running_groups") > 0),
        ["chain", "below_top"],
        ["class_id"],
    )
    return class_totals.select(
        "class_id", *(F.col(f"running_{name}").alias(name) for name in count_cols)
    )
