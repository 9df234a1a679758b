"""Graph algorithms whose iteration count is logarithmic in the depth of the graph.

Each iteration is materialized to shared storage, so losing an executor costs at most the current iteration.
"""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.functions.randomness import seeded_hash
from qrelmill.operators.joins import HotKeys, skew_join
from qrelmill.workspace import is_broadcastable, materialize, materialize_counted

# Once the pointers are broadcast, extra jumps need no shuffle, whereas another iteration would rebroadcast them.
_JUMPS_PER_BROADCAST = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the (`node`, `neighbour`) edges with its `component`, ignoring self-loops.

    A component is identified by one of its nodes. Each iteration orders the nodes by a new hash and merges every
    node into its minimum neighbour or that neighbour's minimum neighbour. This contracts a star in one iteration
    and shrinks any graph by a constant factor on average (based on Łącki, Mirrokni and Włodarczyk, "Connected
    components at scale via local contractions", 2018).
    """
    contractions = []
    edges, edge_count = materialize_counted(_both_ways(edges))
    while edge_count:
        hot_nodes = HotKeys.find(edges, ["node"], edge_count)
        leaders = materialize(
            _choose_representatives(edges, hot_nodes, seed=len(contractions))
        )
        contractions.append((leaders, edge_count))
        edges, edge_count = materialize_counted(
            _contract_edges(edges, leaders, hot_nodes)
        )
    if not contractions:
        return edges.withColumnRenamed("neighbour", "component")

    # Unwind the contractions: each node inherits its leader's label, falling back to the leader's id.
    labels = contractions.pop()[0].withColumnRenamed("leader", "component")
    for leaders, max_rows in reversed(contractions):
        hot_leaders = HotKeys.find(leaders, ["leader"], max_rows)
        labelled = hot_leaders.join(
            leaders, labels.withColumnRenamed("node", "leader"), ["node"], "left"
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by pointer jumping. Each input node must have a single `target`.

    Returns `node`, the root as `target` and the number of `hops` to it. Both are null if the node's
    path leads into a cycle. Each iteration at least doubles the jump length.
    """
    paths = pointers.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(True).alias("open"),
    )
    paths, open_count = materialize_counted(paths, F.col("open"))
    prev_open_count = None
    # A terminating path has nodes at every distance from its root, so stop once an iteration resolves none.
    while open_count not in (0, prev_open_count):
        prev_open_count = open_count
        paths, open_count = materialize_counted(
            _extend_pointers(paths, open_count), F.col("open")
        )
    is_resolved = ~F.col("open")
    return paths.select(
        "node",
        *(F.when(is_resolved, F.col(name)).alias(name) for name in ("target", "hops"))
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle of (`node`, `target`) edges with its strongly connected `component`.

    A component is identified by a representative node, which gets no output row of its own.

    Each node finds its minimum-hash descendant and ancestor. If they are the same node, it is the representative.
    Nodes on any remaining cycle share both labels, so only edges with matching labels at both endpoints are
    searched again, using a new hash. Intermediate tables stay linear in the number of edges.
    """
    edges, edge_count = _trim_dangling_edges(
        edges.filter(F.col("node") != F.col("target"))
    )
    components = edges.withColumnRenamed("target", "component").limit(0)
    seed = 0
    while edge_count:
        labels = materialize(_propagate_min_labels(edges, edge_count, seed))
        is_resolved = F.col("ends.reached") == F.col("ends.reaching")
        components = components.union(
            labels.filter(is_resolved).select("node", "ends.reached")
        )
        unresolved = labels.filter(~is_resolved)
        outgoing_edges = HotKeys.find(edges, ["node"], edge_count).join(
            edges, unresolved, ["target"]
        )
        target_labels = unresolved.toDF("target", "target_ends")
        labelled_edges = HotKeys.find(edges, ["target"], edge_count).join(
            outgoing_edges, target_labels, ["node"]
        )
        same_label_edges = labelled_edges.filter(F.col("ends") == F.col("target_ends"))
        (edges, edge_count), seed = _trim_dangling_edges(same_label_edges), seed + 1
    return components.filter(F.col("node") != F.col("component"))


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the distinct (`node`, `target`) pairs connected by a directed path, excluding self-pairs.

    Each iteration doubles the length up to which all shortest paths are known. Only paths of exactly that length
    are extended, and only new paths are written. The output size is quadratic in the length of a path or cycle.
    """
    pair_key = ["node", "target"]
    max_hops = 1
    closure = None
    paths = edges.select(*pair_key, F.lit(1).cast("bigint").alias("hops"))
    while True:
        shortest = (
            paths.filter(F.col("node") != F.col("target"))
            .groupBy(*pair_key)
            .agg(F.min("hops").alias("hops"))
        )
        unseen = (
            shortest
            if closure is None
            else shortest.join(closure, pair_key, "left_anti")
        )
        new_paths, frontier_size = materialize_counted(
            unseen, F.col("hops") == max_hops
        )
        closure = new_paths if closure is None else closure.union(new_paths)
        if not frontier_size:
            return closure.select(*pair_key)
        frontier = new_paths.filter(F.col("hops") == max_hops).select(
            "node", F.col("target").alias("via")
        )
        extensions = closure.select(
            F.col("node").alias("via"),
            "target",
            (F.col("hops") + max_hops).alias("hops"),
        )
        paths = skew_join(frontier, extensions, ["via"], spread_by=["node"])
        max_hops *= 2


def _trim_dangling_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune dangling edges while each iteration removes at least 20%. Return the remaining edges and their count."""
    edges, edge_count = materialize_counted(_filter_inner_edges(edges))
    prev_edge_count = inf
    while 0 < edge_count <= 0.8 * prev_edge_count:
        prev_edge_count = edge_count
        edges, edge_count = materialize_counted(_filter_inner_edges(edges))
    return edges, edge_count


def _filter_inner_edges(edges: DataFrame) -> DataFrame:
    """Keep edges with both a predecessor and a successor, since only those can be on a cycle."""
    edges = edges.select("node", "target")
    targets = edges.select("target").distinct().toDF("node")
    sources = edges.select("node").distinct().toDF("target")
    return (
        edges.join(targets, "node", "left_semi")
        .join(sources, "target", "left_semi")
        .select("node", "target")
    )


def _propagate_min_labels(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return each `node` with `ends`, its minimum-hash descendant and ancestor (either may be the node itself).

    In each iteration, a node looks up the labels of its neighbours, its current minimum and its `far` pointer.
    The `far` distance doubles every iteration, so long cycles converge quickly.
    """
    forward = F.struct(
        F.lit(True).alias("forward"), "node", F.col("target").alias("asked")
    )
    backward = F.struct(
        F.lit(False).alias("forward"),
        F.col("target").alias("node"),
        F.col("node").alias("asked"),
    )
    neighbours = edges.select(F.inline(F.array(forward, backward)))
    labels = neighbours.select(
        F.explode(F.lit([True, False])).alias("forward"),
        "node",
        F.col("node").alias("lowest"),
    )
    messages = neighbours.select(
        "forward", "node", F.col("asked").alias("lowest"), F.col("asked").alias("far")
    )
    sort_key = F.struct(seeded_hash(seed, "lowest", "lowest"), "lowest", "is_new")
    changed = True
    while changed:
        candidates = labels.unionByName(
            messages.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        state = candidates.groupBy("forward", "node").agg(
            F.min(sort_key).alias("best"), F.min("far").alias("far")
        )
        state, changed = materialize_counted(state, F.col("best.is_new"))
        labels = state.select("forward", "node", "best.lowest")
        jumps = state.select(
            "forward", "node", F.col("far").alias("asked"), F.lit(True).alias("jumps")
        ).dropna()
        requests = neighbours.union(labels).unionByName(jumps, allowMissingColumns=True)
        lookup = state.select(
            "forward", F.col("node").alias("asked"), "best.lowest", "far"
        )
        responses = HotKeys.find(requests, ["forward", "asked"], 5 * edge_count).join(
            requests, lookup, ["node"]
        )
        messages = responses.select(
            *labels.columns, F.when(F.col("jumps"), F.col("far")).alias("far")
        )
    reached = F.max_by("lowest", "forward").alias("reached")
    reaching = F.min_by("lowest", "forward").alias("reaching")
    return labels.groupBy("node").agg(F.struct(reached, reaching).alias("ends"))


def _both_ways(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return (
        edges.filter(F.col("node") != F.col("neighbour"))
        .select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))
        .distinct()
    )


def _choose_representatives(
    edges: DataFrame, hot_nodes: HotKeys, seed: int
) -> DataFrame:
    ranked_neighbour = F.struct(
        seeded_hash(seed, "leader", "neighbour").alias("rank"), "neighbour"
    )
    min_neighbours = edges.groupBy("node").agg(F.min(ranked_neighbour).alias("lowest"))
    first_hop = min_neighbours.select(
        F.col("node").alias("origin"), F.col("lowest.neighbour").alias("node"), "lowest"
    )
    second_hop = hot_nodes.join(
        first_hop, min_neighbours.withColumnRenamed("lowest", "beyond"), ["origin"]
    )
    return second_hop.select(
        F.col("origin").alias("node"),
        F.least("lowest", "beyond")["neighbour"].alias("leader"),
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Map both endpoints of each edge to their leaders. Edges are symmetric, so both joins have the same hot keys."""
    reversed_edges = hot_nodes.join(edges, leaders, ["neighbour"]).select(
        F.col("neighbour").alias("node"),
        F.col("node").alias("origin"),
        F.col("leader").alias("neighbour"),
    )
    return (
        hot_nodes.join(reversed_edges, leaders, ["origin"])
        .select(F.col("leader").alias("node"), "neighbour")
        .filter(F.col("node") != F.col("neighbour"))
        .distinct()
    )


def _extend_pointers(paths: DataFrame, open_count: int) -> DataFrame:
    active = paths.filter("open")
    lookup = paths.select(
        F.col("node").alias("target"), F.struct("target", "hops", "open").alias("next")
    )
    if is_broadcastable(lookup):
        for _ in range(_JUMPS_PER_BROADCAST):
            active = _follow_next_pointer(active.join(lookup, "target", "left"))
    else:
        active = _follow_next_pointer(
            HotKeys.find(active, ["target"], open_count).join(
                active, lookup, ["node"], "left"
            )
        )
    return paths.filter(~F.col("open")).unionByName(active)


def _follow_next_pointer(paths: DataFrame) -> DataFrame:
    """Advance each path by its `next` pointer. All its fields are used so consecutive joins can reuse one broadcast."""
    return paths.select(
        "node",
        F.coalesce("next.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
        (F.col("open") & F.coalesce("next.open", F.lit(False))).alias("open"),
    )
