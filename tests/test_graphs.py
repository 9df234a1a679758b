from itertools import pairwise, product
from random import Random

from pyspark.sql import functions as F

from qrelmill import workspace
from qrelmill.operators.graphs import (
    connected_components,
    follow_pointers,
    transitive_closure,
)
from qrelmill.operators.hierarchy import roll_up
from qrelmill.operators.spelling import suggest_corrections
from tests.comparing import assert_same_rows, to_sorted_rows


def find_reachable_nodes(edges, start):
    adjacency, visited, stack = {}, set(), [start]
    for node, target in edges:
        adjacency.setdefault(node, []).append(target)
    while stack:
        new_nodes = set(adjacency.get(stack.pop(), ())) - visited
        visited |= new_nodes
        stack += new_nodes
    return visited


def make_chain_hub_and_random_edges(chain_length):
    rng = Random(chain_length)
    chain_edges = list(pairwise(rng.sample(range(chain_length), chain_length)))
    hub_edges = [(-n, -1) for n in range(1, 60)]
    return (
        chain_edges
        + hub_edges
        + [(10_000 + rng.randrange(80), 10_000 + rng.randrange(80)) for _ in range(70)]
    )


def test_connected_components_match_reference_traversal(spark):
    edges = make_chain_hub_and_random_edges(600)
    symmetric_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    components = {}
    for node, label in to_sorted_rows(
        connected_components(
            spark.createDataFrame(edges, "node bigint, neighbour bigint")
        )
    ):
        components.setdefault(label, []).append(node)
    assert sorted(sum(components.values(), [])) == sorted(
        {node for node, _ in symmetric_edges}
    )
    assert all(
        set(nodes) == find_reachable_nodes(symmetric_edges, label)
        for label, nodes in components.items()
    )


def test_star_graph_converges_in_one_iteration_regardless_of_hub_id(
    spark, as_if_large, monkeypatch
):
    edge_dfs = []
    original_materialize = workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda df: edge_dfs.append(df) or original_materialize(df),
    )
    components_df = connected_components(
        spark.range(1000).select(F.col("id").alias("node"), F.expr("500L AS neighbour"))
    )
    assert [
        size for _, size in components_df.groupBy("component").count().collect()
    ] == [1000]
    assert len(edge_dfs) == 2


def test_transitive_closure_matches_reference_traversal(spark):
    edges = [
        *make_chain_hub_and_random_edges(70),
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 0),
    ]
    expected = {
        (node, target)
        for node, _ in edges
        for target in find_reachable_nodes(edges, node)
        if target != node
    }
    assert_same_rows(
        transitive_closure(spark.createDataFrame(edges, "node bigint, target bigint")),
        expected,
    )


def test_roll_up_does_not_double_count_in_cycles_chains_or_diamonds(spark):
    rng = Random(3)
    edges = [
        *pairwise([*range(20), 0]),
        *pairwise(range(19, 40)),
        *pairwise([50, 51, 52, 50]),
        (39, 50),
        (30, 52),
    ]
    edges += [(rng.randrange(45, 120), rng.randrange(53, 120)) for _ in range(90)]
    groups = [
        (rng.sample(range(125), rng.randrange(4)), rng.randrange(1, 9))
        for _ in range(60)
    ]
    expected = {}
    for class_ids, n_members in groups:
        for class_id in set(class_ids).union(
            *(find_reachable_nodes(edges, start) for start in class_ids)
        ):
            expected[class_id] = expected.get(class_id, 0) + n_members
    rollup_df = roll_up(
        spark.createDataFrame(groups, "classes array<bigint>, members bigint"),
        spark.createDataFrame(edges, "node bigint, target bigint"),
    )
    assert_same_rows(rollup_df, expected.items())


def test_roll_up_of_long_cycle_and_chain_uses_linear_size_intermediates(
    spark, monkeypatch
):
    cycle_length = 20_000
    n_nodes = 21_000
    materialized_dfs = []
    original_materialize = workspace.materialize
    monkeypatch.setattr(
        workspace,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    node = F.col("id")
    edges_df = (
        spark.range(n_nodes - 1)
        .select(node, node + 1)
        .union(spark.range(1).select(node + cycle_length - 1, node))
    )
    groups_df = spark.range(n_nodes).select(
        F.array(node).alias("classes"), F.lit(1).alias("members")
    )
    rollup_df = roll_up(groups_df, edges_df.toDF("node", "target"))
    assert_same_rows(rollup_df, [(n, max(cycle_length, n + 1)) for n in range(n_nodes)])
    assert (
        len(materialized_dfs) < 150
        and max(df.count() for df in materialized_dfs) <= 2 * n_nodes
    )


def test_follow_pointers_resolves_chains_and_detects_cycles(spark):
    rng = Random(0)
    pointers = {n: n + 1 for n in range(300)} | {
        1000 + n: 1000 + rng.randrange(110) for n in range(100)
    }
    pointers |= {-1: -1, -2: -3, -3: -2, -4: -2}

    def resolve(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    resolved_df = follow_pointers(
        spark.createDataFrame(list(pointers.items()), "node bigint, target bigint")
    )
    assert_same_rows(resolved_df, [(node, *resolve(node)) for node in pointers])


def test_follow_pointers_handles_hub_without_broadcast(spark, as_if_large):
    pointers = [(0, 1), (1, 2), (-1, -2), (-2, -1)] + [(n, 0) for n in range(10, 30)]
    resolved_df = follow_pointers(
        spark.createDataFrame(pointers, "node bigint, target bigint")
    )
    expected = [(0, 2, 2), (1, 2, 1), (-1, None, None), (-2, None, None)] + [
        (n, 2, 3) for n in range(10, 30)
    ]
    assert_same_rows(resolved_df, expected)


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_corrections_match_brute_force_pairwise_comparison(spark):
    rng = Random(0)
    words = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("ab🦋", repeat=length)
    ]
    long_term = "".join(rng.choices("ab é\n", k=5000))
    terms = [
        *rng.sample(words, 150),
        "x",
        long_term,
        long_term[1:],
        long_term + "z",
        long_term[:2500] + "z" + long_term[2501:],
        "qw",
        "wq",
    ]
    search_counts = {term: rng.randrange(1, 6) for term in terms}

    expected = []
    for term, count in search_counts.items():
        candidates = [
            (-n, candidate)
            for candidate, n in search_counts.items()
            if n > count and is_one_edit_apart(term, candidate)
        ]
        if candidates:
            expected.append((term, count, min(candidates)[1], -min(candidates)[0]))
    terms_df = spark.createDataFrame(
        [*search_counts.items(), ("", 99)], "term string, searches bigint"
    )
    assert_same_rows(suggest_corrections(terms_df), expected)
