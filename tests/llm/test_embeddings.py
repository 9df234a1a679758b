from dataclasses import replace

import numpy as np
import pytest

from qrelmill.llm.embeddings import (
    LinkConfig,
    tune_beam_width,
    embedding_components,
    link_embeddings,
)
from qrelmill.llm.hnsw import NO_NODE, Graph
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import make_dataframe, add_conflicting_columns, write_table
from tests.llm.grouping import label_connected_components


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates(rng, num_base_vectors, dimensions=32):
    """Generate random vectors, near-duplicates above and below the threshold, a dense cluster and exact duplicates."""
    base = unit(rng.standard_normal((num_base_vectors, dimensions)))

    def add_noise(vectors, distances):
        return vectors + unit(rng.standard_normal(vectors.shape)) * distances

    near_duplicates = add_noise(
        base[: num_base_vectors // 4],
        rng.uniform(0.05, 0.26, (num_base_vectors // 4, 1)),
    )
    cluster = add_noise(np.tile(base[0], (150, 1)), 0.14)
    return rng.permutation(
        np.vstack([base, 3 * near_duplicates, cluster, np.tile(base[1], (40, 1))])
    ).astype(np.float32)


@pytest.mark.parametrize("shard_size", [16_384, 400])
def test_links_meet_recall_target_against_brute_force_without_false_positives(
    spark, shard_size
):
    rng = np.random.default_rng(0)
    vectors = generate_vectors_with_duplicates(rng, 2000)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = unit(vectors.astype(float))
    is_link = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    expected_components = np.array(
        label_connected_components(len(vectors), np.argwhere(is_link).tolist())
    )

    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = to_sorted_rows(
        link_embeddings(
            make_dataframe(spark, "embeddings", rows), LinkConfig(shard_size=shard_size)
        )
    )
    ids, n_links, component_ids, is_kept = map(np.array, zip(*actual))
    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_kept == (ids == component_ids)).all()
    )
    assert (n_links <= is_link.sum(axis=1)).all() and n_links.sum() % 2 == 0
    assert (expected_components[component_ids] == expected_components).all()
    has_links = is_link.any(axis=1)
    assert np.mean(n_links[has_links] / is_link.sum(axis=1)[has_links]) >= 0.98
    assert np.mean(component_ids[has_links] == expected_components[has_links]) >= 0.98


def test_hnsw_layers_have_bounded_degree_and_tuning_widens_beam_on_low_recall():
    rng = np.random.default_rng(1)
    vectors = unit(rng.standard_normal((3000, 48))).astype(np.float32)
    graph = Graph.build(vectors, degree=5, beam=20)
    assert [layer.shape for layer in graph.layers] == [
        (4, 10),
        (24, 10),
        (120, 10),
        (600, 10),
        (3000, 10),
    ]
    assert all(
        (layer[:, 0] != NO_NODE).all() and layer.max() < len(layer)
        for layer in graph.layers
    )

    queries = unit(vectors[:500] + 0.15 * unit(rng.standard_normal((500, 48)))).astype(
        np.float32
    )
    config = LinkConfig(first_beam=1)
    beam_width = tune_beam_width(graph, queries, config)
    assert (
        1 < beam_width < 3000
        and tune_beam_width(graph, queries, replace(config, min_recall=0.5))
        < beam_width
    )
    assert (
        graph.within(queries, 0.98, 1).shape[1]
        < 475
        <= graph.within(queries, 0.98, beam_width).shape[1]
    )


def test_invalid_and_incompatible_vectors_have_no_links(spark, tmp_path, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [1.0], 1)]
    linked_rows = [
        (30, [1.0, 0.0], 1),
        (31, [3e38, -0.0], 1),
        (32, [1.0, 0.2], 1),
        (33, [1.0, 0.41], 1),
    ]
    linked_rows.append((34, [1.0, -0.0], 1))
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    expected += [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 4, 30, False),
        (33, 1, 30, False),
        (34, 3, 30, False),
    ]
    assert_same_rows(
        embedding_components(
            spark, write_table(tmp_path, "embeddings", rows + linked_rows)
        ),
        expected,
    )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [(None, [1.0], 0), (1, [1.0], 0), (1, [1.0], 0), (-2, [2.0], 0)]
    embeddings_df = add_conflicting_columns(
        make_dataframe(spark, "embeddings", rows), "node copies shard kept"
    )
    assert_same_rows(
        link_embeddings(embeddings_df), [(-2, 1, -2, True), (1, 1, -2, False)]
    )
    assert link_embeddings(make_dataframe(spark, "embeddings", [])).collect() == []
