from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from qrelmill.llm import near_duplicates
from qrelmill.llm.bag_minhash import (
    ShingleBag,
    build_shingle_bags,
    compute_signatures,
    similarity,
)
from qrelmill.llm.crowds import filter_candidate_members
from qrelmill.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_classes,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    make_dataframe,
    generate_text,
    read_rows,
    add_conflicting_columns,
    words,
    write_table,
)
from tests.llm.grouping import label_connected_components


def bag_by_hand(text):
    tokens = words(text)
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def weighted_jaccard(first, second):
    return (first & second).total() / (first | second).total()


def reference_duplicate_clusters(texts):
    """Cluster texts by exact weighted Jaccard similarity, comparing every pair that shares a shingle."""
    bags = list(map(bag_by_hand, texts))
    inverted_index = defaultdict(list)
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    cluster_ids = label_connected_components(
        len(texts),
        (
            pair
            for pair in pairs
            if weighted_jaccard(bags[pair[0]], bags[pair[1]]) >= 0.8
        ),
    )
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1], [3]),
        ([5, 6, 7], [7, 6, 5]),
        ([1000, 1, 0], [700, 0, 90]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_minhash_estimate_of_weighted_jaccard_is_unbiased(first, second):
    rng = np.random.default_rng(0)
    weights = np.array([first, second])
    estimates = []
    for _ in range(150):
        shingles = np.sort(rng.integers(0, 2**64, len(first), np.uint64))
        signatures = compute_signatures(
            [
                ShingleBag(shingles[counts > 0], counts[counts > 0])
                for counts in weights
            ],
            240,
        )
        estimates.append((signatures[0] == signatures[1]).mean())
    exact = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(estimates) == pytest.approx(exact, abs=0.01)
    assert np.std(estimates) == pytest.approx(
        (exact * (1 - exact) / 240) ** 0.5, rel=0.25
    )


def test_shingle_bags_and_signatures_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 240,
        *(generate_text(Random(n), 400, 3) for n in range(3)),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    for (text, bag), (other_text, other_bag) in combinations(zip(texts, bags), 2):
        assert similarity(bag, other_bag) == weighted_jaccard(
            bag_by_hand(text), bag_by_hand(other_text)
        )
    assert (
        compute_signatures(bags, 64)
        == np.vstack([compute_signatures([bag], 64) for bag in bags])
    ).all()


def test_sample_clusters_match_all_pairs_reference(spark, sample_dir, tmp_path):
    rng = Random(0)
    tokens = [f"w{n}" for n in range(104)]
    long_text = generate_text(rng, 100_000)
    texts = (
        [row[1] for row in read_rows(sample_dir, "documents")]
        + EDGE_CASE_TEXTS * 2
        + [long_text, make_near_duplicate(rng, long_text, 500)]
    )
    texts += [
        " ".join(tokens),
        " ".join(tokens[:84]),
        " ".join(tokens[21:]),
        "b " * 104,
        "b " * 50,
    ]
    clusters_df = near_duplicate_classes(
        spark, write_table(tmp_path, "documents", list(enumerate(texts)))
    )
    expected = reference_duplicate_clusters(texts)
    assert [is_kept for *_, is_kept in expected[-5:]] == [True, False, True, True, True]
    assert_same_rows(clusters_df, expected)


@pytest.mark.parametrize("crowd_blocks", [0, 1000])
def test_finds_all_matches_in_large_buckets_spanning_multiple_blocks(
    spark, as_if_large, crowd_blocks
):
    rng = Random(1)
    template = generate_text(rng, 300)
    chain = [generate_text(rng, 200)]
    variants = [make_near_duplicate(rng, template, 6) for _ in range(60)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 3))
    texts = (
        variants
        + chain
        + [make_near_duplicate(rng, variant, 6) for variant in variants]
    )
    texts += [make_near_duplicate(rng, variants[0], 1) for _ in range(40)]
    rng.shuffle(texts)
    expected = reference_duplicate_clusters(texts)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 90
    config = MatchConfig(block_texts=8, crowd_blocks=crowd_blocks)
    assert_same_rows(cluster_near_duplicates(documents(spark, texts), config), expected)


@pytest.fixture
def tiles(monkeypatch):
    """Capture the DataFrames of bucket members that `_tiles` returns for blockwise comparison."""
    captured_dfs = []
    make_tiles = near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda *args: captured_dfs.append(make_tiles(*args)) or captured_dfs[-1],
    )
    return captured_dfs


def test_large_cluster_needs_about_one_comparison_per_member(spark, tiles):
    rng = Random(2)
    original = generate_text(rng, 300)
    texts = [make_near_duplicate(rng, original, 4) for _ in range(1500)] + [
        original
    ] * 1500
    assert_same_rows(
        cluster_near_duplicates(documents(spark, texts)).groupBy("class_id").count(),
        [(0, 3000)],
    )
    assert tiles[0].count() == 0


def test_skips_pairwise_comparison_of_texts_sharing_only_a_template(spark, tiles):
    template = " ".join(f"w{n}" for n in range(204))
    texts = [
        " ".join([template, *(f"own{doc_id}x{n}" for n in range(28))])
        for doc_id in range(3000)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MatchConfig(block_texts=16, crowd_blocks=1)
    )
    assert clusters_df.filter("kept").count() == 3000
    assert tiles[0].filter("low_block < high_block").count() == 0


def test_candidate_filter_retains_both_documents_of_every_matching_pair(spark):
    rng = Random(3)
    template = [f"w{n}" for n in range(204)]
    # The texts share 200 shingles, so a pair with 50 non-template words in total is exactly at the threshold.
    texts = [
        " ".join([*template, *(f"own{length}x{n}" for n in range(length))])
        for length in range(20, 70)
    ]
    groups = [*range(50), *range(25, 50)]
    texts += [make_near_duplicate(rng, text, 1) for text in texts[25:]]
    bags = list(map(bag_by_hand, texts))
    cross_group_pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if groups[a] != groups[b]
    ]
    matched_ids = {
        doc_id
        for a, b in cross_group_pairs
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
        for doc_id in (a, b)
    }
    members_df = spark.createDataFrame(
        [(0, *row) for row in enumerate(groups)], "bucket long, doc_id long, group long"
    )
    candidates_df = filter_candidate_members(
        members_df, documents(spark, texts).select("doc_id", "text"), 0.8, 5
    )
    assert (
        {row.doc_id for row in candidates_df.collect()} == matched_ids == set(range(11))
    )


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, "no id"),
        (-3, "a copy"),
        (-3, "a copy"),
        (2**62, " a\ncopy"),
        (5, None),
        (6, ""),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", rows), "kept class_id content bucket node"
    )
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text", "kept")
    assert_same_rows(deduplicated_df, [(-3, "a copy", "kept"), (5, None, "kept")])
    assert drop_near_duplicates(documents(spark, [])).collect() == []
