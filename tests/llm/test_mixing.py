from collections import Counter, defaultdict
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qrelmill.llm import mixing
from qrelmill.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    assign_blocks_to_shards,
    sample_hypergeometric,
    mix,
    mix_shares,
    compute_shard_allocation,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    read_rows,
    add_conflicting_columns,
    words,
    write_table,
)


def reference_capped_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes) - sum(3 * sizes[n] for n in capped)
        remaining_weight = sum(
            weight for n, weight in enumerate(weights) if n not in capped
        )
        targets = [
            (
                3 * sizes[n]
                if n in capped
                else remaining_budget * weight / remaining_weight
            )
            for n, weight in enumerate(weights)
        ]
        over_cap = {n for n, target in enumerate(targets) if target > 3 * sizes[n]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("seed", range(20))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = Random(seed)
    sizes = [
        rng.choice([0, 1, 10, 1000]) * rng.randrange(1, 9)
        for _ in range(rng.randrange(12))
    ] + [5]
    weights = [n % 3 + 1 for n in range(len(sizes))]
    assert compute_capped_targets(sizes, weights, sum(sizes), 3) == pytest.approx(
        reference_capped_allocation(sizes, weights)
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([2, 0, 3, 5])
    frequencies = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(20_000)
    )
    for outcome, frequency in frequencies.items():
        num_combinations = np.prod(
            [comb(count, num_sampled) for count, num_sampled in zip(counts, outcome)]
        )
        assert sum(outcome) == 4 and frequency / 20_000 == pytest.approx(
            num_combinations / comb(10, 4), abs=0.01
        )


@pytest.mark.parametrize("quotas", [[7], [5, 0, 300, 41], [10**10, 3, 2 * 10**10]])
def test_shard_allocations_are_contiguous_and_sum_to_quotas(quotas):
    cumulative_counts = np.zeros(len(quotas), int)
    for shard in range(7):
        offsets, counts = compute_shard_allocation(np.array(quotas), shard, 7, seed=1)
        assert (
            (offsets == cumulative_counts).all()
            and (counts >= 0).all()
            and abs(counts.sum() - sum(quotas) / 7) < 1
        )
        cumulative_counts += counts
    assert cumulative_counts.tolist() == quotas


def test_assigns_each_block_once_and_spreads_adjacent_blocks_across_shards(spark):
    quotas = [1, 0, 1000, 333]
    assignments = to_sorted_rows(
        assign_blocks_to_shards(spark, quotas, MixConfig(blocks_per_shard=100))
    )
    assert [row[:2] for row in assignments] == [
        (n, block) for n, quota in enumerate(quotas) for block in range(quota)
    ]
    assert set(Counter(shard for *_, shard in assignments).values()) == {95, 96}
    assert (
        sum(
            row[2] == next_row[2] for row, next_row in zip(assignments, assignments[1:])
        )
        < len(assignments) / 7
    )


def test_sampled_source_size_is_within_half_a_document_of_target(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents")
    rows += [
        (-1 - n, text, None, [None, "Z", "é"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(-50, None, None, "empty"), (-51, "long " * 100_000, None, "src1")]
    shares = mix_shares(spark, write_table(tmp_path, "documents", rows)).collect()
    assert {row.doc_id: row.size for row in shares} == {
        doc_id: len(words(text)) for doc_id, text, *_ in rows
    }

    by_source = defaultdict(list)
    for row in shares:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda name: (name is None, name or ""))
    sizes = [sum(row.size for row in by_source[name]) for name in sources]
    for name, size, target in zip(
        sources,
        sizes,
        reference_capped_allocation(sizes, [n % 3 + 1 for n in range(len(sizes))]),
    ):
        source_rows = by_source[name]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1


def test_shard_shuffle_is_independent_of_input_order_and_partitioning(
    spark, as_if_large
):
    rows = [
        (
            n,
            "word " * 10,
            None,
            "hot" if n < 900 else "rare" if n < 1150 else "unwanted",
        )
        for n in range(1200)
    ]
    config = MixConfig({"hot": 1, "rare": 1}, block_words=20, blocks_per_shard=100)
    mixed_pdf = mix(make_dataframe(spark, "documents", rows), config).toPandas()
    assert mixed_pdf.source.value_counts().to_dict() == {"hot": 600, "rare": 600}
    assert (
        not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
        and mixed_pdf.shard.nunique() == 6
    )
    for _, shard in mixed_pdf.groupby("shard"):
        assert shard.position.tolist() == list(range(200))
        assert (
            70 < (shard.source == "hot").sum() < 130
            and (shard.source != shard.source.shift()).sum() > 60
        )
    remixed_df = mix(
        make_dataframe(spark, "documents", rows[::-1]).repartition(7), config
    )
    assert [
        row.doc_id for row in remixed_df.select("doc_id").collect()
    ] == mixed_pdf.doc_id.tolist()
    columns = ["doc_id", "shard", "position"]
    assert_same_rows(
        remixed_df.select(*columns), mixed_pdf[columns].itertuples(index=False)
    )


def test_task_count_scales_with_mix_size_and_shards_are_evenly_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_WORDS_PER_TASK", 40)
    mixed_df = mix(
        documents(spark, ["two words"] * 400),
        MixConfig(block_words=2, blocks_per_shard=10),
    )
    shard_counts_df = (
        mixed_df.select("shard", F.spark_partition_id().alias("task"))
        .distinct()
        .groupBy("task")
        .count()
    )
    assert_same_rows(shard_counts_df, [(task, 2) for task in range(20)])


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_texts(spark):
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), (2, None)]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", rows),
        "row size block name ticket shard target",
    )
    docs_df = docs_df.withColumn("un.ordered", F.create_map("name", "text"))
    assert_same_rows(mix(docs_df).select("doc_id", "size", "shard"), [(1, "size", 0)])
    assert (
        mix(documents(spark, [None, " "])).collect()
        == mix(documents(spark, [])).collect()
        == []
    )


def test_too_many_sources_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="at most 2 sources"):
        mix(
            make_dataframe(
                spark, "documents", [(n, "word", None, str(n)) for n in range(3)]
            )
        )
