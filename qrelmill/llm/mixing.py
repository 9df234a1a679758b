"""Mixes sources according to target weights and distributes the result across shuffled, equal-sized shards.

Each source's documents are concatenated in a seeded order, repeating across epochs until its target is reached.
That stream is split into blocks, and the block count is the source's quota. A binary tree over the shards splits all
quotas with one multivariate hypergeometric sample per node, so the shards hold exactly the quotas, in the
proportions that a global shuffle of all blocks would produce. Each shard traverses the tree independently,
takes its range of each source's permuted blocks, and shuffles its documents.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.functions.randomness import seeded_hash
from qrelmill.llm.expressions import split_words
from qrelmill.llm.tables import (
    deduplicate_by_key,
    read_corpus_table,
    materialize_to_shared_folder,
)
from qrelmill.llm.words import indices_within_runs, mix64
from qrelmill.operators.ordering import with_running_totals
from qrelmill.workspace import get_shuffle_partitions

Source = str | None
# Either a mapping of source to weight (missing sources default to 0) or a function from sorted sources to weights.
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# The source table has one row per source and is broadcast to every task, so its size is capped.
MAX_SOURCES = 500_000

_PERMUTATION_ROUNDS = 4

# Approximate limit on the words each task shuffles (about 100 MB of text). Shards are never split across tasks.
_WORDS_PER_TASK = 2**24


def weights_in_turn(sources: Sequence[Source]) -> list[int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return [weight for _, weight in zip(sources, cycle((1, 2, 3)))]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The mix targets `share` times the corpus word count, using each document at most `max_epochs` times."""

    weights: Weights = weights_in_turn
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or self.seed < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "share and seed must not be negative, and epochs, blocks and shards not empty"
            )

    def shards_for(self, quotas: Sequence[int]) -> int:
        """Return the number of shards needed for the given block quotas."""
        return ceil(sum(quotas) / self.blocks_per_shard)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. `documents` has doc_id, source, size, source_size and target; `draws` has doc_id, epoch and shard."""

    documents: DataFrame
    draws: DataFrame
    n_shards: int


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> MixPlan:
    """Plan how many times each document is sampled, and into which shards, without shuffling any text.

    A document's size is its word count. A document is included in full whenever its midpoint falls within the
    target, so a source misses its target by at most half a document. Null and blank texts have size 0 and
    are never sampled. Null is treated as a separate source and sorted last. `doc_id` must be unique.
    """
    sizes = materialize_to_shared_folder(
        docs.select(
            "doc_id",
            "source",
            F.size(split_words(F.col("text"))).cast("bigint").alias("size"),
        )
    )
    sources, quotas = _build_source_table(sizes, recipe)
    documents = sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )

    eligible_docs = documents.filter((F.col("size") > 0) & (F.col("target") > 0)).drop(
        "source", "name"
    )
    with_sort_key = eligible_docs.withColumn(
        "ticket", seeded_hash(recipe.seed, "order", "doc_id")
    )
    with_running_size = with_running_totals(
        with_sort_key, ["source_number", "ticket", "doc_id"], ["size"]
    )
    midpoint = (
        F.col("running_size")
        - F.col("words_before")
        - F.col("size") / 2
        + F.col("epoch") * F.col("source_size")
    )
    doc_blocks = (
        with_running_size.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1)))
        )
        .filter(midpoint < F.col("target"))
        .withColumn("block", F.floor(midpoint / recipe.block_words))
    )
    draws = doc_blocks.join(
        assign_blocks_to_shards(docs.sparkSession, quotas, recipe),
        ["source_number", "block"],
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        materialize_to_shared_folder(draws.select("doc_id", "epoch", "shard")),
        recipe.shards_for(quotas),
    )


def mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `shard` and zero-based shuffled `position` in it.

    Each partition holds complete shards in order. Rows with a null `doc_id` are dropped, and duplicate ids keep
    the greatest row. The result depends only on the rows and `recipe`, not on the input partitioning.
    """
    deduplicated_docs = deduplicate_by_key(
        docs.drop("epoch", "shard", "position"), "doc_id"
    )
    plan = plan_mix(deduplicated_docs, recipe)
    # The draws grow with the corpus, so never broadcast them. A shuffle hash join also avoids sorting the texts.
    draws = plan.draws.hint("shuffle_hash")
    sampled_docs = deduplicated_docs.select("doc_id", F.struct("*").alias("row")).join(
        draws, "doc_id"
    )
    # Shards are equal-sized, so round-robin assignment balances the partitions; hash partitioning would cause skew.
    min_partitions = ceil(
        plan.n_shards * recipe.blocks_per_shard * recipe.block_words / _WORDS_PER_TASK
    )
    n_partitions = max(
        min(
            plan.n_shards,
            max(min_partitions, get_shuffle_partitions(docs.sparkSession)),
        ),
        1,
    )
    sort_columns = ("ticket", "doc_id", "epoch")
    shuffled_docs = (
        sampled_docs.withColumn(
            "ticket", seeded_hash(recipe.seed, "shuffle", "doc_id", "epoch")
        )
        .withColumn("task", F.pmod("shard", F.lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "task")
        .sortWithinPartitions("task", "shard", *sort_columns)
    )
    position = (
        F.row_number().over(Window.partitionBy("task", "shard").orderBy(*sort_columns))
        - 1
    )
    return shuffled_docs.select("row.*", "epoch", "shard", position.alias("position"))


def mix_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, its sampled word count, and its assigned shards."""
    plan = plan_mix(
        deduplicate_by_key(read_corpus_table(spark, data_dir, "documents"), "doc_id")
    )
    shards_by_doc = plan.draws.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    shards = F.coalesce("shards", F.array())
    sampled_words = F.size(shards) * F.col("size")
    return plan.documents.join(shards_by_doc, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        shards.alias("shards"),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    targets = [0.0] * len(sizes)
    exact_weights = [Fraction(weight) for weight in weights]
    words_left = Fraction(total)
    weight_left = sum(exact_weights)
    # Sort by size-to-weight ratio so that sources that reach their cap are allocated first.
    for source in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        target = min(
            words_left * exact_weights[source] / weight_left, max_epochs * sizes[source]
        )
        targets[source], words_left, weight_left = (
            float(target),
            words_left - target,
            weight_left - exact_weights[source],
        )
    return targets


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], recipe: MixConfig
) -> DataFrame:
    """Assign a `shard` to each (`source_number`, `block`) pair, given the number of blocks per source."""
    quota_array = np.array(quotas, np.int64)
    seed = recipe.seed
    n_shards = recipe.shards_for(quotas)

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_allocation(
                    quota_array, shard, n_shards, seed
                )
                source = np.repeat(np.arange(len(counts)), counts)
                block = _permute_positions(
                    offsets[source] + indices_within_runs(counts),
                    quota_array[source],
                    source,
                    seed,
                )
                yield pa.record_batch(
                    {
                        "source_number": source,
                        "block": block,
                        "shard": np.full(len(block), shard),
                    }
                )

    shards = spark.range(
        n_shards, numPartitions=max(min(n_shards, get_shuffle_partitions(spark)), 1)
    )
    return materialize_to_shared_folder(
        shards.mapInArrow(
            generate_assignments, "source_number bigint, block bigint, shard bigint"
        )
    )


def compute_shard_allocation(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return this shard's offset (the number of blocks in earlier shards) and block count for each source.

    Each tree node is seeded by its shard range, so all shards under it reproduce the same sample.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // n_shards - total * low // n_shards
        left_counts = sample_hypergeometric(
            np.random.default_rng([seed, low, high]), counts, left_size
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample `size` items without replacement and return the count per category.

    NumPy's built-in sampler is limited to a billion items. Bernoulli sampling gives a uniform subset of about the
    right size, and removing or adding uniformly chosen items to reach the exact size keeps it uniform.
    """
    sampled_counts = rng.binomial(counts, size / max(counts.sum(), 1))
    excess = int(sampled_counts.sum()) - size
    pool = sampled_counts if excess > 0 else counts - sampled_counts
    categories_to_adjust = np.searchsorted(
        np.cumsum(pool),
        rng.choice(pool.sum(), abs(excess), replace=False),
        side="right",
    )
    return sampled_counts - np.sign(excess) * np.bincount(
        categories_to_adjust, minlength=len(counts)
    )


def _permute_positions(
    positions: np.ndarray, lengths: np.ndarray, sources: np.ndarray, seed: int
) -> np.ndarray:
    """Map each position through its source's permutation of `range(length)`, using a cycle-walking Feistel network."""
    half_bits = ((np.frexp(lengths)[1] + 1) // 2).astype(np.uint64)
    keys = mix64(mix64(sources.astype(np.uint64) + 1) + np.uint64(seed))
    values = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_PERMUTATION_ROUNDS):
            key = mix64(key + 1)
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= lengths[pending].astype(np.uint64)]
    return values.astype(np.int64)


def _build_source_table(
    sizes: DataFrame, recipe: MixConfig
) -> tuple[DataFrame, list[int]]:
    """Return a table with one row per source, and each source's block quota."""
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    names = [name for name, _ in totals]
    word_counts = [size for _, size in totals]
    weights = (
        recipe.weights(names)
        if callable(recipe.weights)
        else [recipe.weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        word_counts, weights, recipe.share * sum(word_counts), recipe.max_epochs
    )
    words_before = accumulate(
        (size if target else 0 for size, target in zip(word_counts, targets)), initial=0
    )
    table = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(word_counts, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "words_before": pa.array(list(words_before)[:-1], pa.int64()),
        }
    )
    return sizes.sparkSession.createDataFrame(table), [
        ceil(target / recipe.block_words) for target in targets
    ]
