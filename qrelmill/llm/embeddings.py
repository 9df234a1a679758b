"""Near-duplicate detection for embeddings within each label, using sharded approximate nearest neighbour search.

Identical vectors are deduplicated first. Each label is split into shards of bounded size, with one HNSW index
per shard. Each pair of a label's shards is then processed once, in a task that queries one shard's index with the
other's vectors. The task first measures recall against brute force and widens the beam until it meets the target.
Tasks return link counts and one edge per vector, never the full list of matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.functions.columns import is_finite
from qrelmill.llm.components import find_min_reachable_nodes, union_pairs
from qrelmill.llm.hnsw import BATCH_SIZE, Graph, pair_cosines
from qrelmill.llm.tables import (
    deduplicate_by_key,
    read_corpus_table,
    materialize_to_shared_folder,
)
from qrelmill.llm.words import mix64
from qrelmill.operators.joins import HotKeys
from qrelmill.workspace import get_shuffle_partitions

# The search runs in single precision and lowers the threshold by this margin, so that it can also traverse nodes
# just outside a cluster's boundary.
_SIMILARITY_MARGIN = 0.005
_VECTOR_SPACE_KEYS = ("label", "dimensions")


@dataclass(frozen=True)
class LinkConfig:
    """The cosine similarity threshold for a link, and the indexing and search parameters."""

    threshold: float = 0.98
    shard_size: int = 16_384
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    # The recall check samples this many of a task's queries, plus as many synthetic ones just within the threshold.
    audit_size: int = 256
    min_recall: float = 0.98

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.degree < 2
            or min(self.shard_size, self.build_beam, self.first_beam) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1], the degree at least 2, and shards and beams not empty"
            )


def link_embeddings(df: DataFrame, config: LinkConfig = LinkConfig()) -> DataFrame:
    """Return `n_links`, `component_id` (the smallest id in the connected component) and `kept` for each `vec_id`.

    Two rows can link only if they have the same non-null `label` and the same `embedding` length. Every link is
    verified in double precision. Vectors that are null, empty or zero, or contain a null or non-finite value,
    get no links. Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest row.
    """
    deduped_df = deduplicate_by_key(
        df.select(F.col("vec_id").cast("bigint"), "embedding", "label"), "vec_id"
    )
    is_normalizable = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    is_valid = F.coalesce(F.col("label").isNotNull() & is_normalizable, F.lit(False))
    valid_df = deduped_df.filter(is_valid)
    vector_keys = ["label", "embedding"]
    distinct_df = materialize_to_shared_folder(
        valid_df.groupBy(*vector_keys).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    matches_df = materialize_to_shared_folder(
        _search_shards(
            materialize_to_shared_folder(_index_shards(distinct_df, config)), config
        )
    )
    components_df = (
        distinct_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(
            find_min_reachable_nodes(matches_df.select("node", "neighbour")),
            "node",
            "left",
        )
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .withColumn("component_id", F.coalesce("smallest", "node"))
    )
    linked_df = HotKeys.from_counts(distinct_df, vector_keys, "copies").join(
        valid_df, components_df, spread_by=["vec_id"]
    )
    return (
        linked_df.select("vec_id", "n_links", "component_id")
        .union(
            deduped_df.filter(~is_valid).select(
                "vec_id", F.lit(0), F.col("vec_id").alias("component_id")
            )
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether it is kept."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def tune_beam_width(graph: Graph, queries: np.ndarray, config: LinkConfig) -> int:
    """Double the beam width until the mean per-query recall against brute force reaches `min_recall`.

    Real queries may have too few matches to measure recall, so perturbed copies of indexed vectors are queried too.
    """
    rng = np.random.default_rng(0)
    sample_size = config.audit_size
    noise = (
        _l2_normalize(rng.standard_normal((sample_size, queries.shape[1])))
        * 0.95
        * np.sqrt(1 - config.threshold**2)
    )
    perturbed = _l2_normalize(rng.choice(graph.vectors, sample_size) + noise).astype(
        np.float32
    )
    probes = np.vstack(
        [rng.choice(queries, min(sample_size, len(queries)), replace=False), perturbed]
    )
    is_link = probes @ graph.vectors.T >= config.threshold
    probes = probes[is_link.any(axis=1)]
    is_link = is_link[is_link.any(axis=1)]
    beam = config.first_beam
    while len(probes) and beam < len(graph.vectors):
        probe_idx, node_idx = graph.within(
            probes, config.threshold - _SIMILARITY_MARGIN, beam
        )
        if (
            np.mean(
                np.bincount(probe_idx, is_link[probe_idx, node_idx], len(probes))
                / is_link.sum(axis=1)
            )
            >= config.min_recall
        ):
            break
        beam *= 2
    return beam


def _index_shards(distinct_df: DataFrame, config: LinkConfig) -> DataFrame:
    """Build an HNSW index per shard.

    Adds each vector's `shard`, its label's number of `shards`, its position in the shard (`place`), and its
    `neighbours` per layer.
    """

    def build_index(shard: pa.Table) -> pa.Table:
        shuffled = shard.take(
            np.argsort(mix64(shard["node"].to_numpy().astype(np.uint64)))
        )
        layers = Graph.build(
            _extract_unit_vectors(shuffled).astype(np.float32),
            config.degree,
            config.build_beam,
        ).layers
        neighbours = [
            [layer[i] for layer in reversed(layers) if i < len(layer)]
            for i in range(len(shard))
        ]
        with_position = shuffled.append_column(
            "place", pa.array(range(len(shard)), pa.int32())
        )
        return with_position.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )

    vectors_df = distinct_df.withColumn("dimensions", F.size("embedding"))
    space_counts_df = materialize_to_shared_folder(
        vectors_df.groupBy(*_VECTOR_SPACE_KEYS).count()
    )
    sharded_df = (
        HotKeys.from_counts(space_counts_df, _VECTOR_SPACE_KEYS, "count")
        .join(vectors_df, space_counts_df, spread_by=["node"])
        .withColumn("shards", F.ceil(F.col("count") / config.shard_size))
        .withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))
        .drop("count")
    )
    schema = f"{sharded_df.schema.toNullable().toDDL()}, place int, neighbours array<array<int>>"
    return _repartition_and_group(
        sharded_df, *_VECTOR_SPACE_KEYS, "shard"
    ).applyInArrow(build_index, schema)


def _search_shards(index_df: DataFrame, config: LinkConfig) -> DataFrame:
    """For each shard pair, return every linked `node`, its number of `links`, and a `neighbour` in its component."""

    def search_shard_pair(shard_pair: pa.Table) -> pa.Table:
        ordered = shard_pair.sort_by([("shard", "ascending"), ("place", "ascending")])
        shard_ids, node_ids, copies = (
            ordered[name].to_numpy() for name in ("shard", "node", "copies")
        )
        n_indexed = int((shard_ids == shard_ids[0]).sum())
        is_self_join = ordered["low"][0] == ordered["high"][0]
        vectors_f64 = _extract_unit_vectors(ordered)
        vectors = vectors_f64.astype(np.float32)
        query_start = 0 if is_self_join else n_indexed
        graph = Graph(
            vectors[:n_indexed],
            _unpack_layers(ordered["neighbours"][:n_indexed].combine_chunks()),
        )
        beam = tune_beam_width(graph, vectors[query_start:], config)

        link_counts = np.zeros(len(node_ids), np.int64)
        roots = np.arange(len(node_ids))
        for start in range(query_start, len(node_ids), BATCH_SIZE):
            batch = np.arange(start, min(start + BATCH_SIZE, len(node_ids)))
            query_idx, node_idx = graph.within(
                vectors[batch],
                config.threshold - _SIMILARITY_MARGIN,
                beam,
                batch if is_self_join else None,
            )
            # A self-join finds each pair in both directions, so count it only from the higher index.
            query_idx, node_idx = (
                indices[node_idx < query_idx + start]
                for indices in (query_idx + start, node_idx)
            )
            is_link = (
                pair_cosines(vectors_f64, vectors_f64, query_idx, node_idx)
                >= config.threshold
            )
            query_idx, node_idx = query_idx[is_link], node_idx[is_link]
            np.add.at(link_counts, query_idx, copies[node_idx])
            np.add.at(link_counts, node_idx, copies[query_idx])
            union_pairs(roots, query_idx, node_idx)
        return pa.table(
            {"node": node_ids, "links": link_counts, "neighbour": node_ids[roots]}
        ).filter(link_counts > 0)

    replicated_df = index_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    paired_df = replicated_df.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    shard_pairs = _repartition_and_group(paired_df, *_VECTOR_SPACE_KEYS, "low", "high")
    return shard_pairs.applyInArrow(
        search_shard_pair, "node bigint, links bigint, neighbour bigint"
    )


def _repartition_and_group(df: DataFrame, *keys: str):
    # These groups are small but compute-heavy, so set the partition count to stop Spark from coalescing them.
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _unpack_layers(neighbours: pa.ListArray) -> list[np.ndarray]:
    layer_counts = pc.list_value_length(neighbours).to_numpy()
    sizes = [int((layer_counts > level).sum()) for level in range(layer_counts[0])]
    layers = [
        pc.list_element(neighbours[:size], level).flatten()
        for level, size in enumerate(sizes)
    ]
    return [layer.to_numpy().reshape(size, -1) for layer, size in zip(layers, sizes)][
        ::-1
    ]


def _extract_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is lossless and prevents overflow when squaring extreme values.
    return _l2_normalize(
        np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
