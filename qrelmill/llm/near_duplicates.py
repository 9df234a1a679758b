"""Clusters near-duplicate documents by the similarity of their bags of word shingles.

Exact duplicates are merged first. The remaining texts get BagMinHash signatures, and texts whose signatures match
on a full band share an LSH bucket. Buckets are resolved without expanding them into all pairs:

1. Each member is compared with the bucket's representative, its most central member. This resolves most groups,
   of any size, with one comparison per member.
2. Oversized buckets, which occur when many texts share a template, are pruned of members with too much unique
   content to be a near-duplicate of any other member.
3. Buckets that still span several groups are split into blocks. Each block pair (a tile) is searched for cross-group
   links, first by signature and then by text. Blocks of the largest group need not be compared with each other.

Every link is verified on the full texts, and every pair in a bucket is either connected, ruled out or compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.llm.bag_minhash import (
    SLOT_TYPE,
    build_shingle_bags,
    compute_signatures,
    similarity,
)
from qrelmill.llm.components import find_min_reachable_nodes, materialize_components
from qrelmill.llm.crowds import filter_candidate_members
from qrelmill.llm.tables import (
    deduplicate_by_key,
    read_corpus_table,
    materialize_to_shared_folder,
)
from qrelmill.llm.words import split_ranges_by_weight
from qrelmill.operators.joins import HotKeys, skew_join

# Texts are hashed and compared in batches of about _BATCH_BYTES, with each row counting as at least _MIN_ROW_BYTES.
_BATCH_BYTES = 1024 * 1024
_MIN_ROW_BYTES = 2048

# A pair is verified unless its signature similarity is more than this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 4.75
_PAIRS_PER_BATCH = 8192

_TILE_KEYS = ("bucket", "band", "low_block", "high_block")


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_slots) ** bands. With the defaults, the
    false negative rate is about 1 in 100,000 at the threshold, and less than 1 in a billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_slots: int = 6
    # Block size within a bucket, in texts or bytes, whichever limit is reached first.
    block_texts: int = 512
    block_bytes: int = 4 * 1024 * 1024
    # A bucket with more blocks than this outside its largest group is pruned first. This does not affect the result.
    crowd_blocks: int = 4

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots


def cluster_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Assign each `doc_id` a `class_id`: the smallest id in its connected component. That document is marked `kept`.

    Texts shorter than a shingle match only texts with the same words, so null and blank texts form one cluster.
    Rows with a null id are dropped, and duplicate ids keep the greatest text.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")))
    signatures = materialize_to_shared_folder(_compute_text_signatures(texts, matching))
    distinct_docs = materialize_to_shared_folder(
        signatures.groupBy("content").agg(
            F.count("*").alias("copies"),
            *(F.min(name).alias(name) for name in ("doc_id", "signature", "bytes"))
        )
    )
    members = materialize_to_shared_folder(
        _find_shared_buckets(distinct_docs, matching)
    )
    candidate_texts = materialize_to_shared_folder(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    groups = materialize_components(
        materialize_to_shared_folder(
            _link_to_representatives(members, candidate_texts, matching)
        )
    )
    tiles = _tiles(members, groups, candidate_texts, matching)
    cross_group_links = materialize_to_shared_folder(
        _find_cross_group_links(tiles, distinct_docs, candidate_texts, matching)
    )
    clusters = find_min_reachable_nodes(
        groups.toDF("node", "neighbour").union(cross_group_links)
    )

    cluster_by_content = distinct_docs.join(
        clusters, F.col("doc_id") == F.col("node"), "left"
    ).select("content", F.coalesce("smallest", "doc_id").alias("class_id"))
    labelled_docs = HotKeys.from_counts(distinct_docs, ["content"], "copies").join(
        signatures, cluster_by_content, ["doc_id"]
    )
    return labelled_docs.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Duplicate ids keep the greatest row."""
    unique_docs = deduplicate_by_key(docs, "doc_id")
    duplicate_ids = materialize_to_shared_folder(
        cluster_near_duplicates(unique_docs, matching)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def _compute_text_signatures(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    @F.arrow_udf("binary")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in _iter_batch_ranges(batch):
                signatures = compute_signatures(
                    build_shingle_bags(batch[start:stop], matching.shingle_words),
                    matching.slots,
                )
                yield pa.array(
                    [signature.tobytes() for signature in signatures], pa.binary()
                )

    content_hash = F.unhex(F.sha2("text", 256))
    n_bytes = F.octet_length("text")
    return texts.select(
        "doc_id",
        content_hash.alias("content"),
        n_bytes.alias("bytes"),
        compute_minhash("text").alias("signature"),
    )


def _find_shared_buckets(distinct_docs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per member of each `bucket` with multiple texts, including the bucket's `band` and `count`."""
    band_bytes = matching.band_slots * SLOT_TYPE.itemsize
    doc_bands = distinct_docs.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(matching.bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    members = doc_bands.select("doc_id", "bytes", "band", bucket.alias("bucket"))
    shared_buckets = materialize_to_shared_folder(
        members.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return HotKeys.from_counts(shared_buckets, ["bucket"], "count").join(
        members, shared_buckets, spread_by=["doc_id"]
    )


def _link_to_representatives(
    members: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Link each member to its bucket's most central member if their similarity meets the threshold.

    An original text appears in most of its copies' buckets, so centrality is the sum of a text's bucket sizes.
    """

    @F.arrow_udf("double")
    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = []
        for start, stop in _iter_batch_ranges(left, right):
            bags = [
                build_shingle_bags(side[start:stop], matching.shingle_words)
                for side in (left, right)
            ]
            scores += map(similarity, *bags)
        return pa.array(scores, pa.float64())

    with_centrality = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    most_central_id = F.min_by("doc_id", F.struct(-F.col("centrality"), "doc_id"))
    representatives = with_centrality.groupBy("bucket").agg(
        most_central_id.alias("leader")
    )
    with_representative = skew_join(
        members.select("bucket", "doc_id"),
        representatives,
        ["bucket"],
        spread_by=["doc_id"],
    )
    pairs = materialize_to_shared_folder(
        with_representative.filter(F.col("doc_id") != F.col("leader"))
        .select("doc_id", "leader")
        .distinct()
    )
    return (
        HotKeys.find(pairs, ["leader"])
        .join(
            pairs.join(texts, "doc_id"),
            texts.toDF("leader", "leader_text"),
            spread_by=["doc_id"],
        )
        .filter(compute_similarities("text", "leader_text") >= matching.threshold)
        .select(F.col("doc_id").alias("node"), F.col("leader").alias("neighbour"))
    )


def _tiles(
    members: DataFrame, groups: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the members of unresolved buckets with their `group` and `block`, once per block pair to search."""
    block_fraction = F.greatest(
        F.col("bytes") / matching.block_bytes, F.lit(1 / matching.block_texts)
    )
    labelled_members = materialize_to_shared_folder(
        members.filter(F.col("count") > 2)
        .join(groups, F.col("doc_id") == F.col("node"), "left")
        .select(
            "bucket",
            "band",
            "doc_id",
            F.coalesce("component", "doc_id").alias("group"),
            block_fraction.alias("load"),
        )
    )
    unresolved_buckets = _find_unresolved_buckets(labelled_members)
    oversized_buckets = unresolved_buckets.filter(
        F.col("mixed_blocks") > matching.crowd_blocks
    ).select("bucket")
    if not oversized_buckets.isEmpty():
        members_to_filter, other_members = (
            skew_join(labelled_members, oversized_buckets, ["bucket"], ["doc_id"], how)
            for how in ("left_semi", "left_anti")
        )
        candidates = filter_candidate_members(
            members_to_filter, texts, matching.threshold, matching.shingle_words
        )
        labelled_members = materialize_to_shared_folder(
            other_members.unionByName(candidates)
        )
        unresolved_buckets = _find_unresolved_buckets(labelled_members)
    is_main = F.col("group").eqNullSafe(F.col("main_group"))
    doc_hash = F.xxhash64("doc_id")
    n_mixed = F.col("mixed_blocks")
    n_main = F.col("main_blocks")
    return (
        skew_join(
            labelled_members, unresolved_buckets, ["bucket"], spread_by=["doc_id"]
        )
        .withColumn(
            "block",
            F.when(is_main, n_mixed + F.pmod(doc_hash, n_main)).otherwise(
                F.pmod(doc_hash, n_mixed)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_main, n_mixed).otherwise(n_mixed + n_main) - 1
                )
            ),
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .select(*_TILE_KEYS, "doc_id", "group", "block")
    )


def _find_unresolved_buckets(labelled_members: DataFrame) -> DataFrame:
    """Return each bucket spanning multiple groups, with its `main_group` and block counts for that group and the rest."""
    total_load = F.sum("load")
    max_load = F.max("load")
    return materialize_to_shared_folder(
        labelled_members.groupBy("bucket", "group")
        .agg(total_load.alias("load"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.when(total_load > 1, F.max_by("group", F.struct("load", "group"))).alias(
                "main_group"
            ),
            F.when(total_load > 1, F.ceil(max_load)).otherwise(0).alias("main_blocks"),
            F.when(total_load > 1, F.ceil(total_load - max_load))
            .otherwise(1)
            .alias("mixed_blocks"),
        )
        .filter(F.col("groups") > 1)
    )


def _find_cross_group_links(
    tiles: DataFrame, distinct_docs: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return enough links to connect the matching groups in each tile. Text is joined only for signature candidates."""

    @F.arrow_udf("array<int>")
    def find_candidate_indices(
        member_lists: pa.Array, bands: pa.Array, across_blocks: pa.Array
    ) -> pa.Array:
        batch_tiles = zip(member_lists, bands.to_pylist(), across_blocks.to_pylist())
        indices = [
            np.unique(_find_candidate_pairs(members.values, *tile, matching))
            for members, *tile in batch_tiles
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    @F.arrow_udf("array<struct<node: bigint, neighbour: bigint>>")
    def find_verified_links(
        member_lists: pa.Array, bands: pa.Array, across_blocks: pa.Array
    ) -> pa.Array:
        batch_tiles = zip(member_lists, bands.to_pylist(), across_blocks.to_pylist())
        links = [
            list(_iter_spanning_links(members.values, *tile, matching))
            for members, *tile in batch_tiles
        ]
        return pa.array(
            links,
            pa.list_(pa.struct([("node", pa.int64()), ("neighbour", pa.int64())])),
        )

    def group_by_tile(df: DataFrame) -> DataFrame:
        member = F.struct(*(name for name in df.columns if name not in _TILE_KEYS))
        return df.groupBy(*_TILE_KEYS).agg(F.collect_list(member).alias("members"))

    udf_args = ("members", "band", F.col("low_block") < F.col("high_block"))
    candidates = materialize_to_shared_folder(
        group_by_tile(tiles.join(distinct_docs.select("doc_id", "signature"), "doc_id"))
        .withColumn("likely", find_candidate_indices(*udf_args))
        .select(
            *_TILE_KEYS, F.inline(F.transform("likely", lambda i: F.col("members")[i]))
        )
    )
    return group_by_tile(candidates.join(texts, "doc_id")).select(
        F.inline(find_verified_links(*udf_args))
    )


def _find_candidate_pairs(
    members: pa.StructArray, band: int, across_blocks: bool, matching: MatchConfig
) -> np.ndarray:
    """Return cross-group pairs whose signatures are similar and match on no earlier band, most similar first."""
    signatures = np.frombuffer(
        b"".join(members.field("signature").to_pylist()), SLOT_TYPE
    ).reshape(-1, matching.slots)
    group = members.field("group").to_numpy()
    block = members.field("block").to_numpy()
    pairs = np.argwhere(
        (group[:, None] < group) & ((block[:, None] != block) == across_blocks)
    ).astype(np.int32)
    expected_matches = matching.threshold * matching.slots
    min_matches = expected_matches - _SIGNATURE_MARGIN * sqrt(
        expected_matches * (1 - matching.threshold)
    )
    match_counts = np.zeros(len(pairs), np.int16)
    for start in range(0, len(pairs), _PAIRS_PER_BATCH):
        left, right = pairs[start : start + _PAIRS_PER_BATCH].T
        slot_matches = signatures[left] == signatures[right]
        batch_counts = slot_matches.view(np.uint8).sum(axis=1, dtype=np.int16)
        similar_indices = np.flatnonzero(batch_counts >= min_matches)
        earlier_band_matches = slot_matches[similar_indices].reshape(
            -1, matching.bands, matching.band_slots
        )[:, :band]
        unseen_indices = similar_indices[~earlier_band_matches.all(axis=2).any(axis=1)]
        match_counts[start + unseen_indices] = batch_counts[unseen_indices]
    candidate_indices = np.flatnonzero(match_counts)
    return pairs[candidate_indices[np.argsort(-match_counts[candidate_indices])]]


def _iter_spanning_links(
    members: pa.StructArray, band: int, across_blocks: bool, matching: MatchConfig
) -> Iterator[tuple]:
    bags = build_shingle_bags(members.field("text"), matching.shingle_words)
    group = members.field("group").to_numpy().copy()
    for left, right in _find_candidate_pairs(
        members, band, across_blocks, matching
    ).tolist():
        if (
            group[left] != group[right]
            and similarity(bags[left], bags[right]) >= matching.threshold
        ):
            yield group[left], group[right]
            group[group == group[right]] = group[left]


def _iter_batch_ranges(*columns: pa.Array) -> Iterator[tuple[int, int]]:
    row_bytes = sum(
        pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns
    )
    return iter(
        split_ranges_by_weight(np.maximum(row_bytes, _MIN_ROW_BYTES), _BATCH_BYTES)
    )
