"""Summarize term pairs that share a hub file, which are too numerous to enumerate.

Nearly all such pairs have nothing else in common, so they differ only in the terms' weights for that file and their
search counts. Each hub's terms are bucketed by these two values into a bounded number of groups. The pairs between
two groups form a block, whose size and bounds can be computed without enumerating its pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.operators.joins import HotKeys, skew_join
from qrelmill.workspace import materialize

# A file with more terms than this is a hub.
HUB_TERMS = 256

# Bucketing resolution: within a group, sqrt(weight) and 1 / searches each vary by less than 1 / _STEPS.
_STEPS = 64

BLOCK_KEY = ["result", "group", "other_group"]
PAIR_KEY = ["node", "neighbour"]


def get_hub_members(hub_results: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each node's `term`, `searches` and `group` within the hub to the weighted results of hub files."""
    weight_bucket, searches_bucket = (
        F.floor(value * _STEPS) for value in (F.sqrt("weight"), 1 / F.col("searches"))
    )
    members = hub_results.join(terms.select("node", "term", "searches"), "node")
    return materialize(
        members.withColumn("group", weight_bucket * (_STEPS + 1) + searches_bucket)
    )


def find_related_pairs(members: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Return pairs (`node` < `neighbour`) that share a hub plus either a second hub or a match key.

    `match_keys` has a `node` column and an integer key, `mark`. A pair is emitted once per match. If that would
    produce at least as many rows as a hub has pairs, all of that hub's pairs are emitted instead.
    """
    members = members.select("result", "shared_by", "node")
    hub_pairs = members.join(
        members.select("node", F.col("result").alias("mark")), "node"
    )
    keyed = materialize(
        members.join(match_keys, "node").unionByName(
            hub_pairs.filter(F.col("result") < F.col("mark"))
        )
    )
    dense_hubs = materialize(
        keyed.groupBy("result", "shared_by", "mark")
        .agg(_count_pairs(F.count("*")).alias("pairs"))
        .groupBy("result", "shared_by")
        .agg(F.sum("pairs").alias("pairs"))
        .filter(F.col("pairs") >= _count_pairs(F.col("shared_by")))
        .select("result")
    )
    dense_members = skew_join(
        members, dense_hubs, ["result"], ["node"], "left_semi"
    ).withColumn("mark", F.col("result"))
    keyed = materialize(
        skew_join(keyed, dense_hubs, ["result"], ["node"], "left_anti").unionByName(
            dense_members
        )
    )
    pair_counts = keyed.groupBy("result", "mark").agg(
        (F.count("*") ** 2).alias("pairs")
    )
    return (
        HotKeys.from_counts(pair_counts, ["result", "mark"], "pairs")
        .pair(
            keyed,
            keyed.select("result", "mark", F.col("node").alias("neighbour")),
            ["node"],
        )
        .filter(F.col("node") < F.col("neighbour"))
        .select(*PAIR_KEY)
    )


def find_shared_hubs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per pair and shared hub, with the weight `product` and block key. `pairs` must be distinct."""
    right = members.select("result", "node", "weight", "group").toDF(
        "result", "neighbour", "factor", "other_group"
    )
    return (
        skew_join(pairs.select(*PAIR_KEY), members, ["node"], spread_by=["neighbour"])
        .join(right, ["result", "neighbour"])
        .select(
            *PAIR_KEY,
            "result",
            "shared_by",
            (F.col("weight") * F.col("factor")).alias("product"),
            F.least("group", "other_group").alias("group"),
            F.greatest("group", "other_group").alias("other_group"),
        )
    )


def get_remaining_blocks(members: DataFrame, excluded_pairs: DataFrame) -> DataFrame:
    """Return blocks with their count of remaining `pairs` after subtracting `excluded_pairs` (from `find_shared_hubs`).

    `result_overlap` and `fewer_searches` are the values at the block's centroid. The values for every pair in
    the block fall within `overlap_bounds` and `searches_bounds`.
    """
    group_stats = F.struct(
        F.count("*").alias("terms"),
        (F.avg(F.sqrt("weight")) ** 2).alias("weight"),
        (1 / F.avg(1 / F.col("searches"))).alias("searches"),
        F.array(F.min("weight"), F.max("weight")).alias("weight_bounds"),
        F.array(F.min("searches"), F.max("searches")).alias("searches_bounds"),
    )
    groups = materialize(
        members.groupBy("result", "shared_by", "group").agg(group_stats.alias("one"))
    )
    total_pairs = F.when(
        F.col("group") == F.col("other_group"), _count_pairs(F.col("one.terms"))
    ).otherwise(F.col("one.terms") * F.col("two.terms"))
    return materialize(
        HotKeys(["result"], {})
        .pair(
            groups,
            groups.select("result", "group", "one").toDF(
                "result", "other_group", "two"
            ),
            ["group"],
        )
        .filter(F.col("group") <= F.col("other_group"))
        .join(excluded_pairs.groupBy(*BLOCK_KEY).count(), BLOCK_KEY, "left")
        .select(
            *BLOCK_KEY,
            "shared_by",
            (total_pairs - F.coalesce("count", F.lit(0))).alias("pairs"),
            (F.col("one.weight") * F.col("two.weight")).alias("result_overlap"),
            F.least("one.searches", "two.searches").alias("fewer_searches"),
            F.zip_with(
                "one.weight_bounds", "two.weight_bounds", lambda a, b: a * b
            ).alias("overlap_bounds"),
            F.zip_with(
                "one.searches_bounds", "two.searches_bounds", lambda a, b: F.least(a, b)
            ).alias("searches_bounds"),
        )
        .filter(F.col("pairs") > 0)
    )


def expand_blocks_to_pairs(
    blocks: DataFrame, members: DataFrame, excluded_pairs: DataFrame
) -> DataFrame:
    """Expand blocks from `get_remaining_blocks` into pairs (`term` < `synonym`), dropping `excluded_pairs`.

    Each pair includes its `result_overlap` and `fewer_searches`.
    """
    left = materialize(
        skew_join(
            members, blocks.select(*BLOCK_KEY), ["result", "group"], spread_by=["node"]
        )
    )
    right = members.select(
        "result", "node", "group", "term", "weight", "searches"
    ).toDF(
        "result",
        "neighbour",
        "other_group",
        "other_term",
        "other_weight",
        "other_searches",
    )
    pair_counts = blocks.groupBy("result", "other_group").agg(
        F.sum("pairs").alias("pairs")
    )
    return (
        HotKeys.from_counts(pair_counts, ["result", "other_group"], "pairs")
        .pair(left, right, ["node"])
        .filter(
            (F.col("group") < F.col("other_group"))
            | (F.col("node") < F.col("neighbour"))
        )
        .select(
            F.least(*PAIR_KEY).alias("node"),
            F.greatest(*PAIR_KEY).alias("neighbour"),
            F.least("term", "other_term").alias("term"),
            F.greatest("term", "other_term").alias("synonym"),
            "shared_by",
            (F.col("weight") * F.col("other_weight")).alias("result_overlap"),
            F.least("searches", "other_searches").alias("fewer_searches"),
        )
        .join(excluded_pairs, PAIR_KEY, "left_anti")
    )


def _count_pairs(count: Column) -> Column:
    return F.shiftright(count * (count - 1), 1)
