"""Candidate pruning for oversized LSH buckets whose texts share a template but are not near duplicates.

A shingle is exclusive to a text (`own`) if no other group in these buckets contains it, so it cannot contribute to any
cross-group overlap. The similarity of texts a and b is therefore at most (total(a) - own(a)) / (total(a) + own(b)).
A text is pruned from a bucket if this upper bound is below the threshold even for the best possible match in that
bucket. Counting exclusive shingles takes one aggregation, and the bound introduces no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.llm.bag_minhash import build_shingle_bags
from qrelmill.llm.expressions import split_words
from qrelmill.llm.tables import materialize_to_shared_folder
from qrelmill.llm.words import iter_text_slices
from qrelmill.operators.joins import skew_join

# Measured in shingles. Prevents rounding errors from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-3


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Keep `members` (`bucket`, `doc_id`, `group`) that may have a near duplicate in another group of their bucket."""
    counts = materialize_to_shared_folder(
        _count_shingles(
            materialize_to_shared_folder(members.select("doc_id", "group").distinct()),
            texts,
            shingle_words,
        )
    )
    slack = (1 - threshold) * F.col("total") - F.col("own") + _TOLERANCE
    penalty = threshold * F.col("own")
    candidates = materialize_to_shared_folder(
        members.join(counts.filter(slack >= 0), "doc_id")
    )
    bucket_bounds = candidates.groupBy("bucket").agg(
        F.max(slack).alias("most_slack"), F.min(penalty).alias("least_burden")
    )
    return (
        skew_join(candidates, bucket_bounds, ["bucket"], spread_by=["doc_id"])
        .filter((slack >= F.col("least_burden")) & (penalty <= F.col("most_slack")))
        .select(*members.columns)
    )


def _count_shingles(
    doc_groups: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the `total` shingle count and a lower bound on the exclusive shingle count (`own`) per `doc_id`.

    Only shingles exclusive to one document, or to all members of its group, count. This avoids joining them back to texts.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            bags = build_shingle_bags(batch["text"], shingle_words)
            shingles, weights = (np.concatenate(parts) for parts in zip(*bags))
            row_indices = np.repeat(
                np.arange(len(bags)), [len(bag.shingles) for bag in bags]
            )
            key_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "group")
            }
            yield pa.record_batch(
                key_columns | {"shingle": shingles.view(np.int64), "weight": weights}
            )

    exclusive_weights = materialize_to_shared_folder(
        doc_groups.join(texts, "doc_id")
        .mapInArrow(
            explode_shingles,
            "doc_id bigint, group bigint, shingle bigint, weight bigint",
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.max("group").alias("last_group"),
            *(F.min(name).alias(name) for name in ("group", "doc_id", "weight")),
        )
        .filter(F.col("group") == F.col("last_group"))
        .groupBy("group", "holders", "doc_id")
        .agg(F.sum("weight").alias("weight"))
    )
    group_sizes = (
        doc_groups.groupBy("group")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    group_weights = exclusive_weights.join(group_sizes, ["group", "holders"]).select(
        "group", F.col("weight").alias("of_group")
    )
    doc_weights = exclusive_weights.filter(F.col("holders") == 1).select(
        "doc_id", F.col("weight").alias("of_text")
    )
    total = F.greatest(F.size(split_words(F.col("text"))) - shingle_words + 1, F.lit(1))
    return (
        skew_join(
            doc_groups, group_weights, ["group"], spread_by=["doc_id"], how="left"
        )
        .join(doc_weights, "doc_id", "left")
        .join(texts.select("doc_id", total.alias("total")), "doc_id")
        .select(
            "doc_id",
            "total",
            (F.zeroifnull("of_group") + F.zeroifnull("of_text")).alias("own"),
        )
    )
