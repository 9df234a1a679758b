"""Topic clustering of search terms based on shared results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import SAMPLE_TERMS, SEED
from qrelmill.operators.graphs import connected_components, follow_pointers
from qrelmill.operators.joins import HotKeys, skew_join
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.sampling import stratified_sample, weighted_sample
from qrelmill.operators.shared_results import (
    UNITS,
    alike_terms,
    own_ties,
    term_ties,
    weighted_results,
)
from qrelmill.operators.terms import popularity_order, most_popular_term, term_searches
from qrelmill.sources.inputs import read_responses, read_searches
from qrelmill.workspace import (
    checkpoint,
    materialize,
    materialize_counted,
    release_finished_steps,
    enable_shuffle_cleanup,
    limit_broadcast_size,
)

# Terms whose results have at least this cosine similarity always share a topic, regardless of its size.
_SAME_TOPIC_THRESHOLD = 0.5


def term_topic_clusters(
    spark: SparkSession, data_dir: str, min_tie: float = 0.05
) -> DataFrame:
    """Return every logged term with its topic, so that a rating sample can cover many topics.

    Uses all hits of all valid responses, in every language. Terms with mostly the same results always share a
    topic. Topics merge until none has an edge to another of at least `min_tie` times its internal weight, so a larger
    value gives finer topics. Each `topic` is named after its most searched term. `affinity`, from 0 to 1, is the
    fraction of a term's edge weight that lies within its topic. Terms without recorded results have a null topic.
    """
    with limit_broadcast_size(spark), enable_shuffle_cleanup(spark):
        search_counts = materialize(term_searches(read_searches(spark, data_dir)))
        terms = assign_row_ids(search_counts, popularity_order("searches"), name="node")
        results = weighted_results(read_responses(spark, data_dir), terms)
        labels = merge_topics(results, min_tie)
        labelled_terms = checkpoint(terms.join(labels, "node", "left"))
    topics = (
        labelled_terms.dropna(subset=["label"])
        .groupBy("label")
        .agg(
            most_popular_term().alias("topic"),
            F.count("*").alias("topic_terms"),
            F.sum("searches").alias("topic_searches"),
        )
    )
    return skew_join(
        labelled_terms, topics, ["label"], spread_by=["node"], how="left"
    ).select("term", "searches", "topic", "affinity", "topic_terms", "topic_searches")


def term_sample_per_topic(
    spark: SparkSession, data_dir: str, n: int = SAMPLE_TERMS, seed: int = SEED
) -> DataFrame:
    """Sample `n` topics weighted by search volume, with one term each, so that no topic is rated twice."""
    clustered_terms = term_topic_clusters(spark, data_dir).dropna(subset=["topic"])
    sampled_terms = stratified_sample(
        clustered_terms, "topic", 1, weight="searches", seed=seed
    )
    topics = sampled_terms.select("topic", "topic_searches", "term", "searches")
    return weighted_sample(topics, n, weight="topic_searches", key="topic", seed=seed)


def merge_topics(results: DataFrame, min_tie: float) -> DataFrame:
    """Assign each `node` from `weighted_results` a topic `label` and an `affinity` to that topic.

    Nodes with similar results start in the same topic, and all others as singletons. In each iteration, every topic
    merges along its heaviest edge (Bateni et al., "Affinity clustering", 2017), provided that the edge weight is at
    least `min_tie` times the topic's self-loop weight, capped at 1 per member. Both weights decay at the same rate
    as more terms share the files. Iteration stops when no topics merge. Each iteration at least halves the number
    of participating topics.
    """
    edges = materialize(term_ties(results))
    self_loops, node_count = materialize_counted(
        own_ties(results).withColumnRenamed("strength", "own_share")
    )
    components = materialize(
        connected_components(materialize(alike_terms(results, _SAME_TOPIC_THRESHOLD)))
    )

    # Store `members` and `own_share` on each topic's self-loop so that iterations need not reread the nodes.
    topic_edges = edges.unionByName(
        self_loops.withColumn("members", F.lit(1)), allowMissingColumns=True
    )
    topic_edges, topic_count = _contract_graph(topic_edges, node_count, components)
    merges, prev_topic_count = [], None
    while topic_count != prev_topic_count:
        prev_topic_count = topic_count
        merges.append(
            follow_pointers(_select_merge_targets(topic_edges, min_tie)).drop("hops")
        )
        topic_edges, topic_count = _contract_graph(
            topic_edges, prev_topic_count, merges[-1]
        )
        release_finished_steps(results.sparkSession)

    initial_labels = self_loops.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("label")
    )
    label_mapping = follow_pointers(reduce(DataFrame.union, merges)).drop("hops")
    labels = materialize(_relabel_column(initial_labels, "label", label_mapping))
    node_topic_edges = _sum_edge_weights(
        _relabel_column(_both_ways(edges), "neighbour", labels)
    )
    intra_topic_weight = F.sum(
        F.when(F.col("neighbour") == F.col("label"), F.col("strength")).otherwise(0)
    )
    affinity = F.coalesce(
        F.try_divide(intra_topic_weight, F.sum("strength")), F.lit(1.0)
    )
    return (
        labels.join(node_topic_edges, "node", "left")
        .groupBy("node", "label")
        .agg(affinity.alias("affinity"))
    )


def _select_merge_targets(topic_edges: DataFrame, min_tie: float) -> DataFrame:
    """Select the `target` that each topic merges into. If two topics select each other, keep the smaller label."""
    is_self_loop = F.col("node") == F.col("neighbour")
    strength = F.col("strength")
    internal_weight = (F.col("own_share") + F.col("inner_ties")) / UNITS
    return (
        _both_ways(topic_edges)
        .groupBy("node")
        .agg(
            F.min_by(
                "neighbour", F.when(~is_self_loop, F.struct(-strength, "neighbour"))
            ).alias("target"),
            F.max(F.when(~is_self_loop, strength)).alias("strength"),
            F.sum(F.when(is_self_loop, strength).otherwise(0)).alias("inner_ties"),
            F.max("members").alias("members"),
            F.max("own_share").alias("own_share"),
        )
        .filter(strength / UNITS >= min_tie * F.least(internal_weight, "members"))
        .groupBy(F.least("node", "target"), F.greatest("node", "target"))
        .agg(F.max("node").alias("node"), F.min("target").alias("target"))
        .select("node", "target")
    )


def _contract_graph(
    ties: DataFrame, topic_count: int, mapping: DataFrame
) -> tuple[DataFrame, int]:
    """Relabel both endpoints of each edge, merge parallel edges, and return the edges and the new topic count."""
    edges = ties
    for endpoint in ("node", "neighbour"):
        # The topic count is an upper bound on any topic's degree.
        joined = HotKeys.find(ties, [endpoint], topic_count).join(
            edges, mapping.toDF(endpoint, "_new"), ties.columns, "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("_new", endpoint)).drop("_new")
    ordered_endpoints = {
        "node": F.least("node", "neighbour"),
        "neighbour": F.greatest("node", "neighbour"),
    }
    return materialize_counted(
        _sum_edge_weights(edges.withColumns(ordered_endpoints)),
        F.col("node") == F.col("neighbour"),
    )


def _both_ways(ties: DataFrame) -> DataFrame:
    return ties.union(
        ties.withColumns({"node": F.col("neighbour"), "neighbour": F.col("node")})
    )


def _sum_edge_weights(ties: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    return ties.groupBy(*endpoints).agg(
        *(F.sum(name).alias(name) for name in ties.columns if name not in endpoints)
    )


def _relabel_column(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using the (old, new) rows of `mapping`. Unmapped values are unchanged."""
    joined = skew_join(
        rows, mapping.toDF(column, "_new"), [column], rows.columns, "left"
    )
    return joined.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)
