"""Synonym mining from search behaviour, to find synonyms missing from the knowledge base.

Two terms are a candidate pair if users reformulate one as the other, or if the service returns the same files for
both. Pairs confirmed by the knowledge base are positives; the rest are unlabelled, not negative. A classifier is
trained to identify the confirmed pairs, and its predictions are divided by the estimated probability that a true
synonym is confirmed (Elkan and Noto, "Learning classifiers from only positive and unlabeled data", 2008).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import SNAPSHOT
from qrelmill.functions.text import distinct_words
from qrelmill.models.logistic import fit_logistic
from qrelmill.operators.entities import entity_names, filter_same_entity_pairs
from qrelmill.operators.hub_pairs import (
    BLOCK_KEY,
    PAIR_KEY,
    HUB_TERMS,
    get_hub_members,
    find_shared_hubs,
    expand_blocks_to_pairs,
    find_related_pairs,
    get_remaining_blocks,
)
from qrelmill.operators.joins import HotKeys, skew_join
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.requests import searches
from qrelmill.operators.sessions import find_reformulations
from qrelmill.operators.shared_results import (
    summed_overlaps,
    term_overlaps,
    weighted_results,
)
from qrelmill.operators.terms import term_searches
from qrelmill.sources.inputs import read_items, read_responses, read_table
from qrelmill.workspace import (
    materialize,
    materialize_counted,
    enable_shuffle_cleanup,
    limit_broadcast_size,
)

logger = logging.getLogger(__name__)

# Terms within this edit distance are treated as spelling variants.
_MAX_SPELLING_EDITS = 2

_PAIR_KEYS = ["term", "synonym"]


def learned_synonym_suggestions(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    snapshot: str = SNAPSHOT,
) -> DataFrame:
    """Return likely synonyms that share no entity, one row per pair, with the supporting evidence."""
    log = read_table(spark, data_dir, "search_log")
    responses = read_responses(spark, data_dir)
    scored_pairs = score_term_pairs(
        log, responses, read_items(spark, data_dir, snapshot), min_similarity
    )
    return scored_pairs.filter(~F.col("known")).drop("known")


def score_term_pairs(
    log: DataFrame,
    responses: DataFrame,
    entities: DataFrame,
    min_similarity: float = 0.0,
    hub_terms: int = HUB_TERMS,
) -> DataFrame:
    """Return candidate (`term`, `synonym`) pairs with a `similarity` from `min_similarity` to 1 and a `known` flag.

    Terms with nearly identical results score highly even if they resemble no confirmed pair. If the knowledge
    base confirms no pairs, `learned` is false and session overlap is used as a fallback for the model.

    Pairs that share only one hub file (a file returned for more than `hub_terms` terms) are aggregated into blocks
    for training. Every block that could reach `min_similarity` is expanded and scored per pair, so no pair is missed.
    """
    with limit_broadcast_size(log.sparkSession), enable_shuffle_cleanup(
        log.sparkSession
    ):
        indexed_terms = assign_row_ids(
            materialize(term_searches(searches(log))), ["term"], name="node"
        )
        results = weighted_results(responses, indexed_terms)
        nodes_with_results = results.select(
            "node", F.lit(True).alias("answered")
        ).distinct()
        terms = materialize(
            indexed_terms.join(nodes_with_results, "node", "left").fillna(False)
        )
        is_hub = F.col("shared_by") > hub_terms
        hub_members = get_hub_members(results.filter(is_hub), terms)

        candidates = _generate_candidate_pairs(
            log, terms, results.filter(~is_hub), hub_members, entities
        )
        shared_hubs = materialize(find_shared_hubs(candidates, hub_members))
        features_df = _with_pair_features(
            _aggregate_evidence(candidates, summed_overlaps(shared_hubs)),
            terms,
            entities,
        )
        pairs, known_count = materialize_counted(features_df, F.col("known"))
        blocks = _with_hub_features(get_remaining_blocks(hub_members, shared_hubs))
        if not known_count:
            logger.warning(
                "The knowledge base confirms no proposed pair, so similarities are not learned"
            )
        estimate = (
            _learned_similarity(pairs, blocks)
            if known_count
            else F.col("session_overlap")
        )
        similarity = F.least(
            F.greatest(estimate, F.col("result_overlap") ** 2), F.lit(1.0)
        )
        is_similar = similarity >= min_similarity

        is_learned = F.lit(known_count > 0).alias("learned")
        columns = [
            *_PAIR_KEYS,
            similarity.alias("similarity"),
            is_learned,
            "clients",
            "shared_results",
            "known",
        ]
        block_pairs = _with_hub_features(
            expand_blocks_to_pairs(
                _prune_blocks(blocks, is_similar), hub_members, shared_hubs
            )
        )
        similar_block_pairs = materialize(
            block_pairs.filter(is_similar & _is_not_spelling_variant()).select(*columns)
        )
    return pairs.filter(is_similar).select(*columns).union(similar_block_pairs)


def _learned_similarity(pairs: DataFrame, blocks: DataFrame) -> Column:
    clients = F.col("clients")
    features = F.array(
        (clients > 0).cast("double"),
        F.log1p(clients),
        F.sqrt("session_overlap"),
        F.coalesce(F.try_divide("rescued", clients), F.lit(0.0)),
        1 / F.col("fewer_searches"),
        F.log1p("shared_results"),
        F.sqrt("result_overlap"),
        F.col("both_answered").cast("double"),
        F.col("word_overlap"),
    )
    # Most pairs share only a hub file. Downweight them so they do not dominate the informative pairs.
    weight = F.when(clients > 0, 1.0).otherwise(F.least("closeness", F.lit(1.0)))
    weight = (weight * F.col("pairs")).alias("weight")
    pairs_and_blocks = pairs.withColumn("pairs", F.lit(1)).unionByName(
        blocks, allowMissingColumns=True
    )
    examples = pairs_and_blocks.select(
        features.alias("features"), F.col("known").alias("label"), weight
    )
    known_probability = fit_logistic(examples).probability(features)
    return (
        known_probability
        / pairs.filter("known").agg(F.avg(known_probability)).first()[0]
    )


def _prune_blocks(blocks: DataFrame, is_similar: Column) -> DataFrame:
    """Keep only the blocks that could contain a similar pair.

    The estimate and the overlap are monotonic within a block's bounds, so checking the corners finds their maxima.
    """
    corners = blocks.withColumn("result_overlap", F.explode("overlap_bounds"))
    corners = corners.withColumn("fewer_searches", F.explode("searches_bounds"))
    return materialize(
        corners.filter(is_similar).select(*BLOCK_KEY, "pairs").distinct()
    )


def _generate_candidate_pairs(
    log: DataFrame,
    terms: DataFrame,
    non_hub_results: DataFrame,
    hub_members: DataFrame,
    entities: DataFrame,
) -> DataFrame:
    """Pair terms linked by a reformulation in either direction or a shared result, except by one hub file alone.

    There is no minimum overlap, because the model may score a pair highly on its other features.
    """
    session_pairs, pair_count = materialize_counted(
        find_reformulations(log)
        .groupBy(
            F.least("from_term", "to_term").alias("term"),
            F.greatest("from_term", "to_term").alias("synonym"),
            "ip",
        )
        .agg(F.bool_or("rescued").alias("rescued"))
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("clients"), F.count_if("rescued").alias("rescued"))
    )
    node_pairs = session_pairs
    for term_col, node_col in zip(_PAIR_KEYS, PAIR_KEY):
        nodes = terms.select("term", "node").toDF(term_col, node_col)
        node_pairs = HotKeys.find(session_pairs, [term_col], pair_count).join(
            node_pairs, nodes, spread_by=_PAIR_KEYS
        )
    related_pairs = find_related_pairs(
        hub_members, _extract_word_and_entity_features(hub_members, entities)
    )
    return materialize(
        _aggregate_evidence(
            node_pairs.drop(*_PAIR_KEYS), term_overlaps(non_hub_results), related_pairs
        )
    )


def _extract_word_and_entity_features(
    hub_members: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return a hashed feature (`mark`) for each word in a node's term and each entity that the term names."""
    terms = materialize(hub_members.select("node", "term").distinct())
    entity_terms = materialize(
        entity_names(entities).select("id", F.explode("names").alias("term"))
    )
    node_entities = skew_join(entity_terms, terms, ["term"], spread_by=["id"]).select(
        "node", "id"
    )
    node_words = terms.select("node", F.explode(distinct_words("term")).alias("text"))
    return node_words.union(node_entities).select(
        "node", F.xxhash64("text").alias("mark")
    )


def _aggregate_evidence(evidence: DataFrame, *more: DataFrame) -> DataFrame:
    for df in more:
        evidence = evidence.unionByName(df, allowMissingColumns=True)
    sums = [
        F.sum(name).alias(name) for name in evidence.columns if name not in PAIR_KEY
    ]
    return evidence.groupBy(*PAIR_KEY).agg(*sums).fillna(0)


def _with_pair_features(
    candidates: DataFrame, terms: DataFrame, entities: DataFrame
) -> DataFrame:
    """Drop spelling variants from the candidate pairs, then add the model features and the `known` label."""
    candidates, pair_count = materialize_counted(candidates)
    pairs = candidates
    for term_col, node_col in zip(_PAIR_KEYS, PAIR_KEY):
        column_names = [
            node_col,
            term_col,
            f"{term_col}_searches",
            f"{term_col}_answered",
        ]
        term_stats = terms.select("node", "term", "searches", "answered").toDF(
            *column_names
        )
        pairs = HotKeys.find(candidates, [node_col], pair_count).join(
            pairs, term_stats, spread_by=PAIR_KEY
        )
    pairs = materialize(pairs.filter(_is_not_spelling_variant()).drop(*PAIR_KEY))

    known_pairs = filter_same_entity_pairs(pairs, entities).withColumn(
        "known", F.lit(True)
    )
    words = [distinct_words(term_col) for term_col in _PAIR_KEYS]
    geomean_searches = F.sqrt("term_searches") * F.sqrt("synonym_searches")
    return (
        pairs.join(known_pairs, _PAIR_KEYS, "left")
        .withColumns(
            {
                "session_overlap": F.col("clients") / geomean_searches,
                "word_overlap": F.try_divide(
                    F.size(F.array_intersect(*words)), F.size(F.array_union(*words))
                ),
                "fewer_searches": F.least("term_searches", "synonym_searches"),
                "both_answered": F.col("term_answered") & F.col("synonym_answered"),
            }
        )
        .fillna(0)
        .fillna(False)
    )


def _with_hub_features(pairs: DataFrame) -> DataFrame:
    """Add the feature values for pairs that share one hub file and no other file, session, word or entity."""
    return pairs.withColumns(
        {
            "clients": F.lit(0),
            "rescued": F.lit(0),
            "session_overlap": F.lit(0.0),
            "shared_results": F.lit(1),
            "closeness": 1 / (F.col("shared_by") - 1),
            "word_overlap": F.lit(0.0),
            "both_answered": F.lit(True),
            "known": F.lit(False),
        }
    )


def _is_not_spelling_variant() -> Column:
    return F.levenshtein(*_PAIR_KEYS, _MAX_SPELLING_EDITS) < 0
