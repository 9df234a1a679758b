"""Reports on knowledge base entities, their names and classes, and the search terms they match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import INSTANCE_PROPERTY, SNAPSHOT, SUBCLASS_PROPERTY
from qrelmill.operators.entities import (
    claim_targets,
    count_entities_per_name,
    entity_names,
    explode_claims,
    explode_sitelinks,
    find_known_synonyms,
    names_by_language,
    ranked_images,
    site_language,
    usable_links,
)
from qrelmill.operators.graphs import connected_components
from qrelmill.operators.hierarchy import roll_up
from qrelmill.operators.joins import skew_join
from qrelmill.operators.ordering import assign_unique_ids
from qrelmill.operators.terms import term_searches
from qrelmill.sources.inputs import read_items, read_searches
from qrelmill.workspace import checkpoint


def entity_claims_flatten(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return one row per item claim in a snapshot. Items without claims get one row with null claim fields."""
    return explode_claims(read_items(spark, data_dir, snapshot)).select(
        F.col("id").alias("entity_id"),
        "pos",
        "claim.mainSnak.property",
        "claim.rank",
        "claim.mainSnak.dataValue.value",
    )


def entity_sitelinks_flatten(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Return one row per item sitelink in a snapshot, with the site's language."""
    links_df = site_language(explode_sitelinks(read_items(spark, data_dir, snapshot)))
    return links_df.select(
        F.col("id").alias("entity_id"), "link.site", "language", "link.title"
    )


def term_entity_exact_match(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Count entities whose page title matches each logged term and language, with the ID for unique matches."""
    names_df = names_by_language(read_items(spark, data_dir, snapshot))
    matches_df = count_entities_per_name(names_df).withColumnRenamed("language", "lang")
    terms_df = term_searches(read_searches(spark, data_dir), "lang")
    return terms_df.join(matches_df, ["term", "lang"], "left").fillna({"matches": 0})


def term_synonym_expansion(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Expand each logged term to the other names of its matching entities, for testing synonym search."""
    terms_df = term_searches(read_searches(spark, data_dir))
    synonyms_df = find_known_synonyms(read_items(spark, data_dir, snapshot), terms_df)
    return synonyms_df.select("term", "synonym", "entities", "searches")


def synonym_groups(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Group names connected by shared entities to show how far transitive synonym expansion can drift.

    Entities that share a name are each linked to an anchor (the one with the lowest node ID) rather than
    pairwise. Entities with no shared names are excluded from the graph.
    """
    entities_df = assign_unique_ids(
        entity_names(read_items(spark, data_dir, snapshot)), "node"
    )
    node_names_df = checkpoint(
        entities_df.select("node", F.explode("names").alias("name"))
    )
    anchors_df = node_names_df.groupBy("name").agg(F.min("node").alias("anchor"))
    edges_df = skew_join(
        node_names_df, anchors_df, ["name"], spread_by=["node"]
    ).withColumnRenamed("anchor", "neighbour")
    components_df = connected_components(edges_df).withColumnRenamed("node", "anchor")
    members_df = checkpoint(
        anchors_df.join(components_df, "anchor", "left").select(
            "name", F.coalesce("component", "anchor").alias("group")
        )
    )
    groups_df = members_df.groupBy("group").agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    return skew_join(members_df, groups_df, ["group"], spread_by=["name"]).drop("group")


def judgment_class_coverage(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Count each class's members, including those of transitive subclasses, and how many yield judgments.

    Items with the same direct classes have the same ancestors. They are pre-aggregated so the
    hierarchy is traversed once per class combination rather than once per item.
    """
    has_judgments = (F.array_size(ranked_images()) > 0) & (
        F.array_size(usable_links()) > 0
    )
    items_df = checkpoint(
        read_items(spark, data_dir, snapshot)
        .select(
            "id",
            claim_targets(INSTANCE_PROPERTY).alias("classes"),
            claim_targets(SUBCLASS_PROPERTY).alias("parents"),
            has_judgments.alias("judged"),
        )
        .distinct()
    )
    class_combinations_df = items_df.groupBy("classes").agg(
        F.count("*").alias("members"), F.count_if("judged").alias("judged_members")
    )
    return roll_up(
        class_combinations_df,
        items_df.select(
            F.col("id").alias("node"), F.explode("parents").alias("target")
        ),
    )
