"""Flatten knowledge-base entities into claims, site links and names."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import DEPRECATED, IMAGE_PROPERTY, MEDIA_SITE, RANK_RATINGS
from qrelmill.functions.columns import evaluate_once
from qrelmill.functions.text import language_of_site, normalize_term
from qrelmill.operators.joins import skew_join
from qrelmill.workspace import checkpoint, materialize


def explode_claims(df: DataFrame) -> DataFrame:
    """Return one row per `claim`, with its `pos`. An entity without claims keeps one row where both are null."""
    return df.select("*", F.posexplode_outer("claims").alias("pos", "claim")).drop(
        "claims"
    )


def explode_sitelinks(df: DataFrame) -> DataFrame:
    """Return one row per site `link`. Entities without links are dropped."""
    return df.withColumn("link", F.explode("siteLinks")).drop("siteLinks")


def site_language(df: DataFrame, column: str = "link.site") -> DataFrame:
    """Add a `language` column derived from the site code."""
    return df.withColumn("language", language_of_site(column))


def is_ranked_image(
    claim: Column,
    prop: str = IMAGE_PROPERTY,
    ranks: Collection[str] = tuple(RANK_RATINGS),
) -> Column:
    """Check whether a claim is an image claim with one of `ranks` (preferred or deprecated by default)."""
    return (claim["mainSnak"]["property"] == prop) & claim["rank"].isin(*ranks)


def is_usable_link(
    link: Column, exclude_sites: Collection[str] = (MEDIA_SITE,)
) -> Column:
    """Check whether a link's site is non-null and not excluded.

    The media site is excluded by default because its titles are categories, not localized entity names.
    """
    return link["site"].isNotNull() & ~link["site"].isin(*exclude_sites)


def ranked_images() -> Column:
    """Filter `claims` to the ranked image claims used for judgments."""
    return F.filter("claims", lambda claim: is_ranked_image(claim))


def usable_links() -> Column:
    """Filter `siteLinks` to the links used for judgments and names."""
    return F.filter("siteLinks", lambda link: is_usable_link(link))


def entity_names(entities: DataFrame) -> DataFrame:
    """Return each entity `id` with `names`, an array of its distinct, normalized, non-empty link titles."""
    titles = F.transform(usable_links(), lambda link: normalize_term(link["title"]))
    names = F.array_distinct(F.filter(titles, lambda name: name != ""))
    return entities.select("id", evaluate_once(names).alias("names")).distinct()


def names_by_language(entities: DataFrame) -> DataFrame:
    """Return distinct (`term`, `language`, `id`) rows for usable links. `term` is the normalized, non-empty title."""
    return (
        explode_sitelinks(entities)
        .filter(is_usable_link(F.col("link")))
        .transform(site_language)
        .select(normalize_term("link.title").alias("term"), "language", "id")
        .filter(F.col("term") != "")
        .distinct()
    )


def count_entities_per_name(names: DataFrame) -> DataFrame:
    """Count entity `matches` per `term` and `language`, setting `entity_id` only when the match is unique."""
    unique_match_id = F.when(F.count("*") == 1, F.min("id"))
    return names.groupBy("term", "language").agg(
        F.count("*").alias("matches"), unique_match_id.alias("entity_id")
    )


def filter_same_entity_pairs(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Keep the (`term`, `synonym`) pairs where both are names of the same entity. `pairs` must be distinct.

    Each pair is checked only against entities with its less frequent name, avoiding a self-join of entity names.
    """
    names = materialize(
        entity_names(entities).select("id", F.explode("names").alias("name"))
    )
    pair_names = pairs.select(
        "term", "synonym", F.explode(F.array("term", "synonym")).alias("name")
    )
    rarer_names = materialize(
        skew_join(
            pair_names,
            names.groupBy("name").count(),
            ["name"],
            spread_by=["term", "synonym"],
        )
        .groupBy("term", "synonym")
        .agg(F.min_by("name", "count").alias("name"), F.count("*").alias("named_sides"))
        .filter(F.col("named_sides") == 2)
    )
    other_name = F.when(F.col("name") == F.col("term"), F.col("synonym")).otherwise(
        F.col("term")
    )
    return (
        skew_join(rarer_names, names, ["name"], spread_by=["term", "synonym"])
        .withColumn("name", other_name)
        .join(names, ["id", "name"], "left_semi")
        .select("term", "synonym")
        .distinct()
    )


def find_known_synonyms(entities: DataFrame, terms: DataFrame) -> DataFrame:
    """For each row of `terms`, return the other names of the entities that match its `term`.

    The `entities` column counts the entities that have both the term and the `synonym`. Names are matched
    first, so an entity's synonyms are exploded only for names that appear in `terms`.
    """
    multi_name_entities = checkpoint(
        entity_names(entities).filter(F.array_size("names") > 1)
    )
    return (
        skew_join(
            multi_name_entities.select("id", F.explode("names").alias("term")),
            terms,
            ["term"],
            spread_by=["id"],
        )
        .join(multi_name_entities, "id")
        .withColumn("synonym", F.explode("names"))
        .filter(F.col("synonym") != F.col("term"))
        .groupBy(*terms.columns, "synonym")
        .agg(F.count("*").alias("entities"))
    )


def claim_targets(prop: str) -> Column:
    """Return the sorted, distinct target ids of an entity's non-deprecated claims for a property."""

    def is_eligible_claim(claim: Column) -> Column:
        return (claim["mainSnak"]["property"] == prop) & ~claim["rank"].eqNullSafe(
            DEPRECATED
        )

    def extract_id(claim: Column) -> Column:
        value = F.try_parse_json(claim["mainSnak"]["dataValue"]["value"])
        return F.try_variant_get(value, "$.id", "variant")

    def get_string_or_null(field: Column) -> Column:
        return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))

    ids = F.transform(
        F.transform(F.filter("claims", is_eligible_claim), extract_id),
        get_string_or_null,
    )
    return F.sort_array(F.array_distinct(F.array_compact(ids)))
