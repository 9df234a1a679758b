"""Parse, validate and flatten search service responses."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS, TOP_HITS
from qrelmill.functions.columns import evaluate_once
from qrelmill.operators.ordering import SortKeys, assign_row_ids, get_latest_per_group
from qrelmill.schemas import CANDIDATE_COLUMNS

# The key that identifies a search, and the sort order for repeated calls with the same key.
SEARCH_KEY = ("term", "language", "synonyms")
CALL_ORDER = ("fetched_at", "response_id")

# JSON path and schemas for the hits in a response body and for each hit's title and score.
_HITS_PATH = "__main__.result.hits.hits"
_BODY_SCHEMA_TEMPLATE = (
    "__main__ struct<result: struct<hits: struct<hits: {hits}>>>, _unparsed string"
)
_HIT_FIELDS = {"title": "_source: struct<title: string>", "score": "_score: double"}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_responses(
    df: DataFrame, fields: Sequence[str] = tuple(_HIT_FIELDS)
) -> DataFrame:
    """Replace `body` with `is_json` and `hits`, which is null unless the body contains a hits array.

    Bodies that match the expected schema are parsed once. Only the rest are reparsed as variants,
    which distinguishes malformed JSON from schema mismatches and recovers nonconforming hits.
    Requesting fewer hit `fields` speeds up parsing.
    """
    hits_type = f"array<struct<{', '.join(_HIT_FIELDS[name] for name in fields)}>>"
    matches_schema = F.col("_typed").isNotNull() & F.col("_typed._unparsed").isNull()
    fallback_hits = F.try_variant_get("_loose", f"$.{_HITS_PATH}", hits_type)
    return (
        df.withColumn(
            "_typed",
            evaluate_once(
                F.from_json(
                    "body",
                    _BODY_SCHEMA_TEMPLATE.format(hits=hits_type),
                    _STRICT_JSON_OPTIONS,
                )
            ),
        )
        .withColumn(
            "_loose", evaluate_once(F.when(~matches_schema, F.try_parse_json("body")))
        )
        .withColumn("is_json", matches_schema | F.col("_loose").isNotNull())
        .withColumn(
            "hits",
            F.when(matches_schema, F.col(f"_typed.{_HITS_PATH}")).otherwise(
                fallback_hits
            ),
        )
        .drop("body", "_typed", "_loose")
    )


def filter_responses(df: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Add `outcome` ('ok' or a rejection reason) to parsed responses and keep only 'ok' unless `keep_rejected`."""
    outcome = (
        F.when(~_answered(), "http_error")
        .when(~F.col("is_json"), "non_json")
        .when(F.col("hits").isNull(), "missing_keys")
        .when(F.array_size("hits") == 0, "no_results")
        .otherwise("ok")
    )
    classified = df.withColumn("outcome", outcome)
    return classified if keep_rejected else classified.filter(is_ok())


def is_ok() -> Column:
    """Return whether a response's `outcome` is 'ok', meaning it can yield candidates."""
    return F.col("outcome") == "ok"


def count_hits(df: DataFrame, k: int = PAGE_HITS) -> DataFrame:
    """Add the number of hits returned (`n_results`) and to be sampled (`n_sampled`); both are 0 unless 'ok'."""
    hit_count = F.when(is_ok(), F.array_size("hits")).otherwise(0)
    return df.withColumn("n_results", hit_count).withColumn(
        "n_sampled", F.least("n_results", F.lit(k))
    )


def limit_hits(df: DataFrame, top: int = TOP_HITS) -> DataFrame:
    """Truncate `hits` to its first `top` elements, since the service may return more than requested."""
    return df.withColumn("hits", F.slice("hits", 1, top))


def flatten_hits(df: DataFrame) -> DataFrame:
    """Explode `hits` into one row per hit, with a 0-based `pos` and nullable `result` and `score`."""
    other_cols = [name for name in df.columns if name != "hits"]
    return df.select(*other_cols, F.posexplode("hits").alias("pos", "_hit")).select(
        *other_cols,
        "pos",
        F.col("_hit._source.title").alias("result"),
        F.col("_hit._score").alias("score"),
    )


def assign_search_ids(df: DataFrame, order_by: SortKeys) -> DataFrame:
    """Assign consecutive `search_id` values from 1. `df` is read twice, so materialize it if it is expensive."""
    numbered = assign_row_ids(df, order_by, start=1, name="search_id")
    return numbered.withColumn("search_id", F.col("search_id").cast("int"))


def sort_hits(df: DataFrame) -> DataFrame:
    """Sort candidates by search, then by descending score with nulls last, then by title."""
    return df.orderBy("search_id", F.desc_nulls_last("score"), "result")


def concat_candidates(*batches: DataFrame) -> DataFrame:
    """Union the five candidate columns of all batches, keeping duplicates."""
    return reduce(
        DataFrame.union, (batch.select(*CANDIDATE_COLUMNS) for batch in batches)
    )


def get_valid_responses(
    df: DataFrame, top: int = TOP_HITS, fields: Sequence[str] = tuple(_HIT_FIELDS)
) -> DataFrame:
    """Return successful responses that have a (possibly empty) `hits` array, truncated to `top` elements."""
    return (
        df.filter(_answered())
        .transform(parse_responses, fields)
        .filter(F.col("hits").isNotNull())
        .transform(limit_hits, top)
        .drop("status", "is_json")
    )


def extract_rankings(df: DataFrame, top: int = TOP_HITS) -> DataFrame:
    """Return valid responses with the `titles` of their first `top` hits in rank order, including nulls."""
    return (
        get_valid_responses(df, top, ["title"])
        .withColumn("titles", F.col("hits._source.title"))
        .drop("hits")
    )


def get_latest_rankings(df: DataFrame, top: int = TOP_HITS) -> DataFrame:
    """Return the latest ranking from `extract_rankings` for each term, language and synonyms setting."""
    return get_latest_per_group(extract_rankings(df, top), SEARCH_KEY, CALL_ORDER).drop(
        *CALL_ORDER
    )


def get_best_result_positions(df: DataFrame) -> DataFrame:
    """Return the best `pos` per `term` and `result` across all hits of all valid responses, regardless of settings."""
    parsed = parse_responses(df.filter(_answered()), ["title"])
    hits = parsed.select(
        "term", F.posexplode("hits._source.title").alias("pos", "result")
    )
    return (
        hits.dropna(subset=["result"])
        .groupBy("term", "result")
        .agg(F.min("pos").alias("pos"))
    )


def first_positions(df: DataFrame) -> DataFrame:
    """Explode `titles` into one row per distinct non-null `result`, with its first 0-based `pos`."""
    return (
        df.select("*", F.posexplode("titles").alias("pos", "result"))
        .filter(F.array_position("titles", F.col("result")) == F.col("pos") + 1)
        .drop("titles")
    )


def _answered() -> Column:
    return F.col("status").isNotNull() & ~F.col("status").between(400, 599)
