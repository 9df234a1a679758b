"""Deterministic exact-size sampling, independent of partitioning, row order and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.defaults import PAGE_HITS, SAMPLE_TERMS, SEED
from qrelmill.functions.randomness import exponential, seeded_hash
from qrelmill.operators.ordering import get_top_k_per_group, get_top_k


def weighted_sample(
    df: DataFrame,
    n: int = SAMPLE_TERMS,
    weight: str = "freq",
    key: str = "term",
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Sample `n` rows without replacement, with each draw proportional to `weight` among the remaining rows.

    `key` must be unique. `draw` is the 1-based draw order. Rows with a zero, null or NaN weight are never
    sampled. If fewer than `n` rows are eligible, all are returned, or ValueError is raised if `strict` is set.

    Each row gets an exponentially distributed sort key with its weight as the rate, and the `n` smallest
    form the sample (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
    """
    sampled = get_top_k(
        _with_exponential_keys(df, F.col(weight), [key], seed),
        ["_wait", key],
        n,
        "draw",
    )
    if strict and sampled.count() < n:
        raise ValueError(f"fewer than {n} rows have a positive {weight}")
    return sampled.drop("_wait")


def stratified_sample(
    df: DataFrame,
    stratum: str,
    n: int,
    weight: str | None = None,
    key: str = "term",
    seed: int = SEED,
) -> DataFrame:
    """Sample `n` rows from each stratum as in `weighted_sample`, or uniformly if no weight is given."""
    keyed = _with_exponential_keys(
        df, F.col(weight) if weight else F.lit(1), [stratum, key], seed
    )
    return get_top_k_per_group(keyed, [stratum], ["_wait", key], n, "draw").select(
        "draw", *df.columns
    )


def pick_language(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `language`, chosen uniformly from a term's comma-separated `languages` regardless of traffic."""
    languages = F.split("languages", ",")
    index = F.pmod(seeded_hash(seed, "language", "term"), F.array_size(languages))
    return df.withColumn("language", F.get(languages, index.cast("int")))


def sample_hits(
    df: DataFrame, k: int = PAGE_HITS, key: str = "term", seed: int = SEED
) -> DataFrame:
    """Sample `k` of each row's `hits` uniformly without replacement. No shuffle is required.

    Returns one row per sampled hit with its `pos`, `result`, `score` and `place` (1-based rank by
    descending score, nulls last). Unlike the top `k`, a sample also gives raters likely irrelevant results.
    """

    def random_sort_key(_: Column, pos: Column) -> Column:
        return F.struct(
            seeded_hash(seed, "hit", key, pos).alias("ticket"), pos.alias("pos")
        )

    def score_sort_key(pos: Column) -> Column:
        hit = F.get("hits", pos)
        return F.struct(
            hit["_score"].isNull().alias("unscored"),
            (-hit["_score"]).alias("descending"),
            hit["_source"]["title"].alias("result"),
            pos.alias("pos"),
            hit["_score"].alias("score"),
        )

    random_positions = F.slice(
        F.sort_array(F.transform("hits", random_sort_key)), 1, k
    )["pos"]
    hit_count = F.array_size("hits")
    positions = F.when(
        hit_count.between(1, k), F.sequence(F.lit(0), hit_count - 1)
    ).otherwise(random_positions)
    sampled_hits = F.sort_array(F.transform(positions, score_sort_key))
    other_cols = [name for name in df.columns if name != "hits"]
    return df.select(
        *other_cols, F.posexplode(sampled_hits).alias("_index", "_hit")
    ).select(
        *other_cols,
        "_hit.pos",
        (F.col("_index") + 1).alias("place"),
        "_hit.result",
        "_hit.score",
    )


def _with_exponential_keys(
    df: DataFrame, weight: Column, key: Sequence[str], seed: int
) -> DataFrame:
    rate = F.nanvl(weight.cast("double"), F.lit(0.0))
    is_invalid = (rate < 0) | (rate == float("inf"))
    is_eligible = F.when(
        is_invalid, F.raise_error("weights must be finite and not negative")
    ).otherwise(rate > 0)
    return df.filter(is_eligible).withColumn(
        "_wait", exponential(seed, "term", *key) / rate
    )
