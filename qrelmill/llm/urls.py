"""Rule-based URL filtering with a fallback classifier, implemented with Spark built-in functions only.

Two character n-gram models are trained, one on the URLs the rules allow and one on those they block. Each predicts
a character from the longest sufficiently frequent context, interpolated with all shorter ones (Witten-Bell
smoothing). A URL's score is its log-likelihood ratio per character. URLs held out from training are used to
calibrate that score into a probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.functions.columns import array_literal
from qrelmill.llm.expressions import ascii_lower
from qrelmill.llm.tables import read_corpus_table, materialize_to_shared_folder
from qrelmill.operators.joins import HotKeys, skew_join
from qrelmill.workspace import materialize_counted

ALLOW, BLOCK = VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule that matches a host and all its subdomains, for paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict is one of {VERDICTS}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlModelConfig:
    """Training and classification settings for the character n-gram models."""

    # N-gram order. The longest context has order - 1 characters.
    order: int = 5
    min_context_count: int = 2
    held_out_percent: int = 20
    block_probability: float = 0.5


CRAWL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "score", "block_probability")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# The model alphabet is lowercased printable ASCII with all digits normalized to 0, plus these special tokens.
_OTHER, _BEFORE_START, _END = "X", "S", "E"
_ALPHABET_SIZE = 94 - 26 - 9 + len((_OTHER, _END))

# Broadcast models with up to this many n-grams (about 60 MB as a hash table). Larger ones use a skew-aware join.
_BROADCAST_GRAMS = 500_000
# Variance floor that keeps the calibration finite when each class has only one distinct score.
_MIN_VARIANCE = 1e-6


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = CRAWL_RULES,
    model: UrlModelConfig = UrlModelConfig(),
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict`, `score` and `block_probability` for each `url`.

    The longest matching rule applies, with ties broken by rule order. An unmatched URL is blocked if its
    probability exceeds the model's threshold. A null URL is treated as empty, and one without `://` has an empty
    host and path. If the rules match no URL or produce only one verdict, the classifier cannot be trained: score
    and probability are null, and unmatched URLs are allowed. Duplicate URLs count once and get the same verdict.
    """
    packed = pages.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("row"), F.coalesce("url", F.lit("")).alias("url")
    )
    urls = materialize_to_shared_folder(
        _with_rules(packed.groupBy("url").count(), rules)
    )
    scored = _with_probabilities(urls, model)
    model_verdict = F.when(
        F.col("block_probability") > model.block_probability, BLOCK
    ).otherwise(ALLOW)
    verdicts = scored.withColumn("verdict", F.coalesce("ruled", model_verdict)).select(
        "url", *_OUTPUT_COLUMNS
    )
    return (
        HotKeys.from_counts(urls, ["url"], "count")
        .join(packed, verdicts, [])
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, using `CRAWL_RULES` and falling back to the models."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    ).drop("url")


def compute_log_ratios(
    ngram_counts: DataFrame, model: UrlModelConfig = UrlModelConfig()
) -> DataFrame:
    """Compute, for each `gram`, the `log_ratio` of its last character's probability in the block vs. allow model.

    `ngram_counts` has one row per full-length n-gram, with training counts (possibly 0) in `allow` and `block`.
    Each window partition holds the continuations of one context, so its size is bounded by the alphabet size.
    """
    lengths = F.sequence(F.lit(1), F.lit(model.order))
    suffixes = ngram_counts.select(
        "*",
        F.explode(F.transform(lengths, lambda n: F.right("gram", n))).alias("ending"),
    )
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def compute_interpolation_terms(verdict: str) -> Column:
        context_count = F.sum(verdict).over(context_window)
        n_continuations = F.count_if(F.col(verdict) > 0).over(context_window)
        meets_min_count = context_count >= max(model.min_context_count, 1)
        discounted_probability = F.when(
            meets_min_count, F.col(verdict) / (context_count + n_continuations)
        ).otherwise(0.0)
        backoff_weight = F.when(
            meets_min_count, n_continuations / (context_count + n_continuations)
        ).otherwise(1.0)
        return F.struct(
            discounted_probability.alias("own"), backoff_weight.alias("shorter")
        ).alias(verdict)

    def compute_log_probability(verdict: str) -> Column:
        def interpolate(probability: Column, term: Column) -> Column:
            return term[verdict]["own"] + term[verdict]["shorter"] * probability

        return F.log(F.aggregate("steps", F.lit(1 / _ALPHABET_SIZE), interpolate))

    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    terms = materialize_to_shared_folder(
        suffix_counts.select("ending", *map(compute_interpolation_terms, VERDICTS))
    )
    return (
        skew_join(
            suffixes.select("gram", "ending"), terms, ["ending"], spread_by=["gram"]
        )
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct(F.length("ending"), *VERDICTS))).alias(
                "steps"
            )
        )
        .select(
            "gram",
            (compute_log_probability(BLOCK) - compute_log_probability(ALLOW)).alias(
                "log_ratio"
            ),
        )
    )


def _with_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = array_literal(
        map(vars, sorted_rules), "struct<verdict: string, host: string, path: string>"
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), ascii_lower(rule["host"]))
        )
        return host_matches & F.col("path").startswith(rule["path"])

    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return (
        urls.withColumns(
            {"host": ascii_lower(host), "path": path, "url_key": F.unhex(F.md5("url"))}
        )
        .withColumn("best", F.get(F.filter(rules_array, matches_rule), 0))
        .withColumns(
            {"rule": F.concat("best.host", "best.path"), "ruled": F.col("best.verdict")}
        )
        .drop("best")
    )


def _with_probabilities(urls: DataFrame, model: UrlModelConfig) -> DataFrame:
    with_holdout = urls.withColumn(
        "held_out", F.crc32("url") % 100 < model.held_out_percent
    )
    label_splits = (
        with_holdout.filter(F.col("ruled").isNotNull())
        .select("ruled", "held_out")
        .distinct()
        .collect()
    )
    if len({row.ruled for row in label_splits}) < len(VERDICTS):
        return urls.withColumns(
            dict.fromkeys(("score", "block_probability"), F.lit(None).cast("double"))
        )
    # Unless both splits contain both verdicts, use all labeled examples for both training and calibration.
    can_split = len(label_splits) == 2 * len(VERDICTS)
    is_training, is_calibration = (
        (~F.col("held_out"), F.col("held_out"))
        if can_split
        else (F.lit(True), F.lit(True))
    )
    scored = materialize_to_shared_folder(
        with_holdout.join(
            _score_urls(
                with_holdout.withColumn("trains", F.when(is_training, F.col("ruled"))),
                model,
            ),
            "url_key",
        )
    )
    slope, intercept = _fit_calibration(
        scored.filter(is_calibration & F.col("ruled").isNotNull())
    )
    return scored.withColumn(
        "block_probability", 1 / (1 + F.exp(-(slope * F.col("score") + intercept)))
    )


def _score_urls(urls: DataFrame, model: UrlModelConfig) -> DataFrame:
    normalized = F.regexp_replace(
        F.regexp_replace(ascii_lower(F.col("url")), "[^!-~]", _OTHER), "[1-9]", "0"
    )
    padded = F.concat(F.lit(_BEFORE_START * (model.order - 1)), normalized, F.lit(_END))
    ngram = F.explode(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{model.order}}}))"), 1)
    )
    ngrams = urls.select("url_key", "trains", ngram.alias("gram"))

    training_counts = (
        F.count_if(F.col("trains") == verdict).alias(verdict) for verdict in VERDICTS
    )
    ngram_counts = materialize_to_shared_folder(
        ngrams.groupBy("gram").agg(F.count("*").alias("count"), *training_counts)
    )
    log_ratios, n_ngrams = materialize_counted(compute_log_ratios(ngram_counts, model))
    if n_ngrams <= _BROADCAST_GRAMS:
        scored_ngrams = ngrams.join(F.broadcast(log_ratios), "gram")
    else:
        scored_ngrams = HotKeys.from_counts(ngram_counts, ["gram"], "count").join(
            ngrams, log_ratios, ["url_key"]
        )
    return scored_ngrams.groupBy("url_key").agg(F.avg("log_ratio").alias("score"))


def _fit_calibration(examples: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map a score to log odds, assuming Gaussian classes with equal variance."""
    moments = (
        examples.groupBy("ruled")
        .agg(F.count("*"), F.avg("score"), F.var_pop("score"))
        .collect()
    )
    (_, n_allowed, allowed_mean, allowed_variance), (
        _,
        n_blocked,
        blocked_mean,
        blocked_variance,
    ) = sorted(moments)
    pooled_variance = (n_allowed * allowed_variance + n_blocked * blocked_variance) / (
        n_allowed + n_blocked
    )
    slope = max(blocked_mean - allowed_mean, 0) / max(pooled_variance, _MIN_VARIANCE)
    return (
        slope,
        math.log(n_blocked / n_allowed) - slope * (blocked_mean + allowed_mean) / 2,
    )
