"""Document-level and host-level quality filters, implemented with Spark built-in functions only.

If most of a host's documents fail, the few that pass are rejected as well. Each host's failure rate is first
shrunk towards the global rate, using a beta prior fitted to all hosts (empirical Bayes), so that a small host is
not rejected because of sampling noise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.llm.expressions import WORD_PATTERN, let, split_words
from qrelmill.llm.tables import read_corpus_table, materialize_to_shared_folder
from qrelmill.operators.joins import HotKeys

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
_WINDOW_WORDS = 3

# Bounds on the prior strength, as a pseudo-count of documents, regardless of the variance between hosts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.5
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5
    # Number of posterior standard deviations by which a host must exceed that rate to be rejected.
    host_margin: float = 2.0


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, given by its mean and its strength as a pseudo-count of documents."""

    mean: float
    strength: float


def check_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `METRIC_COLUMNS` computed over the full `text`, the names of the `failed_rules`, and `base_failed`.

    The base rules are `too_short` and `repeated_words`. Null or blank text gets 0 for every metric and fails as too
    short. Each row is evaluated independently, without a shuffle, in time nearly linear in its length.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    # Filters and projections are not pushed below a generator, so the metrics are computed once per row.
    with_metrics = _pack_into_struct(
        docs.drop(*METRIC_COLUMNS, "failed_rules", "base_failed")
    ).select(
        "row",
        F.inline(
            F.transform(
                F.array(split_words(text)), lambda words: _compute_metrics(text, words)
            )
        ),
    )
    n_words, (min_mean_length, max_mean_length) = (
        F.col("n_words"),
        rules.mean_word_length,
    )
    failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": F.col("n_dup_lines")
        > rules.max_dup_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        ),
    }
    return with_metrics.select(
        "row.*",
        *METRIC_COLUMNS,
        (failures["too_short"] | failures["repeated_words"]).alias("base_failed"),
        F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in failures.items()))
        ).alias("failed_rules"),
    )


def compute_host_verdicts(
    checked_docs: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return `n_docs`, `n_failed`, the smoothed `host_failure_rate` and `host_rejected` for each `host`.

    A host is rejected if its rate is significantly above both the threshold and the corpus-wide rate, so a
    uniformly low-quality corpus still keeps its good documents. Documents with a null host are ignored.
    """
    host_stats = materialize_to_shared_folder(
        checked_docs.filter(F.col(host_col).isNotNull())
        .groupBy(F.col(host_col).alias("host"))
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    prior = fit_prior(host_stats)
    posterior_strength = F.col("n_docs") + prior.strength
    failure_rate = (
        F.col("n_failed") + prior.mean * prior.strength
    ) / posterior_strength
    stddev = F.sqrt(failure_rate * (1 - failure_rate) / (posterior_strength + 1))
    is_rejected = failure_rate - rules.host_margin * stddev > max(
        rules.max_host_failure_rate, prior.mean
    )
    return host_stats.withColumns(
        {"host_failure_rate": failure_rate, "host_rejected": is_rejected}
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the host failure rates by the method of moments (Kleinman, 1973).

    Variance in excess of binomial sampling noise (overdispersion) is attributed to real differences between hosts.
    """
    doc_count = F.col("n_docs").cast("double")
    failed_count = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_docs, weighted_sum_sq_rates = host_stats.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failed_count),
        F.sum(doc_count * doc_count),
        F.sum(failed_count * failed_count / doc_count),
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, _WEAKEST_PRIOR)
    mean = n_failed / n_docs
    scale = n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    if mean in (0, 1) or scale <= 0:
        return BetaPrior(mean, _STRONGEST_PRIOR)
    overdispersion = (weighted_sum_sq_rates - n_failed * mean) / (mean * (1 - mean)) - (
        n_hosts - 1
    )
    strength = scale / overdispersion - 1 if overdispersion > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def apply_host_verdicts(
    checked_docs: DataFrame,
    host_col: str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add `host_failure_rate`, `host_rejected` and `kept` to the output of `check_rules`.

    A document is kept if it passes every rule and its host is not rejected. With a null host, its rate is null and
    only the document rules apply. Duplicate rows are all counted and preserved. `checked_docs` is read twice, so
    materialize it first if that is cheaper than recomputing the metrics.
    """
    verdicts = compute_host_verdicts(checked_docs, host_col, rules)
    docs = checked_docs.drop("host_failure_rate", "host_rejected", "kept")
    hot_hosts = HotKeys.from_counts(verdicts, ["host"], "n_docs")
    joined = hot_hosts.join(
        _pack_into_struct(docs).withColumn("host", F.col("row")[host_col]),
        verdicts,
        [],
        "left",
    )
    is_rejected = F.coalesce("host_rejected", F.lit(False))
    return joined.select(
        "row.*",
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
        ((F.size("row.failed_rules") == 0) & ~is_rejected).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host verdict and `kept` flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    with_verdicts = apply_host_verdicts(
        materialize_to_shared_folder(check_rules(docs).drop("text"))
    )
    return with_verdicts.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "failed_rules",
        "source",
        "host_failure_rate",
        "host_rejected",
    )


def _pack_into_struct(df: DataFrame) -> DataFrame:
    """Pack the input columns into a single `row` struct to avoid column name collisions."""
    return df.select(F.struct("*").alias("row"))


def _compute_metrics(text: Column, words: Column) -> Column:
    def build_metrics_struct(lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, _NON_SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        build_metrics_struct,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Sorting makes equal n-grams adjacent. All n-grams are first sorted as integers, with the hash in the high bits
    and the position in the low bits. Only those that share a hash are then sorted by their words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def encode_sort_key(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def resolve_ngram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    sort_keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), encode_sort_key
    )
    candidates = _find_items_with_duplicate_key(
        sort_keys, lambda key: F.shiftright(key, 32)
    )
    duplicates = _find_items_with_duplicate_key(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_items_with_duplicate_key(items: Column, key_fn) -> Column:
    def select_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            key = key_fn(item)
            return (key == key_fn(F.get(sorted_items, index - 1))) | (
                key == key_fn(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return let(F.sort_array(items), select_duplicates)
