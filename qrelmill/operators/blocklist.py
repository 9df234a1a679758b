"""Blocklist matching for terms that should be withheld from raters."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.functions.columns import array_literal, evaluate_once
from qrelmill.functions.text import fingerprint
from qrelmill.operators.joins import skew_join

# Either a DataFrame with a `word` column or a collection of words.
Blocklist = DataFrame | Collection[str]

# A DataFrame of up to this many words is inlined as an array literal; a larger one is joined.
MAX_INLINE_WORDS = 1000


def match_blocklist(
    df: DataFrame,
    words: Blocklist,
    column: str = "term",
    max_inline: int = MAX_INLINE_WORDS,
) -> DataFrame:
    """Add `blocked_by`: the sorted words that occur in `column` as literal, case-sensitive substrings."""
    if isinstance(words, str):
        raise TypeError("a blocklist is a collection of words, not one text")
    if isinstance(words, DataFrame):
        words_df = words.select("word").dropna()
        words = [row.word for row in words_df.take(max_inline + 1)]
        if len(words) > max_inline:
            return _match_by_join(df, words_df.distinct(), column)
    word_array = array_literal(sorted(set(words)), "string")
    return df.withColumn(
        "blocked_by",
        evaluate_once(F.filter(word_array, lambda word: F.col(column).contains(word))),
    )


def drop_blocklisted(
    df: DataFrame, words: Blocklist, column: str = "term"
) -> DataFrame:
    """Drop rows whose text contains a blocked word, even inside a longer word. Rows with null text are kept."""
    return (
        match_blocklist(df, words, column)
        .filter(F.array_size("blocked_by") == 0)
        .drop("blocked_by")
    )


def _match_by_join(df: DataFrame, words: DataFrame, column: str) -> DataFrame:
    """Explode each distinct text into character n-grams of each blocked word length, and join them to the words."""
    word_lengths = words.agg(F.collect_set(F.length("word"))).first()[0]
    # A lookahead extracts overlapping n-grams in one pass; `substring` would rescan the text for each.
    ngram_pattern = F.format_string("(?s)(?=(.{%d})).?", "_width")
    ngrams = (
        df.select(column)
        .distinct()
        .withColumn("_text", fingerprint(column))
        .withColumn("_width", F.explode(array_literal(word_lengths, "int")))
        .select(
            "_text",
            F.explode(F.regexp_extract_all(column, ngram_pattern, 1)).alias("word"),
        )
    )
    matches = (
        skew_join(ngrams, words, ["word"], spread_by=["_text"])
        .groupBy("_text")
        .agg(F.sort_array(F.collect_set("word")).alias("blocked_by"))
    )
    return (
        skew_join(
            df.withColumn("_text", fingerprint(column)),
            matches,
            ["_text"],
            df.columns,
            "left",
        )
        .withColumn("blocked_by", F.coalesce("blocked_by", array_literal([], "string")))
        .drop("_text")
    )
