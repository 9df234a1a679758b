"""Suggest spelling corrections by finding the most searched term at edit distance 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrelmill.operators.joins import skew_join
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.terms import popularity_order
from qrelmill.workspace import checkpoint, get_shuffle_partitions

# Two independent 64-bit hashes identify a wildcard pattern.
_HASH_COLUMNS = ("high", "low")


def suggest_corrections(terms: DataFrame) -> DataFrame:
    """Match each non-empty `term` to the most searched term at edit distance 1, if that has more `searches`.

    Two terms differ by one code point insertion, deletion or substitution exactly when they share a
    pattern with a single wildcard that matches zero or one code point. For example, "cat" has "_at",
    "c_t", "ca_", "_cat", "c_at", "ca_t" and "cat_". The most searched term is found for each pattern,
    and each term takes the best match across its patterns, which avoids pairwise comparisons.

    A pattern matches at most one term per Unicode code point, which bounds the size of each window partition.
    """
    candidates = _prefilter_by_shared_half(
        checkpoint(terms.filter(F.col("term") != ""))
    )
    ranked = assign_row_ids(candidates, popularity_order("searches"), name="rank")
    best_matches = (
        _hash_patterns(ranked)
        .withColumn("best", F.min("rank").over(Window.partitionBy(*_HASH_COLUMNS)))
        .filter(F.col("best") < F.col("rank"))
        .groupBy("rank")
        .agg(F.min("best").alias("best"))
    )
    suggestions = ranked.select(
        F.col("rank").alias("best"),
        F.col("term").alias("suggestion"),
        F.col("searches").alias("suggestion_searches"),
    )
    return (
        ranked.join(best_matches, "rank")
        .join(suggestions, "best")
        .filter(F.col("suggestion_searches") > F.col("searches"))
        .select("term", "searches", "suggestion", "suggestion_searches")
    )


def _prefilter_by_shared_half(terms: DataFrame) -> DataFrame:
    """Cheaply prune most terms that can be neither corrected nor suggested, with no false negatives.

    A single edit leaves the first or last half of the shorter term unchanged. A term is therefore a
    candidate only if it shares such a half with a term of similar length and a different search count.
    """
    length = F.length("term")
    half_hashes = [
        F.xxhash64(
            F.lit(index),
            shorter_length,
            substring_fn("term", F.shiftright(shorter_length, 1)),
        )
        for shorter_length in (length, length - 1)
        for index, substring_fn in enumerate((F.left, F.right))
    ]
    keyed = terms.withColumn("half", F.explode(F.array(*half_hashes)))
    candidate_keys = (
        keyed.groupBy("half")
        .agg((F.min("searches") < F.max("searches")).alias("differ"))
        .filter("differ")
    )
    return (
        skew_join(keyed, candidate_keys, ["half"], spread_by=["term"], how="left_semi")
        .drop("half")
        .distinct()
    )


def _hash_patterns(ranked: DataFrame) -> DataFrame:
    """Hash every wildcard pattern of each term, in time linear in the term's length.

    A pattern's hash is the XOR of one hash per code point, combined with its offset from the start if
    it precedes the wildcard, or from the end if it follows. Moving the wildcard one position swaps one
    of these hashes, so a running XOR covers all patterns without building the pattern strings.
    """
    # Each term explodes into many rows, so fix the partition count instead of deriving it from the input size.
    chars = (
        ranked.repartition(get_shuffle_partitions(ranked.sparkSession), "rank")
        .withColumn("length", F.length("term"))
        .select(
            "rank", "length", F.posexplode(F.split("term", "")).alias("pos", "letter")
        )
    )
    term_window = Window.partitionBy("rank").orderBy("pos")
    running_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    xor_cols = {}
    prepend_hashes = []
    insertion_hashes = []
    substitution_hashes = []
    for name in _HASH_COLUMNS:
        hash_from_start = F.xxhash64(F.lit(name), "letter", "pos")
        hash_from_end = F.xxhash64(
            F.lit(name), "letter", F.col("pos") - F.col("length")
        )
        xor_cols[f"{name}_first"] = F.bit_xor(hash_from_end).over(full_window)
        xor_cols[f"{name}_moved"] = F.bit_xor(
            hash_from_start.bitwiseXOR(hash_from_end)
        ).over(running_window)
        insertion_hash = F.col(f"{name}_first").bitwiseXOR(F.col(f"{name}_moved"))
        prepend_hashes.append(F.col(f"{name}_first").alias(name))
        insertion_hashes.append(insertion_hash.alias(name))
        substitution_hashes.append(
            insertion_hash.bitwiseXOR(hash_from_start).alias(name)
        )

    edits = [F.struct(*insertion_hashes), F.struct(*substitution_hashes)]
    char_patterns = F.when(
        F.col("pos") == 0, F.array(*edits, F.struct(*prepend_hashes))
    ).otherwise(F.array(*edits))
    return chars.withColumns(xor_cols).select("rank", F.inline(char_patterns))
