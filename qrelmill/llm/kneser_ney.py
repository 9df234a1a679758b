"""Trains an unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1999) and scores perplexity.

Each text is tokenized into ASCII-lowercased words followed by an end token. N-grams are identified only by hash.
Each order, from highest to lowest, is counted in one corpus pass and one shuffle, and stored as sorted hash
arrays. Lower orders need sums over the *distinct* higher-order n-grams. Each occurrence therefore looks up its
higher-order n-gram in the previously written table and contributes 1 / count, so no words are ever shuffled.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qrelmill.llm.hash_arrays import MappedTable, open_table, pack_shard, write_shards
from qrelmill.llm.shards import map_shards, choose_shard_bits, get_shard_ids
from qrelmill.llm.tables import read_corpus_table
from qrelmill.llm.words import (
    GOLDEN_GAMMA,
    run_starts,
    mix64,
    slice_bounds,
    counts_to_offsets,
    hash_words,
)
from qrelmill.sources.files import read_text, write_text
from qrelmill.workspace import make_temp_path, enable_shuffle_cleanup

ORDER = 3

# Column indices of an n-gram table. The first column is the raw count and the last is the adjusted count: the number
# of distinct preceding tokens. The context columns sum the adjusted counts and discounts of an n-gram's continuations.
# Highest-order n-grams are never contexts and their counts are not adjusted, so their table has a single column.
_COUNT = 0
_CONTEXT_TOTAL = 1
_CONTEXT_DISCOUNT = 2
_ADJUSTED = -1

# Discounts for adjusted counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_START_TOKEN, _END_TOKEN = mix64(np.array([1, 2], np.uint64))
_COUNT_COLUMNS = (
    "tokens",
    "adjusted",
    "distinct",
    "once",
    "twice",
    "thrice",
    "four_times",
)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramLevel:
    """Metadata for one n-gram order: its table, total counts, and counts-of-counts over the adjusted counts."""

    table: str
    shard_bits: int
    width: int
    tokens: int
    adjusted: int
    distinct: int
    once: int
    twice: int
    thrice: int
    four_times: int

    def discounts(self) -> np.ndarray:
        """Return the discounts for adjusted counts of 0, 1, 2 and 3+."""
        count_freqs = np.array(
            [self.once, self.twice, self.thrice, self.four_times], float
        )
        if count_freqs.all():
            counts = np.arange(1, 4)
            estimates = (
                counts
                - (counts + 1)
                * count_freqs[0]
                / (count_freqs[0] + 2 * count_freqs[1])
                * count_freqs[1:]
                / count_freqs[:-1]
            )
            if (estimates > 0).all():
                return np.array([0, *estimates])
        return np.array(_FALLBACK_DISCOUNTS)

    def discount_of(self, adjusted_counts: np.ndarray) -> np.ndarray:
        """Return the discount for each adjusted count."""
        return self.discounts()[np.minimum(adjusted_counts, 3).astype(np.intp)]

    def total_discount(self) -> float:
        """Return the sum of the discounts over all n-grams of this order."""
        return float(
            self.discounts()
            @ [0, self.once, self.twice, self.distinct - self.once - self.twice]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A saved model, with `levels` ordered from unigrams to the highest order."""

    folder: str
    levels: tuple[NgramLevel, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `train` saved to `folder`."""
        levels = json.loads(read_text(spark, f"{folder}/levels.json"))
        return cls(folder, tuple(NgramLevel(**level) for level in levels))


def train(
    docs: DataFrame, order: int = ORDER, folder: str | None = None
) -> LanguageModel:
    """Count the n-grams of each full `text` and save the model to a new `folder` (default: a shared temp path).

    Null text is treated as empty and contributes only the end token. Duplicate rows are all counted. Empty input
    produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    texts = docs.select("text")
    levels = []
    folder = folder or make_temp_path(spark, "language-model")
    shard_bits = choose_shard_bits(texts)
    for ngram_order in range(order, 0, -1):
        levels.insert(
            0,
            _build_ngram_level(
                texts, ngram_order, levels[0] if levels else None, folder, shard_bits
            ),
        )
    write_text(spark, f"{folder}/levels.json", json.dumps(list(map(asdict, levels))))
    return LanguageModel(folder, tuple(levels))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full `text`, adding `n_tokens`, `n_known` (in-vocabulary tokens), `base_score`, `score` and `perplexity`.

    `score` is the text's log10 probability under the model, and `base_score` under add-one smoothed unigrams. All
    out-of-vocabulary words count as the same token. Null text is treated as empty. Rows are not shuffled or deduplicated.
    """
    levels = model.levels
    tables = [_mapped(docs.sparkSession, model.folder, level) for level in levels]

    @F.arrow_udf(_SCORES_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in slice_bounds(texts):
                yield _score_texts(texts[start:stop], levels, tables)

    input_docs = docs.drop("n_tokens", "n_known", "base_score", "score", "perplexity")
    perplexity = F.pow(10.0, -F.col("scores.score") / F.col("scores.n_tokens")).alias(
        "perplexity"
    )
    scored_docs = input_docs.select(
        F.struct("*").alias("row"), score_batches("text").alias("scores")
    )
    return scored_docs.select("row.*", "scores.*", perplexity)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on about 6/7 of them, flagging the rest as `held_out`."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text"
    )
    model = train(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.levels[0].tokens).cast("bigint").alias("train_tokens")
    return score(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _mapped(spark: SparkSession, folder: str, level: NgramLevel) -> MappedTable:
    return open_table(spark, f"{folder}/{level.table}", level.shard_bits, level.width)


def _build_ngram_level(
    texts: DataFrame,
    order: int,
    higher_level: NgramLevel | None,
    folder: str,
    shard_bits: int,
) -> NgramLevel:
    higher_table = (
        _mapped(texts.sparkSession, folder, higher_level) if higher_level else None
    )
    width = 4 if higher_level else 1
    record_type = np.dtype([("hash", np.uint64), ("values", np.float64, (width,))])

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ngrams, starts = _hash_ngrams(batch["text"], order + bool(higher_level))
        values = np.ones((width, len(ngrams[0])))
        values[_COUNT, starts] = 0
        if higher_level:
            higher_stats = higher_table.get(ngrams[order])
            values[_ADJUSTED] = weight = values[_COUNT] / np.maximum(
                higher_stats[_COUNT], 1
            )
            values[_CONTEXT_TOTAL] = np.roll(weight * higher_stats[_ADJUSTED], -1)
            values[_CONTEXT_DISCOUNT] = np.roll(
                weight * higher_level.discount_of(higher_stats[_ADJUSTED]), -1
            )
        records = _sum_by_hash(ngrams[order - 1], values, record_type)
        yield records, get_shard_ids(records["hash"], shard_bits)

    def aggregate_shard(
        shard: int, partial_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        records = _sum_by_hash(
            partial_counts["hash"], partial_counts["values"].T, record_type
        )
        # Remove floating-point error so that weighted counts are integers and discount sums have few distinct values.
        rows = records["values"].round()
        if higher_level:
            rows[:, _CONTEXT_DISCOUNT] = records["values"][:, _CONTEXT_DISCOUNT].astype(
                np.float32
            )
        adjusted = rows[:, _ADJUSTED]
        stat_columns = [
            rows[:, _COUNT],
            adjusted,
            adjusted > 0,
            *(adjusted == count for count in (1, 2, 3, 4)),
        ]
        content = pack_shard(records["hash"], rows, shard_bits, whole_hashes=order == 1)
        yield pa.record_batch(
            {"shard": [shard], "content": [content.to_pybytes()]}
            | {
                name: [int(column.sum())]
                for name, column in zip(_COUNT_COLUMNS, stat_columns)
            }
        )

    schema = ", ".join(
        [
            "shard bigint",
            "content binary",
            *(f"`{name}` bigint" for name in _COUNT_COLUMNS),
        ]
    )
    shards = map_shards(
        texts, shard_bits, record_type, count_ngrams, aggregate_shard, schema
    )
    table_name = f"{order}-grams-{uuid.uuid4().hex}"
    observation = Observation()
    with enable_shuffle_cleanup(texts.sparkSession):
        write_shards(
            shards.observe(
                observation, *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            ),
            f"{folder}/{table_name}",
        )
    return NgramLevel(
        table_name,
        shard_bits,
        width,
        **{name: total or 0 for name, total in observation.get.items()},
    )


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash of the n-gram ending at each token, per order, and the offset of each text's start token.

    The start token is never predicted. A single one represents any amount of left padding that a context needs.
    """
    words = hash_words(pc.ascii_lower(texts))
    starts = counts_to_offsets(words.counts + 2)
    tokens = np.full(len(words.values) + 2 * len(starts), _END_TOKEN)
    tokens[np.arange(len(words.values)) + 2 * words.rows() + 1] = words.values
    tokens[starts] = _START_TOKEN
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(mix64(np.roll(ngrams[-1], 1) * GOLDEN_GAMMA + tokens))
        ngrams[-1][starts] = _START_TOKEN
    return ngrams, starts


def _sum_by_hash(
    hashes: np.ndarray, columns: np.ndarray, record_type: np.dtype
) -> np.ndarray:
    """Group by hash and sum each column, returning records in ascending hash order."""
    sort_indices = np.argsort(hashes)
    sorted_hashes = hashes[sort_indices]
    starts = run_starts(sorted_hashes)
    records = np.empty(len(starts), record_type)
    records["hash"] = sorted_hashes[starts]
    for i, column in enumerate(columns):
        records["values"][:, i] = np.add.reduceat(column[sort_indices], starts)
    return records


def _score_texts(
    texts: pa.Array, levels: tuple[NgramLevel, ...], tables: list[MappedTable]
) -> pa.StructArray:
    ngrams, starts = _hash_ngrams(texts, len(levels))
    unigrams = levels[0]
    probability = np.full(len(ngrams[0]), 1 / (unigrams.distinct + 1))
    context_total = unigrams.adjusted
    context_discount = unigrams.total_discount()
    token_counts = None
    for level, table, hashes in zip(levels, tables, ngrams):
        stats = table.get(hashes)
        numerator = (
            stats[_ADJUSTED]
            - level.discount_of(stats[_ADJUSTED])
            + context_discount * probability
        )
        probability = np.where(
            context_total > 0, numerator / np.maximum(context_total, 1), probability
        )
        if level is unigrams:
            token_counts = stats[_COUNT]
        if level is not levels[-1]:
            context_total = np.roll(stats[_CONTEXT_TOTAL], 1)
            context_discount = np.roll(stats[_CONTEXT_DISCOUNT], 1)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts)

    add_one_probability = (token_counts + 1) / (unigrams.tokens + unigrams.distinct + 1)
    token_metrics = {
        "n_tokens": np.ones(len(token_counts), np.int64),
        "n_known": (token_counts > 0).astype(np.int64),
        "base_score": np.log10(add_one_probability),
        "score": np.log10(probability),
    }
    return pa.StructArray.from_arrays(
        [sum_per_text(values) for values in token_metrics.values()], list(token_metrics)
    )
