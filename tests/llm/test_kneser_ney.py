import re
import zlib
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qrelmill.llm import shards
from qrelmill.llm.hash_arrays import MappedTable, open_table, pack_shard, write_shards
from qrelmill.llm.kneser_ney import LanguageModel, document_perplexity, score, train
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    read_rows,
    add_conflicting_columns,
    words,
    write_table,
)

START, END = object(), object()


def tokens(text):
    return [*words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), END]


class ReferenceKneserNey:
    """Textbook implementation of modified Kneser-Ney smoothing over word tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.adjusted = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.adjusted[n] = Counter(ngram[1:] for ngram in self.adjusted[n + 1])
        self.discounts = {
            n: self.estimate(Counter(counts.values()))
            for n, counts in self.adjusted.items()
        }
        self.total, self.reserved = Counter(), Counter()
        for n, counts in self.adjusted.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(count_of_counts):
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            discounts = [
                count
                - (count + 1) * y * count_of_counts[count + 1] / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.adjusted[1]) + 1)
        )
        count = self.adjusted[len(ngram)][ngram]
        total = self.total[ngram[:-1]]
        discount = self.discounts[len(ngram)][min(count, 3)]
        return (
            (count - discount + self.reserved[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text):
        return sum(log10(self.probability(ngram)) for ngram in self.ngrams(text))


@pytest.mark.parametrize(("order", "hop_bits"), [(1, 12), (2, 1), (4, 12)])
def test_scores_match_reference_model(spark, monkeypatch, order, hop_bits):
    monkeypatch.setattr(shards, "HOP_BITS", hop_bits)
    rng = Random(order)
    train_texts = [
        generate_text(rng, rng.randrange(60), 300) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2
    texts = (
        train_texts[:20]
        + EDGE_CASE_TEXTS
        + [generate_text(rng, 50, 900) for _ in range(20)]
    )
    reference = ReferenceKneserNey(train_texts, order)
    scored = (
        score(documents(spark, texts), train(documents(spark, train_texts), order))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-6
    )
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored
    )


def test_scores_all_documents_and_beats_baseline_on_held_out_texts(
    spark, sample_dir, tmp_path
):
    texts = (
        [row[1] for row in read_rows(sample_dir, "documents")]
        + EDGE_CASE_TEXTS
        + [generate_text(Random(0), 100_000)]
    )
    rows = document_perplexity(
        spark, write_table(tmp_path, "documents", list(enumerate(texts)))
    ).collect()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    reference = ReferenceKneserNey(train_texts, 3)
    total = counts.total()
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert row[1:5] == (
            held_out[row.doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
            )
        )
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-6)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_short_text_probabilities_sum_to_nearly_one(spark):
    model = train(documents(spark, ["", "a", "a a", "a", "", "a", "", ""] * 3), order=2)
    bit_strings = (f"{n:b}"[1:] for n in range(1, 2**13))
    texts = [
        " ".join("a" if bit == "1" else "unknown" for bit in bits)
        for bits in bit_strings
    ]
    assert (
        0.999
        < score(documents(spark, texts), model)
        .agg(F.sum(F.pow(10.0, "score")))
        .first()[0]
        <= 1
    )


def test_saved_model_handles_null_ids_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    model_dir = str(tmp_path / "a [model]")
    assert train(documents(spark, ["a b"]), folder=model_dir) == LanguageModel.load(
        spark, model_dir
    )
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", [(None, "A c")] * 2),
        "row scores score n_known",
    )
    scored_df = score(docs_df, LanguageModel.load(spark, model_dir)).select(
        "scores", "n_tokens", "n_known"
    )
    assert_same_rows(scored_df, [("scores", 3, 2)] * 2)


def test_train_and_score_handle_empty_input(spark):
    model = train(documents(spark, []))
    assert_same_rows(
        score(documents(spark, ["a"]), model).select("n_known", "base_score", "score"),
        [(0, 0.0, 0.0)],
    )
    assert score(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("whole_hashes", [True, False])
def test_lookup_matches_only_stored_hashes_from_original_path_or_spark_files(
    spark, tmp_path, whole_hashes
):
    rng = np.random.default_rng(0)
    table_dir = str(tmp_path / f"table-{whole_hashes}")
    hashes = np.unique(
        np.append(
            rng.integers(0, 2**63, 70_000, np.uint64),
            np.array([0, 2**63 - 1], np.uint64),
        )
    )
    rows = rng.random((len(hashes), 2))
    content = pack_shard(hashes, rows, 1, whole_hashes).to_pybytes()
    write_shards(
        spark.createDataFrame([(0, content)], "shard int, content binary"), table_dir
    )
    spark.sparkContext.addFile(table_dir, recursive=True)
    for table in (
        open_table(spark, table_dir, 1, 2),
        MappedTable(f"/elsewhere/table-{whole_hashes}", False, 1, 2),
    ):
        assert (table.get(hashes[::-1]) == rows[::-1].T).all()
        assert not table.get(rng.integers(0, 2**64, 70_000, np.uint64)).any()
