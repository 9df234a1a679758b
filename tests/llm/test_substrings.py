import hashlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qrelmill.llm import shards, substrings
from qrelmill.llm.substrings import remove_repeated_passages, unrepeated_text_digests
from qrelmill.llm.words import Hashes, window_hashes
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    make_dataframe,
    generate_text,
    read_rows,
    add_conflicting_columns,
    words,
    write_table,
)


def reference_substring_dedup(texts, width):
    """Yield each text's words after removing windows seen in earlier texts. Texts must be ordered by ID."""
    seen_windows = set()
    for doc_words in map(words, texts):
        windows = list(zip(*(doc_words[offset:] for offset in range(width))))
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        seen_windows.update(windows)
        yield [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_digests_match_reference_implementation(spark, sample_dir, tmp_path):
    rng = Random(0)
    long_text = generate_text(rng, 60_000)
    texts = (
        [row[1] for row in read_rows(sample_dir, "documents")]
        + EDGE_CASE_TEXTS * 2
        + [long_text, make_near_duplicate(rng, long_text, 30), long_text]
    )
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (text, kept_words) in enumerate(
            zip(texts, reference_substring_dedup(texts, 13))
        )
    ]
    digests_df = unrepeated_text_digests(
        spark, write_table(tmp_path, "documents", list(enumerate(texts))[::-1])
    )
    assert_same_rows(
        digests_df.select("doc_id", "n_words", "n_removed", "kept_sha256"), expected
    )


@pytest.mark.parametrize(("width", "hop_bits"), [(1, 12), (7, 2)])
def test_handles_kmer_graph_with_branches_and_cycles(
    spark, as_if_large, monkeypatch, width, hop_bits
):
    monkeypatch.setattr(shards, "HOP_BITS", hop_bits)
    rng = Random(width)
    texts = [
        " ".join(rng.choices("abc", [6, 2, 1], k=rng.randrange(50))) for _ in range(150)
    ] + ["a b " * 20] * 2
    rows = (
        remove_repeated_passages(documents(spark, texts), width)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text.split() for row in rows] == list(
        reference_substring_dedup(texts, width)
    )
    for row in rows:
        for start, length, source_id, source_start in row.removed_spans:
            assert source_id < row.doc_id and length >= width
            assert (
                words(texts[row.doc_id])[start:][:length]
                == words(texts[source_id])[source_start:][:length]
            )


def test_paths_split_where_texts_diverge_and_duplicate_remains_one_span(spark):
    docs_df = documents(
        spark,
        [
            make_numbered_words(0, 1000),
            "new " + make_numbered_words(0, 1000),
            make_numbered_words(400, 500),
        ],
    )
    edges_df = substrings._build_edges(substrings._find_repeated_kmers(docs_df, 13))
    paths_df = substrings.compact_paths(edges_df, 13).drop("kmer")
    assert to_sorted_rows(paths_df) == [(0, 0, 412), (0, 400, 100), (0, 488, 512)]
    spans = dict(
        remove_repeated_passages(docs_df).select("doc_id", "removed_spans").collect()
    )
    assert spans == {0: [], 1: [(1, 1000, 0, 0)], 2: [(0, 100, 0, 400)]}


def test_hash_collisions_do_not_remove_unique_text(spark, monkeypatch):
    def truncated_window_hashes(hashes, width):
        windows = window_hashes(hashes, width)
        return Hashes(windows.values >> np.uint64(58) << np.uint64(58), windows.counts)

    monkeypatch.setattr(substrings, "window_hashes", truncated_window_hashes)
    docs_df = documents(
        spark, [make_numbered_words(100 * n, 100 * n + 100) for n in range(10)]
    )
    assert substrings._find_repeated_kmers(docs_df, 13).count() > 800
    assert {row.n_removed for row in remove_repeated_passages(docs_df).collect()} == {0}


def test_skewed_kmer_is_distributed_across_shards(spark):
    occurrences_df = substrings._find_repeated_kmers(
        documents(spark, [make_numbered_words(0, 13)] * 4000), 13
    )
    partition_sizes = [
        count
        for _, count in occurrences_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2100


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    text = make_numbered_words(0, 13)
    rows = [
        (None, text),
        (2**62, text),
        (-5, text),
        (-5, text),
        (7, None),
        (7, make_numbered_words(0, 12)),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, "documents", rows), "kmer start copies n_words"
    )
    deduplicated_df = remove_repeated_passages(docs_df).select(
        "doc_id", "n_words", "n_removed"
    )
    assert_same_rows(deduplicated_df, [(-5, 13, 0), (7, 12, 0), (2**62, 13, 13)])
    assert remove_repeated_passages(documents(spark, [])).collect() == []
