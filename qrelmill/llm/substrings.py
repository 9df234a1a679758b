"""Cross-document exact substring deduplication using a compacted de Bruijn graph.

Every k-mer (window of k words) shared by two documents is an edge from its first k - 1 words to its last k - 1.
A node is identified by the corpus positions at which the edge passes through it. Two edges are therefore connected
only if every occurrence of one continues into the other; a path ends wherever texts converge or diverge. Joining
the edges on their endpoints compacts them into non-branching paths, and each path's text is hashed at its first
occurrence, its source. Later occurrences are removed only after their words are verified against that digest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.llm.shards import map_shards, choose_shard_bits, get_shard_ids
from qrelmill.llm.tables import (
    deduplicate_by_key,
    read_corpus_table,
    materialize_to_shared_folder,
)
from qrelmill.llm.words import mix64, iter_text_slices, window_hashes, hash_words
from qrelmill.operators.joins import HotKeys

WINDOW_WORDS = 13

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("kmer", np.uint64),
        ("doc_id", np.int64),
        ("start", np.int32),
        ("is_repeated", bool),
    ]
)
_ROWS_PER_BATCH = 200_000

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_RESULT_ARROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("kept_text", pa.binary()),
        ("removed_spans", pa.list_(_SPAN_TYPE)),
    ]
)
_RESULT_SPARK_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text binary, "
    "removed_spans array<struct<start: int, length: int, source_id: bigint, source_start: int>>"
)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return `n_words`, `n_removed`, `kept_text` and `removed_spans` (with their sources) for each `doc_id`.

    A word is removed if it lies in a k-mer that also occurs in a document with a smaller ID. K-mers are matched
    against the original input, and repeats within a single document are kept. Remaining words are joined by single
    spaces; positions are 0-based word offsets. Null text has no words. Rows with a null ID are dropped, and rows
    with the same ID are deduplicated to the maximum text. A 64-bit hash collision between two k-mers may cause a
    missed duplicate, but never an incorrect removal.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), "text"), "doc_id"
    )
    texts = texts.withColumn("text", F.coalesce("text", F.lit("")))
    occurrences = materialize_to_shared_folder(
        _find_repeated_kmers(texts, window_words)
    )
    edges = materialize_to_shared_folder(_build_edges(occurrences))
    paths = materialize_to_shared_folder(
        _with_path_digests(
            materialize_to_shared_folder(compact_paths(edges, window_words)), texts
        )
    )
    candidates = materialize_to_shared_folder(
        HotKeys.from_counts(edges, ["kmer"], "count")
        .join(occurrences, paths, spread_by=["doc_id"])
        .filter(F.col("doc_id") > F.col("source_id"))
        .groupBy("doc_id")
        .agg(
            F.collect_list(
                F.struct("start", "length", "source_id", "source_start", "spelling")
            ).alias("copies")
        )
    )
    deduplicated = texts.join(candidates, "doc_id", "left").mapInArrow(
        _remove_duplicate_spans, _RESULT_SPARK_SCHEMA
    )
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def unrepeated_text_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, the SHA-256 of its kept text, and its removed spans."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
        "removed_spans",
    )


def compact_paths(edges: DataFrame, window_words: int) -> DataFrame:
    """Return the first `kmer`, `source_id`, `source_start` and `length` in words of each non-branching path.

    A path starts at an edge with no predecessor and ends at an edge with no successor. Its edges are consecutive
    in the source document, so each start pairs with the next end in that document, regardless of path length.
    """
    outgoing = edges.select(
        F.col("tail").alias("node"), "kmer", F.col("source").alias("first")
    )
    incoming = edges.select(F.col("head").alias("node"), F.col("source").alias("last"))
    endpoints = (
        outgoing.join(incoming, "node", "full")
        .filter(F.col("first").isNull() | F.col("last").isNull())
        .select(
            "kmer",
            F.coalesce("first", "last").alias("place"),
            F.col("first").isNull().alias("is_last"),
        )
    )
    last_start = F.lead("place.start").over(
        Window.partitionBy("place.doc_id").orderBy("place.start", "is_last")
    )
    return (
        endpoints.withColumn("length", last_start - F.col("place.start") + window_words)
        .filter(~F.col("is_last"))
        .select(
            "kmer",
            F.col("place.doc_id").alias("source_id"),
            F.col("place.start").alias("source_start"),
            "length",
        )
    )


def _find_repeated_kmers(texts: DataFrame, window_words: int) -> DataFrame:
    """Return every occurrence (`kmer`, `doc_id`, `start`) of the k-mers that appear more than once in the corpus."""
    shard_bits = choose_shard_bits(texts)

    def extract_occurrences(
        text_slice: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        kmers = window_hashes(hash_words(text_slice["text"]), window_words)
        order = np.argsort(kmers.values, kind="stable")
        records = np.empty(len(order), _OCCURRENCE_DTYPE)
        records["kmer"], records["start"] = (
            kmers.values[order],
            kmers.positions()[order],
        )
        records["doc_id"] = np.repeat(text_slice["doc_id"].to_numpy(), kmers.counts)[
            order
        ]
        equals_previous, records["is_repeated"] = _duplicate_masks(records["kmer"])
        # Only a k-mer's first occurrence in each slice goes to its shard. The rest are known duplicates and can
        # go to any shard, which avoids skew even when a passage appears in a third of the corpus.
        first_occurrences = records.compress(~equals_previous)
        duplicates = records.compress(equals_previous)
        yield first_occurrences, get_shard_ids(first_occurrences["kmer"], shard_bits)
        yield duplicates, np.sort(
            get_shard_ids(
                mix64(
                    (duplicates["doc_id"] << 31 ^ duplicates["start"]).view(np.uint64)
                ),
                shard_bits,
            )
        )

    def select_repeated(_: int, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(records["kmer"])
        repeated = records.take(
            order[
                _duplicate_masks(records["kmer"][order])[1]
                | records["is_repeated"][order]
            ]
        )
        table = pa.table(
            {
                "kmer": repeated["kmer"].astype(np.int64),
                "doc_id": repeated["doc_id"],
                "start": repeated["start"],
            }
        )
        yield from table.to_batches(_ROWS_PER_BATCH)

    # An occurrence's shard depends on its slice, so a retried task must produce the same slices.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    schema = "kmer bigint, doc_id bigint, start int"
    return map_shards(
        sorted_texts,
        shard_bits,
        _OCCURRENCE_DTYPE,
        extract_occurrences,
        select_repeated,
        schema,
    )


def _duplicate_masks(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: values equal to the previous value, and values equal to either adjacent value."""
    equals_previous = np.zeros(len(sorted_values), bool)
    equals_previous[1:] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous, equals_previous | np.roll(equals_previous, -1)


def _build_edges(occurrences: DataFrame) -> DataFrame:
    """Build one edge per k-mer shared across documents, with its `count`, `source`, and `tail` and `head` node IDs."""
    edges = occurrences.groupBy("kmer").agg(
        F.count("*").alias("count"),
        F.min(F.struct("doc_id", "start")).alias("source"),
        F.max("doc_id").alias("last_id"),
        F.bit_xor(F.xxhash64("doc_id", "start")).alias("tail"),
        F.bit_xor(F.xxhash64("doc_id", F.col("start") + 1)).alias("head"),
    )
    return edges.filter(F.col("last_id") > F.col("source.doc_id")).drop("last_id")


def _with_path_digests(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `spelling`, a digest of each path's words. Paths per source document are bounded by its word count."""

    @F.arrow_udf("array<binary>")
    def compute_digests(
        source_texts: pa.Array, starts: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        def hash_doc_paths(
            text: pa.Scalar, path_starts: pa.Scalar, path_lengths: pa.Scalar
        ) -> list[bytes]:
            words = _split_words(text)
            spans = zip(path_starts.values.to_numpy(), path_lengths.values.to_numpy())
            return [_hash_span(words, start, length) for start, length in spans]

        return pa.array(
            map(hash_doc_paths, source_texts, starts, lengths),
            pa.list_(pa.binary()),
            size=len(source_texts),
        )

    paths_by_source = paths.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_list(F.struct("*")).alias("path")
    )
    return (
        texts.join(paths_by_source, "doc_id")
        .select(
            "path",
            compute_digests("text", "path.source_start", "path.length").alias(
                "spelling"
            ),
        )
        .select(F.inline(F.arrays_zip("path", "spelling")))
        .select("path.*", "spelling")
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for text_slice in iter_text_slices(batches):
        results = []
        for text, candidates in zip(text_slice["text"], text_slice["copies"]):
            words = _split_words(text)
            spans = (
                _verify_and_merge_spans(words, candidates.values)
                if candidates.is_valid
                else []
            )
            kept_words, cursor = [], 0
            for start, length, *_ in spans:
                kept_words += words[cursor:start]
                cursor = max(cursor, start + length)
            kept_words += words[cursor:]
            results.append(
                (len(words), len(words) - len(kept_words), b" ".join(kept_words), spans)
            )
        yield pa.record_batch(
            [text_slice["doc_id"], *map(list, zip(*results))],
            schema=_RESULT_ARROW_SCHEMA,
        )


def _verify_and_merge_spans(
    words: list[bytes], candidates: pa.StructArray
) -> list[tuple[int, int, int, int]]:
    """Return the sorted candidate spans that match their path digest, merging those contiguous in the same source."""
    spans = []
    fields = (
        field.to_numpy(zero_copy_only=False).tolist() for field in candidates.flatten()
    )
    for start, length, source_id, source_start, digest in sorted(zip(*fields)):
        if _hash_span(words, start, length) != digest:
            continue
        if spans:
            prev_start, prev_length, prev_source_id, prev_source_start = spans[-1]
            offset = start - prev_start
            if offset <= prev_length and (source_id, source_start - offset) == (
                prev_source_id,
                prev_source_start,
            ):
                spans[-1] = (prev_start, offset + length, source_id, prev_source_start)
                continue
        spans.append((start, length, source_id, source_start))
    return spans


def _split_words(text: pa.Scalar) -> list[bytes]:
    return text.as_buffer().to_pybytes().split()


def _hash_span(words: list[bytes], start: int, length: int) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words[start : start + length]))
