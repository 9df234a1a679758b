"""Byte-pair encoding and decoding, with long texts split into a binary tree for parallel encoding.

A long text is recursively split at its midpoint, regardless of token boundaries, until the leaves are short enough.
The leaves are encoded in parallel and merged bottom-up. Each merge re-encodes a window around the split
boundary, doubling that window until its tokens match those on both sides. A short text is a single
leaf and is encoded without a shuffle.
"""

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qrelmill.llm.tables import read_corpus_table, materialize_to_shared_folder
from qrelmill.operators.joins import skew_join
from qrelmill.workspace import get_shuffle_partitions

DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEAF_CHARS = 65_536

# Characters on each side of a split boundary in the initial window. Longer than any special token.
_INITIAL_RADIUS = 64
# One matching token proves that the BPE merges agree. A few more also cover the split pattern's lookahead.
_MIN_MATCHING_TOKENS = 8

_TOKENS_PER_BATCH = 250_000
_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 64

# Matches a run of characters other than Unicode whitespace, together with its leading whitespace.
_CHUNK_PATTERN = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_PROBE_TEXT = (
    'It\'s of the  1984 plan.\n\n\tIn the U.S., "naïve" ones say:\r\n  a + b ;\nend '
)
# A trailing comma or period after one of these letters is encoded as a separate chunk.
_LETTERS = frozenset(ascii_letters)

# A text and its token ids.
Encoded = tuple[str, np.ndarray]


class CachingTokenizer(dict):
    """A tokenizer that caches the token ids of whitespace-delimited chunks, which recur frequently.

    Falls back to encoding whole texts if a probe shows that tokens can span chunk boundaries.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = None
        self._takes_chunks = self._chunk_by_chunk(_PROBE_TEXT) == self._at_once(
            _PROBE_TEXT
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        return np.frombuffer(
            self._chunk_by_chunk(text) if self._takes_chunks else self._at_once(text),
            np.int32,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping out-of-vocabulary ids."""
        if self._spellings is None:
            tokens = map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
            self._spellings = np.array(list(tokens), object)
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        if self._tokenizer.decoder is None:
            return " ".join(filter(None, self._spellings[valid_ids].tolist()))
        return self._tokenizer.decode(valid_ids.tolist(), skip_special_tokens=False)

    def __missing__(self, chunk: str) -> bytes:
        has_trailing_punctuation = chunk[-1] in ".," and chunk[-2:-1] in _LETTERS
        ids = (
            self[chunk[:-1]] + self[chunk[-1]]
            if has_trailing_punctuation
            else self._at_once(chunk)
        )
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = ids
        return ids

    def _at_once(self, text: str) -> bytes:
        return array(
            "i", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _chunk_by_chunk(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _CHUNK_PATTERN.findall(text)))


# Derived string columns: maps each column name to a function of the row's token ids.
Views = Mapping[str, Callable[[CachingTokenizer, np.ndarray], str]]
DECODED_VIEWS: Views = {"decoded_text": CachingTokenizer.decode}


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    leaf_chars: int = LEAF_CHARS,
    views: Views | None = None,
) -> DataFrame:
    """Add `token_ids`, matching the tokenizers library's encoding of the full `text` with no special tokens added.

    The ids do not depend on `leaf_chars`. A null or empty text produces an empty list. All rows are preserved,
    including duplicates, and only `text` is inspected. Any `views`, such as `DECODED_VIEWS`, are computed in the same
    UDF as the ids, which avoids the memory cost of a second Python worker. The tokenizer file is only needed on the
    driver; it defaults to `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    tokenizer_bc = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    views = dict(views or {})

    @F.arrow_udf("array<string>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (split_into_leaves(text.as_py(), leaf_chars) for text in texts),
            pa.list_(pa.string()),
            size=len(texts),
        )

    rows = docs.drop("token_ids", *views).select(F.struct("*").alias("row"))
    is_long = F.coalesce(F.length("row.text") > leaf_chars, F.lit(False))
    long_rows = materialize_to_shared_folder(
        rows.filter(is_long).withColumn("tree", F.sha2("row.text", 256))
    )
    leaves = materialize_to_shared_folder(
        long_rows.select(
            "tree", F.posexplode(split_texts("row.text")).alias("place", "text")
        ).distinct()
    )
    encoded_trees = materialize_to_shared_folder(
        leaves.repartition(get_shuffle_partitions(docs.sparkSession), "tree", "place")
        .withColumn(
            "ids", _make_tokens_udf(tokenizer_bc, _encode_leaf, {})("text")["token_ids"]
        )
        .groupBy("tree")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "ids"))).alias(
                "leaves"
            )
        )
        .select(
            "tree",
            _make_tokens_udf(tokenizer_bc, _merge_leaf_ids, views)("leaves").alias(
                "tokens"
            ),
        )
    )
    return (
        rows.filter(~is_long)
        .withColumn(
            "tokens", _make_tokens_udf(tokenizer_bc, _encode_leaf, views)("row.text")
        )
        .union(
            skew_join(long_rows, encoded_trees, ["tree"], spread_by=[]).select(
                "row", "tokens"
            )
        )
        .select("row.*", "tokens.*")
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `decoded_text`, matching the tokenizers library's decoding of `token_ids` with special tokens included.

    A null or empty list produces an empty string. Null and out-of-vocabulary ids are skipped.
    """
    tokens_udf = _make_tokens_udf(
        _broadcast_tokenizer(encoded.sparkSession, tokenizer_file),
        _ids_to_numpy,
        DECODED_VIEWS,
    )
    return encoded.withColumn("decoded_text", tokens_udf("token_ids")["decoded_text"])


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    views = {
        "ids_sha256": lambda _, ids: hashlib.sha256(ids.astype("<u4")).hexdigest(),
        **DECODED_VIEWS,
    }
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode(docs, tokenizer_file, views=views).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Repeatedly bisect a text into leaves of at most `leaf_chars` characters, returned in order."""
    leaves = [text]
    while len(leaves[-1]) > leaf_chars:
        leaves = [
            half
            for leaf in leaves
            for half in (leaf[: len(leaf) // 2], leaf[len(leaf) // 2 :])
        ]
    return leaves


def merge_encoded_leaves(
    encoder: Callable[[str], np.ndarray], leaves: Sequence[Encoded]
) -> Encoded:
    """Recursively merge encoded leaves into the full text and its token ids."""
    if len(leaves) == 1:
        return leaves[0]
    left, left_ids = merge_encoded_leaves(encoder, leaves[: len(leaves) // 2])
    right, right_ids = merge_encoded_leaves(encoder, leaves[len(leaves) // 2 :])
    radius = _INITIAL_RADIUS
    while True:
        suffix, prefix = left[-radius:], right[:radius]
        window_ids = encoder(suffix + prefix)
        left_splice = _find_splice_offsets(
            left_ids, encoder(suffix), window_ids, is_whole=len(suffix) == len(left)
        )
        right_splice = _find_splice_offsets(
            right_ids[::-1],
            encoder(prefix)[::-1],
            window_ids[::-1],
            is_whole=len(prefix) == len(right),
        )
        if left_splice and right_splice:
            (left_replaced, skip_first), (right_replaced, skip_last) = (
                left_splice,
                right_splice,
            )
            parts = (
                left_ids[: len(left_ids) - left_replaced],
                window_ids[skip_first : len(window_ids) - skip_last],
                right_ids[right_replaced:],
            )
            return left + right, np.concatenate(parts)
        radius *= 2


def _find_splice_offsets(
    side_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
    is_whole: bool,
) -> tuple[int, int] | None:
    """Return how many tokens to drop from the end of a side and the start of the window, or None if they do not align.

    `overlap_ids` encodes only the window's characters on this side. It ends where the side ends and starts where
    the window starts, so the tokens it shares with both have the same text position in all three encodings.
    """
    n_replaced = _common_prefix_length(side_ids[::-1], overlap_ids[::-1])
    n_skipped = len(overlap_ids) - n_replaced
    if (
        is_whole
        or _common_prefix_length(overlap_ids, window_ids)
        >= n_skipped + _MIN_MATCHING_TOKENS
    ):
        return n_replaced, n_skipped
    return None


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _encode_leaf(codec: CachingTokenizer, text: pa.Scalar) -> np.ndarray:
    return codec.encode(text.as_py() or "")


def _merge_leaf_ids(codec: CachingTokenizer, tree: pa.Scalar) -> np.ndarray:
    return merge_encoded_leaves(
        codec.encode,
        [(leaf["text"].as_py(), leaf["ids"].values.to_numpy()) for leaf in tree.values],
    )[1]


def _ids_to_numpy(_: CachingTokenizer, ids: pa.Scalar) -> np.ndarray:
    return (
        ids.values.drop_null().to_numpy().astype(np.int32)
        if ids.is_valid
        else np.zeros(0, np.int32)
    )


def _make_tokens_udf(
    tokenizer_bc: Broadcast,
    get_ids: Callable[[CachingTokenizer, pa.Scalar], np.ndarray],
    views: Views,
) -> Callable:
    """Build an Arrow UDF that applies `get_ids` to each value and returns a struct of `token_ids` and the `views`."""

    def to_struct_array(codec: CachingTokenizer, rows: list[np.ndarray]) -> pa.Array:
        id_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
        )
        view_arrays = [
            pa.array([view(codec, ids) for ids in rows], pa.string())
            for view in views.values()
        ]
        return pa.StructArray.from_arrays(
            [id_lists, *view_arrays], ["token_ids", *views]
        )

    @F.arrow_udf(
        ", ".join(["token_ids array<int>", *(f"`{name}` string" for name in views)])
    )
    def tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = CachingTokenizer(tokenizer_bc.value)
        for batch in batches:
            rows, buffered_tokens = [], 0
            for count, value in enumerate(batch, start=1):
                rows.append(get_ids(codec, value))
                buffered_tokens += len(rows[-1])
                if buffered_tokens >= _TOKENS_PER_BATCH or count == len(batch):
                    yield to_struct_array(codec, rows)
                    rows, buffered_tokens = [], 0

    return tokens_udf


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    """Broadcast the tokenizer JSON. Its size depends on the vocabulary, not on the corpus."""
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
