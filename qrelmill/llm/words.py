"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts. Runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text processed at once, which bounds array sizes within a task.
SLICE_BYTES = 4 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Hashes:
    """A flat array of word or window hashes in text order, with the number of hashes per text."""

    values: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each hash within its text."""
        return indices_within_runs(self.counts)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `text` each."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], target_bytes):
            yield batch[start:stop]


def slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterable[tuple[int, int]]:
    """Return (start, stop) row ranges with about `target_bytes` of text each."""
    return split_ranges_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterable[tuple[int, int]]:
    """Return consecutive index ranges whose total weight, excluding the last element, is below `limit`."""
    return pairwise(
        [*run_starts(counts_to_offsets(weights) // limit).tolist(), len(weights)]
    )


def hash_words(texts: pa.Array) -> Hashes:
    """Tokenize texts on ASCII whitespace and hash each word. Null texts are treated as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return Hashes(
        vocab_hashes[encoded.indices.to_numpy()],
        np.bincount(row_indices, minlength=len(texts)),
    )


def window_hashes(word_hashes: Hashes, window_size: int) -> Hashes:
    """Hash each sliding window of `window_size` words within a text. Shorter texts produce no windows."""
    num_windows = max(len(word_hashes.values) - window_size + 1, 0)
    rolling_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += word_hashes.values[offset : offset + num_windows]
    counts = np.maximum(word_hashes.counts - window_size + 1, 0)
    valid_starts = np.repeat(
        counts_to_offsets(word_hashes.counts), counts
    ) + indices_within_runs(counts)
    return Hashes(mix64(rolling_hashes[valid_starts]), counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets (an exclusive prefix sum)."""
    return np.cumsum(counts, dtype=np.int64) - counts


def indices_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(counts_to_offsets(counts), counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
