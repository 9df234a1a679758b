"""A lookup table from 64-bit hashes to numeric rows, stored as one file of sorted arrays per shard.

Workers memory-map the files, so pages are loaded on demand and shared between workers on the same machine.
The leading bits of a hash are not stored: they identify its shard, and then a small bucket within that shard.
Rows are dictionary-encoded: each distinct row is stored once and referenced by index.
"""

from glob import escape, glob
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.llm.shards import get_shard_ids
from qrelmill.llm.words import run_starts
from qrelmill.sources.files import qualify_path

# A bucket has 4 to 8 entries on average. With 32-bit remainders, the false positive rate is about two per
# billion lookups.
_ENTRIES_PER_BUCKET = 8


def pack_shard(
    hashes: np.ndarray, rows: np.ndarray, shard_bits: int, whole_hashes: bool
) -> pa.Buffer:
    """Serialize one shard's hashes and their rows of doubles. Hashes must be distinct and sorted ascending."""
    bucket_bits = max((len(hashes) // _ENTRIES_PER_BUCKET).bit_length(), 1)
    buckets, remainders = _split_hashes(
        hashes,
        shard_bits,
        bucket_bits,
        np.dtype(np.uint64 if whole_hashes else np.uint32),
    )
    row_bytes = pa.py_buffer(np.ascontiguousarray(rows, np.float64))
    encoded = pa.Array.from_buffers(
        pa.binary(8 * rows.shape[1]), len(rows), [None, row_bytes]
    ).dictionary_encode()
    arrays = {
        "bucket_starts": np.searchsorted(
            buckets, np.arange((1 << bucket_bits) + 1)
        ).astype(np.uint32),
        "remainders": remainders,
        "row_numbers": encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        ),
        "rows": np.frombuffer(
            encoded.dictionary.buffers()[1],
            np.float64,
            len(encoded.dictionary) * rows.shape[1],
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def write_shards(shards_df: DataFrame, folder: str) -> None:
    """Write each `shard`'s `content` to a separate file.

    The text writer passes bytes through unchanged and commits each file exactly once, even if its task is retried.
    """
    files_df = shards_df.select("shard", F.col("content").cast("string"))
    files_df.write.partitionBy("shard").text(folder, compression="none")


def open_table(
    spark: SparkSession, folder: str, shard_bits: int, width: int
) -> "MappedTable":
    """Open the table stored in `folder` for use in tasks.

    A folder on a mounted file system is memory-mapped in place. Otherwise, Spark copies it to each executor.
    """
    uri = urlsplit(qualify_path(spark, folder))
    if uri.scheme != "file":
        spark.sparkContext.addFile(uri.geturl(), recursive=True)
    return MappedTable(unquote(uri.path), uri.scheme == "file", shard_bits, width)


class MappedTable:
    """A hash lookup table for use in tasks. Each shard file is memory-mapped lazily on first access."""

    def __init__(self, path: str, is_mounted: bool, shard_bits: int, width: int):
        self._path, self._is_mounted = path, is_mounted
        self._shard_bits = shard_bits
        self._width = width
        self._mapped = {}

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return one array per column, holding the value for each hash, or 0 if the hash is not found."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        shard_ids = get_shard_ids(unique_hashes, self._shard_bits)
        values = np.zeros((len(unique_hashes), self._width))
        starts = run_starts(shard_ids).tolist()
        for start, stop in zip(starts, [*starts[1:], len(unique_hashes)]):
            if arrays := self._arrays_of(int(shard_ids[start])):
                values[start:stop] = self._search(unique_hashes[start:stop], *arrays)
        return np.ascontiguousarray(values.T).take(inverse, axis=1)

    def _search(
        self, hashes, bucket_starts, remainders, row_numbers, rows
    ) -> np.ndarray:
        """Look up each hash in its bucket with a vectorized binary search."""
        buckets, targets = _split_hashes(
            hashes,
            self._shard_bits,
            (len(bucket_starts) - 2).bit_length(),
            remainders.dtype,
        )
        pos = bucket_starts[buckets].astype(np.int64)
        end = bucket_starts[buckets + 1].astype(np.int64)
        for power in reversed(range(int((end - pos).max()).bit_length())):
            next_pos = pos + (1 << power)
            pos = np.where(
                (next_pos < end) & (remainders.take(next_pos, mode="clip") <= targets),
                next_pos,
                pos,
            )
        is_present = (pos < end) & (remainders.take(pos, mode="clip") == targets)
        return (
            rows.reshape(-1, self._width).take(
                row_numbers.take(pos, mode="clip"), axis=0
            )
            * is_present[:, None]
        )

    def _arrays_of(self, shard_id: int) -> list[np.ndarray]:
        if shard_id not in self._mapped:
            folder = (
                self._path
                if self._is_mounted
                else SparkFiles.get(self._path.rpartition("/")[2])
            )
            self._mapped[shard_id] = []
            for path in glob(f"{escape(folder)}/shard={shard_id}/part-*"):
                with pa.memory_map(path) as file:
                    batch = pa.ipc.open_stream(file).read_next_batch()
                self._mapped[shard_id] = [
                    column.values.to_numpy() for column in batch.columns
                ]
            if not self._mapped[shard_id] and not glob(escape(folder)):
                raise FileNotFoundError(f"this worker cannot see {folder}")
        return self._mapped[shard_id]


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    within_shard = hashes << np.uint64(shard_bits)
    remainders = (within_shard << np.uint64(bucket_bits)) >> np.uint64(
        64 - 8 * remainder_dtype.itemsize
    )
    return (within_shard >> np.uint64(64 - bucket_bits)).astype(
        np.int64
    ), remainders.astype(remainder_dtype)
