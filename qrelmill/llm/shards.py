"""Hash-partitions small per-word records into shards, shuffling them as compressed blocks.

As individual rows, these records would take several times the corpus size on disk. A block of records sorted by
hash takes about 7 bytes per hash, with little overhead for the other fields.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrelmill.llm.words import run_starts, iter_text_slices

# A task holds all of a shard's records in memory, so each shard covers at most this much text.
TEXT_BYTES_PER_SHARD = 16 * 1024 * 1024
# Splitting a slice across too many partitions would produce tiny blocks. Each shuffle therefore resolves at most
# this many bits of the shard ID, which is enough for 64 GB of text. A second shuffle extends that to 256 TB.
HOP_BITS = 12

_BLOCK_SCHEMA = "task int, n_records int, fields array<binary>"


def choose_shard_bits(docs: DataFrame) -> int:
    """Choose how many leading hash bits form the shard ID, based on total `text` size and default parallelism."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        ceil(text_bytes / TEXT_BYTES_PER_SHARD),
        docs.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    return (n_shards - 1).bit_length()


def get_shard_ids(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    """Return the shard ID of each hash. Sorted hashes produce sorted shard IDs."""
    return hashes >> np.uint64(64 - shard_bits)


def map_shards(
    rows: DataFrame,
    shard_bits: int,
    record_dtype: np.dtype,
    extract_records: Callable[
        [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]
    ],
    process_shard: Callable[[int, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Convert text slices to records, then call `process_shard` with each shard's ID and records, one task per shard.

    `extract_records` yields pairs of a structured array and its records' target shard IDs, in ascending shard order.
    """

    def emit_blocks(
        batches: Iterator[pa.RecordBatch], open_bits: int
    ) -> Iterator[pa.RecordBatch]:
        for slice_index, text_slice in enumerate(iter_text_slices(batches)):
            salt = hash((TaskContext.get().partitionId(), slice_index))
            yield from (
                _serialize_blocks(records, shard_ids, salt, open_bits)
                for records, shard_ids in extract_records(text_slice)
            )

    def forward_blocks(
        batches: Iterator[pa.RecordBatch], open_bits: int
    ) -> Iterator[pa.RecordBatch]:
        for partition_id, records in _deserialize_blocks(
            batches, np.dtype([*record_dtype.descr, ("shard", np.int32)])
        ):
            sorted_records = records[np.argsort(records["shard"], kind="stable")]
            yield _serialize_blocks(
                sorted_records[list(record_dtype.names)],
                sorted_records["shard"],
                partition_id,
                open_bits,
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, records in _deserialize_blocks(batches, record_dtype):
            yield from process_shard(shard_id, records)

    if shard_bits > HOP_BITS:
        # With multiple shuffles, routing depends on a record's slice, so a retried task must produce the same slices.
        rows = rows.sortWithinPartitions(*rows.columns)
    for resolved_bits in range(0, shard_bits, HOP_BITS):
        route_blocks = partial(
            forward_blocks if resolved_bits else emit_blocks,
            open_bits=max(shard_bits - resolved_bits - HOP_BITS, 0),
        )
        rows = rows.mapInArrow(route_blocks, _BLOCK_SCHEMA).repartitionById(
            1 << shard_bits, "task"
        )
    return rows.mapInArrow(process_partition, schema)


def _serialize_blocks(
    records: np.ndarray, shard_ids: np.ndarray, salt: int, open_bits: int
) -> pa.RecordBatch:
    """Serialize one block per target partition, whose ID is the shard ID with its low `open_bits` taken from `salt`."""
    shard_ids = shard_ids.astype(np.int32)
    partition_ids = (shard_ids >> open_bits << open_bits) | salt % (1 << open_bits)
    starts = run_starts(partition_ids)
    columns = [records[name] for name in records.dtype.names] + [shard_ids] * bool(
        open_bits
    )
    blocks = list(zip(*(np.split(column, starts)[1:] for column in columns)))
    return pa.record_batch(
        {
            "task": partition_ids[starts],
            "n_records": pa.array([len(block[0]) for block in blocks], pa.int32()),
            "fields": pa.array(
                [list(map(_compress_array, block)) for block in blocks],
                pa.list_(pa.binary()),
            ),
        }
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], record_dtype: np.dtype
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield this partition's ID and all of its records, or nothing if it is empty."""
    partition_id, content = None, bytearray()
    for batch in batches:
        for partition_id, n_records, fields in zip(*batch.columns):
            block = np.empty(n_records.as_py(), record_dtype)
            for name, field in zip(record_dtype.names, fields.values):
                block[name] = _decompress_array(field.as_buffer(), like=block[name])
            content += block.view(np.uint8).data
    if content:
        yield partition_id.as_py(), np.frombuffer(content, record_dtype)


def _compress_array(values: np.ndarray) -> bytes:
    """Compress with zstd, byte-shuffling integers (high bytes vary little) but not floats (whole values repeat)."""
    record_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)
    return pa.compress(
        record_bytes.tobytes(_get_byte_layout(values)), "zstd", asbytes=True
    )


def _decompress_array(content: pa.Buffer, like: np.ndarray) -> np.ndarray:
    flat_bytes = np.frombuffer(pa.decompress(content, like.nbytes, "zstd"), np.uint8)
    record_bytes = flat_bytes.reshape(len(like), -1, order=_get_byte_layout(like))
    return record_bytes.ravel().view(like.dtype).reshape(like.shape)


def _get_byte_layout(values: np.ndarray) -> str:
    return "C" if values.dtype.kind == "f" else "F"
