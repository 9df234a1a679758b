"""Shared input readers and start/restart logic for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from qrelmill.schemas import INPUT_SCHEMAS
from qrelmill.sources import files
from qrelmill.sources.inputs import CATALOG_PREFIX, read_table, resolve_source
from qrelmill.workspace import checkpoint, make_temp_path

_MIN_ROWS_PER_FILE = 8000


def read_file_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream from a catalog table or a Parquet directory."""
    reader = spark.readStream.options(
        **{"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    if source.startswith(CATALOG_PREFIX):
        return reader.table(source.removeprefix(CATALOG_PREFIX))
    return reader.schema(INPUT_SCHEMAS[table]).parquet(source)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of at least `min_batches` micro-batches, given enough rows.

    A micro-batch consists of whole files, so a table with enough files is streamed in place.
    Otherwise it is first rewritten into more files.
    """
    source = resolve_source(data_dir, table)
    df = read_table(spark, data_dir, table)
    file_count = len(df.inputFiles())
    if file_count < min_batches:
        source = make_temp_path(spark, f"{table}-replay")
        file_count = _write_replay_files(df, source, min_batches)
    return read_file_stream(
        spark, source, table, files_per_batch=max(1, file_count // min_batches)
    )


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct `day` values to the driver, which is safe given their low cardinality."""
    return df.agg(F.collect_set("day")).first()[0]


def _write_replay_files(df: DataFrame, folder: str, min_batches: int) -> int:
    """Write enough files to parallelize every batch and return the file count. Modification times follow row order."""
    spark = df.sparkSession
    row_count = max(df.count(), 1)
    num_partitions = min_batches * max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            row_count // min_batches // _MIN_ROWS_PER_FILE,
        ),
    )
    partition_id = (F.col("_metadata.row_index") * num_partitions / row_count).cast(
        "int"
    )
    df.withColumn("_part", partition_id).repartitionById(num_partitions, "_part").drop(
        "_part"
    ).write.parquet(folder)
    paths = [
        f"{folder}/{name}"
        for name in files.list_names(spark, folder)
        if name.endswith(".parquet")
    ]
    files.set_increasing_mtimes(spark, paths)
    return len(paths)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint under one folder.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are keyed by
    that ID, so a restart neither loses nor duplicates rows. Jobs do not depend on arrival order or
    use a watermark to drop late rows.
    """

    # Name of the input table the job consumes.
    table: str

    # True if `store` always consumes the whole batch, normally only once, so the batch needs no checkpoint.
    reads_batch_once = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or with `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream).writeStream.outputMode("update").trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @classmethod
    def replay(cls, spark: SparkSession, data_dir: str, **job_kwargs) -> DataFrame:
        """Run the job over its entire input table in `data_dir`, writing to a temporary folder."""
        job = cls(spark, make_temp_path(spark, cls.__name__), **job_kwargs)
        return job.catch_up(replay_table(spark, data_dir, cls.table))

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark commits streaming state only as a batch is consumed, so read it in full and only once.
        self.store(batch if self.reads_batch_once else checkpoint(batch), batch_id)
