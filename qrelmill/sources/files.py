"""File utilities for any Hadoop-compatible file system, and Parquet output helpers."""

import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qrelmill.schemas import JUDGMENT_COLUMNS

# Marker file that Spark writes to a directory after all of its data is committed.
SUCCESS_MARKER = "_SUCCESS"

# Subdirectory for reports about an output. Spark's readers ignore it.
REPORTS_DIR = "_reports"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including the scheme even for the default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times so that a streaming file source reads the files in the given order."""
    for mtime_ms, path in enumerate(
        paths, start=time.time_ns() // 1_000_000 - len(paths)
    ):
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def check_replaceable(spark: SparkSession, folder: str, file_format: str) -> None:
    """Raise if `folder` contains anything but previous `file_format` output, so a mistyped path cannot lose data."""
    if not isinstance(folder, str) or not folder.strip():
        raise ValueError(f"an output folder must be a path, not {folder!r}")
    output_pattern = re.compile(
        rf"\.?(part-.*\.{file_format}|{SUCCESS_MARKER}|{REPORTS_DIR}|_temporary|__magic.*)(\.crc)?"
    )
    unexpected_names = [
        name for name in list_names(spark, folder) if not output_pattern.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} holds {unexpected_names[0]!r}, which is not output of an earlier run"
        )


def check_not_exists(spark: SparkSession, folder: str) -> None:
    """Raise FileExistsError if the output directory already exists."""
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")


@contextmanager
def published_at_once(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden sibling staging directory and rename it to `folder` on success. `folder` must not exist."""
    check_not_exists(spark, folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    staging_dir = f"{fs.makeQualified(hadoop_path).getParent().toString()}/_{hadoop_path.getName()}-{uuid.uuid4().hex}"
    yield staging_dir
    check_not_exists(spark, folder)
    if not fs.rename(_get_fs_and_path(spark, staging_dir)[1], hadoop_path):
        raise OSError(f"could not rename {staging_dir} to {folder}")


def replace(
    df: DataFrame, folder: str, file_format: str = "parquet", **options
) -> None:
    """Overwrite previous output in `folder` and write a success marker on completion."""
    check_replaceable(df.sparkSession, folder, file_format)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(folder, file_format, "overwrite", **options)


def quarantine_rows(rejected_rows: DataFrame, folder: str) -> None:
    """Write rejected rows to a Parquet directory as a new `run` partition named by the current UTC timestamp."""
    rejected_rows.write.parquet(f"{folder}/run={datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")


def read_folders(
    spark: SparkSession, schema: str, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read zero or more Parquet directories, returning columns in schema order."""
    struct_type = StructType.fromDDL(schema)
    if not folders:
        return (
            spark.range(1)
            .select(F.inline(F.array(F.lit(None).cast(struct_type))))
            .limit(0)
        )
    return (
        spark.read.schema(struct_type)
        .options(**options)
        .parquet(*folders)
        .select(*struct_type.names)
    )


def write_judgments_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    """Write judgments as unpartitioned Parquet, with the columns and column order the evaluation tool expects."""
    df.select("id", *JUDGMENT_COLUMNS).write.mode(mode).parquet(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
