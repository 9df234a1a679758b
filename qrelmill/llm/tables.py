"""Helpers for reading and deduplicating corpus tables, and for materializing corpus-sized intermediate tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.sources.inputs import CATALOG_PREFIX, resolve_source, repartition_if_small
from qrelmill.workspace import materialize, enable_shuffle_cleanup

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `pages` or `embeddings` from `data_dir`, repartitioning small inputs to use all cores."""
    source = resolve_source(data_dir, table)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(source.removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.schema(SCHEMAS[table]).parquet(source)
    return repartition_if_small(df, df.columns[0])


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key` and keep the maximum row per key, comparing the orderable columns.

    Keys are usually unique, so uniqueness is checked on the key column first to avoid shuffling wide rows.
    """
    non_null_rows = df.filter(F.col(key).isNotNull())
    if not non_null_rows.groupBy(key).count().filter(F.col("count") > 1).count():
        return non_null_rows
    orderable_cols = [
        F.col("row")[name]
        for name, dtype in df.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    grouped = non_null_rows.select(F.struct("*").alias("row")).groupBy(
        F.col("row")[key]
    )
    return grouped.agg(
        F.max_by("row", F.struct(*orderable_cols)).alias("greatest")
    ).select("greatest.*")


def materialize_to_shared_folder(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared folder, and clean up its shuffle files to free disk space."""
    with enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)
