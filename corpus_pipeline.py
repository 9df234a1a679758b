"""Turn raw documents into training tokens: filter, deduplicate, pseudonymize, mix and encode.

Each stage takes a session, the previous stage's output, and the data directory. All but the last return
exactly the columns of `documents`. All columns are nullable, and empty input produces empty output.
Run this file with `spark-submit`, passing a data directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.llm.bpe import DECODED_VIEWS, encode
from qrelmill.llm.mixing import mix
from qrelmill.llm.near_duplicates import drop_near_duplicates
from qrelmill.llm.pseudonyms import SECRET_CONF_KEY, pseudonymize, get_session_key
from qrelmill.llm.quality import check_rules, apply_host_verdicts
from qrelmill.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    materialize_to_shared_folder,
)
from qrelmill.session import build_session

# Workers process a few megabytes of text at a time. Larger batches only use more memory, in both the JVM and Python.
_SMALL_ARROW_BATCH_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or have a rejected source. Null and empty texts fail as too short."""
    return (
        apply_host_verdicts(check_rules(docs.select(*DOCUMENT_COLUMNS)))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates, choosing the smallest id. Drop rows with a null id."""
    spark.conf.set(*_SMALL_ARROW_BATCH_CONF)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text`, keeping all rows. Recompute `n_chars` where the text changes."""
    pseudonymized = pseudonymize(docs.select(*DOCUMENT_COLUMNS), get_session_key(spark))
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymized.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 3 times for the source mix, then shuffle. Drop rows with no words or a null id."""
    return mix(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and their decoded text. A null text produces no tokens."""
    spark.conf.set(*_SMALL_ARROW_BATCH_CONF)
    tokens = encode(
        docs.select("doc_id", "lang", "source", "text"), views=DECODED_VIEWS
    )
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return tokens.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decoded_text"
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("minhash_near_dedup", keep_originals),
    ("pii_pseudonyms", replace_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_to_shared_folder(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line and write the tokens to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    if not spark.conf.get(SECRET_CONF_KEY, None):
        parser.error(f"set {SECRET_CONF_KEY} to the key for pseudonyms")
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
