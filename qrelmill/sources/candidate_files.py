"""Read and write the CSV files that pass candidates from the collection step to the load step.

The dialect is RFC 4180: a header row, embedded quotes doubled, and backslashes and leading or trailing spaces
preserved. Nulls and empty strings are both written as an empty field, which is read back as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qrelmill.operators.graphs import follow_pointers
from qrelmill.operators.joins import HotKeys
from qrelmill.operators.ordering import with_previous_row
from qrelmill.operators.records import FILE_ORDER, GOOD, validate_records
from qrelmill.schemas import CANDIDATE_COLUMNS, CANDIDATE_SCHEMA
from qrelmill.sources import files
from qrelmill.workspace import materialize, materialize_counted

# Keep files small: fields may contain line breaks, so Spark's CSV reader cannot split a file across tasks.
ROWS_PER_FILE = 1_000_000

_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"'}
_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}
_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True}

# Patterns for a line that ends inside a quoted field, and for a line that starts inside one and closes it.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_OPENS_FIELD = rf'\A(?:(?:"{_QUOTED_TEXT}"|[^",]*+),){{1,3}}+"{_QUOTED_TEXT}\z'
_CLOSES_FIELD = rf'\A{_QUOTED_TEXT}",'


def write_candidates_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV files, overwriting previous output. Row order is preserved in file name order.

    Use `single_file` only to export a small sample to other tools, since a single task then writes all rows.
    """
    candidates = df.select(*CANDIDATE_COLUMNS)
    if single_file:
        files.replace(candidates.coalesce(1), path, "csv", **_WRITE_OPTIONS)
    else:
        files.replace(
            candidates, path, "csv", **_WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )


def read_candidates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed candidate files with an explicit schema, so values like '007' and 'nan' remain strings."""
    return (
        spark.read.schema(CANDIDATE_SCHEMA)
        .options(**_READ_OPTIONS, mode="FAILFAST")
        .csv(path)
    )


def read_validated_records(spark: SparkSession, path: str) -> DataFrame:
    """Read candidate files that may contain malformed records, and check each record with `validate_records`.

    A record's ID is the 1-based number of its first line. Lines are merged into a multiline record only if the
    result is valid. Otherwise the first line is rejected and parsing resumes at the next, so an unclosed quote
    invalidates only its own line. Files are read in splits, so they can be of any size.
    """
    lines, unbalanced_count = _read_numbered_lines(spark, path)
    if unbalanced_count:
        spans = _find_valid_multiline_records(lines, unbalanced_count)
        merged_lines = spans.select(
            "file_name",
            F.explode(F.sequence("record_id", "last_line")).alias("record_id"),
        )
        lines = lines.join(merged_lines, list(FILE_ORDER), "left_anti").unionByName(
            spans.drop("last_line")
        )
    return validate_records(_strip_trailing_cr(lines))


def _has_unbalanced_quotes() -> Column:
    return F.regexp_count("csv_text", F.lit('"')) % 2 == 1


def _strip_trailing_cr(records: DataFrame) -> DataFrame:
    return records.withColumn("csv_text", F.regexp_replace("csv_text", r"\r\z", ""))


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return one numbered record per line, and the count of lines with unbalanced quotes."""
    raw_lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("csv_text"),
    )
    lines, unbalanced_count = materialize_counted(raw_lines, _has_unbalanced_quotes())
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = materialize(
        lines.groupBy("file_name", "split").agg(
            (running_count - F.max("row")).alias("shift")
        )
    )
    numbered_lines = lines.join(offsets, ["file_name", "split"]).withColumn(
        "record_id", F.col("row") + F.col("shift")
    )
    return numbered_lines.select(*FILE_ORDER, "csv_text"), unbalanced_count


def _find_valid_multiline_records(lines: DataFrame, unbalanced_count: int) -> DataFrame:
    """Return the valid multiline records with their `last_line`.

    Each record spans from one line with unbalanced quotes to the next such line.
    """
    text = F.col("csv_text")
    unbalanced_lines = lines.filter(_has_unbalanced_quotes()).select(
        *FILE_ORDER,
        text.rlike(_OPENS_FIELD).alias("opens"),
        text.rlike(_CLOSES_FIELD).alias("closes"),
    )
    merged_records = (
        with_previous_row(
            unbalanced_lines,
            HotKeys.find(unbalanced_lines, ["file_name"], unbalanced_count),
            ["record_id"],
        )
        .filter(F.col("previous.opens") & F.col("closes"))
        .select(
            "file_name", "previous.record_id", F.col("record_id").alias("last_line")
        )
        .withColumn("line", F.explode(F.sequence("record_id", "last_line")))
        .join(lines.withColumnRenamed("record_id", "line"), ["file_name", "line"])
        .groupBy(*FILE_ORDER, "last_line")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line", text)))["csv_text"], "\n"
            ).alias("csv_text")
        )
    )
    validated_records = validate_records(_strip_trailing_cr(merged_records))
    valid_spans = materialize(
        validated_records.filter(F.col("verdict") == GOOD).select(
            *merged_records.columns
        )
    )

    # A line cannot both end one record and start the next, so keep alternate spans in each overlapping chain.
    nodes = valid_spans.withColumn("node", F.struct(*FILE_ORDER))
    end_key = F.struct("file_name", F.col("last_line").alias("record_id"))
    overlaps = nodes.select(end_key.alias("node"), F.col("node").alias("target")).join(
        nodes, "node", "left_semi"
    )
    return nodes.join(
        follow_pointers(overlaps).filter(F.col("hops") % 2 == 1), "node", "left_anti"
    ).drop("node")
