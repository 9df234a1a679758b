"""Validate candidate CSV records and prepare them for the labeling table.

Validated records have `file_name`, `record_id`, `csv_text`, the five candidate columns and a `verdict`:
'good', 'header', or the rejection reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qrelmill.functions.columns import evaluate_once, is_finite
from qrelmill.functions.text import unquote
from qrelmill.schemas import CANDIDATE_COLUMNS, ITEM_KEY

GOOD = "good"
HEADER = "header"
# A well-formed record whose score overflows a double, such as 1e999.
SCORE_OUT_OF_RANGE = "score_out_of_range"
FILE_ORDER = ("file_name", "record_id")

# An RFC 4180 field and its comma, anchored to the previous match. No backtracking, so any field length is safe.
_NEXT_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+),'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def validate_records(records: DataFrame) -> DataFrame:
    """Parse `csv_text` into the candidate columns and add the validation result as `verdict`.

    Empty fields become null; all other text is preserved. Spark's `from_csv` is not used because it
    silently repairs stray and unclosed quotes, and such records must be quarantined.
    """
    text, fields = F.col("csv_text"), F.col("_fields")
    split_fields = F.when(
        text.rlike(r'["\r\n]'),
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_NEXT_FIELD), 1),
    ).otherwise(F.split(text, ","))
    values = {
        name: _unquote_field(F.get(fields, index))
        for index, name in enumerate(CANDIDATE_COLUMNS)
    }
    search_id = _parse_number(F.col("search_id"), _INTEGER, "int")
    score = _parse_number(F.col("score"), _DECIMAL, "double")
    verdict = (
        F.when(text == ",".join(CANDIDATE_COLUMNS), HEADER)
        .when(F.array_join(fields, ",") != text, "broken_quoting")
        .when(F.array_size(fields) != len(CANDIDATE_COLUMNS), "wrong_field_count")
        .when(search_id.isNull(), "bad_search_id")
        .when(F.col("score").isNull() | is_finite(score), GOOD)
        .when(score.isNotNull(), SCORE_OUT_OF_RANGE)
        .otherwise("bad_score")
    )
    return (
        records.withColumn("_fields", evaluate_once(split_fields))
        .withColumns(values)
        .withColumns({"verdict": verdict, "search_id": search_id, "score": score})
        .drop("_fields")
    )


def is_bad_record() -> Column:
    """Return whether a record's `verdict` is neither 'good' nor 'header'."""
    return ~F.col("verdict").isin(GOOD, HEADER)


def filter_good_records(validated: DataFrame) -> DataFrame:
    """Return the valid candidate records with their file names and record ids."""
    return validated.filter(F.col("verdict") == GOOD).select(
        *FILE_ORDER, *CANDIDATE_COLUMNS
    )


def bad_records(validated: DataFrame) -> DataFrame:
    """Return the records to quarantine with their file names, record ids, raw text and rejection `reason`."""
    return validated.filter(is_bad_record()).select(
        *FILE_ORDER, "csv_text", F.col("verdict").alias("reason")
    )


def max_string_lengths(df: DataFrame, columns: Sequence[str] = ITEM_KEY) -> DataFrame:
    """Return one row with each column's maximum length in code points, or 0 if it has no values."""
    return df.agg(*(max_text_length(name).alias(name) for name in columns))


def max_text_length(text: Column | str) -> Column:
    """Return an aggregate for the maximum length in code points, or 0 if there are no values."""
    return F.coalesce(F.max(F.length(text)), F.lit(0))


def add_blank_rating(df: DataFrame) -> DataFrame:
    """Cast numeric columns to the labeling table's types and add a null `rating` for raters to fill in."""
    return df.withColumns(
        {
            "search_id": F.col("search_id").cast("int"),
            "score": F.col("score").cast("double"),
            "rating": F.lit(None).cast("smallint"),
        }
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(unquote(field), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _parse_number(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))
