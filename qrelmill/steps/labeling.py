"""Pipeline steps that build the labeling table from pending candidates."""

from pyspark.sql import DataFrame, SparkSession

from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.records import FILE_ORDER, add_blank_rating, max_string_lengths
from qrelmill.operators.responses import concat_candidates
from qrelmill.plans.labeling import to_labeling_rows, read_labeling_table
from qrelmill.sources.inputs import read_pending_candidates
from qrelmill.sources.sql_tables import create_scratch_table, write_labeling_table
from qrelmill.steps.responses import collected_candidates


def waiting_and_collected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pending and newly collected candidates, preserving their search IDs."""
    return concat_candidates(
        read_pending_candidates(spark, data_dir), collected_candidates(spark, data_dir)
    )


def numbered_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a row ID to each pending candidate."""
    return assign_row_ids(read_pending_candidates(spark, data_dir), FILE_ORDER)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending candidates with a null rating column for raters to fill in."""
    return add_blank_rating(read_pending_candidates(spark, data_dir))


def labeling_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text column widths the labeling table needs to fit all pending candidates."""
    return max_string_lengths(read_pending_candidates(spark, data_dir))


def stored_labeling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeling rows after a round trip through a SQL table."""
    table = create_scratch_table(spark, "labeling")
    write_labeling_table(
        to_labeling_rows(read_pending_candidates(spark, data_dir)), table
    )
    return read_labeling_table(spark, table)
