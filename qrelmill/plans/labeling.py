"""Load candidate CSV files into the SQL labeling table and merge rater votes back into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import MIN_LEAD
from qrelmill.functions.text import normalize_term
from qrelmill.operators.blocklist import Blocklist
from qrelmill.operators.joins import skew_join
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.records import (
    FILE_ORDER,
    GOOD,
    HEADER,
    SCORE_OUT_OF_RANGE,
    add_blank_rating,
    bad_records,
    validate_records,
    filter_good_records,
    is_bad_record,
    max_text_length,
)
from qrelmill.operators.responses import assign_search_ids
from qrelmill.operators.terms import term_frequency
from qrelmill.operators.votes import counted_votes, tally_votes, vote_margin
from qrelmill.plans.candidates import (
    SampleDesign,
    collect_candidates,
    load_recorded_inputs,
)
from qrelmill.schemas import CANDIDATE_COLUMNS, ITEM_KEY
from qrelmill.sources import files, mysql
from qrelmill.sources.candidate_files import (
    read_candidates_csv,
    read_validated_records,
    write_candidates_csv,
)
from qrelmill.sources.inputs import read_searches, read_table, read_pending_candidates
from qrelmill.sources.search_service import SearchService
from qrelmill.sources.sql_tables import (
    SqlTable,
    check_table_name,
    create_scratch_table,
    staging_name,
    write_labeling_table,
)
from qrelmill.workspace import checkpoint, materialize, make_temp_path

# Quarantine path for bad records, relative to the job's output directory.
REJECTS_REPORT = f"{files.REPORTS_DIR}/rejects"


def load_labeling_table(
    spark: SparkSession, csv_input: str | DataFrame, table: SqlTable, rejects_path: str
) -> None:
    """Overwrite the labeling table with the valid records, unrated and numbered from 0 in file order.

    `csv_input` is a path to CSV files, or a DataFrame of raw records with `file_name`, `record_id` and
    `csv_text` columns. Bad records are quarantined as Parquet in `rejects_path` with a rejection reason.
    """
    write_labeling_table(prepare_labeling_rows(spark, csv_input, rejects_path), table)


def export_labeling_scripts(
    spark: SparkSession, csv_input: str | DataFrame, table_name: str, output: str
) -> None:
    """Write MySQL load scripts for the labeling table to the new directory `output`, for use without Spark access."""
    check_table_name(table_name)
    files.check_not_exists(spark, output)
    rows = prepare_labeling_rows(spark, csv_input, f"{output}/{REJECTS_REPORT}")
    mysql.write_scripts(rows, staging_name(table_name), table_name, output)


def prepare_labeling_rows(
    spark: SparkSession, csv_input: str | DataFrame, rejects_path: str
) -> DataFrame:
    """Validate `csv_input`, quarantine bad records, and convert the valid ones with `to_labeling_rows`."""
    records = (
        validate_records(csv_input)
        if isinstance(csv_input, DataFrame)
        else read_validated_records(spark, csv_input)
    )
    records = checkpoint(
        records.withColumn("csv_text", F.when(is_bad_record(), F.col("csv_text")))
    )
    files.quarantine_rows(bad_records(records), rejects_path)
    return to_labeling_rows(filter_good_records(records))


def to_labeling_rows(records: DataFrame) -> DataFrame:
    """Convert valid records to the labeling table schema."""
    rows = records.transform(assign_row_ids, FILE_ORDER).transform(add_blank_rating)
    return rows.select(F.col("id").cast("int"), *CANDIDATE_COLUMNS, "rating")


def collect_and_load(
    search_log: DataFrame,
    service: SearchService,
    blocklist: Blocklist,
    output: str,
    table: SqlTable,
    design: SampleDesign = SampleDesign(),
) -> None:
    """Collect candidates into the CSV directory `output`, then load those files into the labeling table."""
    collect_candidates(search_log, service, blocklist, output, design)
    load_labeling_table(
        search_log.sparkSession, output, table, f"{output}/{REJECTS_REPORT}"
    )


def merge_ratings(votes: DataFrame, table: SqlTable) -> None:
    """Set each labeling row's `rating` to the majority rating and `votes` to the vote count.

    Both columns are recomputed from all votes on every run, so the merge is idempotent.
    """
    rows = checkpoint(table.read(votes.sparkSession).select("id", *CANDIDATE_COLUMNS))
    rated_rows = skew_join(
        rows, tally_votes(counted_votes(votes)), ITEM_KEY, spread_by=["id"], how="left"
    ).select(
        *rows.columns,
        F.col("rating").cast("smallint"),
        F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).alias("votes"),
    )
    write_labeling_table(checkpoint(rated_rows), table)


def read_labeling_table(spark: SparkSession, table: SqlTable) -> DataFrame:
    """Read the labeling table with its declared types. `rating` is cast because JDBC reads SMALLINT as INT."""
    return table.read(spark).withColumn("rating", F.col("rating").cast("smallint"))


def combine_candidate_files(validated: DataFrame, output: str) -> None:
    """Combine the valid records from multiple files into one CSV dataset, reassigning search IDs."""
    candidates = checkpoint(
        filter_good_records(validated).withColumnRenamed("search_id", "id_in_file")
    )
    search_key = ["file_name", "id_in_file"]
    id_mapping = assign_search_ids(
        candidates.select(*search_key).distinct(), search_key
    )
    write_candidates_csv(
        skew_join(candidates, id_mapping, search_key, spread_by=["record_id"]), output
    )


def labeling_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending candidate records into a labeling table and read it back."""
    return read_labeling_table(spark, _load_scratch_table(spark, data_dir))


def labeling_mysql_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pending candidate records as MySQL scripts and read back their rows and column types."""
    output = make_temp_path(spark, "labeling-scripts")
    export_labeling_scripts(
        spark, read_table(spark, data_dir, "candidate_records"), "labeling", output
    )
    return mysql.read_scripts(spark, output)


def labeling_next_batch(
    spark: SparkSession, data_dir: str, min_lead: int = MIN_LEAD, batch_size: int = 1000
) -> DataFrame:
    """Return the pending items that lack consensus, ranked by labeling priority and split into batches.

    Priority increases with the term's search frequency and decreases with the item's vote margin. Ties are
    broken by fewest votes, then by lowest labeling ID.
    """
    rows = to_labeling_rows(materialize(read_pending_candidates(spark, data_dir)))
    unresolved = materialize(
        rows.dropna(subset=list(ITEM_KEY))
        .groupBy(*ITEM_KEY)
        .agg(F.min("id").alias("id"))
        .join(
            tally_votes(counted_votes(read_table(spark, data_dir, "rater_votes"))),
            list(ITEM_KEY),
            "left",
        )
        .fillna(0, ["positives", "negatives"])
        .filter(vote_margin() < min_lead)
        .withColumn("searched", normalize_term("term"))
    )
    term_freqs = term_frequency(read_searches(spark, data_dir)).withColumnRenamed(
        "term", "searched"
    )
    with_freq = skew_join(
        unresolved, term_freqs, ["searched"], spread_by=["id"], how="left"
    ).fillna(0, ["freq"])
    prioritized = materialize(
        with_freq.withColumn("priority", (F.col("freq") + 1) / (vote_margin() + 1))
    )
    sort_order = [F.desc("priority"), F.col("positives") + F.col("negatives"), "id"]
    batch_number = F.ceil(F.col("position") / batch_size).cast("int").alias("batch")
    queue = assign_row_ids(prioritized, sort_order, start=1, name="position")
    return queue.select(
        batch_number,
        "position",
        "id",
        *ITEM_KEY,
        "positives",
        "negatives",
        "freq",
        "priority",
    )


def labeling_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending candidate records, populate their ratings from the votes, and read the table back."""
    table = _load_scratch_table(spark, data_dir)
    merge_ratings(read_table(spark, data_dir, "rater_votes"), table)
    return read_labeling_table(spark, table)


def candidates_to_labeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labeling table from the search log via intermediate CSV files and read it back."""
    table = create_scratch_table(spark, "labeling")
    collect_and_load(
        *load_recorded_inputs(spark, data_dir),
        make_temp_path(spark, "candidates"),
        table,
    )
    return read_labeling_table(spark, table)


def candidate_files_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all pending candidate files, resolving search ID collisions, and read the result back."""
    output = make_temp_path(spark, "combined-candidates")
    combine_candidate_files(
        validate_records(read_table(spark, data_dir, "candidate_records")), output
    )
    return read_candidates_csv(spark, output)


def candidate_files_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each pending file: counts of headers, bad and good records and searches, plus required column widths.

    Only the format is checked, so a record whose score is too large to load still counts as well formed.
    """
    is_well_formed = F.col("verdict").isin(GOOD, SCORE_OUT_OF_RANGE)
    is_header = F.col("verdict") == HEADER
    return (
        validate_records(read_table(spark, data_dir, "candidate_records"))
        .groupBy("file_name")
        .agg(
            F.count_if(is_header).alias("headers"),
            F.count_if(~is_well_formed & ~is_header).alias("bad"),
            F.count_if(is_well_formed).alias("good"),
            F.count_distinct(F.when(is_well_formed, F.col("search_id"))).alias(
                "searches"
            ),
            *(
                max_text_length(F.when(is_well_formed, F.col(name))).alias(
                    f"{name}_width"
                )
                for name in ITEM_KEY
            ),
        )
    )


def _load_scratch_table(spark: SparkSession, data_dir: str) -> SqlTable:
    table = create_scratch_table(spark, "labeling")
    records = read_table(spark, data_dir, "candidate_records")
    load_labeling_table(spark, records, table, make_temp_path(spark, "bad-records"))
    return table
