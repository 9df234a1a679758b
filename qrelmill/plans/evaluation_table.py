"""Load judgments into the evaluation tool's table, which has a stricter schema than the source data.

The table requires unquoted file titles, limits text length, and has a case-insensitive unique key on
search term, language and result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.defaults import EVALUATION_TEXT_WIDTH, MIN_LEAD, SNAPSHOT
from qrelmill.functions.columns import all_of, any_of
from qrelmill.operators.joins import skew_join
from qrelmill.operators.judgments import (
    UNIQUE_KEY,
    extract_judgments,
    unquote_titles,
    with_unique_key,
)
from qrelmill.operators.ordering import assign_row_ids
from qrelmill.operators.votes import get_consensus_items
from qrelmill.schemas import (
    ENTITY_ID_COLUMN,
    JUDGMENT_COLUMNS,
    JUDGMENT_TEXT_COLUMNS,
    JUDGMENT_SCHEMA,
)
from qrelmill.sources import files
from qrelmill.sources.inputs import read_items, read_table
from qrelmill.sources.sql_tables import SqlTable, create_scratch_table
from qrelmill.sources.stored_tables import KeyedTable
from qrelmill.workspace import (
    checkpoint,
    materialize,
    materialize_counted,
    make_temp_path,
)

# Columns that an upsert updates when the judgment's key already exists in the table.
_MERGED_COLUMNS = (ENTITY_ID_COLUMN, "rating")


def publish_judgments(judgments: DataFrame, table: SqlTable, rejects_path: str) -> None:
    """Overwrite a SQL table with the valid judgments and quarantine the rest in `rejects_path`.

    A judgment is rejected if its text is missing or too long, or if its key has conflicting ratings.
    """
    validated = _validate_judgments(judgments)
    deduplicated = _deduplicate_by_key(validated)
    disputed_keys = materialize(
        deduplicated.filter("disputed").select(*UNIQUE_KEY, "disputed")
    )
    reason = F.coalesce("flaw", F.when(F.col("disputed"), "contradiction")).alias(
        "reason"
    )
    flagged = skew_join(
        validated, disputed_keys, UNIQUE_KEY, spread_by=JUDGMENT_COLUMNS, how="left"
    )
    files.quarantine_rows(
        flagged.select(*JUDGMENT_COLUMNS, reason).dropna(subset=["reason"]),
        rejects_path,
    )

    rows = assign_row_ids(
        _filter_undisputed(deduplicated).select(*JUDGMENT_COLUMNS), start=1
    )
    column_widths = dict.fromkeys(JUDGMENT_TEXT_COLUMNS, EVALUATION_TEXT_WIDTH)
    table.replace(rows.withColumn("id", F.col("id").cast("int")), column_widths)


def get_or_create_evaluation_table(rated_results: DataFrame, path: str) -> KeyedTable:
    """Return the evaluation table at `path`, initializing it from `rated_results` if it does not exist."""
    table = KeyedTable(
        rated_results.sparkSession, path, f"id bigint, {JUDGMENT_SCHEMA}", key=["id"]
    )
    if table.version() < 0:
        table.replace(
            rated_results.select(
                "id", *JUDGMENT_TEXT_COLUMNS, F.col("rating").cast("int")
            )
        )
    return table


def merge_judgments(judgments: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert the valid judgments into the table and return the changed rows with their `action`.

    Matched rows get the incoming rating and, if not null, entity ID, but keep their own row ID and text.
    Unmatched judgments are inserted with new IDs. All changes are committed atomically as one table
    version, so an interrupted run leaves no partial update. A no-op merge creates no new version.
    """
    source = _filter_undisputed(_deduplicate_by_key(_validate_judgments(judgments)))
    target = with_unique_key(table.read())
    source_values = source.select(
        *UNIQUE_KEY, F.struct(*_MERGED_COLUMNS).alias("offer")
    )
    matched = materialize(
        skew_join(target, source_values, UNIQUE_KEY, spread_by=["id"])
    )
    update_exprs = {name: F.coalesce(f"offer.{name}", name) for name in _MERGED_COLUMNS}
    updates = (
        matched.filter(
            ~all_of(
                F.col(name).eqNullSafe(value) for name, value in update_exprs.items()
            )
        )
        .withColumns(update_exprs)
        .select("id", *JUDGMENT_COLUMNS, F.lit("updated").alias("action"))
    )
    inserts = (
        source.join(
            matched.select(*UNIQUE_KEY).distinct(), list(UNIQUE_KEY), "left_anti"
        )
        .select(*JUDGMENT_COLUMNS, F.lit("inserted").alias("action"))
        .transform(assign_row_ids, start=(target.agg(F.max("id")).first()[0] or 0) + 1)
    )
    changes, change_count = materialize_counted(updates.unionByName(inserts))
    if change_count:
        table.upsert(changes.drop("action"))
    return changes


def judgments_db_load(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Publish one snapshot's judgments to a SQL table in the evaluation tool's schema and read it back."""
    table = create_scratch_table(spark, "evaluation")
    judgments = extract_judgments(read_items(spark, data_dir, snapshot))
    publish_judgments(judgments, table, make_temp_path(spark, "rejected-judgments"))
    return table.read(spark)


def judgments_upsert(
    spark: SparkSession, data_dir: str, snapshot: str = SNAPSHOT
) -> DataFrame:
    """Upsert one snapshot's judgments into a copy of the evaluation table and return it with each row's `action`."""
    return _merge_into_copy(
        extract_judgments(read_items(spark, data_dir, snapshot)), data_dir
    )


def votes_upsert(
    spark: SparkSession, data_dir: str, min_lead: int = MIN_LEAD
) -> DataFrame:
    """Upsert majority ratings with a vote margin of at least `min_lead` into a copy of the evaluation table."""
    consensus_items = get_consensus_items(
        read_table(spark, data_dir, "rater_votes"), min_lead
    )
    null_entity_id = F.lit(None).cast("string")
    judgments = consensus_items.select(
        "term", null_entity_id, "language", "result", "rating"
    ).toDF(*JUDGMENT_COLUMNS)
    return _merge_into_copy(judgments, data_dir)


def _validate_judgments(judgments: DataFrame) -> DataFrame:
    """Unquote titles, add the unique key, and set `flaw` on rows whose text is missing or too long."""
    is_missing_text = F.col("searchTerm").isNull() | F.col("result").isNull()
    is_too_long = any_of(
        F.length(name) > EVALUATION_TEXT_WIDTH for name in JUDGMENT_TEXT_COLUMNS
    )
    validation_error = F.when(is_missing_text, "missing_text").when(
        is_too_long, "too_long"
    )
    return with_unique_key(unquote_titles(judgments)).withColumn(
        "flaw", validation_error
    )


def _deduplicate_by_key(validated: DataFrame) -> DataFrame:
    """Keep the `first` valid judgment per key in code point order, flagging conflicting ratings as `disputed`."""
    first_judgment = F.min(F.struct(*JUDGMENT_COLUMNS))
    is_disputed = F.min("rating") != F.max("rating")
    grouped = validated.filter(F.col("flaw").isNull()).groupBy(*UNIQUE_KEY)
    return checkpoint(
        grouped.agg(first_judgment.alias("first"), is_disputed.alias("disputed"))
    )


def _filter_undisputed(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.filter(~F.col("disputed")).select(*UNIQUE_KEY, "first.*")


def _merge_into_copy(judgments: DataFrame, data_dir: str) -> DataFrame:
    spark = judgments.sparkSession
    table = get_or_create_evaluation_table(
        read_table(spark, data_dir, "rated_results"),
        make_temp_path(spark, "evaluation"),
    )
    changes = merge_judgments(judgments, table)
    return (
        table.read()
        .join(changes.select("id", "action"), "id", "left")
        .fillna({"action": "kept"})
    )
