"""Helpers for loading a table into MySQL, including SQL scripts that need no database connection from Spark.

Run the scripts in a single session, in file name order:

    cat 1-create.sql 2-insert/part-* 3-swap.sql | mysql <database>
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qrelmill.operators.records import max_string_lengths
from qrelmill.schemas import ITEM_KEY
from qrelmill.sources import files

CREATE_SCRIPT = "1-create.sql"
INSERT_SCRIPTS = "2-insert"
SWAP_SCRIPT = "3-swap.sql"
TABLE_OPTIONS = "DEFAULT CHARSET=utf8mb4"
UNSIZED_TEXT = "LONGTEXT"

# MySQL's row size limit and the bytes that count toward it: per character, per VARCHAR, per LONGTEXT, and for the
# numeric columns and null flags of a labeling row.
_MAX_ROW_BYTES = 65_535
_CHARACTER_BYTES = 4
_VARCHAR_BYTES = 2
_UNSIZED_BYTES = 12
_OTHER_BYTES = 19

# Escape sequences for string literals. The backslash must come first, since the other replacements add backslashes.
_ESCAPES = {
    "\\": r"\\",
    "'": r"\'",
    "\0": r"\0",
    "\n": r"\n",
    "\r": r"\r",
    "\x1a": r"\Z",
}
_ROWS_PER_INSERT = 200

_LITERAL_PATTERN = r"(NULL|'[^'\\]*+(?:\\[^\n][^'\\]*+)*+')"
_ROW_PATTERN = rf"\A\((-?\d+),(-?\d+),{_LITERAL_PATTERN},{_LITERAL_PATTERN},{_LITERAL_PATTERN},([^,]+),NULL\)[,;]\z"


def text_types(widths: Mapping[str, int]) -> dict[str, str]:
    """Map each column to a VARCHAR of its width, falling back to LONGTEXT to fit the row size limit.

    The widest columns are converted first, with ties broken by column order.
    """
    varchar_widths = {name: max(width, 1) for name, width in widths.items()}

    def compute_row_bytes() -> int:
        varchar_bytes = sum(
            _CHARACTER_BYTES * width + _VARCHAR_BYTES
            for width in varchar_widths.values()
        )
        return (
            varchar_bytes
            + _UNSIZED_BYTES * (len(widths) - len(varchar_widths))
            + _OTHER_BYTES
        )

    while compute_row_bytes() > _MAX_ROW_BYTES:
        del varchar_widths[max(varchar_widths, key=varchar_widths.get)]
    return {
        name: (
            f"VARCHAR({varchar_widths[name]})"
            if name in varchar_widths
            else UNSIZED_TEXT
        )
        for name in widths
    }


def swap_statements(staging_table: str, target_table: str) -> list[str]:
    """Build the statements that replace `target_table` with `staging_table` in one atomic rename.

    On the initial load, an empty target table is created first.
    """
    return [
        f"CREATE TABLE IF NOT EXISTS `{target_table}` LIKE `{staging_table}`",
        f"RENAME TABLE `{target_table}` TO `{staging_table}_old`, `{staging_table}` TO `{target_table}`",
        f"DROP TABLE `{staging_table}_old`",
    ]


def string_literal(text: Column) -> Column:
    """Escape and quote a string column as a single-line MySQL literal. Null values become NULL."""
    for character, escaped in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("NULL"))


def write_scripts(
    df: DataFrame, staging_table: str, target_table: str, folder: str
) -> None:
    """Write scripts that load labeling rows into `staging_table` and swap it in for `target_table`.

    The swap script is written last, so an incomplete export does not have one.
    """
    column_types = {
        "id": "INT NOT NULL PRIMARY KEY",
        "search_id": "INT",
        **text_types(max_string_lengths(df).first().asDict()),
        "score": "DOUBLE",
        "rating": "SMALLINT",
    }
    column_defs = ",\n".join(
        f"  `{name}` {sql_type}" for name, sql_type in column_types.items()
    )
    create_sql = f"CREATE TABLE `{staging_table}` (\n{column_defs}\n) {TABLE_OPTIONS}"
    setup_statements = [
        "SET NAMES utf8mb4",
        f"DROP TABLE IF EXISTS `{staging_table}`, `{staging_table}_old`",
    ]
    _write_statements(
        df.sparkSession, f"{folder}/{CREATE_SCRIPT}", [*setup_statements, create_sql]
    )

    score = F.coalesce(F.col("score").cast("string"), F.lit("NULL"))
    literals = [string_literal(F.col(name)) for name in ITEM_KEY]
    values = F.format_string(
        "(%d,%d,%s,%s,%s,%s,NULL)", "id", "search_id", *literals, score
    )
    sorted_values = F.sort_array(
        F.collect_list(F.struct("id", values.alias("values")))
    )["values"]
    insert_sql = F.concat(
        F.lit(f"INSERT INTO `{staging_table}` VALUES\n"),
        F.array_join(sorted_values, ",\n"),
        F.lit(";"),
    )
    statements = df.groupBy(F.floor(F.col("id") / _ROWS_PER_INSERT)).agg(
        insert_sql.alias("statement")
    )
    statements.select("statement").write.text(f"{folder}/{INSERT_SCRIPTS}")
    _write_statements(
        df.sparkSession,
        f"{folder}/{SWAP_SCRIPT}",
        swap_statements(staging_table, target_table),
    )


def read_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse load scripts into the rows they insert and the declared `text_types`. Strings remain SQL literals."""
    column_types = dict(
        re.findall(
            r"(?m)^  `(\w+)` (\S+),$",
            files.read_text(spark, f"{folder}/{CREATE_SCRIPT}"),
        )
    )
    row_id, search_id, *literals, score = (
        F.regexp_extract("value", _ROW_PATTERN, group) for group in range(1, 7)
    )
    return (
        spark.read.text(f"{folder}/{INSERT_SCRIPTS}")
        .filter(F.col("value").startswith("("))
        .select(
            row_id.cast("int").alias("id"),
            search_id.cast("int").alias("search_id"),
            *(
                literal.alias(f"{name}_sql")
                for name, literal in zip(ITEM_KEY, literals)
            ),
            score.try_cast("double").alias("score"),
            F.lit(",".join(column_types[name] for name in ITEM_KEY)).alias(
                "text_types"
            ),
        )
    )


def _write_statements(spark: SparkSession, path: str, statements: list[str]) -> None:
    files.write_text(
        spark, path, "".join(f"{statement};\n" for statement in statements)
    )
