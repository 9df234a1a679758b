"""SQL tables read by the rating and evaluation tools. Each table has a unique integer `id` column."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from math import ceil
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from qrelmill.operators.records import max_text_length
from qrelmill.schemas import ITEM_KEY
from qrelmill.sources import mysql
from qrelmill.workspace import is_single_process, make_temp_path

# Spark config key for the JDBC URL used by `create_scratch_table`.
JDBC_URL_SETTING = "spark.qrelmill.jdbc.url"
EMBEDDED_DATABASE_URL = "jdbc:derby:memory:qrelmill;create=true"

_TABLE_NAME = re.compile(r"[A-Za-z]\w*", re.ASCII)
_ROWS_PER_CONNECTION = 50_000
_LOAD_ATTEMPTS = 3

# Maximum VARCHAR length for dialects with a per-column limit. Longer text uses the dialect's unbounded type.
_MAX_VARCHAR_LENGTHS = {
    "db2": 32_672,
    "derby": 32_672,
    "oracle": 4000,
    "postgresql": 10_485_760,
    "sqlserver": 8000,
}
_MYSQL_DIALECTS = ("mariadb", "mysql")


class SqlTable(Protocol):
    """A table that is fully overwritten on each write."""

    def replace(self, rows: DataFrame, widths: Mapping[str, int]) -> None:
        """Overwrite the table with `rows`. `widths` sets minimum VARCHAR widths, which grow to fit the longest value."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""


def write_labeling_table(df: DataFrame, table: SqlTable) -> None:
    """Overwrite a SQL table with labeling rows, sizing each text column to its longest value."""
    table.replace(df, dict.fromkeys(ITEM_KEY, 1))


def varchar_types(dialect: str, widths: Mapping[str, int]) -> dict[str, str]:
    """Map text columns to VARCHAR types, omitting columns that exceed the dialect's limit."""
    if dialect in _MYSQL_DIALECTS:
        return {
            name: dtype
            for name, dtype in mysql.text_types(widths).items()
            if dtype != mysql.UNSIZED_TEXT
        }
    return {
        name: f"VARCHAR({width})"
        for name, width in widths.items()
        if width <= _MAX_VARCHAR_LENGTHS.get(dialect, width)
    }


def swap_statements(
    dialect: str, staging: str, table: str, table_exists: bool
) -> list[str]:
    """Build SQL to rename `staging` to `table`. The old table is dropped last, as some databases cannot roll back renames."""
    if dialect in _MYSQL_DIALECTS:
        return mysql.swap_statements(staging, table)
    rename = (
        "RENAME TABLE {} TO {}" if dialect == "derby" else "ALTER TABLE {} RENAME TO {}"
    )
    if not table_exists:
        return [rename.format(staging, table)]
    return [
        rename.format(table, f"{staging}_old"),
        rename.format(staging, table),
        f"DROP TABLE {staging}_old",
    ]


def check_table_name(name: str) -> None:
    """Raise ValueError unless `name` is a plain SQL identifier that can be used unquoted."""
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")


def staging_name(table: str) -> str:
    """Generate a unique staging table name by adding a random suffix to `table`."""
    return f"{table}_{uuid.uuid4().hex[:12]}"


def create_scratch_table(spark: SparkSession, purpose: str) -> SqlTable:
    """Return a uniquely named scratch table for a trial run.

    Uses the session's JDBC URL if one is configured. Otherwise, local mode uses embedded Derby, and a
    cluster uses the Spark catalog because its executors cannot reach an in-process database.
    """
    name = staging_name(purpose)
    url = spark.conf.get(JDBC_URL_SETTING, None)
    if url or is_single_process(spark):
        return JdbcTable(url or EMBEDDED_DATABASE_URL, name)
    return CatalogTable(name, make_temp_path(spark, purpose))


@dataclass(frozen=True)
class JdbcTable:
    """A table in the JDBC database at `url`, read and written with at most `connections` concurrent connections."""

    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self):
        if not self.url.startswith("jdbc:"):
            raise ValueError("the database URL must start with 'jdbc:'")
        check_table_name(self.name)

    def replace(self, rows: DataFrame, widths: Mapping[str, int]) -> None:
        """Load a staging table and swap it in, so a failed load leaves the existing table unchanged.

        A task lost just after committing is retried and inserts duplicate rows. A row count check
        detects this and retries the load.
        """
        spark = rows.sparkSession
        staging = staging_name(self.name)
        try:
            for _ in range(_LOAD_ATTEMPTS):
                expected_count = self._fill(staging, rows, widths)
                with self._connect(spark) as connection:
                    if _fetch_first_row(
                        connection, f"SELECT COUNT(*) FROM {staging}"
                    ) == [expected_count]:
                        self._swap_in(connection, staging)
                        return
            raise RuntimeError(
                f"{self.name} had the wrong row count after {_LOAD_ATTEMPTS} loads"
            )
        finally:
            with self._connect(spark) as connection:
                if _has_table(connection, staging):
                    _execute(connection, f"DROP TABLE {staging}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, range-partitioned by `id`."""
        properties = {"fetchsize": "10000", **self.properties}
        unpartitioned_df = spark.read.jdbc(self.url, self.name, properties=properties)
        with self._connect(spark) as connection:
            id_column = _quote_identifier(connection, "id")
            min_id, max_id = _fetch_first_row(
                connection,
                f"SELECT MIN({id_column}), MAX({id_column}) FROM {self.name}",
            )
        if min_id is None:
            return unpartitioned_df
        num_partitions = self._connections_for(max_id - min_id + 1)
        return spark.read.jdbc(
            self.url,
            self.name,
            "id",
            min_id,
            max_id + 1,
            num_partitions,
            properties=properties,
        )

    @property
    def _dialect(self) -> str:
        return self.url.split(":")[1]

    def _fill(self, table: str, rows: DataFrame, widths: Mapping[str, int]) -> int:
        """Create `table`, load `rows` into it and return the expected row count."""
        if self._dialect == "derby":
            widths, batches = _fit_to_derby(rows, widths)
        else:
            count, *required_widths = rows.agg(
                F.count("*"), *_required_widths(widths)
            ).first()
            widths, batches = dict(zip(widths, required_widths)), [(rows, count)]
        column_types = ", ".join(
            f"{name} {dtype}"
            for name, dtype in varchar_types(self._dialect, widths).items()
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        if self._dialect in _MYSQL_DIALECTS:
            options["createTableOptions"] = mysql.TABLE_OPTIONS
        for index, (batch_df, count) in enumerate(batches):
            writer = batch_df.write.options(
                **options, numPartitions=self._connections_for(count), batchsize=10_000
            )
            writer.jdbc(
                self.url,
                table,
                "append" if index else "overwrite",
                dict(self.properties),
            )
        return sum(count for _, count in batches)

    def _swap_in(self, connection, staging: str) -> None:
        """Index the staging table, then swap it in within a single transaction."""
        _execute(
            connection,
            f"CREATE UNIQUE INDEX {staging}_id ON {staging} ({_quote_identifier(connection, 'id')})",
        )
        statements = swap_statements(
            self._dialect, staging, self.name, _has_table(connection, self.name)
        )
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                _execute(connection, statement)
            connection.commit()
        except Py4JJavaError:
            connection.rollback()
            raise

    def _connections_for(self, rows: int) -> int:
        return max(1, min(self.connections, ceil(rows / _ROWS_PER_CONNECTION)))

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator:
        java_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, java_properties
        )
        try:
            yield connection
        finally:
            connection.close()


@dataclass(frozen=True)
class CatalogTable:
    """A Spark catalog view over the latest table version. Versions are stored as Parquet tables under `folder`."""

    name: str
    folder: str

    def __post_init__(self):
        for part in self.name.split("."):
            check_table_name(part)

    def replace(self, rows: DataFrame, widths: Mapping[str, int]) -> None:
        """Write a new version and atomically point the view at it. Older versions are kept for active readers."""
        spark = rows.sparkSession
        version = staging_name(self.name)
        observation = Observation()
        location = f"{self.folder}/{version}"
        rows.observe(
            observation, F.count("*").alias("_rows"), *_required_widths(widths)
        ).write.parquet(location)
        types = {
            **dict(rows.dtypes),
            **varchar_types("spark", {name: observation.get[name] for name in widths}),
        }
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
        spark.sql(
            f"CREATE TABLE {version} ({columns}) USING parquet LOCATION :location",
            {"location": location},
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT * FROM {version}")
        spark.sql(f"ALTER VIEW {self.name} AS SELECT * FROM {version}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        return spark.table(self.name)


def _fit_to_derby(
    rows: DataFrame, widths: Mapping[str, int]
) -> tuple[dict[str, int], list[tuple[DataFrame, int]]]:
    """Compute widths in UTF-16 code units, as Derby measures them, and split the rows into Derby-compatible batches.

    Spark binds a null string as a CLOB, which Derby rejects for a VARCHAR column. Rows are therefore grouped by
    which text columns are null, and each batch omits those columns. The first batch has the full schema.
    """
    null_mask = F.array(*(F.col(name).isNull() for name in widths))
    max_lengths = (
        F.max(F.octet_length(F.encode(name, "UTF-16BE")) / 2).cast("int").alias(name)
        for name in widths
    )
    groups = (
        rows.groupBy(null_mask.alias("_nulls"))
        .agg(F.count("*").alias("_rows"), *max_lengths)
        .collect()
    )
    counts = {
        (False,) * len(widths): 0,
        **{tuple(group["_nulls"]): group["_rows"] for group in groups},
    }
    batches = [
        (
            rows.filter(null_mask == F.lit(list(mask))).drop(
                *(c for c, is_null in zip(widths, mask) if is_null)
            ),
            count,
        )
        for mask, count in counts.items()
    ]
    return {
        name: max([width, *(group[name] or 0 for group in groups)])
        for name, width in widths.items()
    }, batches


def _required_widths(min_widths: Mapping[str, int]) -> list[Column]:
    return [
        F.greatest(max_text_length(name), F.lit(width)).alias(name)
        for name, width in min_widths.items()
    ]


def _quote_identifier(connection, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString().strip()
    return f"{quote}{column}{quote}"


def _execute(connection, sql: str) -> None:
    statement = connection.createStatement()
    try:
        statement.executeUpdate(sql)
    finally:
        statement.close()


def _fetch_first_row(connection, sql: str) -> list | None:
    statement = connection.createStatement()
    try:
        result_set = statement.executeQuery(sql)
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        return (
            [result_set.getObject(index) for index in column_indexes]
            if result_set.next()
            else None
        )
    finally:
        statement.close()


def _has_table(connection, name: str) -> bool:
    try:
        _fetch_first_row(connection, f"SELECT 1 FROM {name} WHERE 1 = 0")
    except Py4JJavaError:
        return False
    return True
