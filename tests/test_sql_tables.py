"""SQL table tests. JDBC tests use Derby embedded in the Spark process, so no database server is needed."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from qrelmill.sources import sql_tables
from qrelmill.sources.sql_tables import (
    CatalogTable,
    JdbcTable,
    create_scratch_table,
    swap_statements,
    varchar_types,
    write_labeling_table,
)
from tests.comparing import assert_same_rows
from tests.configuring import settings

SCHEMA = (
    "id int, term string, language string, result string, score double, rating smallint"
)
ROWS = [
    (0, " it's \r\n", None, "A.jpg ", 0.1, None),
    (1, None, None, "🦋🦋🦋🦋", None, 1),
    (2, "007", None, None, -1e300, -1),
]


def get_declared_types(spark, table):
    query = f"""(SELECT columnname, CAST(columndatatype AS VARCHAR(40)) AS kind
                 FROM sys.syscolumns JOIN sys.systables ON tableid = referenceid
                 WHERE tablename = '{table.name.upper()}') declared"""
    return dict(spark.read.jdbc(table.url, query).collect())


def list_tables_with_prefix(spark, table):
    names = (
        row.TABLENAME for row in spark.read.jdbc(table.url, "sys.systables").collect()
    )
    return [name.lower() for name in names if name.lower().startswith(table.name)]


@pytest.fixture(params=["jdbc", "catalog"])
def table(request, spark, tmp_path):
    return (
        create_scratch_table(spark, "test")
        if request.param == "jdbc"
        else CatalogTable("labeling", str(tmp_path))
    )


def test_rows_round_trip_and_overwrite_existing_data(spark, table):
    for rows in (ROWS, [(7, "x" * 40_000, "en", "B.jpg", 1.0, None)], []):
        write_labeling_table(spark.createDataFrame(rows, SCHEMA), table)
        assert_same_rows(table.read(spark), rows)


def test_varchar_columns_are_sized_to_longest_value(spark):
    table = create_scratch_table(spark, "test")
    write_labeling_table(spark.createDataFrame(ROWS, SCHEMA), table)
    assert get_declared_types(spark, table) == {
        "id": "INTEGER",
        "term": "VARCHAR(8)",
        "language": "VARCHAR(1)",
        "result": "VARCHAR(8)",
        "score": "DOUBLE",
        "rating": "SMALLINT",
    }


@pytest.mark.parametrize("width", [16_383, 16_384, 32_672, 32_673])
def test_uses_varchar_when_width_is_within_target_limit(spark, table, width):
    write_labeling_table(
        spark.createDataFrame([(0, "x" * width, "en", "A.jpg", 1.0, None)], SCHEMA),
        table,
    )
    if isinstance(table, JdbcTable):
        assert get_declared_types(spark, table)["term"].startswith(
            f"VARCHAR({width})" if width <= 32_672 else "CLOB"
        )
    else:
        version = table.read(spark).inputFiles()[0].split("/")[-2]
        assert ("term", f"varchar({width})", None) in spark.sql(
            f"DESCRIBE {version}"
        ).collect()


@pytest.mark.parametrize(
    ("widths", "sized"),
    [
        ((16_375, 1, 1), ["term", "language", "result"]),
        ((16_376, 1, 1), ["language", "result"]),
        ((9000, 2, 9000), ["language", "result"]),
        ((9000, 20_000, 9001), ["term"]),
    ],
)
def test_varchar_limit_is_per_row_in_mysql_and_per_column_elsewhere(widths, sized):
    column_widths = dict(zip(["term", "language", "result"], widths))
    assert varchar_types("mysql", column_widths) == {
        name: f"VARCHAR({column_widths[name]})" for name in sized
    }
    assert varchar_types("postgresql", column_widths).keys() == column_widths.keys()


@pytest.mark.parametrize("table_exists", [False, True])
def test_mysql_swaps_tables_with_single_rename(table_exists):
    assert swap_statements("mysql", "new", "labeling", table_exists) == [
        "CREATE TABLE IF NOT EXISTS `labeling` LIKE `new`",
        "RENAME TABLE `labeling` TO `new_old`, `new` TO `labeling`",
        "DROP TABLE `new_old`",
    ]


def test_catalog_table_stays_readable_during_replacement(spark, tmp_path, monkeypatch):
    table = CatalogTable("always_there", str(tmp_path))
    original_sql = spark.sql
    counts = []
    write_labeling_table(spark.createDataFrame(ROWS, SCHEMA), table)

    def run_sql_and_record_count(*args):
        original_sql(*args)
        counts.append(table.read(spark).count())

    monkeypatch.setattr(spark, "sql", run_sql_and_record_count)
    write_labeling_table(spark.createDataFrame(ROWS[:1], SCHEMA), table)
    assert counts == [3, 3, 1]


def test_failed_load_preserves_existing_table_and_drops_staging_table(spark):
    table = create_scratch_table(spark, "test")
    write_labeling_table(spark.createDataFrame(ROWS, SCHEMA), table)
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        write_labeling_table(spark.createDataFrame(ROWS[:1] * 2, SCHEMA), table)
    assert_same_rows(table.read(spark), ROWS)
    assert list_tables_with_prefix(spark, table) == [table.name]


def test_load_is_retried_after_duplicate_inserts(spark, monkeypatch):
    input_df = spark.createDataFrame(ROWS, SCHEMA)
    original_fill = JdbcTable._fill
    attempts = []

    def insert_duplicates_on_first_attempt(self, name, df, widths):
        attempts.append(name)
        original_fill(self, name, df.union(df) if len(attempts) == 1 else df, widths)
        return len(ROWS)

    monkeypatch.setattr(JdbcTable, "_fill", insert_duplicates_on_first_attempt)
    table = create_scratch_table(spark, "test")
    write_labeling_table(input_df, table)
    assert len(attempts) == 2
    assert_same_rows(table.read(spark), ROWS)


def test_large_table_uses_partitioned_jdbc_read(spark, monkeypatch):
    monkeypatch.setattr(sql_tables, "_ROWS_PER_CONNECTION", 100)
    table = JdbcTable(sql_tables.EMBEDDED_DATABASE_URL, "many_rows", connections=3)
    df = spark.range(1000).select(
        F.col("id").cast("int"), F.col("id").cast("string").alias("term")
    )
    table.replace(df, {"term": 3})
    assert table.read(spark).rdd.getNumPartitions() == 3
    assert_same_rows(table.read(spark), df)


def test_scratch_table_uses_database_shared_by_all_executors(spark, monkeypatch):
    monkeypatch.setattr(sql_tables, "is_single_process", lambda _: False)
    assert isinstance(create_scratch_table(spark, "test"), CatalogTable)
    with settings(
        spark, {sql_tables.JDBC_URL_SETTING: "jdbc:postgresql://db.example.org/ratings"}
    ):
        assert (
            create_scratch_table(spark, "test").url
            == "jdbc:postgresql://db.example.org/ratings"
        )


def test_jdbc_table_rejects_invalid_settings_and_hides_secrets_in_repr():
    with pytest.raises(ValueError):
        JdbcTable("jdbc:derby:x", "labeling; DROP TABLE votes")
    with pytest.raises(ValueError):
        JdbcTable("db.example.org", "labeling")
    # The password is a dummy test value.
    assert "made-up" not in repr(
        JdbcTable("jdbc:derby:x;password=made-up", "labeling", {"password": "made-up"})
    )
