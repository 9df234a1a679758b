"""Small synthetic test corpora, including deliberate edge cases."""

import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from qrelmill.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break\x85and\u2003other\x1fspaces stay inside words",
    "İstanbul ΟΔΟΣ Straße e\u0301 🦋🦋 漢字 \x00 nul",
    "</s> <s> <unk> <|endoftext|>",
    "same line\n\nsame line\nsame line\r\n \n \nsame line",
    "a " * 300,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a text of alphabetic words with a Zipf-like frequency distribution."""
    word_ids = (str(int(vocab_size ** rng.random())) for _ in range(num_words))
    return " ".join(
        "wo" + word_id.translate(str.maketrans("0123456789", "aeioustnrl"))
        for word_id in word_ids
    )


def make_near_duplicate(rng: Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of `text` with `num_edits` words replaced by new random words."""
    edited_words = words(text)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(edited_words)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with a corpus table's schema, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), SCHEMAS[name]
    ).repartition(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_dataframe(spark, "documents", list(enumerate(texts)))


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> str:
    pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns containing their own names, to test name collisions with an operator's columns."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
