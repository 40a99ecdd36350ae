"""Synthetic corpora and helpers for testing the corpus operators."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names of the operators' intermediate columns. Some differ in case, as Spark resolves names case-insensitively.
CONFLICTING_COLUMN_NAMES = "key ROW_KEY removed site noisy address digest shard line n_words toxic seed words point found".split()
LONG_TEXT = " ".join(f"word{i % 9973}" for i in range(60_000))
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, LONG_TEXT),
    (904, "x" * 70_000),
    (905, "Ünïcödé 😀 text  with\r\n<|endoftext|> \x00 in it"),
    (906, "a repeated row"),
    (906, "a repeated row"),
    (906, "the same id again"),
    (None, "no id at all"),
]


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given columns, followed by those in `CONFLICTING_COLUMN_NAMES`."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_types
    }
    return spark.createDataFrame(pa.table(columns)).withColumns(extra_columns)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(query))
