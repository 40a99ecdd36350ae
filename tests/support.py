"""Shared test helpers."""

import json
import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.schemas import (
    BAR_VALUE_COLUMNS,
    DATASET_SCHEMAS,
    FIELD_COLUMNS,
    MONTHLY_SERIES,
)
from barflow.sources.datasets import dataset_path


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dictionaries. Columns missing from a row are set to null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_datasets(data_dir: Path, **datasets: Iterable[Mapping]) -> str:
    """Write each dataset to `data_dir` as Parquet. Omitted datasets are written as empty tables."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, ()), schema),
            dataset_path(data_dir, name),
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = dataset_path(data_dir, name)
            files = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot change which rows are compared."""
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        "" if value is None else f"{value + 0.0:.6e}"
        for value in row
        if value is None or isinstance(value, float)
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order but counting duplicates."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in rows.select(*columns or rows.columns).collect()),
        key=repr,
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in rows.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


class SimulatedKill(BaseException):
    """Simulates a killed job. Do not raise inside a streaming query, which would wait for its batch forever."""


def fail_on_call(
    monkeypatch,
    cls: type,
    method_name: str,
    call_number: int,
    error_type: type = SimulatedKill,
    after: bool = False,
) -> None:
    """Patch a method to raise on its nth call (1-based), either before or after the original method runs."""
    original = getattr(cls, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        should_fail = next(call_counter) == call_number
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise error_type("made to fail by the test")
        return result

    monkeypatch.setattr(cls, method_name, wrapper)


def fields(
    open="10.0000", high="12.0000", low="9.0000", close="11.0000", volume="1000"
) -> dict:
    """Build one time series entry in the API response format."""
    return dict(zip(FIELD_COLUMNS, (open, high, low, close, volume)))


def body(series: Mapping, member: str = MONTHLY_SERIES, **dump_options) -> str:
    return json.dumps({"Meta": {"note": "ignored"}, member: series}, **dump_options)


def make_body_with_duplicate_labels(*entries: tuple[str, object]) -> str:
    """Build a JSON response body from (label, entry) pairs, allowing duplicate labels."""
    members = ", ".join(
        f"{json.dumps(label)}: {json.dumps(entry)}" for label, entry in entries
    )
    return f'{{"{MONTHLY_SERIES}": {{{members}}}}}'


def make_stored_bar(symbol: str, label: str, close: float = 11.0, **changes) -> dict:
    """Build one row of the history table."""
    row = {
        "symbol": symbol,
        "week_from": label,
        "open": 10.0,
        "high": "12",
        "low": "9",
        "close": close,
        "volume": "1000",
    }
    row |= changes
    return {"avg": (row["open"] + close) / 2, "pk": symbol + label} | row


def make_flat_bar(symbol: str, label: str, **changes) -> dict:
    """Build one flattened bar with all values as strings."""
    return {
        "symbol": symbol,
        "week_from": label,
        **dict(zip(BAR_VALUE_COLUMNS, fields().values())),
    } | changes


def make_staged_bar(symbol: str, label: str, **changes) -> dict:
    return (
        make_flat_bar(symbol, label, avg=Decimal("10.5"), pk=symbol + label) | changes
    )


def make_month_label(month_offset: int, day: int = 28) -> str:
    """Return the YYYY-MM-DD label for the given day, `month_offset` months after January 2020."""
    return f"{2020 + month_offset // 12}-{month_offset % 12 + 1:02d}-{day:02d}"
