"""Schema conformance and constraint validation for the history table.

Parquet enforces neither NOT NULL nor length limits, so rows are validated before they are written.
`strict` validation does not trust the staged midpoint: open and close must be finite, with a mean below 1e14 in magnitude.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, inline, length, when
from pyspark.sql.types import DoubleType, StringType

from barflow.functions.bars import has_midpoint
from barflow.functions.numbers import to_double
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN, MAX_TEXT_LENGTH

NOT_NULL_COLUMNS = tuple(name for name in HISTORY_SCHEMA.names if name != KEY_COLUMN)
TEXT_COLUMNS = tuple(
    field.name for field in HISTORY_SCHEMA if field.dataType == StringType()
)
NUMBER_COLUMNS = tuple(
    field.name for field in HISTORY_SCHEMA if field.dataType == DoubleType()
)


def _cast_history_columns(rows: DataFrame) -> dict[str, Column]:
    """Map each history column name to an expression of its target type."""
    columns = {name: col(name) for name in HISTORY_SCHEMA.names}
    for name in NUMBER_COLUMNS:
        is_string = rows.schema[name].dataType == StringType()
        columns[name] = (
            to_double(columns[name]) if is_string else columns[name].cast("double")
        )
    return columns


def _build_validation_rules(
    rows: DataFrame, strict: bool
) -> list[tuple[str, str, Column]]:
    """Return (column name, rule name, violation condition) tuples."""
    columns = _cast_history_columns(rows)
    rules = [(name, "not_null", columns[name].isNull()) for name in NOT_NULL_COLUMNS]
    rules += [
        (name, "max_length", length(columns[name]) > MAX_TEXT_LENGTH)
        for name in TEXT_COLUMNS
    ]
    if strict:
        rules.append(
            ("avg", "derivable", ~has_midpoint(columns["open"], columns["close"]))
        )
    return rules


def conform_to_history_schema(
    staged_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast and reorder columns to the history schema, followed by the `keep` columns. Unparseable numbers become null."""
    return staged_df.select(
        *(
            column.alias(name)
            for name, column in _cast_history_columns(staged_df).items()
        ),
        *keep,
    )


def is_invalid(staged_df: DataFrame, strict: bool = False) -> Column:
    """Return a non-null flag for whether a staged row violates any rule after casting to the history schema."""
    return reduce(
        or_,
        (
            is_violated
            for _, _, is_violated in _build_validation_rules(staged_df, strict)
        ),
    ).eqNullSafe(True)


def is_invalid_bar(bars: DataFrame) -> Column:
    """Like `is_invalid`, for bars whose `avg` was derived from their own prices, so one rule covers all three numeric columns."""
    rules = _build_validation_rules(bars, strict=True)
    conditions = (
        is_violated
        for name, rule, is_violated in rules
        if name not in NUMBER_COLUMNS or rule == "derivable"
    )
    return reduce(or_, conditions).eqNullSafe(True)


def valid_rows(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the staged rows that pass validation, conformed to the history schema."""
    return conform_to_history_schema(staged_df.filter(~is_invalid(staged_df, strict)))


def get_invalid_rows(staged_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the invalid staged rows unchanged, adding `violations`: an array of (`column_name`, `rule`)."""
    violations = array(
        *(
            when(
                is_violated,
                expr(f"named_struct('column_name', '{name}', 'rule', '{rule}')"),
            )
            for name, rule, is_violated in _build_validation_rules(staged_df, strict)
        )
    )
    return staged_df.filter(is_invalid(staged_df, strict)).withColumn(
        "violations", array_compact(violations)
    )


def find_violations(staged_df: DataFrame) -> DataFrame:
    """Return one row of `pk`, `column_name` and `rule` per constraint violation in the staged rows."""
    return get_invalid_rows(staged_df).select(KEY_COLUMN, inline("violations"))
