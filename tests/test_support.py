"""Tests for assert_same_rows. Most tests depend on it, so it must detect every kind of mismatch."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

ROWS = {"name": ["a", "a", "b", None], "price": [1.0, 1.0, float("nan"), None]}


def test_assert_same_rows_ignores_row_order_and_rounding_errors():
    assert_same_rows(
        pa.table(ROWS),
        pa.table(
            {"name": [None, "b", "a", "a"], "price": [None, float("nan"), 1 + 1e-13, 1]}
        ),
    )


@pytest.mark.parametrize(
    "other",
    [
        pytest.param(ROWS | {"name": ["a", "a ", "b", None]}, id="text"),
        pytest.param(
            ROWS | {"price": [1.0, 1.000001, float("nan"), None]}, id="number"
        ),
        pytest.param(
            ROWS | {"price": [1.0, 1.0, None, float("nan")]}, id="null for NaN"
        ),
        pytest.param(
            {
                "name": ["a", "b", "b", None],
                "price": [1.0, float("nan"), float("nan"), None],
            },
            id="repeats",
        ),
        pytest.param(
            {name: column[1:] for name, column in ROWS.items()}, id="a lost copy"
        ),
        pytest.param(
            ROWS | {"price": pa.array(ROWS["price"], pa.float32())}, id="type"
        ),
        pytest.param(dict(reversed(ROWS.items())), id="column order"),
    ],
)
def test_assert_same_rows_detects_data_and_schema_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(other))
