from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import IntegerType, StringType, StructType

from barflow.operators.audit import NOTIFICATION_MESSAGES, audit_key
from barflow.operators.bars import union_bars, preview_rows
from barflow.operators.constraints import (
    conform_to_history_schema,
    find_violations,
    get_invalid_rows,
    valid_rows,
)
from barflow.operators.upsert import upsert, upsert_by_month
from barflow.schemas import HISTORY_SCHEMA, STAGE_SCHEMA
from barflow.sources.datasets import read_dataset
from tests.support import (
    get_executed_plan,
    make_df,
    make_staged_bar,
    make_stored_bar,
    values,
)

KEYED_SCHEMA = StructType().add("v", IntegerType()).add("pk", StringType())
VALUE_KEY_PAIRS = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from([None, "a", "A", "a ", "b", ""])),
    max_size=8,
)


def make_keyed_df(spark, pairs):
    return make_df(spark, ({"v": v, "pk": pk} for v, pk in pairs), KEYED_SCHEMA)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(VALUE_KEY_PAIRS, VALUE_KEY_PAIRS)
def test_upsert_replaces_staged_keys_and_keeps_other_rows(
    spark, history_rows, staged_rows
):
    staged_keys = {pk for _, pk in staged_rows} - {None}
    expected = [row for row in history_rows if row[1] not in staged_keys] + staged_rows
    assert values(
        upsert(make_keyed_df(spark, history_rows), make_keyed_df(spark, staged_rows))
    ) == sorted(expected, key=repr)


def test_upsert_keeps_staged_duplicates_and_null_keys_from_both_sides(spark):
    history_df = make_keyed_df(spark, [(1, "a"), (2, "a"), (1, None), (1, "b")])
    staged_df = make_keyed_df(spark, [(3, "a"), (3, "a"), (2, None)])
    assert values(upsert(history_df, staged_df)) == [
        (1, "b"),
        (1, None),
        (2, None),
        (3, "a"),
        (3, "a"),
    ]


def test_upsert_by_month_replaces_earlier_labels(spark):
    labels = ["2024-03-14", "2024-03-22", "2024-02-29", "2024-03", "03/22/2024"]
    history_df = make_df(
        spark,
        [make_stored_bar("A", label, pk=None) for label in labels]
        + [make_stored_bar("B", labels[0])],
        HISTORY_SCHEMA,
    )
    staged_df = make_df(
        spark,
        [make_stored_bar("A", "2024-03-25"), make_stored_bar("A", "03/22/2024", 5.0)],
        HISTORY_SCHEMA,
    )
    assert values(
        upsert_by_month(history_df, staged_df), "symbol", "week_from", "close"
    ) == [
        ("A", "03/22/2024", 5.0),
        ("A", "2024-02-29", 11.0),
        ("A", "2024-03", 11.0),
        ("A", "2024-03-25", 11.0),
        ("B", "2024-03-14", 11.0),
    ]


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        (["a", "b"], (2, 2, 0, 1, "ok", "ok")),
        (["a", "a", "b"], (3, 2, 1, 1, "duplicates", "ok")),
        (["a", "a", "b", "b"], (4, 2, 2, 2, "duplicates", "duplicates")),
        (["a", "A", "a ", None, None], (3, 3, 0, 1, "ok", "ok")),
        ([None], (0, 0, 0, None, "error", "error")),
        ([], (0, 0, 0, None, "error", "error")),
    ],
)
def test_audit_key_reports_counts_and_status(spark, keys, expected):
    audit = audit_key(make_keyed_df(spark, [(0, key) for key in keys])).first()
    assert audit[:6] == expected
    assert audit.message == NOTIFICATION_MESSAGES[audit.status]


def test_constraints_report_each_violation_and_split_valid_from_invalid_rows(spark):
    rows = [
        make_staged_bar("fine", "", high="n/a", low="", volume="😀" * 256, open="NaN"),
        make_staged_bar("no key", "", pk=None),
        make_staged_bar("null", "", high=None, avg=None),
        make_staged_bar("text", "", open="n/a"),
        make_staged_bar("long", "", volume=" " * 257),
    ]
    staged_df = make_df(spark, rows, STAGE_SCHEMA)
    assert values(find_violations(staged_df)) == [
        ("long", "volume", "max_length"),
        ("null", "avg", "not_null"),
        ("null", "high", "not_null"),
        ("text", "open", "not_null"),
    ]
    assert values(valid_rows(staged_df), "symbol") == [("fine",), ("no key",)]
    assert values(get_invalid_rows(staged_df), "symbol", "open") == [
        ("long", "10.0000"),
        ("null", "10.0000"),
        ("text", "n/a"),
    ]


def test_conform_to_history_schema_maps_columns_by_name(spark):
    staged_df = make_df(
        spark,
        [make_staged_bar("AAA", "2024-01-31", open=" 1e1 ", avg=Decimal("570.5442"))],
        STAGE_SCHEMA,
    )
    assert conform_to_history_schema(staged_df).dtypes == [
        (field.name, field.dataType.simpleString()) for field in HISTORY_SCHEMA
    ]
    assert values(conform_to_history_schema(staged_df)) == [
        (
            "2024-01-31",
            10.0,
            "12.0000",
            "9.0000",
            11.0,
            "1000",
            "AAA",
            570.5442,
            "AAA2024-01-31",
        )
    ]


def test_union_bars_matches_columns_by_name(spark):
    feed_df = make_keyed_df(spark, [(1, "a")])
    assert values(
        union_bars([feed_df, feed_df.select("pk", "v"), feed_df.limit(0)])
    ) == [(1, "a"), (1, "a")]


def test_preview_returns_smallest_keys_without_full_sort(spark, awkward_dir):
    staged_df = read_dataset(spark, awkward_dir, "staged_bars")
    sorted_keys = sorted(
        (row.pk for row in staged_df.collect()), key=lambda key: (key is None, key)
    )
    assert [row.pk for row in preview_rows(staged_df).collect()] == sorted_keys[:20]
    assert [row.pk for row in preview_rows(staged_df, 10_000).collect()] == sorted_keys
    assert "TakeOrderedAndProject" in get_executed_plan(preview_rows(staged_df))
