import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.operators.bars import with_derived_columns
from barflow.operators.responses import (
    classify_responses,
    flatten_any_series,
    is_accepted,
    parse_responses,
    extract_bars,
)
from barflow.schemas import FIELD_COLUMNS, RESPONSES_SCHEMA
from barflow.sources.datasets import read_dataset
from tests.support import (
    body,
    make_body_with_duplicate_labels,
    fields,
    get_executed_plan,
    make_df,
    values,
)

VALID_BODY = body({"2024-01-31": fields()})


def answers(spark, bodies):
    rows = (
        {"request_id": n, "symbol": "AAA", "status": 200, "body": text}
        for n, text in enumerate(bodies)
    )
    return make_df(spark, rows, RESPONSES_SCHEMA)


def test_classify_responses_reports_first_failed_check(spark):
    # The invalid response bodies are synthetic.
    cases = [
        (None, VALID_BODY, "transport_error"),
        (204, VALID_BODY, "http_status"),
        (500, None, "http_status"),
        *(
            (200, text, "malformed")
            for text in (
                None,
                "",
                "null",
                "[]",
                VALID_BODY[:-1],
                VALID_BODY.replace('"', "'"),
                body([]),
            )
        ),
        (200, body({"a": None, "b": 7}), "malformed"),
        (200, VALID_BODY.replace('"ignored"', "NaN"), "malformed"),
        (200, '{"Note": "limit"}', "missing_series"),
        (200, body(None), "missing_series"),
        (200, body({"a": fields()}, "monthly time series"), "missing_series"),
        (200, body({}), "empty_series"),
        (200, body({"a": fields(), "b": None}), "null_bar"),
        (
            200,
            make_body_with_duplicate_labels(("a", fields()), ("a", None)),
            "null_bar",
        ),
        (
            200,
            make_body_with_duplicate_labels(("a", None), ("a", fields())),
            "accepted",
        ),
        (200, make_body_with_duplicate_labels(("a", [7]), ("a", fields())), "accepted"),
        (200, body({"a": {}}), "accepted"),
        (200, '{"_unparsed": "x", ' + VALID_BODY[1:], "accepted"),
    ]
    rows = [
        {"request_id": n, "symbol": "AAA", "status": status, "body": text}
        for n, (status, text, _) in enumerate(cases)
    ]
    reasons = dict(
        classify_responses(make_df(spark, rows, RESPONSES_SCHEMA))
        .select("request_id", "reason")
        .collect()
    )
    assert [reasons[n] for n in range(len(cases))] == [reason for _, _, reason in cases]


def test_extract_bars_matches_fields_by_name_and_keeps_last_duplicate_key(spark):
    last_entry = {"5. volume": "5", "extra": "y", "1. open": "0", "again": "2"}
    text = make_body_with_duplicate_labels(
        ("a", {"4. close": "1"}), ("a", last_entry)
    ).replace("again", "1. open")
    assert values(extract_bars(answers(spark, [text]))) == [
        ("a", "AAA", "2", None, None, None, "5")
    ]


def test_extract_bars_supports_custom_series_key(spark):
    responses_df = answers(
        spark, [body({"2024-01-05": fields()}, "Weekly Time Series"), VALID_BODY]
    )
    assert values(extract_bars(responses_df, "Weekly Time Series"), "week_from") == [
        ("2024-01-05",)
    ]


TEXT = st.text(max_size=6)
ENTRIES = st.dictionaries(
    st.sampled_from(list(FIELD_COLUMNS)) | TEXT, st.none() | TEXT, max_size=6
)
SERIES = st.dictionaries(TEXT, ENTRIES, min_size=1, max_size=4)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SERIES, min_size=10, max_size=20),
    st.booleans(),
    st.sampled_from([None, 2]),
)
def test_series_round_trip_through_json(spark, all_series, ensure_ascii, indent):
    responses_df = answers(
        spark,
        [
            body(series, ensure_ascii=ensure_ascii, indent=indent)
            for series in all_series
        ],
    )
    entries = [
        (n, label, entry)
        for n, series in enumerate(all_series)
        for label, entry in series.items()
    ]

    expected_bars = [
        (n, label, "AAA", *map(entry.get, FIELD_COLUMNS)) for n, label, entry in entries
    ]
    assert values(extract_bars(responses_df, keep=["request_id"])) == sorted(
        expected_bars, key=repr
    )
    expected_fields = [
        (n, label, *item) for n, label, entry in entries for item in entry.items()
    ]
    assert values(
        flatten_any_series(responses_df), "request_id", "label", "field", "value"
    ) == sorted(expected_fields, key=repr)


@pytest.mark.parametrize(
    "step",
    [
        lambda responses_df: with_derived_columns(extract_bars(responses_df)),
        lambda responses_df: parse_responses(responses_df).filter(is_accepted()),
    ],
    ids=["staging", "filtering"],
)
def test_bodies_are_parsed_once_without_shuffle_or_python_udfs(
    spark, settings, awkward_dir, step
):
    settings({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_executed_plan(step(read_dataset(spark, awkward_dir, "responses")))
    assert (
        plan.count(
            "from_json(StructField(Monthly Time Series,MapType(StringType,StructType"
        )
        == 1
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
