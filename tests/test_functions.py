import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, from_json, map_from_entries, struct

from barflow.functions.bars import bar_key
from barflow.functions.labels import label_date, month_number, month_start
from barflow.functions.nested import last_entries
from barflow.functions.numbers import to_double, to_finite, to_volume
from barflow.functions.redaction import count_api_keys, redact_api_keys
from barflow.operators.bars import with_midpoint
from barflow.schemas import BARS_SCHEMA
from tests.support import make_df


def apply_column_function(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


def test_numeric_casts_parse_decimal_strings_and_return_null_for_invalid_input(
    spark, either_mode
):
    valid = {"11.25": 11.25, " -1e2 ": -100.0, "+.5": 0.5, "5.": 5.0, "1.5E+3": 1500.0}
    invalid = dict.fromkeys(
        [
            "",
            " ",
            "n/a",
            "12,50",
            "1d",
            "1F",
            "0x1p3",
            "inf",
            "nan",
            "1_0",
            "1e",
            "--1",
            "٣",
            None,
        ]
    )
    infinite = {"Infinity": math.inf, " -Infinity": -math.inf, "1e999": math.inf}
    assert (
        apply_column_function(spark, to_double, [*valid, *invalid, *infinite])
        == valid | invalid | infinite
    )
    assert math.isnan(apply_column_function(spark, to_double, ["NaN"])["NaN"])
    not_finite = dict.fromkeys([*invalid, *infinite, "NaN"])
    assert (
        apply_column_function(spark, to_finite, [*valid, *not_finite])
        == valid | not_finite
    )


def test_to_volume_accepts_only_plain_digits(spark, either_mode):
    invalid = ["9" * 16, "+1", "-1", " 1", "1\n", "1,000", "1.0", "", "٣"]
    expected = {"0": 0, "007": 7, "9" * 15: 10**15 - 1} | dict.fromkeys(invalid)
    assert apply_column_function(spark, to_volume, expected) == expected


def test_label_date_accepts_only_strict_iso_dates(spark, either_mode):
    invalid = ["2023-02-29", "2023-7-31", "07/31/2023", "0000-01-01", "2023"]
    invalid += ["2023-07-31 16:00", " 2023-07-31", "2023-07-31\n"]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
    } | dict.fromkeys(invalid)
    assert apply_column_function(spark, label_date, expected) == expected


def test_month_numbers_increment_across_year_boundaries(spark):
    expected = {
        "2023-12-31": date(2024, 1, 1),
        "2024-01-01": date(2024, 2, 1),
        "0001-11-30": date(1, 12, 1),
    }
    assert (
        apply_column_function(
            spark,
            lambda label: month_start(month_number(label_date(label)) + 1),
            expected,
        )
        == expected
    )


def midpoints(spark, price_pairs) -> dict:
    bars_df = with_midpoint(
        make_df(
            spark,
            (
                {"open": open_price, "close": close_price}
                for open_price, close_price in price_pairs
            ),
            BARS_SCHEMA,
        )
    )
    return {(row.open, row.close): row.avg for row in bars_df.collect()}


def test_midpoint_rounds_the_double_not_the_exact_mean(spark, either_mode):
    expected = {
        ("10.0000", "11.0000"): Decimal("10.5"),
        ("1.0000", "1.0001"): Decimal("1"),
        ("-1.0000", "-1.0001"): Decimal("-1"),
        ("0.0001", "0.0002"): Decimal("0.0002"),
        ("258.0841", "883.0042"): Decimal("570.5442"),
        ("589.3525", "147.2348"): Decimal("368.2936"),
        ("1e2", "50"): Decimal("75"),
    } | dict.fromkeys(
        [
            ("n/a", "1"),
            ("NaN", "1"),
            ("1e14", "1e14"),
            ("Infinity", "-Infinity"),
            (None, "1"),
        ]
    )
    assert midpoints(spark, expected) == expected


def test_midpoint_matches_python_on_random_prices(spark):
    rng = random.Random(1)

    def generate_price() -> str:
        return f"{rng.uniform(-1, 1) * 10 ** rng.randint(0, 13):.4f}"

    def rounded_mean(open_price: str, close_price: str) -> Decimal:
        return Decimal(repr((float(open_price) + float(close_price)) / 2)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )

    price_pairs = [(generate_price(), generate_price()) for _ in range(20_000)]
    expected = {pair: rounded_mean(*pair) for pair in price_pairs}
    assert midpoints(spark, price_pairs) == expected


def test_bar_key_concatenates_without_separator_and_propagates_nulls(spark):
    bars_df = make_df(
        spark,
        [
            {"symbol": " a", "week_from": "2024-01-31"},
            {"symbol": "A"},
            {"week_from": "x"},
        ],
        BARS_SCHEMA,
    )
    assert [row[0] for row in bars_df.select(bar_key()).collect()] == [
        " a2024-01-31",
        None,
        None,
    ]


def test_redaction_masks_every_api_key_and_is_idempotent(spark):
    # The API keys are fake.
    expected = {
        "?apikey=made-up&x=1 (APIKEY=é) 'ApiKey=b'": (
            "?apikey=***&x=1 (APIKEY=***) 'ApiKey=***'",
            3,
        ),
        "apikey=a\nnext apikey= apikey=apikey=c": (
            "apikey=***\nnext apikey= apikey=***",
            2,
        ),
        "no key": ("no key", 0),
    }
    first_pass = apply_column_function(
        spark,
        lambda text: struct(redact_api_keys(text), count_api_keys(text)),
        expected,
    )
    assert {text: tuple(result) for text, result in first_pass.items()} == expected
    redacted = [text for text, _ in expected.values()]
    assert apply_column_function(spark, redact_api_keys, redacted) == dict(
        zip(redacted, redacted)
    )


def test_last_entries_keeps_last_value_for_duplicate_keys(spark):
    expected = {
        '{"b":1,"a":2,"b":3,"b":4}': {"a": 2, "b": 4},
        '{"a":1}': {"a": 1},
        "{}": {},
        "null": None,
    }
    deduplicated = apply_column_function(
        spark,
        lambda text: map_from_entries(last_entries(from_json(text, "map<string,int>"))),
        expected,
    )
    assert deduplicated == expected
