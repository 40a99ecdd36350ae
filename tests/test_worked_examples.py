"""Small test cases with hand-computed expected results, independent of any SQL implementation."""

import math
from datetime import date, datetime

import pytest

from barflow.analytics import baskets, identity, market, prices, trading
from barflow.operators.bars import combine_feeds
from barflow.operators.upsert import plan_changes
from barflow.reports import deliveries
from barflow.reports.history import (
    find_derived_column_mismatches,
    find_implausible_bars,
    find_missing_months,
    reconcile_with_source,
    find_restated_bars,
)
from barflow.schemas import (
    FETCHED_BARS_SCHEMA,
    HISTORY_SCHEMA,
    LOAD_RUNS_SCHEMA,
    RESPONSE_ARCHIVE_SCHEMA,
    STAGE_SCHEMA,
    WATCHLIST_SCHEMA,
)
from tests.support import (
    body,
    fields,
    make_flat_bar,
    make_df,
    make_month_label,
    make_staged_bar,
    make_stored_bar,
    values,
)


def history(spark, **closes_by_symbol: list):
    """Build a history DataFrame from each symbol's monthly closes, starting in January 2020. None skips a month."""
    records = (
        (symbol, offset, close)
        for symbol, closes in closes_by_symbol.items()
        for offset, close in enumerate(closes)
    )
    return make_df(
        spark,
        [
            make_stored_bar(symbol, make_month_label(offset), float(close))
            for symbol, offset, close in records
            if close
        ],
        HISTORY_SCHEMA,
    )


def lists(spark, *watchlists: list):
    entries = [
        (list_id, symbol)
        for list_id, symbols in enumerate(watchlists)
        for symbol in symbols
    ]
    return make_df(
        spark,
        [
            {"entry_id": entry_id, "list_id": entry[0], "symbol": entry[1]}
            for entry_id, entry in enumerate(entries)
        ],
        WATCHLIST_SCHEMA,
    )


def month(offset: int) -> date:
    return date(2020 + offset // 12, offset % 12 + 1, 1)


def assert_rows(rows, expected: list[tuple], *columns: str) -> None:
    actual = sorted(
        tuple(row) for row in rows.select(*columns or rows.columns).collect()
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected_row
        )


def test_breakout_trade_enters_above_six_prior_closes_and_exits_below_trailing_stop(
    spark,
):
    closes = [10, 10, 10, None, 10, 10, 10, 10, 20, 40, 34, 30, 50, 45]
    closed_trade_growth = 30 / 20 * 0.999**2
    assert_rows(
        trading.breakout_trades(history(spark, A=closes, TOO_SHORT=[1, 2, 3, 4, 5, 6])),
        [
            (
                "A",
                month(8),
                month(11),
                20.0,
                30.0,
                closed_trade_growth,
                closed_trade_growth,
            ),
            (
                "A",
                month(12),
                None,
                50.0,
                45.0,
                0.9 * 0.999,
                closed_trade_growth * 0.9 * 0.999,
            ),
        ],
    )


def test_tail_risk_attributes_losses_to_watchlist_members(spark):
    # The tail is the worst 2 of 21 months: A drops 50% while B is flat, and A drops 20% after B's history ends.
    history_df = history(spark, A=[100] * 5 + [50] * 16 + [40], B=[7] * 10)
    assert_rows(
        baskets.watchlist_tail_risk(
            lists(spark, ["A", "B", "B", "UNKNOWN", None], ["B"]), history_df
        ),
        [
            (0, "A", 21, 0.2, 0.225, 0.225),
            (0, "B", 21, 0.2, 0.225, 0.0),
            (0, "UNKNOWN", 21, 0.2, 0.225, 0.0),
        ],
    )


def test_correlations_deduplicate_pairs_across_watchlists(spark):
    history_df = history(spark, A=[1, 2] * 7, B=[2, 1] * 7, FLAT=[3] * 14)
    correlations_df = baskets.watchlist_correlations(
        lists(spark, *[["A", "B"]] * 500, ["FLAT", "A"]), history_df
    )
    assert_rows(
        correlations_df, [("A", "B", 500, 13, -1.0), ("A", "FLAT", 1, 13, None)]
    )


def test_watchlist_index_averages_only_members_with_returns(spark):
    index_df = baskets.watchlist_index(
        lists(spark, ["A", "A", "B"]),
        history(spark, A=[10, 20, 10, 15], B=[10, 10, None, 99]),
    )
    assert_rows(
        index_df,
        [(month(1), 2, 150.0), (month(2), 1, 75.0), (month(3), 1, 112.5)],
        "month",
        "n_members",
        "level",
    )


def test_bar_landed_at_run_start_is_visible_only_to_later_runs(spark):
    start_times = [
        datetime(2024, 1, 1, 6),
        datetime(2024, 1, 1, 18),
        datetime(2024, 1, 1, 18),
        datetime(2024, 1, 5, 6),
    ]
    runs_df = make_df(
        spark,
        [
            {"snapshot_id": snapshot_id, "started_at": started_at}
            for snapshot_id, started_at in enumerate(start_times)
        ],
        LOAD_RUNS_SCHEMA,
    )
    landed_at_by_close = {
        "1": datetime(2023, 5, 5),
        "2": start_times[1],
        "3": start_times[3],
    }
    bars = [
        make_flat_bar(
            "A",
            "2023-12-29",
            close=close,
            snapshot_id=int(close),
            request_id=1,
            landed_at=landed_at,
        )
        for close, landed_at in landed_at_by_close.items()
    ]
    quotes_df = deliveries.get_point_in_time_quotes(
        runs_df, make_df(spark, bars, FETCHED_BARS_SCHEMA)
    )
    assert values(quotes_df, "snapshot_id", "close") == [
        (0, 1.0),
        (1, 1.0),
        (2, 1.0),
        (3, 2.0),
    ]


def test_point_in_time_quotes_scale_to_many_runs(spark):
    runs_df = spark.range(100_001).selectExpr(
        "id AS snapshot_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id) AS started_at",
    )
    bar = make_flat_bar(
        "A", "2023-12-29", snapshot_id=0, request_id=1, landed_at=datetime(2024, 1, 1)
    )
    assert (
        deliveries.get_point_in_time_quotes(
            runs_df, make_df(spark, [bar], FETCHED_BARS_SCHEMA)
        ).count()
        == 100_000
    )


def test_market_breadth_counts_moves_and_computes_median_for_odd_and_even_counts(spark):
    history_df = history(
        spark,
        A=[10, 20, 10, 10],
        B=[10, 10, 30, None],
        C=[10, 5, None, 50],
        D=[None, 10, 10, None, 7],
    )
    assert_rows(
        market.market_breadth(history_df),
        [
            (month(0), 3, 0, 0, 0, 0, None),
            (month(1), 4, 1, 1, 1, 1, 0.0),
            (month(2), 3, 1, 1, 1, 1, 0.0),
            (month(3), 2, 0, 0, 1, 1, 0.0),
            (month(4), 1, 0, 0, 0, 0, None),
        ],
    )
    assert_rows(
        market.market_breadth(history(spark, A=[10, 20], B=[10, 15])).filter(
            "n_up > 0"
        ),
        [(0.75,)],
        "median_return",
    )


def test_momentum_breaks_ties_by_symbol_and_requires_close_12_months_prior(spark):
    gap = [None] * 10
    history_df = history(
        spark,
        B=[10, *gap, 20, 10],
        A=[10, *gap, 20, 40],
        C=[10, *gap, 5, 5],
        LATE=[None, *gap, 1, 1],
    )
    assert_rows(
        market.momentum_deciles(history_df),
        [
            (month(12), 1, 1, 0.5, 0.5, 1.0),
            (month(12), 4, 1, 2.0, 2.0, 2.0),
            (month(12), 7, 1, 2.0, 2.0, 0.5),
        ],
    )


def test_beta_includes_symbol_in_market_return(spark):
    # The log returns are 2, 1 and 0 times the same series, so their mean equals that series.
    history_df = history(spark, A=[1, 4] * 7, B=[1, 2] * 7, FLAT=[5] * 14)
    assert_rows(
        market.market_beta(history_df),
        [
            ("A", 13, 2.0, 0.0, 1.0),
            ("B", 13, 1.0, 0.0, 1.0),
            ("FLAT", 13, 0.0, 0.0, None),
        ],
    )


def test_returns_require_exact_base_month_and_gaps_are_reported_and_forward_filled(
    spark,
):
    history_df = history(spark, A=[10, *[None] * 10, 20, 30, None, 60])
    assert_rows(
        prices.monthly_returns(history_df),
        [
            (month(0), None, None, None),
            (month(11), None, None, None),
            (month(12), 0.5, 2.0, 0.5),
            (month(14), None, None, 2.0),
        ],
        *("month", "return_1m", "return_12m", "return_ytd"),
    )
    assert_rows(
        find_missing_months(history_df),
        [("A", month(1), month(10), 10), ("A", month(13), month(13), 1)],
    )
    filled_rows = [(month(offset), 10.0, offset) for offset in range(11)] + [
        (month(11), 20.0, 0),
        (month(12), 30.0, 0),
        (month(13), 30.0, 1),
    ]
    assert_rows(
        prices.fill_missing_months(history_df),
        [*filled_rows, (month(14), 60.0, 0)],
        "month",
        "close",
        "months_carried",
    )


def test_max_drawdown_breaks_ties_by_earliest_month(spark):
    drawdowns_df = prices.max_drawdown(
        history(spark, A=[10, 10, 5, None, 10, 20, 10], RISING=[1, 2], SUNK=[8, 2])
    )
    assert_rows(
        drawdowns_df,
        [
            ("A", 0.5, month(0), month(2), month(4)),
            ("RISING", 0.0, None, None, None),
            ("SUNK", 0.75, month(0), month(1), None),
        ],
    )


def test_change_counts_compare_each_bar_with_last_run_containing_it(spark):
    records = [
        (1, "A", "1", "5"),
        (1, "A", "2", "5"),
        (1, "B", "1", None),
        (2, "A", "1", "5.0"),
        (3, "A", "2", "5"),
    ]
    records += [(3, "A", "3", "5"), (3, "B", "1", None), (3, "B", "1", None)]
    bars = [
        make_flat_bar(
            symbol, label, close=close, snapshot_id=snapshot_id, request_id=snapshot_id
        )
        for snapshot_id, symbol, label, close in records
    ]
    assert_rows(
        deliveries.count_changes_per_run(make_df(spark, bars, FETCHED_BARS_SCHEMA)),
        [(1, 3, 0, 0, 0), (2, 0, 1, 0, 1), (3, 1, 0, 2, 1)],
    )


def answers(spark, *responses: tuple[str, dict | None]):
    """Build a response archive DataFrame with one row per (symbol, bars) pair. None marks a failed request."""
    rows = [
        {
            "request_id": request_id,
            "snapshot_id": 1,
            "symbol": symbol,
            "status": 200 if bars else 503,
            "body": body(bars),
        }
        for request_id, (symbol, bars) in enumerate(responses)
    ]
    return make_df(spark, rows, RESPONSE_ARCHIVE_SCHEMA)


def test_implausible_bars_are_counted_under_every_violated_rule(spark):
    label = make_month_label(0)
    rows = [
        make_stored_bar("fine", label, 12.0),
        *[make_stored_bar("swapped", label, high="9", low="12")] * 2,
        make_stored_bar("negative", label, -1.0),
        make_stored_bar("text", "2020-02-30", 99.0, high="n/a", volume="1,000"),
    ]
    assert values(
        find_implausible_bars(make_df(spark, rows, HISTORY_SCHEMA)),
        "symbol",
        "rule",
        "n_rows",
    ) == [
        ("negative", "not_positive", 1),
        ("negative", "outside_range", 1),
        ("swapped", "high_below_low", 2),
        *[("text", rule, 1) for rule in ("bad_label", "bad_price", "bad_volume")],
    ]


def test_primary_key_and_midpoint_mismatches_are_flagged_separately(spark):
    rows = [
        make_stored_bar("A", "1"),
        make_stored_bar("B", "1", pk=None),
        make_stored_bar("C", "1", avg=10.5001),
    ]
    assert values(
        find_derived_column_mismatches(make_df(spark, rows, HISTORY_SCHEMA))
    ) == [
        ("B", "1", None, "B1", 10.5, 10.5, True, False),
        ("C", "1", "C1", "C1", 10.5001, 10.5, False, True),
    ]


def test_labels_are_reconciled_only_for_symbols_with_successful_responses(spark):
    history_df = make_df(
        spark,
        [
            *(make_stored_bar("A", label) for label in "1122"),
            make_stored_bar("FAILED", "1"),
        ],
        HISTORY_SCHEMA,
    )
    responses_df = answers(
        spark,
        ("A", dict.fromkeys("234", fields())),
        ("FAILED", None),
        ("NEW", {"1": fields()}),
    )
    assert values(reconcile_with_source(history_df, responses_df)) == [
        ("A", 1, 2, 1, "3", "1"),
        ("NEW", 0, 1, 0, "1", None),
    ]


def test_bar_is_restated_when_latest_response_matches_no_stored_row(spark):
    unchanged_fields = fields(open="1e1", high="12", low="9")
    history_df = make_df(
        spark,
        [
            make_stored_bar("A", "1"),
            make_stored_bar("A", "1", 5.0),
            make_stored_bar("A", "2"),
        ],
        HISTORY_SCHEMA,
    )
    changed_fields = unchanged_fields | {"4. close": "11.5", "5. volume": "7"}
    responses_df = answers(
        spark,
        ("A", {"1": changed_fields, "2": unchanged_fields}),
        ("A", {"1": unchanged_fields, "2": changed_fields, "3": changed_fields}),
    )
    assert values(find_restated_bars(history_df, responses_df)) == [
        ("A", "2", "close,volume", 11.0, 11.5)
    ]


def test_bar_reverting_to_earlier_values_gets_new_version(spark):
    records = [(1, 1, "5"), (2, 2, "9"), (2, 3, "5"), (4, 4, "6"), (7, 5, "5")]
    rows = [
        make_flat_bar(
            "A", "1", snapshot_id=snapshot_id, request_id=request_id, close=close
        )
        for snapshot_id, request_id, close in records
    ]
    versions_df = deliveries.bar_versions(make_df(spark, rows, FETCHED_BARS_SCHEMA))
    assert values(
        versions_df, "version", "close", "from_snapshot", "to_snapshot", "n_runs"
    ) == [(1, "5", 1, 4, 2), (2, "6", 4, 7, 1), (3, "5", 7, None, 1)]


def test_field_profile_counts_raw_strings_and_compares_values_numerically(spark):
    rows = [
        make_flat_bar("A", "1", snapshot_id=3, high=high)
        for high in ("9", "9", "1e1", " 10 ", "n/a", "NaN", None)
    ]
    profile_df = deliveries.profile_bar_fields(
        make_df(spark, rows, FETCHED_BARS_SCHEMA)
    )
    assert values(profile_df.filter("field = 'high'")) == [
        (3, "high", 7, 1, 2, 5, 4, 9.0, 10.0)
    ]


def test_latest_bars_skips_invalid_bars(spark):
    latest_df = prices.latest_bars(
        history(spark, A=[1, 2, 3], B=[4, -5], UNUSABLE=[-1])
    )
    assert values(latest_df, "symbol", "close", "days_behind") == [
        ("A", 3.0, 0),
        ("B", 4.0, 60),
    ]


def test_rolling_statistics_use_calendar_month_windows(spark):
    rolling_df = prices.rolling_statistics(history(spark, A=[1, 2, 8, *[None] * 10, 4]))
    assert_rows(
        rolling_df.drop("symbol"),
        [
            (month(0), 1, 1.0, 1.0, 1.0, None),
            (month(1), 2, 1.5, 1.0, 2.0, None),
            (month(2), 3, 11 / 3, 1.0, 8.0, math.log(2) * math.sqrt(6)),
            (month(13), 2, 6.0, 4.0, 8.0, None),
        ],
    )


def test_months_roll_up_into_quarters_and_years(spark):
    rows = [
        make_stored_bar(
            "A", make_month_label(0), 2.0, open=1.0, high="9", low="0.5", volume="10"
        ),
        make_stored_bar("A", make_month_label(2, day=10), 50.0, high="99"),
        make_stored_bar(
            "A",
            make_month_label(2),
            3.0,
            open=2.0,
            high="10",
            low="n/a",
            volume="1,000",
        ),
        make_stored_bar(
            "A", make_month_label(3), 4.0, open=3.0, high="5", low="3", volume="5"
        ),
    ]
    assert values(
        prices.rollup_bars(make_df(spark, rows, HISTORY_SCHEMA)).drop("symbol")
    ) == [
        ("quarter", month(0), 1, 10, 0.5, 3, 10, 2),
        ("quarter", month(3), 3, 5, 3, 4, 5, 1),
        ("year", month(0), 1, 10, 0.5, 4, 15, 3),
    ]


def test_closes_are_adjusted_for_later_splits_and_reverse_splits(spark):
    open_close_pairs = [(100.0, 100.0), (25.2, 20.0), (40.0, 42.0), (17.0, 18.0)]
    rows = [
        make_stored_bar("A", make_month_label(offset), close, open=open_price)
        for offset, (open_price, close) in enumerate(open_close_pairs)
    ]
    assert_rows(
        prices.split_adjusted_closes(make_df(spark, rows, HISTORY_SCHEMA)).drop(
            "symbol", "close"
        ),
        [
            (month(0), 1.0, 50.0),
            (month(1), 4.0, 40.0),
            (month(2), 0.5, 42.0),
            (month(3), 1.0, 18.0),
        ],
    )


def test_halt_ends_when_trading_resumes_or_month_is_missing(spark):
    close_volume_by_month = {
        0: (10.0, "0"),
        1: (10.0, "00"),
        2: (5.0, "7"),
        3: (5.0, "0"),
        5: (5.0, "0"),
    }
    rows = [
        make_stored_bar("A", make_month_label(offset), close, volume=volume)
        for offset, (close, volume) in close_volume_by_month.items()
    ]
    assert values(
        prices.trading_halts(make_df(spark, rows, HISTORY_SCHEMA)).drop("symbol")
    ) == [
        (month(0), month(1), 2, -0.5),
        (month(3), month(3), 1, None),
        (month(5), month(5), 1, None),
    ]


def test_dry_run_reports_upsert_action_for_each_key(spark):
    history_df = make_df(
        spark,
        [make_stored_bar(key, "") for key in ("kept", "same", "same", "changed")],
        HISTORY_SCHEMA,
    )
    staged_rows = [
        make_staged_bar("same", "", high="12", low="9"),
        make_staged_bar("changed", ""),
        make_staged_bar("new", ""),
    ]
    assert values(
        plan_changes(
            history_df,
            make_df(
                spark,
                [*staged_rows, make_staged_bar("no key", "", pk=None)],
                STAGE_SCHEMA,
            ),
        )
    ) == [
        ("changed", "replace", 1, 1),
        ("kept", "keep", 1, 0),
        ("new", "insert", 0, 1),
        ("same", "unchanged", 2, 1),
    ]


def test_combine_feeds_preserves_duplicates_and_maps_fields_by_name(spark):
    reversed_fields = dict(reversed(fields(open="1", close="2").items()))
    flat_df = make_df(
        spark,
        [make_flat_bar("B", "1", snapshot_id=2, open="3", close="4")] * 2,
        FETCHED_BARS_SCHEMA,
    )
    combined_df = combine_feeds(
        answers(spark, ("A", {"1": reversed_fields}), ("FAILED", None)), flat_df
    )
    assert values(combined_df, "feed", "snapshot_id", "symbol", "open", "close") == [
        *[("flat", 2, "B", "3", "4")] * 2,
        ("json", 1, "A", "1", "2"),
    ]


def test_renamed_symbol_history_is_stitched_under_latest_symbol(spark):
    stitched_df = identity.stitch_close_histories(
        history(spark, OLD=[1, 2, 3, 4], NEW=[None, 2, 3, 4, 5], OTHER=[1, 2])
    )
    assert values(stitched_df, "instrument", "close", "source_symbol") == [
        ("NEW", 1, "OLD"),
        *[("NEW", close, "NEW") for close in (2, 3, 4, 5)],
        *[("OTHER", close, "OTHER") for close in (1, 2)],
    ]
