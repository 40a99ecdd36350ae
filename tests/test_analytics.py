"""Tests for analytics that cannot be expressed in SQL, and edge cases for some that can."""

import math
import random
import re
import statistics
from collections import defaultdict

import pytest

from barflow.analytics import baskets, identity, market, recurrences, sql
from barflow.analytics.identity import link_renamed_symbols
from barflow.reports.deliveries import estimate_key_counts
from barflow.reports.sql import EXACT_KEY_COUNTS
from barflow.schemas import HISTORY_SCHEMA
from barflow.sources.datasets import read_dataset
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_month_label,
    run_sql,
    make_stored_bar,
    values,
    write_datasets,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_returns(data_dir: str, group_col: str, return_col: str) -> dict:
    grouped = defaultdict(dict)
    for row in run_sql(f"WITH {sql.RETURNS_CTES} FROM returns", data_dir).to_pylist():
        grouped[row[group_col]][row["month" if group_col == "symbol" else "symbol"]] = (
            row[return_col]
        )
    return grouped


def brute_force_flags(returns: dict) -> dict:
    flags, iteration = {}, 0
    while (
        len(
            remaining := {
                month: value for month, value in returns.items() if month not in flags
            }
        )
        >= 12
    ):
        iteration += 1
        mean, stddev = statistics.mean(remaining.values()), statistics.stdev(
            remaining.values()
        )
        outlier_months = [
            month
            for month, value in remaining.items()
            if abs(value - mean) > 3 * stddev
        ]
        if not outlier_months:
            break
        flags |= dict.fromkeys(outlier_months, iteration)
    return flags


def assert_clipping_matches_brute_force(spark, data_dir: str) -> dict:
    expected = {
        (symbol, month): iteration
        for symbol, returns in group_returns(data_dir, "symbol", "logarithmic").items()
        for month, iteration in brute_force_flags(returns).items()
    }
    flagged = recurrences.clip_outlier_returns(
        read_dataset(spark, data_dir, "price_history")
    ).collect()
    assert len(flagged) == len(expected) > 0
    assert {(row.symbol, row.month): row.flag_round for row in flagged} == expected
    return expected


def test_clipping_matches_brute_force(spark, data_dir):
    assert_clipping_matches_brute_force(spark, data_dir)


def test_clipping_iterates_until_convergence(spark, tmp_path):
    def make_series(symbol, returns):
        return [
            make_stored_bar(
                symbol, make_month_label(month), math.exp(sum(returns[:month]))
            )
            for month in range(len(returns) + 1)
        ]

    nested_outliers = [(-4.0) ** -n for n in range(15)]
    rows = (
        make_series("NESTED", nested_outliers + [0.0] * 30)
        + make_series("SHORT", [0.0] * 10 + [5.0])
        + make_series("TWELVE", [0.0] * 10 + [0.1, 5.0])
    )
    flags = assert_clipping_matches_brute_force(
        spark, write_datasets(tmp_path, price_history=rows)
    )
    assert max(flags.values()) == 15
    assert [symbol for symbol, _ in flags if symbol != "NESTED"] == ["TWELVE"]


def test_smoothing_does_not_truncate_long_series(spark):
    midpoints = [1 + month % 7 for month in range(6000)]
    history_df = make_df(
        spark,
        (
            make_stored_bar("A", make_month_label(month), avg=float(value))
            for month, value in enumerate(midpoints)
        ),
        HISTORY_SCHEMA,
    )
    slow_ema = [float(midpoints[0])]
    for value in midpoints[1:]:
        slow_ema.append(2 / 27 * value + 25 / 27 * slow_ema[-1])
    smoothed = recurrences.smoothed_midpoints(history_df).orderBy("month").collect()
    assert [row.slow for row in smoothed] == pytest.approx(slow_ema, rel=1e-12)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    returns = group_returns(data_dir, "month", "simple")
    rows = market.approx_return_quantiles(
        read_dataset(spark, data_dir, "price_history")
    ).collect()
    assert {row.month: row.n_returns for row in rows} == {
        month: len(symbols) for month, symbols in returns.items()
    }
    for row in rows:
        sorted_returns = sorted(returns[row.month].values())
        n = row.n_returns
        for name, q in market.QUANTILES.items():
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n) + 1)
            assert (
                sorted_returns[min_rank - 1]
                <= row[name]
                <= sorted_returns[max_rank - 1]
            )


def test_key_count_estimates_are_within_five_percent(spark, data_dir):
    exact = sorted(
        tuple(row.values()) for row in run_sql(EXACT_KEY_COUNTS, data_dir).to_pylist()
    )
    estimates = sorted(
        values(estimate_key_counts(read_dataset(spark, data_dir, "fetched_bars")))
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2:] for row in estimates] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def test_correlations_match_sql_when_watchlists_are_split_into_blocks(
    spark, sample_dir
):
    watchlist_df, history_df = (
        read_dataset(spark, sample_dir, name) for name in ("watchlist", "price_history")
    )
    assert_same_rows(
        baskets.watchlist_correlations(watchlist_df, history_df, block_size=4),
        run_sql(sql.WATCHLIST_CORRELATIONS, sample_dir),
    )


def test_correlations_salt_skewed_symbols_when_broadcast_is_disabled(
    spark, sample_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(baskets, "_MEMBERS_PER_PIECE", 10)
    watchlist_df, history_df = (
        read_dataset(spark, sample_dir, name) for name in ("watchlist", "price_history")
    )
    correlations_df = baskets.watchlist_correlations(watchlist_df, history_df)
    assert all(
        re.search(
            rf"hashpartitioning\(symbol_{side}#\d+, _salt",
            get_executed_plan(correlations_df),
        )
        for side in "ab"
    )
    assert_same_rows(correlations_df, run_sql(sql.WATCHLIST_CORRELATIONS, sample_dir))


@pytest.mark.parametrize(
    "rare_holders", [1, 5, 32], ids=["all crowded", "mixed", "all rare"]
)
def test_links_symbols_whose_shared_bars_also_occur_in_earlier_sorting_symbols(
    spark, tmp_path, rare_holders
):
    """Bars are sampled from a small pool, so most are widely shared and most pairs just miss the link threshold."""
    rng = random.Random(5)
    pool = [
        (make_month_label(month), close)
        for month in range(14)
        for close in (1.0, 2.0, 3.0)
    ]
    bars_by_symbol = {f"S{i:02d}": rng.sample(pool, 6) for i in range(40)}
    # Y and Z share three bars, and every subset of one or two also occurs in a symbol that sorts earlier.
    shared_bars = [(make_month_label(month), 9.0) for month in range(3)]
    bars_by_symbol |= {"Y": shared_bars, "Z": shared_bars} | {
        f"X{n}": [
            *shared_bars[:n],
            *shared_bars[n + 1 :],
            (make_month_label(5), 10.0 + n),
        ]
        for n in range(3)
    }
    bars_by_symbol |= {f"W{n}": [(make_month_label(5), 10.0 + n)] for n in range(3)}
    rows = [
        make_stored_bar(symbol, label, close)
        for symbol, bars in bars_by_symbol.items()
        for label, close in bars
    ]
    rows += [
        make_stored_bar(symbol, make_month_label(month), volume="0")
        for symbol in bars_by_symbol
        for month in range(20, 24)
    ]
    data_dir = write_datasets(tmp_path, price_history=rows)

    expected = run_sql(sql.LINK_RENAMED_SYMBOLS, data_dir)
    assert {"symbol": "Z", "group_symbol": "Y", "group_size": 2} in expected.to_pylist()
    assert_same_rows(
        link_renamed_symbols(
            read_dataset(spark, data_dir, "price_history"), rare_holders
        ),
        expected,
    )


def test_hub_symbol_links_only_to_symbols_sharing_three_bars(spark, tmp_path):
    rows = [
        make_stored_bar(symbol, f"label {n}")
        for n in range(6000)
        for symbol in ("HUB", f"S{n // 2}")
    ]
    rows += [make_stored_bar("S7", "label 100")]
    linked_df = link_renamed_symbols(
        read_dataset(
            spark, write_datasets(tmp_path, price_history=rows), "price_history"
        )
    )
    assert sorted(linked_df.filter("group_size > 1").collect()) == [
        ("HUB", "HUB", 2),
        ("S7", "HUB", 2),
    ]


def test_monthly_factors_reproduce_the_loadings(spark, awkward_dir):
    loadings_df, factors_df = market.common_return_factor(
        read_dataset(spark, awkward_dir, "price_history")
    )
    factor_by_month = dict(factors_df.collect())
    expected = {
        symbol: (
            0.01
            + sum(
                factor_by_month[month] * max(-0.5, min(0.5, value))
                for month, value in returns.items()
            )
        )
        / (0.01 + sum(factor_by_month[month] ** 2 for month in returns))
        for symbol, returns in group_returns(
            awkward_dir, "symbol", "logarithmic"
        ).items()
    }
    assert dict(values(loadings_df, "symbol", "loading")) == pytest.approx(expected)


def test_top_movers_prunes_columns_and_applies_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(
        market.top_movers(read_dataset(spark, awkward_dir, "price_history"))
    )
    assert "ReadSchema: struct<week_from:string,close:double,symbol:string>" in plan
    assert "10, Partial" in plan


def test_widely_shared_bars_generate_few_candidate_triples(spark, monkeypatch):
    # Two distinct parabolas modulo a prime agree in at most two months, while about 18 symbols share each bar.
    parabolas = random.Random(6).sample(
        [(a, b, c) for a in range(17) for b in range(17) for c in range(17)], 300
    )
    closes = {
        f"S{n:03d}": [(a * x * x + b * x + c) % 17 for x in range(17)]
        for n, (a, b, c) in enumerate(parabolas)
    }
    closes["TWIN"] = closes["S299"][:3]
    rows = [
        make_stored_bar(symbol, make_month_label(x), close + 1.0)
        for symbol in closes
        for x, close in enumerate(closes[symbol])
    ]
    original_extend = identity._with_one_more_bar
    candidate_dfs = []
    monkeypatch.setattr(
        identity,
        "_with_one_more_bar",
        lambda sets: candidate_dfs.append(original_extend(sets)) or candidate_dfs[-1],
    )
    linked_df = link_renamed_symbols(
        make_df(spark, rows, HISTORY_SCHEMA), rare_holders=4
    ).filter("group_size > 1")
    assert values(linked_df) == [("S299", "S299", 2), ("TWIN", "S299", 2)]
    assert candidate_dfs[1].count() < len(rows) / 10
