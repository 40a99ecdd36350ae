"""Tests for model accuracy on synthetic market data with a known generating process."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, when

from barflow.cluster import observe_metrics
from barflow.models import forecasts, neighbours
from barflow.models.anomalies import score_suspect_bars
from barflow.models.clusters import cluster_symbols
from barflow.models.profiles import build_return_profiles
from barflow.schemas import HISTORY_SCHEMA
from barflow.sources.datasets import read_dataset
from tests.support import make_df, make_month_label, make_stored_bar, values

N_SYMBOLS, N_MONTHS, N_SECTORS = 160, 40, 8
FORECAST_FUNCTIONS = [
    forecasts.forecast_volume,
    forecasts.predict_large_moves,
    forecasts.predict_next_direction,
]


@pytest.fixture(scope="module")
def market_rows() -> list[dict]:
    """Generate monthly bars where each symbol tracks its sector, with its own volatility, drift and base volume."""
    rng = np.random.default_rng(11)
    sector_returns = rng.normal(0, 1, (N_SECTORS, N_MONTHS))
    rows = []
    for i in range(N_SYMBOLS):
        volatility = rng.uniform(0.02, 0.12)
        drift = rng.normal(0, 0.02)
        mean_log_volume, close = rng.uniform(8, 15), 50.0
        for month in range(N_MONTHS):
            open_price = close
            close *= math.exp(
                drift
                + volatility
                * (sector_returns[i % N_SECTORS, month] + 0.3 * rng.normal())
            )
            high = max(open_price, close) * (1 + volatility / 2)
            low = min(open_price, close) * (1 - volatility / 2)
            volume = int(math.exp(mean_log_volume + rng.normal(0, 0.4)))
            string_fields = {
                "high": f"{high:.6f}",
                "low": f"{low:.6f}",
                "volume": str(volume),
            }
            rows.append(
                make_stored_bar(
                    f"S{i}",
                    make_month_label(month),
                    close,
                    open=open_price,
                    **string_fields,
                )
            )
    return rows


@pytest.fixture(scope="module")
def market(spark, market_rows):
    malformed_rows = [
        make_stored_bar("S0", "2021-02-30"),
        make_stored_bar("S1", make_month_label(5, 2), float("nan")),
        make_stored_bar("LONE", make_month_label(3), volume="n/a"),
    ]
    return make_df(
        spark, market_rows + market_rows[:50] + malformed_rows, HISTORY_SCHEMA
    )


def compute_auc(outcomes: list[tuple[bool, float]]) -> float:
    """Return the ROC AUC: the probability that a random positive scores higher than a random negative."""
    positives, negatives = (
        np.array([score for label, score in outcomes if label == target])
        for target in (True, False)
    )
    return float(np.mean((1 + np.sign(positives[:, None] - negatives[None, :])) / 2))


def compute_relative_mae(rows: list) -> float:
    """Return the forecast's mean absolute error relative to a naive baseline that repeats the previous month."""
    return sum(abs(row.predicted - row.actual) for row in rows) / sum(
        abs(row.previous - row.actual) for row in rows
    )


def test_volume_forecast_beats_naive_baseline(market):
    rows = forecasts.forecast_volume(market).collect()
    assert len(rows) == N_SYMBOLS * 12
    assert compute_relative_mae(rows) < 0.85


def test_large_move_classifier_meets_auc_threshold(market):
    outcomes = values(
        forecasts.predict_large_moves(market), "large_move", "probability"
    )
    assert len(outcomes) == N_SYMBOLS * 12
    assert compute_auc(outcomes) > 0.7


def test_direction_classifier_learns_trends_and_predicts_next_month(market):
    rows = forecasts.predict_next_direction(market).collect()
    assert (
        compute_auc(
            [
                (row.went_up, row.probability_up)
                for row in rows
                if row.went_up is not None
            ]
        )
        > 0.55
    )
    unlabelled_months = [row.month.isoformat() for row in rows if row.went_up is None]
    assert unlabelled_months == [make_month_label(N_MONTHS, 1)] * N_SYMBOLS


@pytest.mark.parametrize(
    ("forecast", "column"),
    list(zip(FORECAST_FUNCTIONS, ["predicted", "probability", "probability_up"])),
)
def test_forecasts_have_no_lookahead_leakage(market, forecast, column):
    month = N_MONTHS - 6
    is_future = col("week_from") >= make_month_label(month, 1)
    overrides = {"close": col("close") * 3, "high": lit("999"), "volume": lit("7")}
    perturbed_df = market.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    before, after = (
        dict(
            values(
                forecast(df).filter(col("month") == make_month_label(month, 1)),
                "symbol",
                column,
            )
        )
        for df in (market, perturbed_df)
    )
    assert len(before) == N_SYMBOLS
    assert after == pytest.approx(before, rel=1e-6)


@pytest.mark.parametrize("forecast", FORECAST_FUNCTIONS)
def test_forecasts_handle_insufficient_training_data(spark, forecast):
    history_df = make_df(
        spark,
        [
            make_stored_bar("A", make_month_label(month), 10.0 + month)
            for month in range(4)
        ],
        HISTORY_SCHEMA,
    )
    rows = forecast(history_df).collect()
    assert len(rows) >= 2
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_forecasts_beat_baselines_on_sample_data(spark, sample_dir):
    history_df = read_dataset(spark, sample_dir, "price_history")
    assert compute_relative_mae(forecasts.forecast_volume(history_df).collect()) < 0.95
    assert (
        compute_auc(
            values(
                forecasts.predict_large_moves(history_df), "large_move", "probability"
            )
        )
        > 0.55
    )


def test_profiles_require_twelve_returns_with_nonzero_variance(spark, market_rows):
    flat_rows = [
        make_stored_bar("FLAT", make_month_label(month)) for month in range(N_MONTHS)
    ]
    gap_rows = [
        row | {"symbol": "GAP"}
        for row in market_rows[:N_MONTHS]
        if row["week_from"] != make_month_label(N_MONTHS - 14)
    ]
    ((symbol, profile),) = build_return_profiles(
        make_df(spark, market_rows[:N_MONTHS] + flat_rows + gap_rows, HISTORY_SCHEMA)
    ).collect()
    returns = np.diff(
        np.log([row["close"] for row in market_rows[N_MONTHS - 14 : N_MONTHS - 1]])
    )
    assert (symbol, profile) == (
        "S0",
        pytest.approx(list((returns - returns.mean()) / returns.std())),
    )


def test_cluster_inertia_is_comparable_to_true_sectors(market):
    profiles = {
        symbol: np.array(profile)
        for symbol, profile in build_return_profiles(market).collect()
    }

    def compute_squared_distances(assignments: dict) -> dict:
        centroids = {
            c: np.mean([profiles[s] for s in profiles if assignments[s] == c], axis=0)
            for c in set(assignments.values())
        }
        return {
            symbol: float(np.sum((profile - centroids[assignments[symbol]]) ** 2))
            for symbol, profile in profiles.items()
        }

    rows = cluster_symbols(market).collect()
    cluster_distances = compute_squared_distances(
        {row.symbol: row.cluster for row in rows}
    )
    assert {row.symbol: row.squared_distance for row in rows} == pytest.approx(
        cluster_distances
    )
    sector_distances = compute_squared_distances(
        {symbol: int(symbol[1:]) % N_SECTORS for symbol in profiles}
    )
    assert sum(cluster_distances.values()) <= 1.15 * sum(sector_distances.values())


@pytest.mark.parametrize("n_months", [20, 80])
def test_volume_model_is_fitted_on_both_small_and_large_inputs(spark, n_months):
    """With alternating volume, a fitted model can more than halve the naive error; shrinkage to the mean cannot."""
    rows = [
        make_stored_bar(
            "A", make_month_label(month), volume=["100", "10000"][month % 2]
        )
        for month in range(n_months)
    ]
    predictions = forecasts.forecast_volume(
        make_df(spark, rows, HISTORY_SCHEMA)
    ).collect()
    assert (
        statistics.mean(
            abs(row.predicted - row.actual) / abs(row.previous - row.actual)
            for row in predictions
        )
        < 0.5
    )


@pytest.mark.parametrize("n_symbols", [0, 1, 3, 8])
def test_clustering_and_neighbour_search_handle_few_symbols(
    spark, market_rows, n_symbols
):
    history_df = make_df(spark, market_rows[: n_symbols * N_MONTHS], HISTORY_SCHEMA)
    distances = [row.squared_distance for row in cluster_symbols(history_df).collect()]
    assert distances == pytest.approx([0] * n_symbols, abs=1e-20)
    assert neighbours.find_similar_symbols(history_df).count() == n_symbols * min(
        5, n_symbols - 1
    )


@pytest.mark.parametrize("members_per_cell", [512, 64], ids=["one level", "two levels"])
def test_neighbour_search_has_high_recall_on_random_and_duplicate_points(
    spark, members_per_cell
):
    points = np.random.default_rng(2).normal(size=(9000, 12))
    points[6000:] = points[0]
    points = (points - points.mean(axis=1, keepdims=True)) / points.std(
        axis=1, keepdims=True
    )
    profiles_df = spark.createDataFrame(
        [(str(n), point.tolist()) for n, point in enumerate(points)],
        "symbol string, profile array<double>",
    )
    neighbours_df = neighbours.find_nearest_neighbours(
        profiles_df, 5, rows_per_block=1000, members_per_cell=members_per_cell
    )
    result = neighbours_df.orderBy(col("symbol").cast("int"), "rank").toArrow()

    assert result["rank"].to_pylist() == [1, 2, 3, 4, 5] * len(points)
    neighbour_ids = np.array(result["neighbour"].to_pylist(), int).reshape(-1, 5)
    similarities = result["similarity"].to_numpy().reshape(-1, 5)
    recalls = []
    for i, point in enumerate(points):
        exact_similarities = points @ point / 12
        exact_similarities[i] = -np.inf
        assert len(set(neighbour_ids[i])) == 5
        assert np.allclose(similarities[i], exact_similarities[neighbour_ids[i]])
        recalls.append(
            np.mean(similarities[i] >= np.partition(exact_similarities, -5)[-5] - 1e-9)
        )
    assert (np.diff(similarities) <= 0).all()
    assert statistics.mean(recalls[:6000]) > 0.9
    assert statistics.mean(recalls[6000:]) == 1


def test_flags_injected_anomalies_but_not_stock_splits(spark, market_rows):
    def scale_prices(row: dict, factor: float) -> dict:
        string_fields = {
            name: f"{float(row[name]) * factor:.6f}" for name in ("high", "low")
        }
        return (
            row
            | string_fields
            | {name: row[name] * factor for name in ("open", "close")}
        )

    anomalies = [
        ("jump", lambda row: scale_prices(row, 100)),
        ("range", lambda row: row | {"high": f"{float(row['high']) * 100:.4f}"}),
        ("activity", lambda row: row | {"volume": row["volume"] + "0000"}),
        ("outside_range", lambda row: row | {"close": row["close"] * 100}),
        ("high_below_low", lambda row: row | {"high": row["low"], "low": row["high"]}),
        ("bad_label", lambda row: row | {"week_from": "2021-02-30"}),
    ]
    rows, expected_reasons = list(market_rows), {}
    for i in range(60):
        row_index, (reason, inject_anomaly) = (
            i * N_MONTHS + 20,
            anomalies[i % len(anomalies)],
        )
        rows[row_index] = inject_anomaly(rows[row_index])
        expected_reasons[rows[row_index]["pk"]] = reason
    post_split = slice(100 * N_MONTHS + 20, 101 * N_MONTHS)
    rows[post_split] = [scale_prices(row, 0.1) for row in rows[post_split]]

    scored_rows = score_suspect_bars(make_df(spark, rows, HISTORY_SCHEMA)).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert {
        row.pk: row.reason for row in scored_rows if row.score > 0.5
    } == expected_reasons


def test_classifier_scores_in_session_with_observed_metrics(spark, sample_dir):
    observe_metrics(spark.range(1), n_rows=count("*"))[0].collect()
    scored_df = forecasts.predict_large_moves(
        read_dataset(spark, sample_dir, "price_history")
    )
    assert all(0 < row.probability < 1 for row in scored_df.collect())
