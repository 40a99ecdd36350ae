import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.whitening import Whitening, quantise
from tests.llm.support import table
from tests.support import values


def make_vectors_df(spark, rows: list):
    return table(
        spark, list(enumerate(rows)), vec_id=pa.int64(), vector=pa.list_(pa.int64())
    ).repartition(3)


def compute_exact_covariance(rows: list[list[int]]) -> list[list[float]]:
    centred = [
        [value - Fraction(sum(column), len(rows)) for value in column]
        for column in zip(*rows)
    ]
    return [
        [
            float(sum(a * b for a, b in zip(col_a, col_b)) / len(rows))
            for col_b in centred
        ]
        for col_a in centred
    ]


@pytest.mark.parametrize(
    ("spread", "origin"), [(20, 1_000_000), (20, 2**60), (2**56, -(2**59))]
)
def test_covariance_is_exact_for_large_offsets_and_ranges(spark, spread, origin):
    rng = np.random.default_rng(1)
    rows = (
        rng.integers(-spread, spread, (41, 5)) @ np.triu(np.ones((5, 5), int)) + origin
    ).tolist()
    vectors_df = make_vectors_df(spark, rows + [rows[0]] * 30)
    model = Whitening.fit(vectors_df, n_components=3)
    assert model.covariance.tolist() == compute_exact_covariance(rows)

    sums = [sum(column) for column in zip(*rows)]
    scaled = [[41 * value - total for value, total in zip(row, sums)] for row in rows]
    u, singular_values, _ = np.linalg.svd(np.array(scaled, float), full_matrices=False)
    actual = sorted(model.transform(vectors_df).collect())
    whitened = np.array([row.whitened for row in actual[:41]])
    assert whitened == pytest.approx(
        u[:, :3] * np.sign(u[0, :3] * whitened[0]) * math.sqrt(41), abs=1e-9
    )
    assert model.explained == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    assert model.identity_error == pytest.approx(
        np.abs(np.cov(whitened.T, ddof=0) - np.eye(3)).max(), abs=1e-13
    )
    assert 0 < model.identity_error < 1e-12

    deviations = [sum(value * value for value in row) for row in scaled]
    assert [row.deviation for row in actual[:41]] == [
        total if total < 10**38 else None for total in deviations
    ]
    assert len(actual) == 71 and actual[-1].whitened == pytest.approx(
        actual[0].whitened
    )


def test_quantise_drops_invalid_embeddings_and_floors_valid_ones(spark):
    embeddings = [
        [0.5, -0.01],
        None,
        [0.5, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1e30, 0.0],
        [],
        [-0.0, 0.99],
    ]
    embeddings_df = table(
        spark,
        list(enumerate(embeddings)),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    assert values(quantise(embeddings_df, 64)) == [(0, [32, -1]), (6, []), (7, [0, 63])]


def test_ignores_malformed_vectors_and_drops_zero_variance_components(spark):
    vectors_df = make_vectors_df(
        spark, [[0, 0, 7], [2, 4, 7], [2, 4, 7], None, [], [1], [1, None, 7]]
    )
    model = Whitening.fit(vectors_df)
    assert (model.n_vectors, model.variances.tolist(), model.explained.tolist()) == (
        2,
        [5.0],
        [1.0],
    )
    actual = [
        (row.vec_id, round(*row.whitened, 9), row.deviation)
        for row in model.transform(vectors_df).collect()
    ]
    assert sorted(actual) == [(0, -1.0, 20), (1, 1.0, 20), (2, 1.0, 20)]


def test_whitens_components_with_equal_variances(spark):
    model = Whitening.fit(make_vectors_df(spark, [[1, 0], [-1, 0], [0, 1], [0, -1]]))
    assert model.variances.tolist() == [0.5, 0.5] and model.identity_error < 1e-12


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([[None], [], None], []), ([[3, 4]], [(0, [], 0)])]
)
def test_too_few_vectors_yield_model_without_components(spark, rows, expected):
    model = Whitening.fit(make_vectors_df(spark, rows))
    assert values(model.transform(make_vectors_df(spark, rows))) == expected
    assert not len(model.explained)


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_loaded_model_matches_original_on_new_vectors(spark, tmp_path, n_rows):
    rows = (
        np.random.default_rng(2).integers(-50, 50, (n_rows + 5, 4)) + 2**60
    ).tolist()
    model = Whitening.fit(make_vectors_df(spark, rows[5:]), n_components=2)
    new_df = make_vectors_df(spark, rows[:5])
    model.save(spark, f"{tmp_path}/model")
    loaded = Whitening.load(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(value, vars(loaded)[name]) for name, value in vars(model).items()
    )
    for actual, expected in zip(
        *(sorted(m.transform(new_df).collect()) for m in (loaded, model)), strict=True
    ):
        assert (
            actual.deviation == expected.deviation
            and actual.whitened == pytest.approx(expected.whitened, abs=1e-12)
        )
