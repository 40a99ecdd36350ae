"""Tests for quality filtering. All texts are synthetic, and some are deliberately low quality."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import queries, sql
from barflow.llm.datasets import read_corpus
from barflow.llm.quality import STATISTICS, QualityFilter, text_statistics
from barflow.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    chi_square_cdf,
)
from barflow.operators.skew import KeyCensus
from tests.llm.support import EDGE_CASE_ROWS, prose, run_sql, table
from tests.support import assert_same_rows, get_executed_plan, values


def documents(spark, rows: list[tuple]):
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
    )


def points(spark, *cohorts: np.ndarray):
    rows = [
        (cohort, point)
        for cohort, members in enumerate(cohorts)
        for point in members.tolist()
    ]
    return table(spark, rows, cohort=pa.int64(), point=pa.list_(pa.float64()))


def compute_reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_capitals, n_digits = (
        len(re.findall(pattern, text)) for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]")
    )
    n_chars = sum(map(len, words))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        n_chars,
        n_symbols,
        n_dup_lines,
        len(repeated),
        len(lines),
        n_capitals,
        n_digits,
    )


def test_statistics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(1)
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        *(prose(rng, n_words, 4) for n_words in range(1, 40)),
        "a a a a",
        "A b\nA b\n\n \n\nA b \nA b\r\nA b",
        "<p>#1 *$5* & 10%|\xa0\x0b😀",
        # With this many trigrams, some collide on the part of the hash used as the sort key.
        " ".join(map(str, range(400_000))),
    ]
    stats_df = text_statistics(
        documents(
            spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
        )
    )
    assert sorted(values(stats_df, "doc_id", *STATISTICS)) == [
        (n, *compute_reference_counts(t)) for n, t in enumerate(texts)
    ]
    assert not re.search("Exchange|Python|Arrow|Pandas", get_executed_plan(stats_df))


def test_chi_square_quantiles_match_published_tables():
    quantiles = [
        chi_square_quantile(p, dof)
        for p, dof in [(0.95, 1), (0.5, 2), (0.975, 6), (0.999, 7)]
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 14.449, 24.322], abs=1e-3)


def test_minimum_covariance_determinant_matches_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    shear = [[1, 0.8], [0, 0.3]]
    cohorts = [
        np.vstack([rng.normal(size=(9, 2)) @ shear, rng.normal(6, 3, (3, 2))])
        for _ in range(3)
    ]
    points_df = points(spark, *cohorts)
    estimator = RobustCovariance([1e-6, 1e-6], support=0.75, n_starts=60)
    estimates_df = estimator.tightest(points_df, KeyCensus.of(points_df, on=["cohort"]))
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    for estimate, members in zip(sorted(estimates_df.collect()), cohorts, strict=True):
        best = np.array(
            min(
                combinations(members, 9),
                key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
            )
        )
        covariance = consistency_factor * np.cov(best.T, ddof=0)
        assert estimate.centre == pytest.approx(best.mean(axis=0))
        assert estimate.precision == pytest.approx(np.linalg.inv(covariance).ravel())
        assert estimate.log_determinant == pytest.approx(
            np.linalg.slogdet(covariance)[1]
        )


def test_fit_tolerates_one_third_outliers_and_applies_floors_to_identical_points(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    # These outliers cannot be detected from any single coordinate, and most random starts converge on them.
    outliers = rng.normal([1.5, -1.5, 0], [0.3, 0.3, 2], (1500, 3))
    mixed = np.vstack(
        [rng.multivariate_normal(np.zeros(3), covariance, 3000), outliers]
    )
    estimator = RobustCovariance([0.01] * 3, n_starts=100)
    mixed_fit, constant_fit = sorted(
        estimator.fit(points(spark, mixed, np.ones((5, 3)))).collect()
    )
    assert mixed_fit.centre == pytest.approx([0, 0, 0], abs=0.1)
    # With this many outliers the final step trims almost no inliers, but it still corrects for trimming 2.5%.
    expected_cov = (
        np.cov(mixed[:3000].T)
        * 0.975
        / chi_square_cdf(chi_square_quantile(0.975, 3), 5)
    )
    assert np.linalg.inv(np.reshape(mixed_fit.precision, (3, 3))) == pytest.approx(
        expected_cov, abs=0.05
    )
    assert constant_fit.centre == [1, 1, 1] and constant_fit.precision == pytest.approx(
        np.eye(3).ravel() / 0.01**2
    )


def test_documents_are_scored_against_their_cohort_despite_duplicated_junk(spark):
    rng = random.Random(4)

    def make_prose() -> str:
        return prose(rng, rng.randrange(80, 300))

    def make_table_text() -> str:
        return make_prose().replace(" ", "| ")

    junk = make_table_text()
    cases = {
        "prose": ([(make_prose(), "en", "news") for _ in range(150)], False, True),
        "copies of one table among the prose": (
            [(junk, "en", "news")] * 400,
            False,
            False,
        ),
        "shouting": (
            [(make_prose().upper(), "en", "news") for _ in range(20)],
            False,
            False,
        ),
        "a source of tables": (
            [(make_table_text(), "en", None) for _ in range(60)],
            False,
            True,
        ),
        "prose among the tables": ([(make_prose(), "en", None)], False, False),
        "a small source": ([(make_prose(), "en", "blog")], False, True),
        "junk of a small source": (
            [(make_prose().upper(), "en", "spam") for _ in range(3)],
            False,
            False,
        ),
        "a small language": ([(make_prose(), None, "en")], False, True),
        "junk of a small language": (
            [(make_prose().upper(), "xx", "news")],
            False,
            False,
        ),
        "short": (
            [(prose(rng, 49), "en", "news"), (None, "en", "news"), ("", None, None)],
            True,
            False,
        ),
        "repetitive": ([((prose(rng, 40) + " ") * 2, "en", "news")], True, False),
    }
    rows = [
        (case_id, *row)
        for case_id, (docs, _, _) in enumerate(cases.values())
        for row in docs
    ]
    results = values(
        QualityFilter().judge(documents(spark, rows)), "doc_id", "base_failed", "kept"
    )
    actual = Counter((list(cases)[case_id], *flags) for case_id, *flags in results)
    assert actual == {
        (name, failed, kept): len(docs) for name, (docs, failed, kept) in cases.items()
    }


def test_saved_baselines_filter_junk_batch_and_report_rejection_reasons(
    spark, tmp_path
):
    rng = random.Random(5)
    quality_filter = QualityFilter()

    def make_prose() -> str:
        return prose(rng, rng.randrange(80, 300))

    quality_filter.fit(
        documents(spark, [(n, make_prose(), "en", "news") for n in range(80)])
    ).write.parquet(f"{tmp_path}/norms")
    baselines_df = spark.read.parquet(f"{tmp_path}/norms")
    batch = [
        *[(make_prose().upper(), "en", "news", "capitals") for _ in range(60)],
        (make_prose(), "en", "a new source", None),
        (make_prose(), "a new language", None, None),
        (make_prose().replace(" ", "| "), "a new language", None, "symbols"),
        (None, None, None, "too_short"),
        ("again " * 50, "en", "news", "too_repetitive"),
    ]
    batch_df = documents(
        spark, [(doc_id, *row[:3]) for doc_id, row in enumerate(batch)]
    )
    results = sorted(quality_filter.judge(batch_df, baselines_df).collect())
    assert [(row.kept, row.cause) for row in results] == [
        (cause is None, cause) for *_, cause in batch
    ]

    # All three cohorts were fitted on the same points, so their estimates are identical.
    baseline, (n_words, n_chars, *_, n_capitals, n_digits) = (
        baselines_df.first(),
        compute_reference_counts(batch[0][0]),
    )
    features = [
        np.log(n_chars / n_words),
        0,
        (n_capitals / n_chars) ** 0.5,
        (n_digits / n_chars) ** 0.5,
        0,
        0,
    ]
    offset = np.subtract(features, baseline.centre)
    assert results[0].distance ** 2 == pytest.approx(
        offset @ np.reshape(baseline.precision, (6, 6)) @ offset
    )
    assert (
        quality_filter.judge(batch_df, baselines_df.limit(0))
        .where("kept = base_failed")
        .isEmpty()
    )


def test_falls_back_to_base_rules_without_cohort(spark):
    half_repeated = " ".join([*map(str, range(25)), *map(str, range(75))])
    rows = [
        (*row, None, None)
        for row in [*EDGE_CASE_ROWS, (1, half_repeated), (2, half_repeated[:-3])]
    ]
    result_df = QualityFilter().judge(documents(spark, rows))
    expected = [(doc_id, doc_id != 1, doc_id == 1, None) for doc_id, *_ in rows]
    assert values(result_df, "doc_id", "base_failed", "kept", "distance") == sorted(
        expected, key=repr
    )
    assert QualityFilter().judge(documents(spark, [])).isEmpty()


def test_query_matches_sql_statistics_and_held_out_labels(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        result_df.drop("kept", "distance"), run_sql(sql.TEXT_STATISTICS, sample_dir)
    )
    labelled_df = result_df.where("NOT base_failed").join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(values(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[0, False] >= 20 * confusion_matrix[0, True]
        and confusion_matrix[0, False]
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
