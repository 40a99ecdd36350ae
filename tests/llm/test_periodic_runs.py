"""Tests for periodic run detection. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import periodic_runs
from barflow.llm.ntt import PRIME, NumberTheoreticTransform, residues
from barflow.llm.periodic_runs import PeriodicRuns, most_repeated_run
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import get_executed_plan, values


def brute_force_periodic_runs(
    text: str | None, min_words: int = 24, min_repeats: int = 3
) -> tuple:
    """Find periodic runs by checking every period at every word offset."""
    words = [word.decode() for word in (text or "").encode().split()]
    word_ids = np.unique(words, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        for start, end in zip(
            boundaries[::2].tolist(), (boundaries[1::2] + period).tolist()
        ):
            if end - start >= max(min_words, min_repeats * period):
                runs.setdefault((start, end - start), period)
    dropped_positions = {
        i
        for (start, length), period in runs.items()
        for i in range(start + period, start + length)
    }
    sorted_runs = sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )
    return (
        len(words),
        sorted_runs,
        len(dropped_positions),
        " ".join(word for i, word in enumerate(words) if i not in dropped_positions),
    )


def describe_periodic_runs(detector: PeriodicRuns, texts: list) -> list[tuple]:
    return [
        (
            row["n_words"],
            [tuple(run.values()) for run in row["runs"]],
            row["n_dropped"],
            row["collapsed"],
        )
        for row in detector._describe(pa.array(texts, pa.string()), {}).to_pylist()
    ]


def make_fibonacci_word(n_words: int) -> str:
    previous, current = ["a"], ["a", "b"]
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@pytest.mark.parametrize("length", [2, 16, 64, 128, 8192])
def test_convolution_is_exact_for_largest_residues(length):
    rng = np.random.default_rng(length)
    left, right = (
        rng.choice([-(PRIME // 2), PRIME // 2, 1234567], (length, 2)) for _ in range(2)
    )
    actual = (
        NumberTheoreticTransform(length)
        .convolve(residues(left), residues(right))
        .astype(np.int64)
        % PRIME
    )
    for column in range(2):
        linear_convolution = np.append(
            np.convolve(left[:, column], right[:, column]), 0
        )
        assert (
            actual[:, column]
            == (linear_convolution[:length] + linear_convolution[length:]) % PRIME
        ).all()


REPEATED_PATTERNS = st.lists(
    st.tuples(st.lists(st.sampled_from("abc"), max_size=14), st.integers(1, 14)),
    max_size=6,
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(REPEATED_PATTERNS, st.integers(1, 4)), min_size=1, max_size=4),
    st.integers(1, 40),
    st.integers(2, 5),
)
def test_nested_and_overlapping_runs_match_brute_force_for_any_thresholds(
    text_specs, min_words, min_repeats
):
    texts = [
        " ".join([word for pattern, n in patterns for word in pattern * n] * n_copies)
        for patterns, n_copies in text_specs
    ]
    expected = [
        brute_force_periodic_runs(text, min_words, min_repeats) for text in texts
    ]
    assert (
        describe_periodic_runs(PeriodicRuns(min_words, min_repeats), texts) == expected
    )


def test_detects_minimum_length_run_at_any_period_and_offset_but_not_one_word_shorter():
    rng, texts, expected = random.Random(1), [], []
    for period in [*range(1, 300), 518, 519, 520, 521, 1031, 1032, 1033]:
        for n_missing in (0, 0, 0, 1):
            start, length = (
                rng.randrange(2 * period + 16),
                max(24, 3 * period) - n_missing,
            )
            words = [f"before{i}" for i in range(start)] + [
                f"w{i % period}" for i in range(length)
            ]
            texts.append(" ".join(words + ["after"] * rng.randrange(2)))
            expected.append([] if n_missing else [(start, length, period)])
    assert [
        result[1] for result in describe_periodic_runs(PeriodicRuns(), texts)
    ] == expected


def test_highly_repetitive_texts_are_processed_independently_and_efficiently():
    texts = [
        make_fibonacci_word(3000),
        "a " * 23,
        "a " * 23,
        "a b " * 40,
        ("a " * 30 + "b ") * 50,
    ]
    assert describe_periodic_runs(PeriodicRuns(), texts) == [
        brute_force_periodic_runs(text) for text in texts
    ]
    assert describe_periodic_runs(PeriodicRuns(), ["a " * 300_000]) == [
        (300_000, [(0, 300_000, 1)], 299_999, "a")
    ]


def test_spurious_zeros_and_transform_length_limit_do_not_affect_results(monkeypatch):
    texts = [
        make_fibonacci_word(400),
        prose(random.Random(2), 200, 3),
        " ".join([prose(random.Random(3), 90)] * 4),
    ]
    expected = [brute_force_periodic_runs(text) for text in texts]
    monkeypatch.setattr(periodic_runs, "MAX_LENGTH", 32)
    assert describe_periodic_runs(PeriodicRuns(), texts) == expected
    monkeypatch.setattr(
        periodic_runs,
        "residues",
        lambda numbers: residues(numbers) * (numbers.ndim == 1),
    )
    assert describe_periodic_runs(PeriodicRuns(), texts) == expected


def test_returns_one_result_per_edge_case_row_without_shuffle(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "\t" + "Go go\x0b" * 12 + "\r\nstop"),
        (2, "no\xa0break " * 24),
    ]
    result_df = PeriodicRuns().find(documents(spark, rows))
    actual = [
        (row[0], row[1], [tuple(run) for run in row[2]], *row[3:])
        for row in result_df.collect()
    ]
    assert actual == [
        (doc_id, *brute_force_periodic_runs(text)) for doc_id, text in rows
    ]
    assert actual[-2] == (1, 25, [(0, 24, 2)], 22, "Go go stop")
    assert "Exchange" not in get_executed_plan(result_df)
    assert PeriodicRuns().find(documents(spark, [])).isEmpty()


def test_most_repeated_run_ranks_by_exact_repeat_ratio_then_start(spark):
    rows = [
        (1, "a b " * 12 + "c d e " * 12),
        (2, "a b " * 12 + "c d e " * 12 + "c"),
        (3, "none"),
    ]
    result_df = (
        PeriodicRuns()
        .find(documents(spark, rows))
        .withColumn("run", most_repeated_run("runs"))
    )
    assert values(result_df.select("doc_id", "run.*")) == [
        (1, 0, 24, 2),
        (2, 24, 37, 3),
        (3, None, None, None),
    ]


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        PeriodicRuns(min_repeats=1)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("ab \n\t\u00a0", max_size=60), min_size=1, max_size=5)
)
def test_collapsing_runs_keeps_same_words_as_brute_force(texts):
    sliced_array = pa.array(["not in the slice", *texts], pa.string())[1:]
    for text, actual in zip(
        texts, PeriodicRuns(4, 2)._cut(sliced_array, {}).to_pylist(), strict=True
    ):
        _, runs, _, collapsed = brute_force_periodic_runs(text, 4, 2)
        assert (
            actual.encode().split() == collapsed.encode().split()
            if runs
            else actual == text
        )


def test_collapsing_runs_preserves_whitespace_and_texts_without_runs(spark):
    repetitive_text = "Title\n\n" + "  buy it now\n" * 20 + "\nThe end.\n"
    result_df = documents(spark, [*EDGE_CASE_ROWS, (1, repetitive_text)]).withColumn(
        "text", PeriodicRuns().without_loops("text")
    )
    collapsed_by_id = {
        1: "Title\n\n  buy it now\n\nThe end.\n",
        903: " ".join(f"word{i}" for i in range(9973)),
    }
    expected = [
        (doc_id, collapsed_by_id.get(doc_id, text))
        for doc_id, text in [*EDGE_CASE_ROWS, (1, repetitive_text)]
    ]
    assert values(result_df, "doc_id", "text") == sorted(expected, key=repr)
    assert (
        documents(spark, []).select(PeriodicRuns().without_loops("text")).collect()
        == []
    )
