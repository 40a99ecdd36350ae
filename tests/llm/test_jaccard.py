import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.jaccard import JaccardJoin, overlap_counts
from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import values


def shingles(text: str | None, n_words: int) -> set:
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_jaccard_join(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    shingle_sets = [shingles(text, join.n_words) for _, text in rows]
    valid_indices = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[i]
    ]
    adjacency = {
        i: [
            j
            for j in valid_indices
            if j != i
            and len(shingle_sets[i] & shingle_sets[j])
            >= join.threshold * len(shingle_sets[i] | shingle_sets[j])
        ]
        for i in valid_indices
    }
    component_ids = {rows[i][0]: rows[i][0] for i in valid_indices}
    for _ in valid_indices:
        for i, neighbours in adjacency.items():
            component_ids[rows[i][0]] = min(
                component_ids[rows[j][0]] for j in [i, *neighbours]
            )
    results = [
        (
            doc_id,
            len(shingle_sets[i]),
            component_ids[doc_id] if i in adjacency else doc_id,
            len(adjacency.get(i, ())),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
    return sorted(results, key=repr)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1, 20)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicate clusters around the threshold, a long chain, texts sharing a passage, and short texts."""
    rng = random.Random(3)
    shared_passage = prose(rng, 40)
    texts = ["Two words", "two\tWORDS", "two words more", "É é", "é é"]
    for n_words, n_copies in ((90, 60), (60, 8), (200, 12)):
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4)) for _ in range(n_copies)
        ]
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 11)]
    texts += [f"{shared_passage} {prose(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [prose(rng, 30, vocabulary=3) for _ in range(20)]
    return list(zip(rng.sample(range(800), len(texts)), texts)) + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(rows_per_block=7, entries_per_block=4000),
        JaccardJoin(n_words=2, threshold=Fraction(1, 2)),
    ],
    ids=["tiny blocks", "other measure"],
)
def test_components_and_link_counts_match_brute_force(spark, rows, join):
    assert values(join.components(documents(spark, rows))) == brute_force_jaccard_join(
        rows, join
    )


def test_threshold_is_inclusive_and_dedup_keeps_lowest_id(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [
        (3, " ".join(words)),
        (2, " ".join(words[:12])),
        (1, " ".join(words[7:])),
        (4, None),
        (5, None),
        (None, "a"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id") == [(1,), (2,), (4,), (5,), (None,)]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 6000)) < np.geomspace(0.001, 0.9, 6000)
        for n_rows in (70, 90)
    )
    index_lists = (
        pa.array([np.flatnonzero(row) for row in matrix]) for matrix in (left, right)
    )
    assert np.array_equal(overlap_counts(*index_lists), left.astype(float) @ right.T)


def test_tile_replication_stays_bounded_when_documents_share_sentences(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_tiles = JaccardJoin._tiles
    tile_row_counts = []
    sentences = [prose(rng, 20) for _ in range(400)]
    rows = [(doc_id, " ".join(rng.sample(sentences, 5))) for doc_id in range(4000)]
    rows[1:40:2] = [(doc_id + 1, f"{text} more") for doc_id, text in rows[:40:2]]

    def spy_on_tiles(join: JaccardJoin, ordered_df):
        tile_row_counts.append((tiles_df := original_tiles(join, ordered_df)).count())
        return tiles_df

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_on_tiles)
    for n_rows in (1000, 4000):
        linked_df = (
            JaccardJoin()
            .components(documents(spark, rows[:n_rows]))
            .filter("n_links > 0")
        )
        assert sorted(values(linked_df, "doc_id", "component_id")) == [
            (i, i - i % 2) for i in range(40)
        ]
        assert tile_row_counts[-1] <= 2 * n_rows
