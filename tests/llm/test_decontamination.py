import random
import re

import pyarrow as pa
import pytest

from barflow.llm.decontamination import (
    drop_contaminated,
    find_benchmark_overlap,
    winnow,
)
from barflow.llm.words import ALPHANUMERIC_TABLE, Words
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, table
from tests.support import values


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set, list]:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        span = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + span])
            for start in range(len(item_words) - span + 1)
        } - {()}
        for start in range(len(words) - span + 1):
            if tuple(words[start : start + span]) in ngrams:
                hit_positions.update(range(start, start + span))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


def test_winnow_covers_every_span_with_sparse_fingerprints():
    positions, _ = winnow(
        Words.of(pa.array([prose(random.Random(0), 5000)]), ALPHANUMERIC_TABLE),
        span=10,
        gram=6,
    )
    assert (
        positions[0] <= 4
        and positions[-1] >= 5000 - 10
        and max(positions[1:] - positions[:-1]) <= 5
    )
    assert len(positions) < 5000 * 0.4


@pytest.mark.parametrize("gram_words", [3, 6, 10])
def test_hits_match_brute_force(spark, gram_words):
    """Most texts use a two-word vocabulary to produce overlapping, repeated and near-miss spans."""
    rng = random.Random(4)
    items = [(i, prose(rng, rng.randrange(7, 25), vocabulary=2)) for i in range(8)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (22, "Repeated-ROW"),
        (23, "word17"),
        (None, "no id"),
        (24, "w0 " * 12),
    ]
    rows = [(i, prose(rng, rng.randrange(60), vocabulary=2)) for i in range(80)]
    rows += [(80, "w0, " * 30), *EDGE_CASE_ROWS]
    actual = find_benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), gram_words=gram_words
    ).collect()

    def normalize_row(row) -> tuple:
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert row.n_hit == len(hit_positions)
        return row.doc_id, row.n_words, hit_positions, row.item_ids

    expected = [
        (doc_id, n_words, sorted(hits), ids)
        for doc_id, text in rows
        for n_words, hits, ids in [brute_force_contamination(text, items)]
    ]
    assert sorted(map(normalize_row, actual), key=repr) == sorted(expected, key=repr)


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    item_words = [f"q{i}" for i in range(15)]
    input_df = documents(
        spark,
        [
            (1, " ".join(["x", *item_words[2:12]])),
            (2, " ".join([*item_words[:9], "x", *item_words[10:]])),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(
        input_df, benchmark(spark, [(7, " ".join(item_words))])
    )
    assert clean_df.columns == input_df.columns
    assert values(clean_df, "doc_id") == [(2,), (None,)]


def test_handles_empty_documents_or_benchmark(spark):
    assert values(
        find_benchmark_overlap(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == [(1, 2, 0, [], [])]
    assert find_benchmark_overlap(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
