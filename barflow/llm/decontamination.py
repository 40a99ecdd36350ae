"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of consecutive k-grams, the one with the minimum hash is selected as a fingerprint.
Two texts that share a full span therefore share a fingerprint within it. Documents and benchmark items
are joined on fingerprint, and each candidate match is extended over the surrounding words, so every
shared span is found and matches that are too short are discarded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zip_with,
)

from barflow.cluster import materialize
from barflow.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_batches,
)
from barflow.llm.rows import HashFilter, row_key, unique_column_name
from barflow.llm.words import ALPHANUMERIC_TABLE, Words
from barflow.operators.skew import balanced_join

SPAN_WORDS = 10
GRAM_WORDS = 6
_FINGERPRINT_SCHEMA = (
    "span int, fingerprint long, position long, before array<long>, after array<long>"
)


def winnow(words: Words, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's starting word index and hash. Any `span` consecutive words contain a fingerprint."""
    gram_hashes = words.grams(gram)
    n_windows = max(0, len(gram_hashes) - span + 1)
    min_hashes = gram_hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int16)
    for offset in range(1, span - gram + 1):
        shifted_hashes = gram_hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int16(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    starts = (np.arange(n_windows) + min_offsets)[words.words_left[:n_windows] >= span]
    starts = starts[find_run_starts(starts)]
    return starts, gram_hashes[starts]


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the spans of each document that match at least `span_words` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Items shorter than
    `span_words` must match in full. `gram_words` affects only performance. Returns one row per input
    row: `doc_id`, `n_words`, `n_hit` (number of matched words), `spans` (the matched words as disjoint,
    zero-based, half-open index ranges) and `item_ids` (sorted and distinct).

    Null or empty text has no words, in either input. Duplicate items count once. An item with a null
    `item_id` still matches but is omitted from `item_ids`. Documents with a null or duplicate id are each
    evaluated on their own text. Empty input gives an empty result, and an empty benchmark gives no matches.
    """
    word_counts, overlaps = _compute_overlaps(
        documents, benchmark, span_words, gram_words
    )
    joined = word_counts.join(overlaps, "key", "left")
    spans, item_ids = (
        coalesce(name, array().cast(overlaps.schema[name].dataType))
        for name in ("spans", "item_ids")
    )
    n_hit = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return joined.select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    span_words: int = SPAN_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents in which `find_benchmark_overlap` finds a match, preserving all columns."""
    _, overlaps = _compute_overlaps(documents, benchmark, span_words, gram_words)
    key_column = unique_column_name(documents, "row_key")
    contaminated = materialize(overlaps.select(col("key").alias(key_column)))
    return documents.join(contaminated, row_key("text") == col(key_column), "left_anti")


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, span_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents, and the matched spans and item ids for contaminated ones."""
    item_fingerprints = materialize(
        _fingerprint_benchmark(benchmark, span_words, gram_words)
    )
    # Collects at most `span_words` values: items shorter than a span need windows of their own length.
    span_lengths = [
        span for (span,) in item_fingerprints.select("span").distinct().collect()
    ]
    doc_fingerprints = materialize(
        _fingerprint_documents(
            documents,
            span_lengths,
            gram_words,
            HashFilter.of(item_fingerprints, "fingerprint"),
        )
    )

    items = item_fingerprints.select(
        "span",
        "fingerprint",
        "item_id",
        col("before").alias("item_before"),
        col("after").alias("item_after"),
    )
    candidates = balanced_join(
        doc_fingerprints.select("key", inline("marks")),
        items.distinct(),
        ["span", "fingerprint"],
    )
    start = col("position") - _common_prefix_length("before", "item_before")
    end = (
        col("position")
        + least("span", lit(gram_words))
        + _common_prefix_length("after", "item_after")
    )
    extended = candidates.select(
        "key", "item_id", "span", start.alias("start"), end.alias("end")
    )
    matches = extended.filter(col("end") - col("start") >= col("span"))
    overlaps = matches.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return doc_fingerprints.select("key", "n_words"), overlaps.withColumn(
        "spans", _merge_spans(col("spans"))
    )


def _fingerprint_benchmark(
    benchmark: DataFrame, span_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
            span_lengths = np.minimum(words.counts, span_words)
            for span in set(span_lengths.tolist()) - {0}:
                starts, hashes = winnow(words, span, min(span, gram_words))
                span_mask = span_lengths[words.rows[starts]] == span
                fingerprints = pa.RecordBatch.from_struct_array(
                    _build_fingerprint_structs(
                        words, span, gram_words, starts[span_mask], hashes[span_mask]
                    )
                )
                yield fingerprints.append_column(
                    "item_id", batch["item_id"].take(words.rows[starts[span_mask]])
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(
        fingerprint_batches, f"{_FINGERPRINT_SCHEMA}, item_id {id_type}"
    )


def _fingerprint_documents(
    documents: DataFrame,
    span_lengths: list[int],
    gram_words: int,
    benchmark_filter: HashFilter,
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
            fingerprints = []
            row_indices = []
            for span in span_lengths or [1]:
                starts, hashes = winnow(words, span, min(span, gram_words))
                is_candidate = benchmark_filter.may_hold(hashes)
                fingerprints.append(
                    _build_fingerprint_structs(
                        words,
                        span,
                        gram_words,
                        starts[is_candidate],
                        hashes[is_candidate],
                    )
                )
                row_indices.append(words.rows[starts[is_candidate]])
            row_indices = np.concatenate(row_indices)
            sorted_fingerprints = pa.concat_arrays(fingerprints).take(
                np.argsort(row_indices, kind="stable")
            )
            offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(batch)))
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": words.counts,
                    "marks": build_list_array(sorted_fingerprints, offsets),
                }
            )

    texts = documents.select(row_key("text").alias("key"), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        fingerprint_batches,
        f"key {key_type}, n_words long, marks array<struct<{_FINGERPRINT_SCHEMA}>>",
    )


def _build_fingerprint_structs(
    words: Words, span: int, gram_words: int, starts: np.ndarray, hashes: np.ndarray
) -> pa.StructArray:
    """Build fingerprint structs with enough context words on each side to complete a span, nearest word first."""
    gram = min(span, gram_words)
    position = starts - words.offsets[words.rows[starts]]
    n_before = np.minimum(position, span - gram)
    n_after = np.minimum(words.words_left[starts] - gram, span - gram)
    columns = {
        "span": np.full(len(starts), span, np.int32),
        "fingerprint": hashes,
        "position": position,
        "before": build_list_array(
            words.hashes[-concat_ranges(1 - starts, n_before)],
            lengths_to_offsets(n_before),
        ),
        "after": build_list_array(
            words.hashes[concat_ranges(starts + gram, n_after)],
            lengths_to_offsets(n_after),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left, right, lambda x, y: coalesce(x == y, lit(False)))
    return array_position(array_append(is_equal, False), False) - 1


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ranges in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_last = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_last)
        return when(span["start"] <= last["end"], merged).otherwise(
            array_append(acc, span)
        )

    return aggregate(
        spans, array().cast("array<struct<start: long, end: long>>"), merge_span
    )
