"""Detect periodic runs (consecutively repeated word sequences) left in text by looping generators and scrapers.

Each text is split into blocks of 8, 16, 32, ... words. At each scale, every block is matched against a
following window, using an exact integer convolution to compute the sum of squared differences of word ids
for all shifts at once. The sum is zero where the block recurs. A run always contains a full block
at its scale plus that block's next copy, so these shifts cover every possible period.
Each match is then extended word by word to the boundaries of its run.

A text of n words takes O(n log^2 n) time regardless of content. Texts are processed within their input
partition, so no shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from barflow.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from barflow.llm.ntt import MAX_LENGTH, PRIME, NumberTheoreticTransform, residues

_FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, n_dropped long, collapsed string"
# Sized so that the arrays for one convolution fit in a CPU core's cache.
_WINDOW_WORDS_AT_ONCE = 1 << 15
_WORD = re.compile(r"([^\x20\x09-\x0D]+)")


@dataclass(frozen=True)
class PeriodicRuns:
    """Detect maximal runs that span at least `min_words` words and `min_repeats` times their smallest period.

    Words are split on ASCII whitespace and compared exactly (case-sensitive).
    """

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run must repeat its period at least twice")

    def find(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id` and the fields of `of("text")` for every row.

        Rows are processed independently, so null and duplicate ids are preserved. Other columns are
        ignored, and empty input returns an empty DataFrame.
        """
        return documents.select("doc_id", self.of("text").alias("found")).select(
            "doc_id", "found.*"
        )

    def of(self, text: str | Column) -> Column:
        """Return a struct of `n_words`, `runs`, `n_dropped` and `collapsed` for a text of any length.

        `runs` lists each run's `start` (0-based word index), `length` and `period`, sorted by start and period.
        Runs may overlap or nest. A word is dropped if it falls after the first period of any run containing it,
        and `collapsed` is the remaining words joined by single spaces. Null or blank text has no words and
        collapses to an empty string.
        """

        @arrow_udf(_FOUND)
        def describe_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ntt_cache = {}
            for texts in batches:
                yield from (
                    self._describe(texts[rows], ntt_cache)
                    for rows in iter_text_slices(texts)
                )

        return describe_runs(text)

    def without_loops(self, text: str | Column) -> Column:
        """Truncate every run to its first period, preserving the formatting of the remaining text.

        Removes the same words as `collapsed`, each with its preceding whitespace, so lines, paragraphs and
        indentation are preserved. Text without runs, including null or blank text, is returned unchanged.
        """

        @arrow_udf("string")
        def truncate_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ntt_cache = {}
            for texts in batches:
                yield from (
                    self._cut(texts[rows], ntt_cache)
                    for rows in iter_text_slices(texts)
                )

        return truncate_runs(text)

    def scales(self, max_period: int) -> Iterator[tuple[int, int]]:
        """Yield `(block, period)` pairs, where each block size covers the periods from `period` to `period + block`."""
        period = 1
        while period <= max_period:
            # Any 2b - 1 consecutive words contain a full block of size b. Choose b so that any run with
            # this period or longer has at least that many recurring words.
            n_recurring = max(
                (self.min_repeats - 1) * period,
                self.min_words - self.min_words // self.min_repeats,
            )
            block = min(MAX_LENGTH, 1 << (n_recurring + 1).bit_length() - 1) // 2
            yield block, period
            period += block + 1

    def _describe(
        self, texts: pa.Array, ntt_cache: dict[int, NumberTheoreticTransform]
    ) -> pa.StructArray:
        words, offsets = _split_into_words(texts)
        ids = words.dictionary_encode().indices.to_numpy()
        starts, ends, periods = self._extend(ids, self._seeds(ids, offsets, ntt_cache))

        n_opened, n_closed = (
            np.bincount(bounds, minlength=len(ids) + 1)
            for bounds in (starts + periods, ends)
        )
        keep_mask = np.cumsum(n_opened - n_closed)[:-1] == 0
        collapsed_offsets = lengths_to_offsets(keep_mask)[offsets]
        text_starts = offsets[np.searchsorted(offsets, starts, side="right") - 1]
        runs = pa.StructArray.from_arrays(
            [starts - text_starts, ends - starts, periods],
            ["start", "length", "period"],
        )
        fields = {
            "n_words": np.diff(offsets),
            "runs": build_list_array(runs, np.searchsorted(starts, offsets)),
            "n_dropped": np.diff(offsets - collapsed_offsets),
            "collapsed": pc.binary_join(
                build_list_array(words.filter(keep_mask), collapsed_offsets), " "
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _cut(
        self, texts: pa.Array, ntt_cache: dict[int, NumberTheoreticTransform]
    ) -> pa.Array:
        runs = self._describe(texts, ntt_cache).field("runs")
        has_runs = pc.greater(pc.list_value_length(runs), 0)
        cleaned = map(
            _remove_repeats,
            texts.filter(has_runs).to_pylist(),
            runs.filter(has_runs).to_pylist(),
        )
        return pc.replace_with_mask(
            texts.cast(pa.string()), has_runs, pa.array(cleaned, pa.string())
        )

    def _least_length(self, periods: int | np.ndarray) -> int | np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * periods)

    def _seeds(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        ntt_cache: dict[int, NumberTheoreticTransform],
    ) -> np.ndarray:
        """Find sequences of adjacent blocks that recur with the same period and could extend to a long enough run.

        Each seed is (start, end, period, low, high). The match cannot extend beyond `low` and `high`, because
        either the neighbouring block does not recur or the text ends there.
        """
        n_words, values = np.diff(offsets), residues(ids)
        prefix_squares = lengths_to_offsets(values.astype(np.int64) ** 2 % PRIME)
        seeds = [np.zeros((0, 5), np.int64)]
        for block, min_period in self.scales(int(n_words.max()) // self.min_repeats):
            n_blocks = np.where(
                n_words >= self._least_length(min_period),
                (n_words - min_period) // block,
                0,
            )
            if not n_blocks.any():
                break
            if block not in ntt_cache:
                ntt_cache[block] = NumberTheoreticTransform(2 * block)
            block_rows = np.repeat(np.arange(len(n_words)), n_blocks)
            starts = offsets[block_rows] + block * concat_ranges(
                np.zeros_like(n_blocks), n_blocks
            )
            matches, periods = _find_block_recurrences(
                values, prefix_squares, starts, block, min_period, ntt_cache[block]
            )
            if not len(matches):
                continue

            positions = starts[matches]
            rows = block_rows[matches]
            is_boundary = (
                (np.diff(positions) != block)
                | (np.diff(periods) != 0)
                | (np.diff(rows) != 0)
            )
            is_first = np.append(True, is_boundary)
            is_last = np.append(is_boundary, True)
            start = positions[is_first]
            end = positions[is_last] + block
            period = periods[is_first]
            rows = rows[is_first]
            low = np.maximum(start - block, offsets[rows])
            high = np.minimum(end + block, offsets[rows + 1] - period)
            is_long_enough = high - low + period >= self._least_length(period)
            seeds.append(
                np.column_stack([start, np.minimum(end, high), period, low, high])[
                    is_long_enough
                ]
            )
        return np.concatenate(seeds)

    def _extend(self, ids: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Extend seeds into runs and return their starts, ends and periods. Exact comparison drops false positives."""
        starts, ends, periods, lows, highs = seeds[np.argsort(seeds[:, 0])].T.copy()
        is_covered, runs = np.zeros(len(seeds), bool), {}
        for seed_idx in np.argsort(periods).tolist():
            if is_covered[seed_idx]:
                continue
            period, low, high = periods[seed_idx], lows[seed_idx], highs[seed_idx]
            mismatches = low + np.flatnonzero(
                ids[low:high] != ids[low + period : high + period]
            )
            span_starts = np.append(low, mismatches + 1)
            span_ends = np.append(mismatches, high) + period
            is_run = span_ends - span_starts >= self._least_length(period)
            for start, end in zip(
                span_starts[is_run].tolist(), span_ends[is_run].tolist()
            ):
                # A run also matches at every multiple of its period. Keep only the smallest, which is seen first.
                runs.setdefault((start, end), period)
                in_run = slice(*np.searchsorted(starts, [start, end]))
                is_covered[in_run] |= (periods[in_run] % period == 0) & (
                    ends[in_run] + periods[in_run] <= end
                )
        result = np.array(
            [(*span, period) for span, period in runs.items()], np.int64
        ).reshape(-1, 3)
        return result[np.lexsort((result[:, 2], result[:, 0]))].T.copy()


def most_repeated_run(runs: str | Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _remove_repeats(text: str, runs: list[dict]) -> str:
    separators_and_words = _WORD.split(text)
    keep_mask = np.ones(len(separators_and_words), bool)
    for run in runs:
        keep_mask[
            2 * (run["start"] + run["period"]) : 2 * (run["start"] + run["length"])
        ] = False
    return "".join(compress(separators_and_words, keep_mask))


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the offsets that delimit each text."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _find_block_recurrences(
    values: np.ndarray,
    prefix_squares: np.ndarray,
    starts: np.ndarray,
    block: int,
    min_period: int,
    transform: NumberTheoreticTransform,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and periods of blocks recurring at `min_period` to `min_period + block`, sorted by period.

    The sum of squared differences is the sum of squares of both sides (from the prefix sums in `prefix_squares`)
    minus twice their convolution. Working modulo the prime gives no false negatives, and a false positive rate
    of one in millions.
    """
    steps = np.arange(2 * block + 1)[:, None]
    matches = []
    periods = []
    batch_size = max(1, _WINDOW_WORDS_AT_ONCE // (2 * block))
    for batch_offset in range(0, len(starts), batch_size):
        positions = starts[batch_offset : batch_offset + batch_size]
        window = positions + min_period + steps
        reversed_blocks = np.zeros((2 * block, len(positions)))
        reversed_blocks[:block] = values[positions + steps[block - 1 :: -1]]
        products = transform.convolve(
            reversed_blocks, values.take(window[:-1], mode="clip")
        )[block - 1 :]
        totals = prefix_squares.take(window, mode="clip")
        sum_of_squares = (
            totals[block:]
            - totals[: block + 1]
            + (prefix_squares[positions + block] - prefix_squares[positions])
        )
        shifts, block_indices = np.divmod(
            np.flatnonzero(residues(sum_of_squares - 2 * products) == 0), len(positions)
        )
        matches.append(batch_offset + block_indices)
        periods.append(min_period + shifts)
    matches = np.concatenate(matches)
    periods = np.concatenate(periods)
    order = np.argsort(periods, kind="stable")
    return matches[order], periods[order]
