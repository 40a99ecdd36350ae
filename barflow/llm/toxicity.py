"""Detect toxic passages as maximal-scoring segments of word log-odds, and calibrate them to a probability.

Each word is scored by its log-likelihood ratio between toxic and clean text, smoothed with a
Dirichlet prior. Background words score slightly below zero, so only spans dense in toxic words
accumulate a high score. A single linear scan finds all such spans (Ruzzo and Tompa, 1999). Extreme-value
statistics estimate how often clean text of the same length would score as high (Karlin and Altschul, 1993),
so long documents are not penalised for their length and short toxic passages are not diluted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.llm.arrays import (
    lookup,
    mix64,
    iter_with_memory_release,
    find_run_starts,
    split_batches,
    iter_text_slices,
)
from barflow.llm.words import ALPHANUMERIC_TABLE, Words

MAX_LABELLED = 40_000
PRIOR_MASS = 2.0
MIN_LOG_ODDS = 2.0
STEM_BYTES = 5
_VERDICT_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, e_value: double>>"
_PASSAGES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "e_value": pa.float64(),
        }
    )
)


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def maximal_segments(scores: Sequence[float]) -> list[Segment]:
    """Find all maximal-scoring segments of `scores` in linear time (Ruzzo-Tompa algorithm)."""
    # Each candidate holds its start and end, the cumulative score at both, and the index of the
    # last earlier candidate that starts at a lower cumulative score.
    candidates: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for position, score in enumerate(scores):
        start, low, total = position, total, total + score
        if score <= 0:
            continue
        while True:
            prev_idx = len(candidates) - 1
            while prev_idx >= 0 and candidates[prev_idx][2] >= low:
                prev_idx = candidates[prev_idx][4]
            if prev_idx < 0 or candidates[prev_idx][3] >= total:
                break
            start, low = candidates[prev_idx][0], candidates[prev_idx][2]
            del candidates[prev_idx:]
        candidates.append((start, position + 1, low, total, prev_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of significantly toxic terms, with per-class counts and calibration parameters.

    A term is a word or, for words too rare to score, its stem (a fixed-length byte prefix). All other words
    share a single background term. Words are runs of letters and digits, with A to Z lower-cased.
    """

    terms: np.ndarray
    term_counts: np.ndarray
    class_totals: np.ndarray
    toxic_rate: float
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> "ToxicityModel":
        """Train on the `text` of documents whose `toxic` value in `labels` is 0 or 1.

        At most `max_labelled` labels are sampled by a hash of their `doc_id`, and the model keeps every
        significant term in those documents. Other label values are ignored, and conflicting labels resolve to
        toxic. If no toxic terms are found, as with single-class data, every document scores the smoothed
        fraction of toxic labels. With no labels at all, that score is below 0.5.
        """
        label = col("toxic").cast("int")
        valid_labels = (
            labels.filter(label.isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max(label).alias("toxic"))
        )
        sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_labelled
        )
        examples = (
            documents.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("text", "toxic")
        )

        uncalibrated = cls._from_counts(materialize(_count_terms(examples)))

        def compute_evidence(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                evidence, _ = uncalibrated._scan(
                    batch["text"], left_out=batch["toxic"].to_numpy()
                )
                yield pa.record_batch({"evidence": evidence, "toxic": batch["toxic"]})

        # Bin by rounding so that few rows reach the driver, however often the labelled documents are duplicated.
        evidence_df = examples.mapInArrow(
            compute_evidence, "evidence double, toxic int"
        )
        bins = (
            evidence_df.groupBy(F.round(log1p("evidence"), 3), "toxic")
            .count()
            .collect()
        )
        # Add one clean pseudo-observation with zero evidence so that the prediction defaults to clean.
        intercept, slope = _fit_logistic_regression(
            *np.array(sorted([(0, 0, 1), *bins]), float).T
        )
        return replace(uncalibrated, intercept=intercept, slope=slope)

    def verdict(self, text: str | Column = "text") -> Column:
        """Return a struct column with the text's toxicity `score` from 0 to 1 and its significant `passages`.

        Each passage has `start` and `end` in code points, its summed log-odds as `score`, and an `e_value`:
        the number of such passages expected by chance, always below 1. A null or empty text has no passages
        and gets the same score as any other text without passages. The result depends only on the text.
        """

        @arrow_udf(_VERDICT_SCHEMA)
        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_with_memory_release(batches):
                scans = [self._scan(texts[rows]) for rows in iter_text_slices(texts)]
                evidence = np.concatenate(
                    [np.zeros(0), *(evidence for evidence, _ in scans)]
                )
                passages = pa.array(
                    [spans for _, passages in scans for spans in passages],
                    _PASSAGES_TYPE,
                )
                scores = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
                yield pa.StructArray.from_arrays(
                    [pa.array(scores), passages], ["score", "passages"]
                )

        return score_texts(text)

    @classmethod
    def _from_counts(cls, counts: DataFrame) -> "ToxicityModel":
        n_clean = col("n_clean")
        n_toxic = col("n_toxic")
        clean_total, toxic_total, n_terms = (
            n or 0
            for n in counts.agg(F.sum(n_clean), F.sum(n_toxic), count("*")).first()
        )
        totals = np.array([clean_total, toxic_total]) + 1.0
        toxic_share = totals[1] / totals.sum()
        n_occurrences = n_clean + n_toxic
        classes = (n_toxic, toxic_share), (n_clean, 1 - toxic_share)
        llr = sum(
            n * log(greatest(n, lit(1)) / (n_occurrences * expected))
            for n, expected in classes
        )
        rate_ratio = (n_toxic / totals[1] + PRIOR_MASS / totals.sum()) / (
            n_clean / totals[0] + PRIOR_MASS / totals.sum()
        )
        # Likelihood-ratio test, thresholded so that fewer than one term is expected to pass by chance.
        significant = counts.filter(
            (llr > math.log(n_terms + 1)) & (log(rate_ratio) >= MIN_LOG_ODDS)
        )
        lexicon = significant.toArrow().sort_by("term")
        term_counts = np.column_stack(
            [lexicon["n_clean"].to_numpy(), lexicon["n_toxic"].to_numpy()]
        )
        return cls(
            lexicon["term"].to_numpy(),
            term_counts,
            totals,
            term_counts[:, 1].sum() / totals[1],
        )

    def _scan(
        self, texts: pa.Array, left_out: np.ndarray | None = None
    ) -> tuple[np.ndarray, list[list[dict]]]:
        """Return each text's evidence and passages. Pass the labels as `left_out` for leave-one-out scoring."""
        words = Words.of(texts, ALPHANUMERIC_TABLE)
        word_idx, stem_idx = (lookup(self.terms, terms) for terms in _hash_terms(words))
        term_idx = np.where(word_idx >= 0, word_idx, stem_idx)
        hits = np.flatnonzero(term_idx >= 0)
        rows = words.rows[hits]
        counts = self.term_counts[term_idx[hits]]
        if left_out is not None:
            counts = np.maximum(counts - np.eye(2)[left_out[rows]], 0)
        p_clean, p_toxic = (
            counts / self.class_totals + PRIOR_MASS / self.class_totals.sum()
        ).T
        log_odds = np.log(p_toxic / p_clean)
        clean_mass, toxic_mass = self.term_counts.sum(axis=0) / self.class_totals
        background_score = math.log((1 - toxic_mass) / (1 - clean_mass))

        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        starts = find_run_starts(rows)
        for row, row_hits, hit_scores in zip(
            rows[starts], np.split(hits, starts[1:]), np.split(log_odds, starts[1:])
        ):
            # Collapse each run of background words into one step. With true log-odds, the Gumbel scale is 1.
            steps = np.column_stack(
                [
                    hit_scores,
                    (np.diff(row_hits, append=row_hits[-1] + 1) - 1) * background_score,
                ]
            ).ravel()
            threshold = math.log1p(self.toxic_rate * words.counts[row])
            significant = [
                segment
                for segment in maximal_segments(steps.tolist())
                if segment.score > threshold
            ]
            evidence[row] = _joint_evidence(
                [segment.score - threshold for segment in significant]
            )
            first = row_hits[[s.start // 2 for s in significant]]
            last = row_hits[[s.end // 2 for s in significant]]
            bounds = words.character_offsets(
                row,
                np.array(
                    [words.starts[first], words.starts[last] + words.lengths[last]]
                ),
            )
            passages[row] = [
                {
                    "start": start,
                    "end": end,
                    "score": segment.score,
                    "e_value": math.exp(threshold - segment.score),
                }
                for start, end, segment in zip(*bounds.tolist(), significant)
            ]
        return evidence, passages


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and of its stem. Words of at most `STEM_BYTES` bytes are their own stem."""
    stem_hashes = ~words.hash_beginnings(np.minimum(words.lengths, STEM_BYTES))
    return words.hashes, np.where(words.lengths > STEM_BYTES, stem_hashes, words.hashes)


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count terms per class, at most once per document and per context, so duplicates do not inflate the counts.

    A term's context is the pair of words on either side of it.
    """

    def extract_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
            prev_hashes = np.where(
                words.words_left < words.counts[words.rows], np.roll(words.hashes, 1), 0
            )
            contexts = np.tile(
                (words.grams(2) ^ mix64(prev_hashes)).astype(np.int32), 2
            )
            rows = np.tile(words.rows, 2)
            terms = np.concatenate(_hash_terms(words))
            _, first_idx = np.unique(terms ^ mix64(rows), return_index=True)
            yield pa.record_batch(
                {
                    "term": terms[first_idx],
                    "context": contexts[first_idx],
                    "toxic": batch["toxic"].take(rows[first_idx]),
                }
            )

    occurrences = examples.mapInArrow(
        extract_first_occurrences, "term long, context int, toxic int"
    ).distinct()
    return occurrences.groupBy("term").agg(
        F.sum(1 - col("toxic")).alias("n_clean"), F.sum("toxic").alias("n_toxic")
    )


def _joint_evidence(excess_scores: list[float]) -> float:
    """Return the negative log of the joint probability of a text's top segments, using the sum statistic."""
    evidence = total = 0.0
    for n, excess in enumerate(sorted(excess_scores, reverse=True), 1):
        total += excess
        evidence = max(
            evidence, total - (n - 1) * math.log(max(total, n)) + math.lgamma(n)
        )
    return evidence


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit an intercept and a slope by Newton's method, with weak L2 regularisation to keep both finite."""
    inputs = np.column_stack([np.ones(len(values)), values])
    coefs = np.zeros(2)
    ridge = 0.25
    for _ in range(100):
        predicted = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            weights * predicted * (1 - predicted)
        ) @ inputs + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (weights * (labels - predicted)) - ridge * coefs
        )
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(0.0, float(coefs[1]))
