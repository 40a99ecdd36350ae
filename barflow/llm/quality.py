"""Filter out documents that are outliers for their language and source, using only built-in DataFrame functions.

Fixed thresholds on symbols, capitals or word length fit one kind of text and misclassify others. Instead, each
document's statistics become a feature vector, and each language and source gets a robust estimate of location and
covariance. Low-quality documents cannot bias that estimate towards themselves, so they end up far from it.

Texts are read once and never shuffled. All later steps operate on a few numeric values per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.cluster import materialize
from barflow.llm.robust_covariance import RobustCovariance, chi_square_quantile
from barflow.operators.skew import balanced_join

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

# Feature name -> (SQL expression, minimum assumed spread). The square root and log transforms reduce skewness.
COORDINATES = {
    "word_length": ("ln(word_chars / n_words)", 0.03),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.02),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.03),
    "digits": ("sqrt(n_digits / word_chars)", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.08),
}

_NGRAM_WORDS = 3
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_POSITION_BITS = 31


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source` and the exact `STATISTICS` of each full `text`. Null text gets all zeros.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Symbols are `#*$%&|<>`, capitals
    A-Z and digits 0-9. Lines are split on line feeds and blank lines are ignored; `n_dup_lines` counts duplicates of
    an earlier line. `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    """
    id_cols = ("doc_id", "lang", "source")
    text = coalesce("text", lit(""))
    tokenized_df = documents.select(
        *id_cols,
        array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "").alias("words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
        regexp_replace(text, "[^#*$%&|<>A-Z0-9]+", "").alias("marks"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": length(regexp_replace("marks", "[A-Z0-9]+", "")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_capitals": length(regexp_replace("marks", "[^A-Z]+", "")),
        "n_digits": length(regexp_replace("marks", "[^0-9]+", "")),
    }
    return _with_repeat_count(tokenized_df).select(
        *id_cols, *(counts[name].cast("long").alias(name) for name in STATISTICS)
    )


def _with_repeat_count(tokenized_df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, the number of `words` covered by repeated n-grams, by sorting within each row.

    Integers sort quickly, so each n-gram is first packed into one: a truncated hash followed by its position.
    Only n-grams that share a truncated hash are sorted again by their text, to rule out hash collisions.
    """
    words = col("words")
    position_mask = (1 << _POSITION_BITS) - 1

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_NGRAM_WORDS)]

    def pack_ngram(position: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def unpack_ngram(packed_key: Column) -> Column:
        position = packed_key.bitwiseAND(position_mask).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("window"),
            position.alias("position"),
        )

    def find_adjacent_duplicates(col_name: str, are_equal) -> Column:
        return F.filter(
            col_name,
            lambda x, i: are_equal(x, get(col_name, i - 1))
            | are_equal(x, get(col_name, i + 1)),
        )

    def count_newly_covered(position: Column, index: Column) -> Column:
        return least(position - get("repeats", index - 1), lit(_NGRAM_WORDS))

    positions = when(
        size(words) >= _NGRAM_WORDS, sequence(lit(0), size(words) - _NGRAM_WORDS)
    )
    candidates = find_adjacent_duplicates(
        "packed", lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    repeats = find_adjacent_duplicates(
        "suspects", lambda a, b: a["window"] == b["window"]
    )
    n_covered = aggregate(
        transform("repeats", count_newly_covered), lit(0), lambda acc, n: acc + n
    )
    return (
        tokenized_df.withColumn("packed", sort_array(transform(positions, pack_ngram)))
        .withColumn("suspects", sort_array(transform(candidates, unpack_ngram)))
        .withColumn("repeats", sort_array(repeats["position"]))
        .withColumn("n_repeat_words", coalesce(n_covered, lit(0)))
    )


@dataclass(frozen=True)
class QualityFilter:
    """Keep documents that pass two base rules and are not outliers in their cohort.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` percent in repeated n-grams.
    A document is an outlier if the tail probability of its distance under a normal distribution is below `tail`.
    Its cohort is its language and source if that pair has at least `min_cohort` distinct feature vectors, falling
    back to its language and then the whole corpus. Each estimate is fitted on a fraction `support` of its cohort.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    min_cohort: int = 50
    support: float = 0.6

    def fit(self, documents: DataFrame) -> DataFrame:
        """Return per-cohort baselines as a plain DataFrame that can be saved and passed to `judge` for later batches.

        Every large enough cohort gets an estimate, including each language and the whole corpus, so that
        unseen sources and languages have a fallback. The result is empty if there are too few documents.
        """
        points_df = _get_cohort_points(self._measured(documents))
        return self._estimate(points_df, self._large_cohorts(points_df))

    def judge(
        self, documents: DataFrame, baselines_df: DataFrame | None = None
    ) -> DataFrame:
        """Return `doc_id`, the `STATISTICS`, `base_failed`, `kept` and the Mahalanobis `distance` for every row.

        Null and blank texts fail the base rules. Documents that fail them are excluded from the estimates and
        have a null distance. If the corpus is too small for any cohort, all distances are null and only the base
        rules apply. Feature vectors are deduplicated so that copies cannot bias the baseline, and documents with
        the same vector get the same result. A null language or source is treated as a regular value. Null and
        duplicate ids are preserved, other columns are ignored, and empty input returns an empty DataFrame.

        Rejected rows also have a `cause`: `too_short`, `too_repetitive`, or the feature in `COORDINATES` that
        contributes most to the distance (the first on ties). If `baselines_df` from an earlier `fit` is given, nothing
        is estimated. Rows are then evaluated independently, so an entirely bad batch cannot become its own baseline.
        """
        features_df = self._measured(documents)
        groups_df = features_df.select("group", "cohorts").distinct()
        if baselines_df is None:
            points_df = _get_cohort_points(features_df)
            assignments_df = materialize(
                _choose_cohorts(groups_df, self._large_cohorts(points_df))
            )
            baselines_df = self._estimate(
                points_df, assignments_df.select("cohort").distinct()
            )
        else:
            assignments_df = materialize(
                _choose_cohorts(groups_df, baselines_df.select("cohort"))
            )
        joined_df = balanced_join(
            features_df,
            balanced_join(assignments_df, baselines_df, ["cohort"]),
            ["group"],
            "left",
        )

        squared_distance = expr(self._estimator.squared_distance)
        contributions = expr(self._estimator.contributions)
        is_outlier = coalesce(
            squared_distance > chi_square_quantile(1 - self.tail, len(COORDINATES)),
            lit(False),
        )
        top_feature = get(
            lit(list(COORDINATES)),
            array_position(contributions, array_max(contributions)).cast("int") - 1,
        )
        return joined_df.select(
            "doc_id",
            *STATISTICS,
            "base_failed",
            (~col("base_failed") & ~is_outlier).alias("kept"),
            sqrt(F.abs(squared_distance)).alias("distance"),
            coalesce("broken_rule", when(is_outlier, top_feature)).alias("cause"),
        )

    @property
    def _estimator(self) -> RobustCovariance:
        return RobustCovariance(
            tuple(min_spread for _, min_spread in COORDINATES.values()), self.support
        )

    def _measured(self, documents: DataFrame) -> DataFrame:
        n_words = col("n_words")
        base_failed = col("broken_rule").isNotNull()
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        failed_rule = when(n_words < max(1, self.min_words), "too_short").when(
            too_repetitive, "too_repetitive"
        )
        cohorts = array(_cohort_id("lang", "source"), _cohort_id("lang"), _cohort_id())
        features = when(
            ~base_failed,
            array(*(expr(sql_expr) for sql_expr, _ in COORDINATES.values())),
        )
        stats_df = materialize(text_statistics(documents)).withColumn(
            "broken_rule", failed_rule
        )
        return stats_df.withColumns(
            {
                "base_failed": base_failed,
                "point": features,
                "cohorts": cohorts,
                "group": cohorts[0],
            }
        )

    def _large_cohorts(self, points_df: DataFrame) -> DataFrame:
        return (
            points_df.groupBy("cohort")
            .count()
            .filter(col("count") >= self.min_cohort)
            .select("cohort")
        )

    def _estimate(self, points_df: DataFrame, cohorts_df: DataFrame) -> DataFrame:
        return self._estimator.fit(
            materialize(balanced_join(points_df, cohorts_df, ["cohort"], "left_semi"))
        )


def _get_cohort_points(rows: DataFrame) -> DataFrame:
    """Return the distinct feature vectors in each cohort, excluding rows that fail the base rules."""
    return materialize(
        rows.filter("NOT base_failed")
        .select(explode("cohorts").alias("cohort"), "point")
        .distinct()
    )


def _choose_cohorts(groups_df: DataFrame, eligible_df: DataFrame) -> DataFrame:
    """Assign each `group` the most specific of its `cohorts` that appears in `eligible_df`."""
    candidates_df = groups_df.select(
        "group", posexplode("cohorts").alias("breadth", "cohort")
    )
    candidates_df = balanced_join(candidates_df, eligible_df, ["cohort"], "left_semi")
    return candidates_df.groupBy("group").agg(
        min_by("cohort", "breadth").alias("cohort")
    )


def _cohort_id(*columns: str) -> Column:
    """Hash `columns` into a cohort id that distinguishes a null value from an omitted column."""
    return xxhash64(
        lit(len(columns)), *(struct(isnull(name), name) for name in columns)
    )
