"""Tests for counting keys without unnecessary scans or shuffles."""

from pyspark.sql.functions import col, when

from barflow.operators.audit import count_keys
from barflow.operators.skew import KeyCensus
from barflow.schemas import HISTORY_SCHEMA, KEY_COLUMN
from tests.support import get_executed_plan, make_df, make_stored_bar, values


def test_count_keys_avoids_key_shuffle_with_even_buckets(spark, tables):
    bars = [make_stored_bar(symbol, "2024-01-31") for symbol in "AAB"] + [
        make_stored_bar("C", "2024-01-31", pk=None)
    ]
    history_df = tables.history.replace(make_df(spark, bars, HISTORY_SCHEMA))
    bucketed_counts_df = count_keys(history_df, even_buckets=True)
    shuffled_counts_df = count_keys(history_df)
    assert values(bucketed_counts_df) == values(shuffled_counts_df) == [(4, 3, 2)]
    assert "Exchange hashpartitioning" not in get_executed_plan(bucketed_counts_df)
    assert "Exchange hashpartitioning" in get_executed_plan(shuffled_counts_df)


def test_key_stats_from_aggregated_counts_match_stats_from_raw_rows(spark):
    df = spark.range(900).select(
        when(col("id") % 3 != 0, col("id")).cast("string").alias(KEY_COLUMN)
    )
    key_stats = KeyCensus.of_counts(
        df.groupBy(KEY_COLUMN).count(), [KEY_COLUMN], "count", min_rows_per_piece=100
    )
    assert key_stats == KeyCensus.of(df, on=[KEY_COLUMN], min_rows_per_piece=100)
    assert key_stats.n_rows == 900 and len(key_stats.pieces()) == 1
