"""Entry points that run individual load steps on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import audit, bars, constraints, responses, upsert
from barflow.sources.datasets import read_dataset, read_datasets


def flatten_any_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten monthly, weekly or other series into one long-format table of field values."""
    return responses.flatten_any_series(read_dataset(spark, data_dir, "responses"))


def combine_bar_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the JSON feed and the flat feed, keeping duplicates."""
    return bars.combine_feeds(
        *read_datasets(spark, data_dir, "response_archive", "fetched_bars")
    )


def find_target_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows' violations of the history table's NOT NULL and length constraints."""
    return constraints.find_violations(read_dataset(spark, data_dir, "staged_bars"))


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in the history and staging tables, and add the notification text for each result."""
    return audit.audit_tables(
        {
            name: read_dataset(spark, data_dir, name)
            for name in ("price_history", "staged_bars")
        }
    )


def preview_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 staged rows in key order."""
    return bars.preview_rows(read_dataset(spark, data_dir, "staged_bars"))


def plan_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each key whether upserting the staged rows would insert, replace, repeat or keep it."""
    return upsert.plan_changes(
        *read_datasets(spark, data_dir, "price_history", "staged_bars")
    )
