"""Entry points that run the reports on a data directory. Reports that persist a table write it to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from barflow.reports import deliveries, history, runs, watchlists
from barflow.sources.datasets import read_dataset, read_datasets
from barflow.sources.tables import Warehouse


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the history's duplicate keys as copies, conflicts or collisions."""
    return history.find_duplicate_keys(read_dataset(spark, data_dir, "price_history"))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each symbol's monthly history."""
    return history.find_missing_months(read_dataset(spark, data_dir, "price_history"))


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that violate a plausibility rule."""
    return history.find_implausible_bars(read_dataset(spark, data_dir, "price_history"))


def derived_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history rows with an incorrect midpoint or key."""
    return history.find_derived_column_mismatches(
        read_dataset(spark, data_dir, "price_history")
    )


def reconcile_history_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored labels with those in today's responses."""
    return history.reconcile_with_source(
        *read_datasets(spark, data_dir, "price_history", "responses")
    )


def restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored bars that today's responses would overwrite with different values."""
    return history.find_restated_bars(
        *read_datasets(spark, data_dir, "price_history", "responses")
    )


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the landing delays and delivery counts of each run's responses."""
    return runs.summarise_landing_delays(
        read_dataset(spark, data_dir, "response_archive")
    )


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many symbols each run fetched successfully."""
    return runs.summarise_run_health(
        *read_datasets(spark, data_dir, "load_runs", "response_archive")
    )


def symbol_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive runs in which a symbol could not be fetched."""
    return runs.find_symbol_outages(read_dataset(spark, data_dir, "response_archive"))


def field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields that the API adds, renames or omits."""
    return runs.detect_field_drift(read_dataset(spark, data_dir, "response_archive"))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every bar to a table and return it."""
    versions = deliveries.bar_versions(read_dataset(spark, data_dir, "fetched_bars"))
    return Warehouse.scratch(spark).table("bar_versions").replace(versions)


def run_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed, unchanged and dropped bars in each run."""
    return deliveries.count_changes_per_run(
        read_dataset(spark, data_dir, "fetched_bars")
    )


def point_in_time_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each symbol's latest close as of the start of each run."""
    return deliveries.get_point_in_time_quotes(
        *read_datasets(spark, data_dir, "load_runs", "fetched_bars")
    )


def profile_bar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the five raw bar fields per run."""
    return deliveries.profile_bar_fields(read_dataset(spark, data_dir, "fetched_bars"))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct keys and symbols per run, and the cumulative distinct keys across runs."""
    return deliveries.estimate_key_counts(read_dataset(spark, data_dir, "fetched_bars"))


def symbols_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the symbols that today's run failed to fetch to a retry list and return it."""
    failed_symbols = watchlists.find_symbols_to_refetch(
        *read_datasets(spark, data_dir, "watchlist", "responses")
    )
    return (
        Warehouse.scratch(spark)
        .table("retry_list")
        .replace(failed_symbols)
        .drop("entry_id")
    )


def fetch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the watchlist symbols in daily batches of 100 requests, stalest first."""
    return watchlists.build_fetch_schedule(
        *read_datasets(spark, data_dir, "watchlist", "price_history")
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each watchlist's symbols are loaded and up to date."""
    return watchlists.compute_watchlist_coverage(
        *read_datasets(spark, data_dir, "watchlist", "price_history")
    )


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that have multiple spelling variants across the watchlist and history."""
    return watchlists.find_symbol_variants(
        *read_datasets(spark, data_dir, "watchlist", "price_history")
    )
