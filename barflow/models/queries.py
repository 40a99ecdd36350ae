"""Entry points that run each model on the price history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from barflow.models import anomalies, clusters, forecasts, neighbours
from barflow.sources.datasets import read_dataset


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast traded volume one month ahead, over the last year."""
    return forecasts.forecast_volume(read_dataset(spark, data_dir, "price_history"))


def predict_large_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a monthly price move of more than 10%, over the last year."""
    return forecasts.predict_large_moves(read_dataset(spark, data_dir, "price_history"))


def predict_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a higher close, over the last year and for the coming month."""
    return forecasts.predict_next_direction(
        read_dataset(spark, data_dir, "price_history")
    )


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the symbols into eight clusters with similar returns."""
    return clusters.cluster_symbols(read_dataset(spark, data_dir, "price_history"))


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by return correlation across all symbols."""
    return neighbours.find_similar_symbols(
        read_dataset(spark, data_dir, "price_history")
    )


def score_suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored bar by how likely it is to be a feed error."""
    return anomalies.score_suspect_bars(read_dataset(spark, data_dir, "price_history"))
