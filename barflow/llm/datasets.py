"""Read corpus datasets, each stored in the data directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from barflow.sources.datasets import dataset_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(dataset_path(data_dir, name))
