"""Readers for the input datasets in a data directory, each stored as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.schemas import DATASET_SCHEMAS

BYTES_PER_BATCH = 64 << 30


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at `path`, limiting each micro-batch to `files_per_batch` if set, otherwise by size."""
    trigger_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    reader = spark.readStream.schema(schema).options(**trigger_limit)
    return reader.parquet(path)


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream with its declared schema."""
    # The file stream source requires a directory or a glob. Braces make the name a glob, so single files work too.
    return stream_files(
        spark, dataset_path(data_dir, f"{{{name}}}"), DATASET_SCHEMAS[name]
    )
