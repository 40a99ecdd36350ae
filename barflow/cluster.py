"""Cluster utilities for shared scratch storage, checkpointing, metrics and shipping code to executors."""

import sys
import tempfile
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from barflow.errors import BarflowError


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave the setting out. It gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise BarflowError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="barflow-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/barflow-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is smaller for wide rows and allows column pruning."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Collect aggregate metrics on `rows` during the write, avoiding a separate pass.

    Do not shuffle between this call and the write. Spark counts each task in a job's final stage once,
    but double-counts tasks in earlier stages when they are rerun after executor loss.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so they ship with the tasks that call them.

    The module then does not need to be installed on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
