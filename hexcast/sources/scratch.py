"""Scratch space on shared storage, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from hexcast.session import is_local_mode
from hexcast.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_steps")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, inside the folder named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave that setting out.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_dir = _local_temp_folder()
    return f"{shared_dir.rstrip('/')}/hexcast-{purpose}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="hexcast-")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to a scratch table and read it back, computing it once and truncating its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    _temporary_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables `materialize` created in this context, so streams do not accumulate them."""
    created_paths: list[str] = []
    token = _temporary_paths.set(created_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
