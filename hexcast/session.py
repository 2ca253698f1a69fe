"""Spark session setup tuned for the jobs, which also run on any other session."""

import socket

from pyspark.sql import SparkSession

from hexcast.domain import CELL_KEY

EXTERNAL_KEY_SETTING = "spark.hexcast.cell_key"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column operation triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings allow compiled code to be reused across jobs and streaming micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is set by `spark-submit`."""
    builder = SparkSession.builder.appName("hexcast")
    if _is_local_master(master or "") and hasattr(socket, "AF_UNIX"):
        # Loopback TCP adds about 40 ms to every task that talks to a Python worker.
        builder = builder.config("spark.python.unix.domain.socket.enabled", "true")
    builder = builder.config(map=SETTINGS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return _is_local_master(spark.sparkContext.master)


def get_external_key(spark: SparkSession) -> str:
    """Return the cell key's name in external tables and endpoint calls, such as `h3_index`. Jobs use `cell_id`."""
    return spark.conf.get(EXTERNAL_KEY_SETTING, CELL_KEY)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
