"""Spark session setup, and the shared directory for checkpoints and scratch tables."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These settings affect only performance, cleanup and redaction, never results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Redact the padded pseudonymisation key, a 64-byte literal, from printed query plans.
    "spark.sql.redaction.string.regex": "[0-9A-F]{128}",
}
# Number of narrow rows that one task can group and sort in memory.
ROWS_PER_TASK = 1_000_000


def build_session(
    name: str = "carrel", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="carrel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/carrel-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty, so that it schedules no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, so that later steps reuse it and survive executor loss.

    Upstream shuffle files are cleaned up immediately. They would otherwise fill the executors' disks until garbage
    collection triggers their removal.
    """
    get_shared_dir(df.sparkSession)
    # A new DataFrame has its own query execution, so nothing else reads its shuffle files.
    isolated_df = df.select("*")
    checkpointed_df = isolated_df.checkpoint()
    isolated_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def materialize_with_stats(df: DataFrame) -> DataFrame:
    """Checkpoint `df` like `materialize`, but cache it first so that the result has accurate size statistics.

    A checkpoint otherwise inherits its plan's size estimate. That estimate multiplies with every join, so it grows
    without bound in a loop. It also ignores exploded arrays, so a large table could be broadcast by mistake.
    """
    get_shared_dir(df.sparkSession)
    cached_df = df.select("*").persist()
    try:
        # Identical plans share a cache entry, so another thread may still need the upstream shuffle files.
        return cached_df.checkpoint()
    finally:
        cached_df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the shuffle partition count, increased if needed to allow at most `rows_per_task` rows per partition."""
    return max(get_shuffle_partitions(spark), -(-row_count // rows_per_task))


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition `df` across all shuffle partitions, ahead of a step that is expensive for its input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def materialize_ordered(
    df: DataFrame, key: str, num_partitions: int | None = None
) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `key`, so that seeded model fits do not depend on input order."""
    return materialize(
        df.repartition(
            num_partitions or get_shuffle_partitions(df.sparkSession), key
        ).sortWithinPartitions(key)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Submit the Spark jobs of a few independent `steps` concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
