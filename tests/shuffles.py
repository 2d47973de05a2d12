"""Helpers for inspecting shuffles in a physical plan and measuring shuffle write size."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shuffle_keys(df: DataFrame, capsys) -> list[str]:
    """Return the partitioning keys of each hash exchange in the physical plan of `df`."""
    df.explain()
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\),",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )


def shuffled_bytes(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Return the shuffle bytes written while building and fully evaluating the result of `job`. Local mode only."""
    executor_metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    shuffle_write_counter = executor_metrics.METRIC_SHUFFLE_BYTES_WRITTEN()
    bytes_before = shuffle_write_counter.getCount()
    job().write.format("noop").mode("overwrite").save()
    return shuffle_write_counter.getCount() - bytes_before
