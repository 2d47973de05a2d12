"""Helpers for streaming a log from a file source and replaying a stored log as a stream."""

import uuid
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrel.functions.times import to_micros
from carrel.session import materialize, empty_dataframe
from carrel.sources import Library, Output
from carrel.sources.folders import Folder
from carrel.sources.receipts import BatchIdStore
from carrel.sources.records import logged_between
from carrel.sources.schemas import declared_schema

REPLAY_DELIVERIES = 3


class Consumer(NamedTuple):
    """A stream's source `table`, its streaming `prepare` transformation, and its `merge(df, batch_id)` callback.

    Set `adds_up` for additive aggregations. Input is then deduplicated across batches, so each record is merged only
    once, no matter how late it or a duplicate arrives.
    """

    table: str
    prepare: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, str], None]
    adds_up: bool = False


def start_merge_stream(
    spark: SparkSession,
    consumer: Consumer,
    input_dir: str,
    checkpoint_dir: str,
    **trigger,
) -> StreamingQuery:
    """Start streaming Parquet files from `input_dir` into `consumer`. `trigger` is passed to `writeStream.trigger`.

    On restart, Spark retries the unfinished batch with the same ID, which a versioned table commits only once.
    """
    id_store = BatchIdStore(spark, f"{checkpoint_dir}/receipts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful stream's session; the union rebinds the batch to the caller's session.
        batch_df = materialize(empty_dataframe(spark, batch_df.schema).union(batch_df))
        if consumer.adds_up:
            batch_df = id_store.admit(str(batch_id), batch_df)
        if not batch_df.isEmpty():
            consumer.merge(batch_df, str(batch_id))

    stream = spark.readStream.schema(declared_schema(consumer.table)).parquet(
        input_dir, recursiveFileLookup=True
    )
    writer = (
        consumer.prepare(stream)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def replay(
    library: Library,
    consumer: Consumer,
    output: Output,
    name: str,
    deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay the stored log to `consumer` in up to `deliveries` chunks by logged_at, restarting the stream for each.

    The input and checkpoint directories are under `_streams/<name>`. A rerun skips records already delivered.
    """
    spark = library.spark
    pending = library.raw(consumer.table)
    input_dir, checkpoint_dir = (
        output.path(f"_streams/{name}/{subdir}") for subdir in ("inbox", "checkpoint")
    )

    def process_available() -> None:
        start_merge_stream(
            spark, consumer, input_dir, checkpoint_dir, availableNow=True
        ).awaitTermination()

    if Folder(spark, input_dir).names():
        process_available()
        delivered_ids = spark.read.schema("record_id bigint").parquet(
            input_dir, recursiveFileLookup=True
        )
        pending = materialize(pending.join(delivered_ids, "record_id", "left_anti"))
    for after, until in _stretches(pending, deliveries):
        logged_between(pending, after, until).write.parquet(
            f"{input_dir}/{uuid.uuid4().hex}"
        )
        process_available()


def _stretches(log: DataFrame, num_intervals: int) -> list[tuple[int, int]]:
    """Split the logged_at range into at most `num_intervals` equal-width (after, until] intervals, in microseconds."""
    min_ts, max_ts = log.agg(
        to_micros(F.min("logged_at")), to_micros(F.max("logged_at"))
    ).first()
    if min_ts is None:
        return []
    upper_bounds = {
        min_ts + (max_ts - min_ts) * i // num_intervals
        for i in range(1, num_intervals + 1)
    }
    return list(pairwise([min_ts - 1, *sorted(upper_bounds)]))
