"""Cross-batch deduplication: filter out records that an incremental job has already merged.

Progress is tracked by record ID rather than by timestamp, because records can share a logged_at and files can arrive
out of order.
"""

from collections.abc import Set

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, md5, xxhash64

from carrel.functions.times import to_micros
from carrel.session import materialize
from carrel.sources.folders import Folder


def fingerprint(*id_cols: str) -> Column:
    """Return an aggregate expression that computes an order-independent checksum of `id_cols`."""
    return md5(
        concat_ws("_", count("*"), F.sum(xxhash64(*id_cols).cast("decimal(28)")))
    )


class BatchIdStore:
    """Stores the record IDs ingested from one log, in one directory per batch under `path`.

    Duplicates share the original's logged_at, so a batch is only checked against batches with overlapping time ranges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._spans = Folder(spark, f"{path}/_spans")

    def admit(
        self,
        batch_id: str,
        records: DataFrame,
        committed_batches: Set[str] | None = None,
    ) -> DataFrame:
        """Return the distinct `records` not seen in any other batch, and store their IDs under `batch_id`.

        Retrying after a failure returns the same rows. If a failed batch might never be retried, pass
        `committed_batches` to deduplicate against those batches only.
        """
        min_ts, max_ts = records.agg(
            to_micros(F.min("logged_at")), to_micros(F.max("logged_at"))
        ).first()
        if min_ts is None:
            return records
        time_ranges = [name.split("_", 2) for name in self._spans.names()]
        overlapping = {
            other
            for start, end, other in time_ranges
            if int(start) <= max_ts and min_ts <= int(end)
        }
        if to_check := (
            overlapping - {batch_id}
            if committed_batches is None
            else overlapping & committed_batches
        ):
            seen_ids = self.spark.read.schema("record_id bigint").parquet(
                *(f"{self.path}/{other}" for other in to_check)
            )
            records = records.join(seen_ids, "record_id", "left_anti")
        records = materialize(records.distinct())
        records.select("record_id").write.mode("append").parquet(
            f"{self.path}/{batch_id}"
        )
        if (range_marker := f"{min_ts}_{max_ts}_{batch_id}") not in self._spans:
            self._spans.mark(range_marker)
        return records
