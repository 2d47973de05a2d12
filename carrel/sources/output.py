"""Overwrite and upsert operations for a job's output tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carrel.session import new_scratch_path
from carrel.sources.folders import Folder

SAVED, RESTORED = ".saved", ".restored"


class Output:
    """A job's output directory, with one Parquet table per name. Every write returns the table read back from storage.

    If `out_dir` is omitted, tables are written to a new directory under the session's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = str(out_dir) if out_dir else new_scratch_path(spark)

    def path(self, name: str) -> str:
        """Return the path of the table or model `name`."""
        return f"{self.root}/{name}"

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` via a staged write. A name such as 'plan/day=1' overwrites that partition."""
        Folder(self.spark, self.root).publish(
            name, df.write.partitionBy(*partition_by).parquet
        )
        return self._read_like(df, self.path(name))

    def merge(self, name: str, df: DataFrame, key: str, partition: str) -> DataFrame:
        """Upsert `df` by `key` into a partitioned table, rewriting only the affected partitions.

        Other rows in those partitions are preserved, so a small batch of late-arriving records does not wipe out its
        day. They are first backed up next to the table, so that a rerun can recover them if the rewrite is interrupted.
        `df` is evaluated more than once, and the `partition` column must not contain nulls.
        """
        table_dir = Folder(self.spark, self.path(name))
        journal = Folder(self.spark, self.path(f"_carried/{name}"))
        if table_dir.names() or _pending_restores(journal):
            df = df.unionByName(
                self._carry_over(table_dir, journal, df, key, partition)
            )
        # Rebalancing writes few files per partition and still splits a very large partition over several tasks.
        writer = df.hint("rebalance", partition).write.partitionBy(partition)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            table_dir.path
        )
        for load_id in _pending_restores(journal):
            journal.mark(load_id + RESTORED)
        return self._read_like(df, table_dir.path)

    def _carry_over(
        self,
        table_dir: Folder,
        journal: Folder,
        df: DataFrame,
        key: str,
        partition: str,
    ) -> DataFrame:
        """Back up and return the existing rows in the affected partitions whose keys are not in `df`."""
        pending_backups = [
            self._read_like(df, f"{journal.path}/{load_id}")
            for load_id in _pending_restores(journal)
        ]
        affected_partitions = df.select(partition)
        existing_df = (
            self._read_like(df, table_dir.path) if table_dir.names() else df.limit(0)
        )
        for backup_df in pending_backups:
            affected_partitions, existing_df = affected_partitions.union(
                backup_df.select(partition)
            ), existing_df.unionByName(backup_df)
        # Safe to collect: one value per partition directory to be written, so no larger than the file listing.
        partition_values = [row[0] for row in affected_partitions.distinct().collect()]
        retained_df = (
            existing_df.filter(col(partition).isin(partition_values))
            .join(df, key, "left_anti")
            .dropDuplicates([key])
        )
        load_id = uuid.uuid4().hex
        retained_df.write.parquet(f"{journal.path}/{load_id}")
        journal.mark(load_id + SAVED)
        return self._read_like(df, f"{journal.path}/{load_id}")

    def _read_like(self, df: DataFrame, path: str) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _pending_restores(journal: Folder) -> list[str]:
    """Return the ids of loads whose backed-up rows may not have been restored to the table yet."""
    names = set(journal.names())
    saved_load_ids = [
        name.removesuffix(SAVED) for name in sorted(names) if name.endswith(SAVED)
    ]
    return [load_id for load_id in saved_load_ids if load_id + RESTORED not in names]
