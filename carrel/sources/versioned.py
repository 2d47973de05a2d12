"""A versioned Parquet table with atomic, exactly-once batch commits."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    equal_null,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from carrel.session import empty_dataframe
from carrel.sources.folders import Folder

FULL, CHANGES = "full", "changes"
TOMBSTONE_COLUMN = "_removed"


class Commit(NamedTuple):
    """A completed write. `name` identifies both its data directory and its marker file."""

    version: int
    kind: str
    batch: str

    @property
    def name(self) -> str:
        return f"{self.version:08d}-{self.kind}-{self.batch}"

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, kind, batch_id = name.split("-", 2)
        return cls(int(version), kind, batch_id)


class VersionedTable:
    """A merge-on-read table that writes each batch to a new directory and commits it with a marker in `_commits`.

    An interrupted write leaves the previous version current, and the markers record which batches are committed.
    Concurrent writers are not supported. Superseded directories are retained for in-flight readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_folders: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.max_folders = max_folders
        self.columns = StructType.fromDDL(schema).names
        self._markers = Folder(spark, f"{path}/_commits")

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [commit.batch for commit in self._commits()]

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Filters on key columns are pushed down to the Parquet scans.

        Only the changes are sorted; the base version is just anti-joined against their keys.
        """
        if not (commits := self._commits_in_force()):
            return empty_dataframe(self.spark, self.schema)
        snapshot, *deltas = map(self._rows_of, commits)
        if deltas:
            changes = reduce(DataFrame.union, deltas)
            latest_first = Window.partitionBy(*self.keys).orderBy(
                desc("_version"), asc_nulls_first(TOMBSTONE_COLUMN)
            )
            latest = (
                changes.withColumn("_age", row_number().over(latest_first))
                .filter("_age = 1")
                .drop("_age")
            )
            changed_keys = changes.select(
                *(col(key).alias(f"_{key}") for key in self.keys)
            )
            join_condition = [equal_null(key, f"_{key}") for key in self.keys]
            snapshot = snapshot.join(changed_keys, join_condition, "left_anti").union(
                latest
            )
        return snapshot.filter(col(TOMBSTONE_COLUMN).isNull()).select(*self.columns)

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, unless `batch_id` is already committed."""
        self._commit(batch_id, FULL, df.select(*self.columns))

    def upsert(
        self, batch_id: str, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys that appear only in `removed`, unless `batch_id` is already committed.

        Only the changes are written. The table is compacted once reads would merge more than `max_folders` directories.
        """
        changes = df.select(*self.columns)
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(batch_id, CHANGES, changes)
        if len(self._commits_in_force()) > self.max_folders:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a full snapshot so that reads skip all earlier directories."""
        self.replace(f"compaction-{len(self._commits())}", self.read())

    def _commits(self) -> list[Commit]:
        return [Commit.parse(name) for name in self._markers.names()]

    def _commits_in_force(self) -> list[Commit]:
        """Return the latest full snapshot commit and all subsequent commits."""
        commits = self._commits()
        return commits[
            max(
                (commit.version for commit in commits if commit.kind == FULL), default=0
            ) :
        ]

    def _rows_of(self, commit: Commit) -> DataFrame:
        df = self.spark.read.schema(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean"
        ).parquet(f"{self.path}/{commit.name}")
        return df.withColumn("_version", lit(commit.version))

    def _commit(self, batch_id: str, kind: str, df: DataFrame) -> None:
        committed_batches = self.batches()
        if batch_id not in committed_batches:
            commit = Commit(len(committed_batches), kind, batch_id)
            Folder(self.spark, self.path).publish(commit.name, df.write.parquet)
            self._markers.mark(commit.name)
