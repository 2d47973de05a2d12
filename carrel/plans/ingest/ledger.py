"""Incrementally update the loan ledger from its change data capture (CDC) feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct, when

from carrel.functions.times import between, week_start
from carrel.operators.ranking import top_k
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.receipts import fingerprint
from carrel.sources.schemas import TABLE_SCHEMAS

# `change_id` identifies the last change applied to a row and is null for rows from the initial snapshot. Deleted
# loans are kept as tombstones (`deleted`) so that an older, late-arriving change cannot restore them.
LEDGER_SCHEMA = (
    f"{TABLE_SCHEMAS['loans']}, origin string, change_id bigint, deleted boolean"
)
OPERATIONS = ("upsert", "delete")


def loan_ledger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialise `ledger` from the loans snapshot and merge the change feed into it in weekly batches.

    Changes with an unknown operation are quarantined in `loan_changes_set_aside`. A rerun skips a week only if
    exactly the same changes have already been merged. Returns the non-deleted loans.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    ledger = open_ledger(spark, output.path("ledger"))
    initialise_ledger(ledger, library.loans)
    changes = library.raw("loan_changes")
    is_valid_op = col("op").isin(*OPERATIONS)
    output.replace(
        "loan_changes_set_aside",
        changes.filter(~is_valid_op).dropDuplicates(["change_id"]),
    )
    for batch_start, checksum in sorted(
        changes.groupBy(week_start("changed_at"))
        .agg(fingerprint("change_id"))
        .collect()
    ):
        weekly_changes = changes.filter(
            between("changed_at", batch_start, batch_start + timedelta(weeks=1))
        )
        merge_changes(ledger, f"{batch_start}_{checksum}", weekly_changes)
    return current_loans(ledger)


def open_ledger(spark: SparkSession, path: str) -> VersionedTable:
    """Return the ledger table at `path`, which need not exist yet."""
    return VersionedTable(spark, path, LEDGER_SCHEMA, keys=["loan_id"])


def initialise_ledger(ledger: VersionedTable, loans: DataFrame) -> None:
    """Load the initial loans snapshot into the ledger, unless it has already been loaded."""
    metadata_columns = {
        "origin": lit("kept"),
        "change_id": lit(None).cast("long"),
        "deleted": lit(False),
    }
    ledger.replace("export", loans.withColumns(metadata_columns))


def merge_changes(ledger: VersionedTable, batch_id: str, changes: DataFrame) -> None:
    """Apply each loan's latest change if it is newer than the stored row. Batches may arrive out of order."""
    valid_changes = changes.filter(col("op").isin(*OPERATIONS))
    latest_changes = top_k(
        valid_changes, ["loan_id"], [desc("changed_at"), desc("change_id")], 1
    )
    stored_rows = (
        ledger.read()
        .join(valid_changes.select("loan_id").distinct(), "loan_id", "left_semi")
        .select("loan_id", struct("updated_at", "change_id", "origin").alias("stored"))
    )
    changed_at = col("changed_at")
    updated_at = col("stored.updated_at")
    wins_tiebreak = (changed_at == updated_at) & (
        col("change_id") > col("stored.change_id")
    )
    updates = latest_changes.join(stored_rows, "loan_id", "left").filter(
        updated_at.isNull() | (changed_at > updated_at) | wins_tiebreak
    )
    origin = when(col("stored.origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    ledger.upsert(
        batch_id,
        updates.withColumns(
            {
                "updated_at": changed_at,
                "origin": origin,
                "deleted": col("op") == "delete",
            }
        ),
    )


def current_loans(ledger: VersionedTable) -> DataFrame:
    """Return the non-deleted loans with their `origin`: 'kept', 'updated' or 'inserted'."""
    return ledger.read().filter(~col("deleted")).drop("change_id", "deleted")
