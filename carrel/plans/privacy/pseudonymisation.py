"""Pseudonymised copies of the record tables, with each user id replaced by a keyed pseudonym."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from carrel.functions.pseudonyms import DEMO_KEY, pseudonymize
from carrel.session import run_concurrently
from carrel.sources import Library, Output

# Maps each table that has a user_id to its timestamp column, if any.
TIMESTAMP_COLUMNS = {
    "patrons": None,
    "entry_records": "ts",
    "seat_records": "sit_at",
    "loans": "borrowed_at",
    "access_log": "ts",
}
DIRECT_IDENTIFIERS = ("card_no", "full_name")


def pseudonymised_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, key: str
) -> DataFrame:
    """Copy every table that has a `user_id`, replacing it with `pseudo_id` and dropping names and card numbers.

    Pseudonyms are consistent across tables, so a user's records can still be joined; neither the key nor a mapping
    is stored. Returns the row count and time range per table and pseudonym, read back from the written copies.
    """
    pseudo_id = pseudonymize("user_id", key)
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)

    def pseudonymise_table(table: str) -> DataFrame:
        source_df = library.raw(table).drop(*DIRECT_IDENTIFIERS)
        written_df = output.replace(
            table,
            source_df.withColumn("user_id", pseudo_id).withColumnRenamed(
                "user_id", "pseudo_id"
            ),
        )
        if written_df.count() != source_df.count():
            raise RuntimeError(
                f"the pseudonymised copy of {table} does not have the rows of the original"
            )
        event_time = (
            col(TIMESTAMP_COLUMNS[table])
            if TIMESTAMP_COLUMNS[table]
            else lit(None).cast("timestamp_ntz")
        )
        return written_df.select(
            lit(table).alias("table_name"), "pseudo_id", event_time.alias("time")
        )

    return (
        reduce(
            DataFrame.union,
            run_concurrently(
                spark,
                *[partial(pseudonymise_table, table) for table in TIMESTAMP_COLUMNS],
            ),
        )
        .filter(col("pseudo_id").isNotNull())
        .groupBy("table_name", "pseudo_id")
        .agg(
            count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def demo_pseudonymised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `pseudonymised_records` with the public demo key. Never use this on real data."""
    return pseudonymised_records(spark, data_dir, key=DEMO_KEY)
