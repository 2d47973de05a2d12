"""Profile the data quality of the raw record tables before analysis."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when
from pyspark.sql.types import StringType, StructField, TimestampNTZType

from carrel.functions.numbers import sum_if
from carrel.sources import Library, Output

RECORD_TABLES = ("entry_records", "seat_records", "loans", "access_log")
# Maps each foreign key column to the table it references.
PARENT_TABLES = {"user_id": "patrons", "book_id": "books", "article_id": "articles"}


def record_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `record_quality`: nulls, blanks, duplicates, time ranges and orphaned keys per record table column."""
    library = Library(spark, data_dir)
    parent_tables = {
        column: library.raw(table) for column, table in PARENT_TABLES.items()
    }
    reports = [
        profile_table(library.raw(table), parent_tables).select(
            lit(table).alias("table_name"), "*"
        )
        for table in RECORD_TABLES
    ]
    return Output(spark, out_dir).replace(
        "record_quality", reduce(DataFrame.unionByName, reports)
    )


def profile_table(df: DataFrame, parent_tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row of exact statistics per column of `df`. `parent_tables` maps foreign keys to referenced tables.

    Each column is scanned separately and aggregated to value counts. The first column is the key for finding duplicates.
    """
    column_profiles = [
        _profile_column(df, field, parent_tables.get(field.name)) for field in df.schema
    ]
    stats = reduce(DataFrame.union, column_profiles)
    duplicate_count = when(
        col("column_name") == df.columns[0], col("row_count") - col("distinct_count")
    )
    table_duplicate_count = (
        F.max(duplicate_count).over(Window.partitionBy()).alias("repeated_rows")
    )
    return stats.select(*stats.columns[:2], table_duplicate_count, *stats.columns[2:])


def _profile_column(
    df: DataFrame, field: StructField, parent_table: DataFrame | None
) -> DataFrame:
    value_counts = df.groupBy(field.name).count()
    value = col(field.name)
    if parent_table is not None:
        value_counts = value_counts.join(
            parent_table.select(field.name, lit(True).alias("found")),
            field.name,
            "left",
        )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(sum_if(condition, col("count")), lit(0))

    null_metric = lit(None).cast("long")
    is_string = isinstance(field.dataType, StringType)
    timestamp = (
        value
        if isinstance(field.dataType, TimestampNTZType)
        else lit(None).cast("timestamp_ntz")
    )
    return value_counts.agg(
        lit(field.name).alias("column_name"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        (count_rows_where(trim(value) == "") if is_string else null_metric).alias(
            "blank_count"
        ),
        count(value).alias("distinct_count"),
        F.min(timestamp).alias("min_time"),
        F.max(timestamp).alias("max_time"),
        (
            null_metric
            if parent_table is None
            else count_rows_where(value.isNotNull() & col("found").isNull())
        ).alias("orphan_count"),
    )
