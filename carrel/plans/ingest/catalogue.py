"""Ingest catalogue data from multiple file formats."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from carrel.functions.labels import label
from carrel.session import materialize
from carrel.sources import Output
from carrel.sources.folders import Folder
from carrel.sources.formats import FORMAT_OPTIONS, read_with_schema

DELIVERY_SCHEMA = """book_id bigint, title string, doc_type string, language string, subject string, content string,
    copies int"""


def load_catalogue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the `parquet`, `csv` and `json` subdirectories of `data_dir` into the `catalogue` table.

    Records that do not match the declared schema are written to `catalogue_quarantine` with their raw text. Returns
    all input records with their load status.
    """
    records = materialize(read_delivery(spark, data_dir))
    output = Output(spark, out_dir)
    valid_records = records.filter(col("raw_record").isNull()).select(
        "book_id",
        "file_format",
        lit("loaded").alias("status"),
        nullif("title", lit("")).alias("title"),
        label("doc_type"),
        label("language"),
        label("subject"),
        nullif("content", lit("")).alias("content"),
        "copies",
    )
    corrupt_records = records.filter(col("raw_record").isNotNull()).select(
        "book_id", "file_format", lit("quarantined").alias("status"), "raw_record"
    )
    quarantine = output.replace("catalogue_quarantine", corrupt_records).drop(
        "raw_record"
    )
    return output.replace("catalogue", valid_records).unionByName(
        quarantine, allowMissingColumns=True
    )


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all input records, tagged with their `file_format`. `raw_record` holds the text of unparseable records."""
    formats = [
        name for name in Folder(spark, input_dir).names() if name in FORMAT_OPTIONS
    ]
    if not formats:
        raise FileNotFoundError(
            f"{input_dir} has none of the folders {', '.join(FORMAT_OPTIONS)}"
        )
    schema = StructType.fromDDL(DELIVERY_SCHEMA)

    def read_format(file_format: str) -> DataFrame:
        records = read_with_schema(
            spark,
            f"{input_dir}/{file_format}",
            file_format,
            schema,
            unreadable="raw_record",
        )
        return records.withColumn("file_format", lit(file_format))

    return reduce(DataFrame.unionByName, map(read_format, formats))
