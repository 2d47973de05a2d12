"""Schema-enforced reads for each supported file format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carrel.sources.schemas import check_schema

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Write options per format. CSV uses RFC 4180 quoting and preserves line breaks and leading and trailing whitespace
# in fields; it cannot distinguish an empty string from null.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": TIME_FORMAT,
    },
    "json": {"timestampNTZFormat": TIME_FORMAT},
}
# Only these columns may contain line breaks. A CSV file with any of them is read by one task; others are splittable.
FREE_TEXT_COLUMNS = {"title", "content", "full_name"}


def read_with_schema(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    unreadable: str | None = None,
) -> DataFrame:
    """Read the columns of `schema` from the files at `path`.

    Parquet files with missing columns raise `SchemaMismatch` immediately. A malformed CSV or JSON record fails the
    job, unless `unreadable` names a corrupt record column to hold its raw text. Each CSV file may use LF or CRLF
    line endings; inside a field, the file's line ending is normalised to LF.
    """
    options = FORMAT_OPTIONS[file_format]
    if file_format == "parquet":
        check_schema(spark.read.parquet(path).schema, schema, path)
    elif file_format == "csv":
        options = {name: value for name, value in options.items() if name != "lineSep"}
        options |= {
            "enforceSchema": False,
            "multiLine": bool(FREE_TEXT_COLUMNS & set(schema.names)),
        }
    reader = spark.read.format(file_format).options(**options)
    if unreadable is None:
        return reader.load(path, schema=schema, mode="FAILFAST").select(*schema.names)
    schema_with_corrupt_col = StructType(
        [*schema, StructField(unreadable, StringType())]
    )
    return reader.load(
        path, schema=schema_with_corrupt_col, columnNameOfCorruptRecord=unreadable
    )
