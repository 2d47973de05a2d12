"""Extract article visits from the homepage server's raw log lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    to_date,
    when,
)

from carrel.session import materialize
from carrel.sources import Library, Output

# Each log line starts with these fields, delimited by single spaces and followed by the user agent.
FIELDS = ("time", "client", "user", "method", "target", "status")
SUCCESS_STATUSES = ("200", "304")
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
NUMBER_PATTERN = r"([0-9]{1,18})\z"
ID_PARAMETER_PATTERN = r"(?:\A/read\?|&)id(?:=([^&]*))?(?:&|\z)"
CLIENT_FIELD_PATTERN = r"\A(\S* )\S+"
# Matches IPv4 and IPv6 addresses, which can appear anywhere in a line with misaligned fields.
IP_ADDRESS_PATTERN = r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\p{XDigit}{0,4}(?:(?::\p{XDigit}{0,4}){3,7}|::\p{XDigit}{1,4})"


def homepage_visit_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load article visits into `visits`, partitioned by day and excluding client IP addresses.

    Malformed lines are written to `visits_quarantine`, partitioned by `reason`, with IP addresses masked. Both
    tables are merged on `line_id`, so reruns do not create duplicates.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    parsed_lines = materialize(parse_lines(library.raw("server_lines")))
    malformed_lines = (
        parsed_lines.filter(col("reason").isNotNull())
        .select("line_id", "line", "reason")
        .distinct()
    )
    output.merge(
        "visits_quarantine", malformed_lines, key="line_id", partition="reason"
    )
    visits = (
        parsed_lines.filter(col("article_id").isNotNull())
        .dropDuplicates(["line_id"])
        .join(library.articles, "article_id", "left")
        .select(
            "line_id",
            "ts",
            "user_id",
            "article_id",
            "column_name",
            "title",
            to_date("ts").alias("day"),
        )
    )
    return output.merge("visits", visits, key="line_id", partition="day").drop("day")


def parse_lines(server_lines: DataFrame) -> DataFrame:
    """Parse each line's timestamp and user, plus `article_id` for visits or `reason` and masked `line` if malformed."""
    parts = split("line", " ", len(FIELDS) + 1)
    with_fields = server_lines.withColumns(
        {name: get(parts, i) for i, name in enumerate(FIELDS)}
    )
    with_timestamp = with_fields.withColumn(
        "ts",
        when(
            col("time").rlike(TIMESTAMP_PATTERN), col("time").try_cast("timestamp_ntz")
        ),
    )
    reason = when(col("status").isNull(), "too_few_fields").when(
        col("ts").isNull(), "invalid_time"
    )
    is_successful_get = (
        reason.isNull()
        & (col("method") == "GET")
        & col("status").isin(*SUCCESS_STATUSES)
    )
    masked_line = regexp_replace(
        regexp_replace("line", CLIENT_FIELD_PATTERN, "$1*"), IP_ADDRESS_PATTERN, "*"
    )
    return with_timestamp.select(
        "line_id",
        "ts",
        _extract_number(col("user")).alias("user_id"),
        when(is_successful_get, _extract_article_id(col("target"))).alias("article_id"),
        reason.alias("reason"),
        when(reason.isNotNull(), masked_line).alias("line"),
    )


def _extract_article_id(target: Column) -> Column:
    """Extract the article ID from an '/article/N' path or the first `id` query parameter of a '/read' request."""
    id_from_query = _extract_number(regexp_extract(target, ID_PARAMETER_PATTERN, 1))
    id_from_path = _extract_number(substring_index(target, "?", 1), prefix="/article/")
    return when(target.startswith("/read?"), id_from_query).otherwise(id_from_path)


def _extract_number(text: Column, prefix: str = "") -> Column:
    return regexp_extract(text, rf"\A{prefix}{NUMBER_PATTERN}", 1).try_cast("long")
