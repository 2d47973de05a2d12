"""Visit and unique reader counts for homepage columns and articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    when,
)

from carrel.functions.labels import UNKNOWN, unpivot
from carrel.functions.times import week_start
from carrel.sources import Library, Output
from carrel.sources.records import ACTION_WEIGHTS

AGGREGATION_LEVELS = {
    "article_day": ("column_name", "article_id", "day"),
    "article": ("column_name", "article_id"),
    "column_day": ("column_name", "day"),
    "column": ("column_name",),
    "site": (),
}
# A HyperLogLog sketch with 2^14 registers uses at most 16 kB and has a relative error of about 0.8%.
SKETCH_BITS = 14


def with_article_column(visits: DataFrame, articles: DataFrame) -> DataFrame:
    """Add the article's `column_name` to each visit, defaulting to 'unknown' if the article or column is missing."""
    column_lookup = articles.select("article_id", "column_name")
    return visits.join(column_lookup, "article_id", "left").fillna(
        UNKNOWN, "column_name"
    )


def column_article_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and exact unique readers per article and homepage column (daily and overall), and site-wide."""
    library = Library(spark, data_dir)
    keys = AGGREGATION_LEVELS["article_day"]
    visits = with_article_column(library.visits, library.articles).withColumn(
        "day", to_date("ts")
    )
    traffic = visits.groupingSets(list(AGGREGATION_LEVELS.values()), *keys).agg(
        count("*").alias("visits"),
        count_if(col("weight") == ACTION_WEIGHTS["click"]).alias("click_count"),
        count_if(col("user_id").isNull()).alias("anonymous_visits"),
        count_distinct("user_id").alias("readers"),
    )
    key_mask = array(*[col(key).isNotNull() for key in keys])
    level = coalesce(
        *[
            when(key_mask == lit([key in level_keys for key in keys]), name)
            for name, level_keys in AGGREGATION_LEVELS.items()
        ]
    )
    return traffic.select(level.alias("level"), "*")


def approx_unique_readers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily HyperLogLog sketches per homepage column to `reader_sketches`, and estimates to `unique_readers`."""
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    sketches = (
        with_article_column(
            library.visits.filter(col("user_id").isNotNull()), library.articles
        )
        .groupBy("column_name", to_date("ts").alias("day"))
        .agg(
            count("*").alias("visits"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return output.replace(
        "unique_readers", readers_by_period(output.replace("reader_sketches", sketches))
    )


def readers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into daily, weekly and overall visits and estimated readers per homepage column."""
    periods = {
        "day": col("day"),
        "week": week_start("day"),
        "all": lit(None).cast("date"),
    }
    return (
        sketches.select("*", unpivot(periods, "grain", "period"))
        .groupBy("column_name", "grain", "period")
        .agg(
            coalesce("period", F.min("day")).alias("period_start"),
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("readers"),
        )
        .drop("period")
    )
