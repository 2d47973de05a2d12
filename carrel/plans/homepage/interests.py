"""Interests of readers and reader groups. A `lift` above 1 indicates more interest than among readers overall."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, row_number

from carrel.functions.labels import UNKNOWN, unpivot
from carrel.functions.numbers import comparable
from carrel.operators.keywords import title_terms
from carrel.operators.lift import with_share_and_lift
from carrel.operators.ranking import top_k
from carrel.sources import Library

DIMENSIONS = ["college", "identity"]
GROUP = ["dimension", "reader_group"]


def user_column_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit count, share and lift per signed-in user and homepage column."""
    return with_share_and_lift(
        _count_column_visits(Library(spark, data_dir)),
        ["user_id"],
        "column_name",
        "visits",
    )


def reader_interest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, readers, share, lift and rank per homepage column for each college and identity."""
    library = Library(spark, data_dir)
    group_visits = (
        _with_reader_groups(_count_column_visits(library), library.patrons)
        .groupBy(*GROUP, "column_name")
        .agg(F.sum("visits").alias("visits"), count("*").alias("readers"))
    )
    rank = row_number().over(
        Window.partitionBy(*GROUP).orderBy(desc("visits"), "column_name")
    )
    return with_share_and_lift(group_visits, GROUP, "column_name", "visits").withColumn(
        "rank", rank
    )


def reader_keyword_interests(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the `k` most distinctive title terms for each college and identity.

    The score is the group's visits to titles containing the term, multiplied by log(lift). This keeps both
    universally popular terms and terms with a single visit from ranking highest.
    """
    library = Library(spark, data_dir)
    article_visits = (
        _with_reader_groups(library.visits, library.patrons)
        .groupBy(*GROUP, "article_id")
        .count()
    )
    term_visits = (
        article_visits.join(title_terms(library.articles, "article_id"), "article_id")
        .groupBy(*GROUP, "term")
        .agg(F.sum("count").alias("visits"))
    )
    scored = with_share_and_lift(term_visits, GROUP, "term", "visits").withColumn(
        "score", col("visits") * log("lift")
    )
    return top_k(
        scored.filter(comparable("score") > 0),
        GROUP,
        [comparable("score").desc(), "term"],
        k,
    )


def _count_column_visits(library: Library) -> DataFrame:
    signed_in_visits = library.visits.filter(col("user_id").isNotNull())
    enriched_visits = signed_in_visits.join(
        library.articles.fillna(UNKNOWN, "column_name"), "article_id"
    )
    return enriched_visits.groupBy("user_id", "column_name").agg(
        count("*").alias("visits")
    )


def _with_reader_groups(df: DataFrame, patrons: DataFrame) -> DataFrame:
    group_columns = unpivot({name: col(name) for name in DIMENSIONS}, *GROUP)
    return df.join(patrons.fillna(UNKNOWN, DIMENSIONS), "user_id").select(
        "*", group_columns
    )
