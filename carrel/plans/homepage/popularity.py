"""Article popularity scores, and the general and personalised homepage recommendations based on them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from carrel.functions.labels import UNKNOWN
from carrel.functions.numbers import comparable
from carrel.functions.times import (
    DAY,
    is_before,
    between,
    exponential_decay,
    to_micros,
    timestamp_ntz_literal,
)
from carrel.operators.joins import join_totals
from carrel.operators.ordered import with_rank
from carrel.operators.ranking import top_k_unseen, top_k
from carrel.plans.dates import AS_OF
from carrel.session import materialize
from carrel.sources import Library, Output

POPULARITY_HALF_LIFE_DAYS = 7


def article_heat(library: Library, as_of: date) -> DataFrame:
    """Return each article's time-decayed popularity (`heat`) and recent visits before `as_of`; null if unvisited."""
    age_days = (to_micros(timestamp_ntz_literal(as_of)) - to_micros("ts")) / DAY
    week = timedelta(weeks=1)
    visit_stats = (
        library.visits.filter(is_before("ts", as_of))
        .groupBy("article_id")
        .agg(
            F.sum(
                col("weight") * exponential_decay(age_days, POPULARITY_HALF_LIFE_DAYS)
            ).alias("heat"),
            F.max("ts").alias("last_visit"),
            count_if(between("ts", as_of - week, as_of)).alias("visits_last_week"),
            count_if(between("ts", as_of - 2 * week, as_of - week)).alias(
                "visits_week_before"
            ),
        )
    )
    articles = library.articles.select(
        "article_id", "column_name", "published_at"
    ).fillna(UNKNOWN, "column_name")
    return articles.join(visit_stats, "article_id", "left")


def article_popularity(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return each visited article's `heat`, its ratio to the homepage column's maximum and its week-over-week trend."""
    articles = materialize(
        article_heat(Library(spark, data_dir), as_of).filter(col("heat").isNotNull())
    )
    max_popularity = articles.groupBy("column_name").agg(F.max("heat").alias("hottest"))
    return join_totals(articles, max_popularity, "column_name").select(
        "article_id",
        "column_name",
        "heat",
        try_divide("heat", "hottest").alias("relative_heat"),
        "visits_last_week",
        "visits_week_before",
        try_divide("visits_last_week", "visits_week_before").alias("trend"),
    )


def homepage_content_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    featured: int = 5,
    stale_days: int = 90,
) -> DataFrame:
    """Write the `content_plan` partition for `as_of`, ranking homepage columns and articles by popularity.

    Articles neither visited nor published within `stale_days` are marked 'retire'. Each column's top articles are
    marked 'feature' if visited within that period. The rest are marked 'keep'.
    """
    articles = article_heat(Library(spark, data_dir), as_of).fillna(0, "heat")
    ranked = with_rank(
        articles,
        ["column_name"],
        [-comparable("heat"), col("article_id")],
        "article_rank",
    )
    popularity_window = Window.orderBy(comparable(avg("heat")).desc(), "column_name")
    column_ranks = ranked.groupBy("column_name").agg(
        row_number().over(popularity_window).alias("column_rank")
    )
    stale_cutoff = timestamp_ntz_literal(as_of - timedelta(days=stale_days))
    is_active = col("last_visit") >= stale_cutoff
    action = (
        when(is_active & (col("article_rank") <= featured), "feature")
        .when(is_active | (col("published_at") >= stale_cutoff), "keep")
        .otherwise("retire")
    )
    plan = join_totals(ranked, column_ranks, "column_name").select(
        "article_id",
        "column_name",
        "heat",
        col("article_rank").cast("int"),
        "column_rank",
        action.alias("advice"),
    )
    return Output(spark, out_dir).replace(f"content_plan/as_of={as_of}", plan)


def personal_homepage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = AS_OF,
    columns: int = 3,
    articles_per_column: int = 3,
    recent_days: int = 28,
) -> DataFrame:
    """Write `personal_homepage`, recommending popular unread articles from each patron's most visited columns.

    Here `heat` is an article's visit count over the last `recent_days`. Patrons without visits fall back to the most
    popular homepage columns.
    """
    library = Library(spark, data_dir)
    articles = library.articles.select("article_id", "column_name").fillna(
        UNKNOWN, "column_name"
    )
    is_recent = ~is_before("ts", as_of - timedelta(days=recent_days))
    visit_counts = materialize(
        library.visits.filter(is_before("ts", as_of))
        .groupBy("user_id", "article_id")
        .agg(count("*").alias("visits"), count_if(is_recent).alias("heat"))
        .join(articles, "article_id")
    )
    popular_articles = (
        visit_counts.groupBy("column_name", "article_id")
        .agg(F.sum("heat").alias("heat"))
        .filter(col("heat") > 0)
    )
    popular_articles = materialize(
        with_rank(
            popular_articles,
            ["column_name"],
            [-col("heat"), col("article_id")],
            "place",
        )
    )
    top_columns = _favourite_columns(library.patrons, visit_counts, columns)
    seen_articles = visit_counts.select("user_id", "article_id")
    recommendations = top_k_unseen(
        top_columns,
        popular_articles,
        seen_articles,
        ["column_name"],
        articles_per_column,
        "article_rank",
    )
    output_columns = (
        "user_id",
        "column_rank",
        "article_rank",
        "column_name",
        "article_id",
        "heat",
    )
    return Output(spark, out_dir).replace(
        "personal_homepage", recommendations.select(*output_columns)
    )


def _favourite_columns(
    patrons: DataFrame, visit_counts: DataFrame, k: int
) -> DataFrame:
    """Return each patron's top `k` homepage columns, ranked by their own visits and then by overall popularity.

    An unvisited column can only qualify if it is among the `k` most popular overall.
    """
    column_popularity = materialize(
        visit_counts.groupBy("column_name").agg(F.sum("heat").alias("heat"))
    )
    popular_columns = [
        row.column_name
        for row in column_popularity.orderBy(desc("heat"), "column_name").take(k)
    ]
    fallback = patrons.select(
        "user_id", explode(lit(popular_columns).cast("array<string>")), lit(0)
    )
    visited = visit_counts.join(patrons, "user_id", "left_semi").select(
        "user_id", "column_name", "visits"
    )
    candidates = (
        visited.union(fallback)
        .groupBy("user_id", "column_name")
        .agg(F.sum("visits").alias("visits"))
    )
    order_by = [desc("visits"), desc("heat"), "column_name"]
    return top_k(
        candidates.join(column_popularity, "column_name"),
        ["user_id"],
        order_by,
        k,
        "column_rank",
    ).drop("visits", "heat")
