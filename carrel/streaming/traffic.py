"""Streaming sliding-window traffic aggregates per homepage column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from carrel.functions.times import HOUR, to_micros, timestamp_ntz_literal
from carrel.plans.homepage.traffic import with_article_column
from carrel.session import materialize
from carrel.sources import Library, Output, VersionedTable
from carrel.sources.records import valid_visits
from carrel.sources.schemas import TABLE_SCHEMAS
from carrel.streaming.feed import REPLAY_DELIVERIES, Consumer, replay

TRAFFIC_SCHEMA = (
    "window_start timestamp_ntz, column_name string, visits bigint, heat bigint"
)
WINDOW = "1 hour"
SLIDE = "30 minutes"
# Allowed lateness: visits logged more than this long after their event time are excluded from the aggregates.
MAX_DELAY = 24 * HOUR


def stream_article_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = REPLAY_DELIVERIES,
) -> DataFrame:
    """Stream the access log into `column_traffic`: visits and heat per column in 1-hour windows with a 30-minute slide.

    Visits logged more than 24 hours late are routed to `late_visits` instead.
    """
    library = Library(spark, data_dir)
    output = Output(spark, out_dir)
    traffic_table = VersionedTable(
        spark,
        output.path("column_traffic"),
        TRAFFIC_SCHEMA,
        keys=["window_start", "column_name"],
    )
    late_table = VersionedTable(
        spark,
        output.path("late_visits"),
        TABLE_SCHEMAS["access_log"],
        keys=["record_id"],
    )
    replay(
        library,
        traffic_consumer(traffic_table, late_table, library.articles),
        output,
        "column_traffic",
        deliveries,
    )
    return traffic_table.read()


def traffic_consumer(
    traffic_table: VersionedTable, late_table: VersionedTable, articles: DataFrame
) -> Consumer:
    """Build a consumer that adds each batch to the affected window aggregates.

    Lateness is evaluated per row, so results do not depend on batch boundaries.
    """

    def merge_batch(visits: DataFrame, batch_id: str) -> None:
        is_late = to_micros("logged_at") - to_micros("ts") > MAX_DELAY
        late_table.upsert(batch_id, visits.filter(is_late))
        batch_counts = materialize(
            _window_counts(with_article_column(visits.filter(~is_late), articles))
        )
        if min_window_start := batch_counts.agg(F.min("window_start")).first()[0]:
            existing = traffic_table.read().filter(
                col("window_start") >= timestamp_ntz_literal(min_window_start)
            )
            sums = F.sum("visits").alias("visits"), F.sum("heat").alias("heat")
            traffic_table.upsert(
                batch_id,
                existing.unionByName(batch_counts)
                .groupBy(*traffic_table.keys)
                .agg(*sums),
            )

    return Consumer("access_log", valid_visits, merge_batch, adds_up=True)


def _window_counts(visits: DataFrame) -> DataFrame:
    grouped = visits.groupBy(
        window("ts", WINDOW, SLIDE).start.alias("window_start"), "column_name"
    )
    return grouped.agg(count("*").alias("visits"), F.sum("weight").alias("heat"))
