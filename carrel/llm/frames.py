"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from carrel.session import materialize

# Broadcast per-document results below this size to avoid shuffling the document text.
BROADCAST_BYTES = 64 * 2**20
# Per-row overhead of a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 40
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def materialize_with_join_hint(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize `df` and hint a broadcast join if its estimated size is small, or a sort-merge join otherwise."""
    df = materialize(df)
    estimated_bytes = df.agg(F.sum(lit(row_bytes) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    return df.hint("broadcast" if estimated_bytes < BROADCAST_BYTES else "merge")


def configure_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents, its batches use on the order of 100 MB per task.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)


def temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names, prefixing `names` to avoid collisions with the columns of `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in `text` with the empty string."""
    return coalesce(text, lit(""))


class PassthroughFrame:
    """Protects passthrough columns from name collisions: in `rows`, all but `required_cols` have placeholder names."""

    def __init__(self, df: DataFrame, *required_cols: str):
        self.names = df.columns
        self.rows = df.toDF(
            *(
                name if name in required_cols else f"carried{i}"
                for i, name in enumerate(self.names)
            )
        )

    def restore(self, result: DataFrame) -> DataFrame:
        """Select only the original columns from `result` and restore their names."""
        return result.select(*self.rows.columns).toDF(*self.names)
