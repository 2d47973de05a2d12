"""Test helpers for generating synthetic text and DataFrames."""

import re
from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept keep_id group_size count group n rank score lang_pred ambiguous shard epoch taken size number place host "
    "matches licenses removed_words start length task segment turns pieces width block _rank _head __plan carried0 a.b"
).split()


def make_dataframe(
    spark: SparkSession,
    records: Sequence[tuple],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from `records`, adding a placeholder column for each name in CONFLICTING_COLUMNS."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )
    return spark.createDataFrame(arrow_table).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def words(
    rng: Random, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> list[str]:
    """Generate `num_words` random words."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    ]


def random_text(
    rng: Random, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate a space-separated string of `num_words` random words."""
    return " ".join(words(rng, num_words, alphabet))


def ascii_lower(text: str | None) -> str:
    """Lowercase the ASCII letters in `text`, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    """Lowercase the ASCII letters in `text` and split it on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def sorted_rows(result: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe sort order."""
    return sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=repr,
    )
