"""Exact deduplication by most-significant-digit (MSD) radix partitioning, comparing bytes rather than hashes.

The first radix digit is a text's length and prefix, which is enough to identify most documents as unique. The remaining
text is fetched only for candidate duplicates. Candidate groups are split on increasingly wide digits until each has one
row or no bytes left. Groups are only aggregated and joined, so map-side combining and skew join handling apply to
groups of any size.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    substr,
    substring,
    translate,
    when,
)

from carrel.llm.frames import (
    materialize_with_join_hint,
    null_to_empty,
    temp_column_names,
)
from carrel.operators.joins import join_totals, without_broadcast
from carrel.session import materialize

MAX_CHUNK_BYTES = 2**20


def normalize_text(text: Column | str) -> Column:
    """Return `text` as UTF-8 bytes for comparison, lowercasing A-Z and treating null as empty."""
    return translate(null_to_empty(text), ascii_uppercase, ascii_lowercase).cast(
        "binary"
    )


def mark_exact_duplicates(
    docs: DataFrame, *, first_digit: int = 64, growth: int = 32
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row of `docs` (doc_id, text, ...).

    Texts are compared after `normalize_text`, so null and empty texts form one group. Exactly one row per group is
    kept: the one with the largest doc_id, even if that row is itself duplicated. A null doc_id sorts lowest.
    The first radix digit is `first_digit` bytes wide, and the width grows by a factor of `growth` on each pass.
    Neither setting affects the result.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    length_col, prefix_col, group_col, row_id_col = temp_column_names(
        docs, "length", "head", "group", "serial"
    )
    prefix = substring(
        normalize_text(substring("text", 1, first_digit)), 1, first_digit
    )
    keyed = docs.withColumns(
        {length_col: octet_length(null_to_empty("text")), prefix_col: prefix}
    )
    duplicate_keys = keyed.groupBy(length_col, prefix_col).count().filter("count > 1")
    duplicate_keys = materialize_with_join_hint(
        duplicate_keys.select(
            length_col, prefix_col, monotonically_increasing_id().alias(group_col)
        ),
        first_digit + 24,
    )

    candidates = keyed.join(duplicate_keys, [length_col, prefix_col]).drop(
        length_col, prefix_col
    )
    candidates = materialize(
        candidates.withColumn(row_id_col, monotonically_increasing_id())
    )
    members = candidates.select(
        row_id_col,
        "doc_id",
        group_col,
        _skip_bytes(normalize_text("text"), first_digit),
    )
    dedup_results = _split_groups(
        members.toDF("serial", "doc_id", "group", "rest"), first_digit, growth
    )
    marked_candidates = candidates.join(
        without_broadcast(dedup_results.withColumnRenamed("serial", row_id_col)),
        row_id_col,
    ).drop(row_id_col, group_col)

    unique_docs = keyed.join(
        duplicate_keys, [length_col, prefix_col], "left_anti"
    ).drop(length_col, prefix_col)
    unique_defaults = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    return unique_docs.withColumns(unique_defaults).union(marked_candidates)


def _split_groups(members: DataFrame, digit_bytes: int, growth: int) -> DataFrame:
    """Split each `group` on successive chunks of `rest` until it has one row or no bytes left.

    Each subgroup uses the `serial` of its retained row as its group ID.
    """
    resolved = []
    while True:
        digit_bytes = min(digit_bytes * growth, MAX_CHUNK_BYTES)
        members = members.withColumns(
            {
                "digit": substring("rest", 1, digit_bytes),
                "rest": _skip_bytes(col("rest"), digit_bytes),
            }
        )
        subgroups = members.groupBy("group", "digit").agg(
            count("*").alias("group_size"),
            F.max(struct("doc_id", "serial")).alias("keeper"),
        )
        is_unresolved = (col("group_size") > 1) & (length("rest") > 0)
        regrouped = materialize(
            join_totals(
                members, without_broadcast(subgroups), ["group", "digit"]
            ).select(
                "serial",
                "doc_id",
                "keeper",
                "group_size",
                when(is_unresolved, col("rest")).alias("rest"),
            )
        )
        resolved.append(regrouped.filter(col("rest").isNull()))
        members = regrouped.dropna(subset="rest").select(
            "serial", "doc_id", col("keeper.serial").alias("group"), "rest"
        )
        if members.isEmpty():
            break
    is_kept = col("serial") == col("keeper.serial")
    dedup_results = reduce(DataFrame.union, resolved)
    return dedup_results.select(
        "serial",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    )


def _skip_bytes(data: Column, num_bytes: int) -> Column:
    return substr(data, lit(num_bytes + 1))
