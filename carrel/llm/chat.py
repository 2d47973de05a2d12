"""Format chat transcripts as training text with a loss mask, and parse them back, using only Spark expressions.

Each template block is `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Consecutive turns with the
same role share a block, separated by `<|im_sep|>`. Text is escaped by inserting a backslash after any `<` followed by
`|` or a backslash, which prevents special-token injection and is reversible. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from carrel.llm.frames import null_to_empty

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"


def format_conversations(
    turns: DataFrame, *, trained_role: str = "assistant", segment_turns: int = 1024
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) as rows of (conv_id, segment, formatted, loss_spans).

    `loss_spans` holds the zero-based (start, length), in code points, of each `trained_role` message. A segment covers
    `segment_turns` turn numbers, so a typical conversation fits in one row and a very long one is split across tasks.

    Null texts and roles become empty strings. Ties on turn number are ordered by role and text, and duplicate rows are
    kept. Null turn numbers form a null segment, which comes last. Turns with a null conv_id form one conversation.
    """
    turn = struct(
        "turn", null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )
    segment = floor(col("turn") / segment_turns).alias("segment")
    segments = turns.groupBy("conv_id", segment).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    pieces = flatten(
        transform(
            _merge_consecutive_turns(col("turns")),
            lambda run: _format_run(run, trained_role),
        )
    )
    return segments.withColumn("pieces", pieces).select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("formatted"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse `formatted` back into an array of (role, text) structs, splitting any merged turns."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        role = url_decode(substr(header, lit(len(START) + 1)))
        texts = split(substr(block, length(header) + 2), re.escape(SEPARATOR))
        return transform(
            texts,
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    blocks = F.filter(split(formatted, re.escape(END)), lambda block: block != "")
    return flatten(transform(blocks, parse_block))


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the text covered by `loss_spans`, unescaped and concatenated without a separator."""
    texts = transform(
        loss_spans,
        lambda span: _unescape(substr(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group sorted `turns` into (role, texts) runs of consecutive turns with the same role."""

    def append_turn(runs: Column, turn: Column) -> Column:
        last_run = try_element_at(runs, lit(-1))
        extended_run = last_run.withField(
            "texts", array_append(last_run["texts"], turn["text"])
        )
        new_run = struct(turn["role"].alias("role"), array(turn["text"]).alias("texts"))
        merged_runs = concat(F.slice(runs, 1, size(runs) - 1), array(extended_run))
        return when(last_run["role"] == turn["role"], merged_runs).otherwise(
            concat(runs, array(new_run))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _format_run(run: Column, trained_role: str) -> Column:
    """Render a run of same-role turns as a template block, returned as an array of (text, trained) structs."""

    def make_piece(text: Column | str, trained: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(trained).alias("trained"))

    def format_turn(text: Column, index: Column) -> Column:
        header = concat(lit(START), url_encode(run["role"]), lit("\n"))
        prefix = when(index == 0, header).otherwise(SEPARATOR)
        return array(
            make_piece(prefix), make_piece(_escape(text), run["role"] == trained_role)
        )

    return concat(flatten(transform(run["texts"], format_turn)), array(make_piece(END)))


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        span = struct(acc["at"].alias("start"), length(piece["text"]).alias("length"))
        spans = when(piece["trained"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["at"] + length(piece["text"])).alias("at"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        pieces, struct(lit(0).alias("at"), empty_spans.alias("spans")), accumulate_spans
    )["spans"]
