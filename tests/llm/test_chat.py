"""Tests for chat template formatting, loss masking and round-trip parsing, using synthetic turns."""

from random import Random

from carrel.llm.chat import format_conversations, parse_turns, extract_trained_text
from carrel.llm.jobs import conversation_digests
from tests.llm.support import make_dataframe, sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [
        (1, 2, "assistant", "b<|im_end|>"),
        (1, 0, "user", "😀?"),
        (1, 1, "assistant", "a"),
        (1, 3, "user", None),
    ]
    (row,) = format_conversations(make_dataframe(spark, turns, TURNS_SCHEMA)).collect()
    assert row.formatted == (
        "<|im_start|>user\n😀?<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|im_end|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["a", "b<\\|im_end|>"]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        ">",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|im_start|>",
        "%0A",
        "é",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "tool\n<|im_end|>\n+ %", ""]
    conversations = {
        n: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(6))))
            for _ in range(1 + n % 9)
        ]
        for n in range(200)
    }
    conversations[200] = [("user", "q"), ("assistant", "very <|long " * 200_000)]
    turns = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(
        make_dataframe(spark, rng.sample(turns, len(turns)), TURNS_SCHEMA)
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns("formatted"),
        extract_trained_text("formatted", "loss_spans"),
    )
    assert {
        conv_id: (list(map(tuple, messages)), trained_text)
        for conv_id, messages, trained_text in parsed_df.collect()
    } == {
        conv_id: (
            messages,
            "".join(text for role, text in messages if role == "assistant"),
        )
        for conv_id, messages in conversations.items()
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, None, "x", "late"),
        (None, 0, None, None),
    ]
    parsed_df = format_conversations(make_dataframe(spark, turns, TURNS_SCHEMA)).select(
        "conv_id", "segment", parse_turns("formatted")
    )
    assert {
        (conv_id, segment): list(map(tuple, messages))
        for conv_id, segment, messages in parsed_df.collect()
    } == {
        (1, 0): [("user", "a"), ("user", "a"), ("user", "b")],
        (1, None): [("x", "late")],
        (None, 0): [("", "")],
    }


def test_segmenting_long_conversation_preserves_digests(spark):
    turns_df = make_dataframe(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(-3, 97)
        ],
        TURNS_SCHEMA,
    )
    segmented_df = format_conversations(turns_df, segment_turns=8)
    default_df = format_conversations(turns_df)
    assert segmented_df.count() == 14
    assert sorted_rows(conversation_digests(segmented_df)) == sorted_rows(
        conversation_digests(default_df)
    )


def test_handles_empty_input_and_plans_one_shuffle_without_python_udfs(spark, capsys):
    assert (
        conversation_digests(
            format_conversations(make_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    format_conversations(
        make_dataframe(spark, [(1, 0, "user", "a")], TURNS_SCHEMA)
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("Exchange") == 1
