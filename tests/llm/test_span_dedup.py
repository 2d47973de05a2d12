"""Tests comparing span deduplication with a sequential reference implementation."""

from random import Random
from textwrap import fill

import pytest

from carrel.llm.span_dedup import SpanRule, remove_repeated_spans
from tests.llm.support import make_dataframe, random_text, sorted_rows, words

RESULT_COLUMNS = ["doc_id", "text", "removed_sentences", "removed_words"]


def sentences(rng: Random, *lengths: int) -> str:
    return " ".join(random_text(rng, length) + "." for length in lengths)


def reference_span_dedup(documents: list[list[str]], rule: SpanRule) -> list[tuple]:
    def is_span(candidate: list[str]) -> bool:
        word_count = len(" ".join(candidate).split())
        return word_count >= rule.enough_words or (
            len(candidate) >= rule.sentences and word_count >= rule.min_words
        )

    seen, result = set(), []
    for doc_id, text in enumerate(documents):
        removed = set()
        for start in range(len(text)):
            for end in range(start + 1, len(text) + 1):
                candidate = text[start:end]
                if is_span(candidate) and not (
                    is_span(candidate[1:]) and is_span(candidate[:-1])
                ):
                    removed |= (
                        set(range(start, end)) if tuple(candidate) in seen else set()
                    )
                    seen.add(tuple(candidate))
        deduped_text = " ".join(
            sentence for i, sentence in enumerate(text) if i not in removed
        )
        result.append(
            (
                doc_id,
                deduped_text,
                len(removed),
                sum(len(text[i].split()) for i in removed),
            )
        )
    return result


def test_matches_sequential_reference(spark, either_join):
    rng, rule = Random(0), SpanRule(3, 6, 12)
    pool = [sentences(rng, length) for length in (1, 1, 2, 2, 3, 5, 7, 13)]
    documents = [rng.choices(pool, k=rng.randrange(12)) for _ in range(120)]
    docs_df = make_dataframe(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(documents)][::-1]
    )
    assert sorted_rows(
        remove_repeated_spans(docs_df, rule).select(*RESULT_COLUMNS)
    ) == sorted_rows(reference_span_dedup(documents, rule))


def test_removes_duplicate_passages_and_preserves_common_phrases_and_whitespace(spark):
    rng = Random(1)
    passage = sentences(rng, 30, 2, 18, 1)
    long_sentence = sentences(rng, 51)
    chinese_text = "图书馆今天开放到很晚。" * 2 + "欢迎！"
    cases = {
        1: (f"{passage}\n{long_sentence}\n{chinese_text}",) * 2,
        2: (
            f'Own "start."  {passage.replace(" ", "  ").replace("a", "A")}\nOwn end!',
            'Own "start."\nOwn end!',
        ),
        3: (f"Before? {long_sentence} After.", "Before? After."),
        4: (f"通知。{chinese_text}", "通知。"),
        5: (" Yes. No. Maybe.\n\nAll rights reserved. ",) * 2,
        6: (" Yes. No. Maybe.\n\nAll rights reserved. ",) * 2,
        7: (passage, ""),
    }
    deduped_df = remove_repeated_spans(
        make_dataframe(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        doc_id: expected for doc_id, (_, expected) in cases.items()
    }


@pytest.mark.parametrize("stop_odds", [0, 0.02, 0.05, 0.2])
def test_removes_duplicate_passage_at_any_offset(spark, stop_odds):
    rng = Random(3)

    def generate_words(count: int) -> list[str]:
        return [
            f"{word}{rng.randrange(10**9)}" + "." * (rng.random() < stop_odds)
            for word in words(rng, count)
        ]

    passages = [generate_words(rng.choice([50, 51, 64, 300])) for _ in range(60)]
    inputs = [
        generate_words(rng.randrange(40)) + passage + generate_words(rng.randrange(40))
        for passage in passages * 3
    ]
    deduped_df = remove_repeated_spans(
        make_dataframe(
            spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(inputs)]
        )
    )
    for doc_id, text, removed_words in deduped_df.select(
        "doc_id", "text", "removed_words"
    ).collect():
        passage, missing_words = passages[doc_id % 60], set(inputs[doc_id]) - set(
            text.split()
        )
        assert removed_words == len(missing_words)
        if doc_id < 60:
            assert text == " ".join(inputs[doc_id])
        else:
            assert missing_words <= set(passage)
            assert all(
                len(missing_words.intersection(passage[i : i + 50])) >= 20
                for i in range(len(passage) - 49)
            )


@pytest.mark.parametrize("widths", [(9999, 80), (80, 9999), (80, 57)])
def test_removes_duplicate_passage_regardless_of_line_wrapping(spark, widths):
    rng = Random(5)
    passages = sentences(rng, *[20] * 10), random_text(rng, 200)
    inputs = [fill(passages[0], width) for width in widths]
    inputs += [
        fill(
            f"{random_text(rng, 30, 'xyz')} {passages[1]} {random_text(rng, 30, 'xyz')}",
            width,
        )
        for width in widths
    ]
    outputs = dict(
        remove_repeated_spans(make_dataframe(spark, list(enumerate(inputs))))
        .select("doc_id", "text")
        .collect()
    )
    assert [outputs[0], outputs[1], outputs[2]] == [inputs[0], "", inputs[2]]
    input_words = inputs[3].split()
    output_words = outputs[3].split()
    # Spans not aligned to sentence boundaries can leave ten words at either end of a passage.
    assert (
        output_words[:30] == input_words[:30]
        and output_words[-30:] == input_words[-30:]
        and len(output_words) <= 80
    )


def test_preserves_short_mid_sentence_overlap_and_single_word_repetition(spark):
    rng = Random(4)
    shared_text = random_text(rng, 39)
    records = [
        (doc_id, f"{random_text(rng, 60)} {shared_text} {random_text(rng, 60)}")
        for doc_id in range(20)
    ] + [(20, "la " * 200)]
    assert sorted_rows(
        remove_repeated_spans(make_dataframe(spark, records)).select("doc_id", "text")
    ) == sorted_rows(records)


def test_rejects_rule_with_passage_too_short_for_a_span():
    with pytest.raises(ValueError, match="passage_words"):
        SpanRule(enough_words=60)


def test_handles_nulls_duplicate_rows_and_passage_at_end_of_long_text(spark):
    rng = Random(2)
    passage = sentences(rng, 20, 20, 20)
    long_text = sentences(rng, *[10] * 30_000)
    records = [
        (None, passage),
        (5, passage),
        (5, passage),
        (1, None),
        (2, ""),
        (3, " \n"),
        (9, f"{long_text} {passage}"),
    ]
    expected = [
        (None, "", 3, 60),
        *[(doc_id, text, 0, 0) for doc_id, text in records[1:-1]],
        (9, long_text, 3, 60),
    ]
    deduped_df = remove_repeated_spans(make_dataframe(spark, records))
    assert sorted_rows(deduped_df.select(*RESULT_COLUMNS, "rank")) == sorted_rows(
        [(*row, "extra") for row in expected]
    )


def test_handles_empty_input(spark):
    assert (
        remove_repeated_spans(make_dataframe(spark, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
