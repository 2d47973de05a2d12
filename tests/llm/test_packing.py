"""Tests for batch encoding against the tokenizer, best-fit packing against a linear search, and sequence round trips."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carrel.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from carrel.llm.tokens import BatchEncoder
from tests.llm.support import make_dataframe, random_text, sorted_rows


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_words"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_batch_encoder_matches_tokenizer(name, by_words):
    rng = Random(0)
    fragments = [
        *"   \n\n\t\r\0\x1c\x85\xa0 　'sé图😀.<1",
        "'ll",
        "the",
        "The",
        "<|endoftext|>",
        "…",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)
    ] + ["", ""]
    encoder = BatchEncoder(Tokenizer.from_file(tokenizer_file(name)))
    assert encoder.by_words == by_words
    for batch in (texts[:2000], texts[2000:], [""], texts[:9]):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch))
        ] == encode_texts(batch, name)


@pytest.mark.parametrize("window", [1, 7, 64])
def test_assigns_each_piece_to_best_fit_sequence(window):
    lengths = np.random.default_rng(window).integers(1, window + 1, 500)
    sequences, offsets = best_fit_decreasing(lengths, window)
    remaining = defaultdict(lambda: window)
    for piece in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            (capacity for capacity in remaining.values() if capacity >= lengths[piece]),
            default=window,
        )
        assert remaining[sequences[piece]] == best_fit == window - offsets[piece]
        remaining[sequences[piece]] -= lengths[piece]


def test_token_ids_round_trip_through_contiguous_nearly_full_sequences(spark):
    rng = Random(1)
    texts = [random_text(rng, rng.randrange(30)) for _ in range(3000)] + [
        None,
        "",
        random_text(rng, 60_000),
        " the" * 127,
    ]
    docs_df = make_dataframe(spark, list(enumerate(texts))).repartition(2)
    pieces_df = pack_documents(
        docs_df, tokenizer_file(), window=64, end_id=1, pool_tokens=50_000
    ).checkpoint()
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        assert piece.start == len(documents[piece.doc_id]) and piece.length == min(
            64, piece.doc_tokens - piece.start
        )
        documents[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert [documents[doc_id] for doc_id in range(len(texts))] == [
        [*ids, 1] for ids in encode_texts(texts)
    ]
    for piece in pieces_df.collect():
        assert piece.offset == len(sequences[piece.sequence_id]) <= 64 - piece.length
        sequences[piece.sequence_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert sum(map(len, sequences.values())) > 0.99 * 64 * len(sequences)
    assembled = assemble_sequences(pieces_df, window=64, pad_id=50256).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    } == {
        sequence_id: ids + [50256] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_handles_duplicate_rows_null_ids_row_order_and_empty_input(spark):
    def pack_records(records: list[tuple]) -> list[tuple]:
        pieces_df = pack_documents(
            make_dataframe(spark, records).coalesce(1),
            tokenizer_file(),
            window=4,
            end_id=1,
        )
        return sorted_rows(
            pieces_df.select("doc_id", "length", "sequence_id", "offset")
        )

    records = [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    assert pack_records(records) == pack_records(records[::-1])
    assert [piece[:2] for piece in pack_records(records)] == [
        (1, 2),
        (1, 2),
        (2, 2),
        (None, 2),
    ]
    assert pack_records([]) == []
