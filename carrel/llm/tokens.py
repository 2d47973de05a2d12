"""Encode batches of texts to token ids with the `tokenizers` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from carrel.llm.texts import (
    RaggedArray,
    to_binary_array,
    is_any_of,
    lengths_to_offsets,
    text_slices,
    to_utf8_bytes,
)

# Control characters, space, and the UTF-8 lead bytes of all other whitespace.
WHITE_SPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Bytes of text per tokenizer call; the resulting encodings use about 100 times as much memory.
ENCODE_BATCH_BYTES = 2**16
# An encoder stops caching new words once its cached words total this many bytes.
MAX_CACHE_BYTES = 2**21
TOKEN_ID_DTYPE = np.dtype("<u4")


class BatchEncoder:
    """Batch encoder that produces the same ids as `tokenizer`, without adding special tokens, padding or truncation.

    A byte-level tokenizer never merges across the space before a word, so texts are split there and each distinct
    word is encoded once, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core, so tokenizer threads would only add CPU and memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer = tokenizer
        self.by_words = _splits_before_words(tokenizer)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.no_cut_before = WHITE_SPACE_LEAD_BYTES + bytes(
            token.content.encode()[0] for token in added_tokens
        )
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known_words = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the uint32 token ids of each text. `texts` must not contain nulls."""
        if not self.by_words:
            return self._encode_whole(texts)
        texts = to_utf8_bytes(texts)
        is_boundary = self._spaces_before_words(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(
            RaggedArray(texts.values, boundaries)
        ).dictionary_encode()
        ids = to_utf8_bytes(self._ids_of(words.dictionary).take(words.indices))
        return RaggedArray(
            ids.values.view(TOKEN_ID_DTYPE),
            ids.offsets[np.searchsorted(boundaries, texts.offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        ids, lengths = [np.empty(0, TOKEN_ID_DTYPE)], []
        for row_slice in text_slices(texts, ENCODE_BATCH_BYTES):
            strings = [
                text.tobytes().decode() for text in to_utf8_bytes(texts[row_slice])
            ]
            rows = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(rows), TOKEN_ID_DTYPE))
            lengths += map(len, rows)
        return RaggedArray(np.concatenate(ids), lengths_to_offsets(lengths))

    def _spaces_before_words(self, texts: RaggedArray) -> np.ndarray:
        is_space = np.zeros(len(texts.values) + 1, bool)
        is_space[:-2] = (texts.values[:-1] == ord(" ")) & ~is_any_of(
            texts.values[1:], self.no_cut_before
        )
        is_space[texts.offsets - 1] = False
        return is_space

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words` as one binary value, using the cache where possible."""
        indices = pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(indices < 0)
        indices[cache_misses] = len(self.known_ids) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [
                self.known_ids,
                self._encode_words(to_utf8_bytes(words.take(cache_misses))),
            ]
        )
        if self.known_words.total_values_length < MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: RaggedArray) -> pa.Array:
        """Encode `words` in concatenated chunks, then split the ids by word.

        A word with no leading space (the first word of a text) starts a new chunk.
        """
        is_chunk_start = ~self._spaces_before_words(words)[words.offsets]
        is_chunk_start[::1024] = True
        ids = self._encode_whole(
            to_binary_array(RaggedArray(words.values, words.offsets[is_chunk_start]))
        ).values
        return to_binary_array(
            RaggedArray(
                ids,
                np.searchsorted(
                    lengths_to_offsets(self.token_bytes[ids]), words.offsets
                ),
            )
        )


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and isinstance(model, models.BPE)
    ):
        return False
    modifies_text = tokenizer.normalizer is not None or splitter.add_prefix_space
    has_dropout_or_affixes = (
        model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
    )
    has_unsupported_added_tokens = any(
        not token.content.isascii()
        or " " in token.content
        or token.lstrip
        or token.rstrip
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return not (modifies_text or has_dropout_or_affixes or has_unsupported_added_tokens)
