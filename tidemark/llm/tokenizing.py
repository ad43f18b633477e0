"""Encode texts as token ids using a public tokenizer in the ``tokenizers`` library format."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tidemark.llm.batches import (
    MB,
    WordCache,
    rebatch_by_text_size,
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    slice_by_size,
)

TOKEN_DTYPE = np.dtype("<u4")

SPACE_BYTE = 0x20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

WORDS_PER_CALL = 256


def resolve_vocabulary_path(name: str) -> str:
    """Return ``name`` if it is an absolute path, otherwise resolve it relative to ``TOKENIZER_DIR``."""
    return (
        name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer definition and its end-of-document token id.

    If ``specials_as_text`` is set, special tokens that appear in the input are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, name: str, end_id: int, specials_as_text: bool = False
    ) -> Tokenizer:
        return cls(
            Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8"),
            end_id,
            specials_as_text,
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize a partition's ``text``, yielding size-bounded batches with their flat token ids and row offsets."""
        encoder = None
        for batch in rebatch_by_text_size(batches, 2 * MB):
            encoder = encoder or _CachingEncoder(self)
            ids, offsets = encoder.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class _CachingEncoder:
    """Encoder that returns the same token ids as ``tokenizers``, but caches them per word where that is safe.

    A byte-level BPE tokenizer always starts a new token at a space that is followed by something other than
    whitespace or a special token. Splitting texts or concatenating words at such spaces does not change their ids.
    """

    def __init__(self, tokenizer: Tokenizer):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_str(tokenizer.definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._library.encode_special_tokens = tokenizer.specials_as_text
        self._memo = None
        if self._is_plain_byte_level():
            self._token_bytes, self._opens_word = self._byte_tables()
            self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._memo is None:
            return self._encode_each(texts)
        data, offsets = flatten_binary_array(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        cache_indices = self._memo.index(to_binary_array(data, bounds, pa.string()))
        ids = self._memo.values.take(cache_indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(bounds, offsets)
        ].astype(np.int64)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_binary_array(words)
        is_chunk_start = ~self._safe_cuts(data, offsets)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            to_binary_array(data, offsets[is_chunk_start], pa.string())
        )
        word_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(word_offsets.astype(np.int32), ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks = [np.empty(0, TOKEN_DTYPE)]
        lengths = []
        for span in slice_by_size(pc.binary_length(texts).to_numpy(), MB // 16):
            encodings = self._library.encode_batch_fast(
                texts[span].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE))
            lengths += map(len, ids)
        return np.concatenate(id_chunks), sizes_to_offsets(lengths)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask over all bytes plus the end offset, marking spaces that start a word within the same string."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == SPACE_BYTE)
        is_boundary[space_positions] = self._opens_word[data[space_positions + 1]]
        is_boundary[offsets - 1] = False
        return is_boundary

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._library.pre_tokenizer
        model = self._library.model
        added_tokens = self._library.get_added_tokens_decoder().values()
        return (
            self._library.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, tokenizers.models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )

    def _byte_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Build lookup tables for each token's byte length and for the bytes that always start a word after a space."""
        vocabulary = self._library.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        is_word_start = np.arange(256) > SPACE_BYTE
        is_word_start[list(UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, token in self._library.get_added_tokens_decoder().items():
            content = token.content.encode()
            token_lengths[token_id], is_word_start[content[0]] = len(content), False
        return token_lengths, is_word_start
