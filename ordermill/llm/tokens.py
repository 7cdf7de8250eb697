"""Batch text tokenization with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.workers import Batches

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 1024

# Covers all ASCII whitespace characters, next to letters, digits, punctuation and a combining accent.
_WHITESPACE_PROBE = (
    " One  two\tit's\n3 4\r\n, . \N{COMBINING ACUTE ACCENT}e\vfive\f一 二 "
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is shipped to tasks, and its EOS token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def id_type(self) -> np.dtype:
        """Return uint16 if every token id fits in 16 bits, otherwise uint32."""
        max_id = max(
            self.end_id, *_get_encoder(self.definition).tokenizer.get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column in slices of a few megabytes.

        Yields each slice's rows, flattened token ids and per-row token counts. EOS is the only
        special token added. Null texts are treated as empty, and texts are never truncated.
        """
        encoder = _get_encoder(self.definition)
        for batch in batches:
            for rows in _slices(batch):
                ids, token_counts = encoder.encode(
                    rows["text"].fill_null("").cast(pa.string())
                )
                yield rows, np.insert(
                    ids, np.cumsum(token_counts), self.end_id
                ), token_counts + 1
                pa.default_memory_pool().release_unused()


def as_binary(ids: np.ndarray, token_counts: np.ndarray) -> pa.BinaryArray:
    """Split ``ids`` by ``token_counts`` and serialize each chunk as little-endian uint32 values."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(token_counts)]) * 4, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(token_counts), buffers)


class _Encoder:
    """Tokenizer wrapper that caches per-word encodings if the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = all(
            len(token.content.split()) == 1 for token in added_tokens
        ) and (
            self._ids(_WHITESPACE_PROBE)
            == sum(map(self._ids, _WHITESPACE_PROBE.split()), [])
        )
        self._words = pa.array([], pa.string())
        self._encodings = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            encoded = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = pc.ascii_split_whitespace(texts)
        cache_indices = self._look_up(words.flatten())
        encoded = self._encodings.take(cache_indices)
        offsets = encoded.offsets.to_numpy()[words.offsets.to_numpy()]
        return encoded.values.to_numpy(), np.diff(offsets).astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.StringArray) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        if self._words.nbytes + self._encodings.nbytes > _REMEMBERED_BYTES:
            self._forget_rarer_half()
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_encodings = [
            self._encode_words(dict_array.dictionary[start : start + _WORDS_PER_CALL])
            for start in range(num_cached, len(dict_array.dictionary), _WORDS_PER_CALL)
        ]
        self._words, self._encodings = dict_array.dictionary, pa.concat_arrays(
            [self._encodings, *new_encodings]
        )
        cache_indices = dict_array.indices[num_cached:].to_numpy()
        self._uses = np.pad(self._uses, (0, len(self._words) - num_cached))
        self._uses += np.bincount(cache_indices, minlength=len(self._words))
        return cache_indices

    def _forget_rarer_half(self) -> None:
        most_frequent = np.argsort(self._uses, kind="stable")[
            (len(self._uses) + 1) // 2 :
        ]
        self._words, self._encodings = self._words.take(
            most_frequent
        ), self._encodings.take(most_frequent)
        self._uses = self._uses[most_frequent]

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode the words as one space-joined string and map tokens to words by start offset."""
        line = " ".join(words.to_numpy(zero_copy_only=False))
        encoding = self.tokenizer.encode(line, add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        word_ends = np.cumsum(pc.utf8_length(words).to_numpy() + 1) - 1
        offsets = np.searchsorted(
            token_starts, np.concatenate([[0], word_ends])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return a cached encoder shared by all tasks on a Python worker."""
    return _Encoder(definition)


def _slices(batch: pa.RecordBatch) -> Batches:
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, stop - start)
