"""Feature hashing for character n-grams and words.

Letters are lowercased, and each run of other characters collapses to a single word separator.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.workers import Batches, sanitise_utf8, map_batches, records

# Longer texts are processed in chunks of this many characters to bound memory usage.
_CHUNK_SIZE = 1 << 20
_SEPARATOR = 0
_CODE_POINT_BITS = 21

# Odd multipliers for 32-bit hash mixing: the golden ratio and MurmurHash3's first fmix32 constant.
_GOLDEN = np.uint32(0x9E3779B1)
_SCATTER = np.uint32(0x85EBCA6B)


@dataclass(frozen=True)
class FeatureHasher:
    """Maps text to ``2 ** bits`` features using the hashing trick."""

    hashes: Callable[[np.ndarray], np.ndarray]
    bits: int

    @property
    def size(self) -> int:
        return 1 << self.bits

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the full text's feature indices in ascending order, and their counts."""
        if len(text) <= _CHUNK_SIZE:
            return np.unique(self._occurrences(text), return_counts=True)
        counts = sum(
            np.bincount(
                self._occurrences(text[start : start + _CHUNK_SIZE]),
                minlength=self.size,
            )
            for start in range(0, len(text), _CHUNK_SIZE)
        )
        return np.flatnonzero(counts), counts[counts > 0]

    def document_frequencies(self, texts: DataFrame) -> DataFrame:
        """Count the ``texts`` that contain each ``feature``, across all rows."""
        texts = texts.select(sanitise_utf8("text").alias("text"))
        partial_counts = map_batches(texts, self._tally, "feature long, texts long")
        return partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts"))

    def _occurrences(self, text: str) -> np.ndarray:
        letters = _build_lowercase_table().take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        )
        keep_mask = letters != _SEPARATOR
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        return self.hashes(letters[keep_mask]) >> np.uint32(32 - self.bits)

    def _tally(self, batches: Batches) -> Batches:
        doc_freqs = np.zeros(self.size, np.int64)
        for row in records(batches):
            doc_freqs[self.count(row["text"])[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )


def letter_ngrams(longest: int, bits: int) -> FeatureHasher:
    """Build a hasher for character n-grams of length 1 to ``longest``, including separators."""
    return FeatureHasher(partial(_hash_ngrams, longest), bits)


def words_and_stems(stems: tuple[int, ...], bits: int) -> FeatureHasher:
    """Build a hasher for words and their proper prefixes of each length in ``stems``."""
    return FeatureHasher(partial(_hash_words, stems), bits)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _hash_ngrams(longest: int, letters: np.ndarray) -> np.ndarray:
    hashes = [_scatter(letters + np.uint32(1))]
    for length in range(1, longest):
        hashes.append(hashes[-1][:-1] * _GOLDEN + hashes[0][length:])
    return np.concatenate(hashes)


def _hash_words(stems: tuple[int, ...], letters: np.ndarray) -> np.ndarray:
    """Hash each word and prefix by summing the hashes of its (letter, position) pairs."""
    separators = np.flatnonzero(letters == _SEPARATOR)
    starts = separators[:-1]
    spans = np.diff(separators)
    positions = (np.arange(len(letters) - 1) - np.repeat(starts, spans)).astype(
        np.uint32
    )
    prefix_sums = np.cumsum(
        _scatter(letters[:-1] + (positions << _CODE_POINT_BITS)), dtype=np.uint32
    )
    hashes = [prefix_sums[separators[1:] - 1] - prefix_sums[starts]]
    for stem_length in stems:
        stem_starts = starts[spans > stem_length + 1]
        hashes.append(prefix_sums[stem_starts + stem_length] - prefix_sums[stem_starts])
    return np.concatenate(hashes)


def _scatter(values: np.ndarray) -> np.ndarray:
    values = values * _GOLDEN
    values = (values ^ (values >> 15)) * _SCATTER
    return values ^ (values >> 13)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map letters and combining marks to lower case, and all other code points to the separator."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SEPARATOR
            for c in characters
        ),
        np.uint32,
    )
