"""Dictionary-encoded words for a chunk of texts, so each distinct word is processed only once.

A word is a run of characters other than ASCII whitespace.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)


class EncodedWords(NamedTuple):
    """The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return segment_sums(
            np.take(np.asarray(vocab_values), self.codes, axis=-1), self.offsets
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term frequencies as (text index, code, count) arrays, sorted by text and code."""
        vocab_size = max(len(self.vocabulary), 1)
        pairs, counts = np.unique(
            offsets_to_segment_ids(self.offsets) * vocab_size + self.codes,
            return_counts=True,
        )
        return *np.divmod(pairs, vocab_size), counts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across chunks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = pc.dictionary_encode(words.filter(is_word))
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )
