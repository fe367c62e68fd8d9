"""Word shingle sets, encoded as 64-bit tokens that sort rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    sum_over_chunks,
)
from quayside.llm.words import split_words

SKETCH_BITS = 22
LEVEL_SHIFT = np.uint64(56)

_LEVELS_PER_DOUBLING = 6


class Shingler(NamedTuple):
    """Converts texts to shingle sets. ``levels`` holds each hash slot's approximate log frequency.

    A token stores the shingle's level in the top byte and its hash in the low 56 bits. Levels do
    not affect set overlaps; accurate levels only keep frequent shingles out of the index.
    """

    n_words: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct tokens of each text."""
        hashes, offsets = shingle_hashes(texts, self.n_words)
        levels = self.levels[_hash_to_slots(hashes, len(self.levels))].astype(np.uint64)
        tokens = (levels << LEVEL_SHIFT) | (hashes >> (np.uint64(64) - LEVEL_SHIFT))
        for start, end in pairwise(offsets.tolist()):
            sorted_tokens = np.sort(tokens[start:end])
            yield sorted_tokens[run_start_mask(sorted_tokens)]


def fit_shingler(
    texts_df: DataFrame, n_words: int, sketch_bits: int = SKETCH_BITS
) -> Shingler:
    """Count shingles in a sketch with ``2 ** sketch_bits`` slots to order them by frequency."""

    def update_counts(counts: np.ndarray, chunk: pa.RecordBatch) -> None:
        hashes, _ = shingle_hashes(chunk["text"], n_words)
        np.add.at(counts, _hash_to_slots(hashes, len(counts)), np.float32(1))

    counts = sum_over_chunks(
        texts_df.select("text"), update_counts, (1 << sketch_bits,), np.float32
    )
    levels = np.log2(1 + counts - counts.min()) * _LEVELS_PER_DOUBLING
    return Shingler(n_words, levels.clip(max=255).astype(np.uint8))


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all ASCII-lowercased ``n_words``-word shingles, and per-text offsets.

    A text with fewer words produces one shingle of all its words. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = words.counts()
    # Zero-pad each text so shingles do not cross text boundaries.
    starts = lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    factors = mix64(np.arange(1, n_words + 1, dtype=np.uint64)) | np.uint64(1)
    for position, factor in enumerate(factors):
        hashes += padded[position : position + len(hashes)] * factor
    n_shingles = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(starts[:-1], n_shingles)]), lengths_to_offsets(
        n_shingles
    )


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)
