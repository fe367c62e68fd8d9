"""Candidate generation for set similarity joins, using an inverted index with block skipping.

Two sets need a minimum overlap to meet a Jaccard threshold. Their first shared token must therefore
occur early in both: its remaining token count, ``rest``, must be at least that overlap.

Each token's posting list is split into blocks by set size, each sorted by token position. A probe
skips blocks whose set size requires more overlap than its remaining tokens allow, and stops
scanning each other block at the first entry that fails the position filter. This is the index-level
skipping of Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import Batches, map_batches, concat_ranges, run_start_mask
from quayside.workspace import materialize_table

# Requiring this many shared prefix tokens eliminates nearly all chance matches.
MIN_PREFIX_HITS = 3
SEGMENT_ENTRIES = 512

_ENTRY_COLUMNS = ("token", "size", "rest", "family")
_HIT_SCHEMA = "left bigint, right bigint, hits bigint, needed bigint"
_SIZE_BITS = 32


def min_overlap(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the overlap two sets need to meet the threshold, given the sum of their sizes."""
    return -(
        -threshold.numerator
        * total_size
        // (threshold.numerator + threshold.denominator)
    )


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length covering the first ``MIN_PREFIX_HITS`` matches with a similar set."""
    return min(
        size,
        size + threshold.numerator * -size // threshold.denominator + MIN_PREFIX_HITS,
    )


def find_candidate_pairs(
    entries_df: DataFrame,
    threshold: Fraction,
    scratch_dir: str,
    segment_size: int = SEGMENT_ENTRIES,
) -> DataFrame:
    """Return candidate pairs of families that may contain similar sets, with ``left`` < ``right``.

    Each row of ``entries_df`` has a ``token``, a ``family``, and the minimum ``size`` and maximum
    ``rest`` over the family's members whose prefix contains the token.

    The sorted index is probed in segments of ``segment_size`` entries, regardless of posting list
    length. Fragments of a list that spans segments are then probed pairwise across many tasks.
    The result is backed by a table written to ``scratch_dir``.
    """
    index_df = (
        entries_df.select(*_ENTRY_COLUMNS)
        .repartitionByRange(*_ENTRY_COLUMNS)
        .sortWithinPartitions(*_ENTRY_COLUMNS)
    )

    def probe_segments(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            entries = np.array(
                [batch[name].to_numpy() for name in _ENTRY_COLUMNS], np.int64
            )
            segments = np.split(
                entries, range(segment_size, len(batch), segment_size), axis=1
            )
            hits = [
                _probe_posting_lists(segment, threshold).tobytes()
                for segment in segments
            ]
            yield {
                "hits": hits,
                "ends": [
                    _boundary_posting_lists(segment, threshold) for segment in segments
                ],
            }

    boundary_fields = (
        "token bigint, first bigint, least_size bigint, reach bigint, entries binary"
    )
    schema = f"hits binary, ends array<struct<{boundary_fields}>>"
    probed_df = materialize_table(
        map_batches(index_df, probe_segments, schema), scratch_dir
    )

    a, b = (probed_df.select(F.inline("ends")).alias(name) for name in "ab")
    join_condition = F.expr(
        "a.token = b.token AND a.first < b.first"
        " AND a.least_size <= b.reach AND b.least_size <= a.reach"
    )
    cross_segment_df = a.join(b, join_condition).select(
        F.concat("a.entries", "b.entries").alias("entries")
    )
    combined_df = probed_df.select("hits").unionByName(
        cross_segment_df.hint("rebalance"), allowMissingColumns=True
    )

    def emit_hits(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield _hits_to_columns(b"".join(batch["hits"].drop_null().to_pylist()))
            for serialized in batch["entries"].drop_null():
                entries = (
                    np.frombuffer(serialized.as_py(), np.int64)
                    .reshape(-1, len(_ENTRY_COLUMNS))
                    .T
                )
                yield _hits_to_columns(
                    _probe_posting_lists(entries, threshold).tobytes()
                )

    hits_by_pair = map_batches(combined_df, emit_hits, _HIT_SCHEMA).groupBy(
        "left", "right"
    )
    has_enough_hits = F.sum("hits") >= F.min("needed")
    return (
        hits_by_pair.agg(has_enough_hits.alias("enough"))
        .filter("enough")
        .select("left", "right")
    )


def _max_candidate_size(
    size: np.ndarray, n_remaining: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest set size with which an entry can still reach the required overlap."""
    overlap_denominator = threshold.numerator + threshold.denominator
    return (
        n_remaining + MIN_PREFIX_HITS - 1
    ) * overlap_denominator // threshold.numerator - size


def _probe_posting_lists(entries: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Self-join each posting list in a segment and return rows matching ``_HIT_SCHEMA``."""
    is_list_start = run_start_mask(entries[0])
    entries = entries[:, ~(is_list_start & np.append(is_list_start[1:], True))]
    token, size, n_remaining, family = entries[
        :, np.lexsort((-entries[2], entries[1], entries[0]))
    ]

    is_block_start = run_start_mask(token, size)
    block = np.cumsum(is_block_start) - 1
    block_start = np.flatnonzero(is_block_start)
    list_key = np.cumsum(run_start_mask(token)) << _SIZE_BITS
    max_size = _max_candidate_size(size, n_remaining, threshold).clip(
        0, (1 << _SIZE_BITS) - 1
    )
    n_blocks = (
        np.searchsorted((list_key + size)[block_start], list_key + max_size, "right")
        - block
    )

    # An entry probes only its own block and blocks of larger sets, so each pair is found once.
    n_blocks = n_blocks.clip(0)
    probe_idx = np.repeat(np.arange(len(token)), n_blocks)
    target_block = concat_ranges(block, n_blocks)
    start = block_start[target_block]
    overlap = min_overlap(size[probe_idx] + size[start], threshold)
    stop_key = (target_block << _SIZE_BITS) - (overlap - MIN_PREFIX_HITS + 1)
    stop = np.searchsorted((block << _SIZE_BITS) - n_remaining, stop_key, "right")
    n_matches = (
        np.where(target_block == block[probe_idx], np.minimum(stop, probe_idx), stop)
        - start
    )

    family_pairs = (
        family[np.repeat(probe_idx, n_matches)],
        family[concat_ranges(start, n_matches)],
    )
    hits = np.array(
        [
            np.minimum(*family_pairs),
            np.maximum(*family_pairs),
            np.repeat(overlap, n_matches),
        ]
    )
    left, right, overlap = hits[:, np.lexsort(hits[::-1])]
    pair_start = np.flatnonzero(run_start_mask(left, right))
    n_hits = np.diff(pair_start, append=len(left))
    return np.column_stack(
        [
            left[pair_start],
            right[pair_start],
            n_hits,
            overlap[pair_start].clip(max=MIN_PREFIX_HITS),
        ]
    )


def _boundary_posting_lists(segment: np.ndarray, threshold: Fraction) -> list[dict]:
    """Return a segment's first and last posting lists, which may continue in other segments."""
    fragments = (
        segment[:, segment[0] == token] for token in {segment[0, 0], segment[0, -1]}
    )
    return [
        {
            "token": fragment[0, 0],
            "first": fragment[3].min(),
            "least_size": fragment[1].min(),
            "reach": _max_candidate_size(fragment[1], fragment[2], threshold).max(),
            "entries": fragment.T.tobytes(),
        }
        for fragment in fragments
    ]


def _hits_to_columns(serialized_hits: bytes) -> dict[str, np.ndarray]:
    columns = np.frombuffer(serialized_hits, np.int64).reshape(-1, 4).T
    return dict(zip(("left", "right", "hits", "needed"), columns))
