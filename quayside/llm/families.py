"""Clusters of similar sets, with overlaps computed incrementally from an anchor set.

Each member is stored as a delta from the cluster's anchor. A member's overlap with another set is
the anchor's overlap, plus the added tokens in that set, minus the removed tokens in that set. This
is the answer-level skipping of Wang et al. (VLDB 2017). The result is exact for any clustering,
and more similar members need fewer comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from quayside.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from quayside.llm.shingles import LEVEL_SHIFT

_KEY_TOKENS = 3
_HASH_MASK = (np.uint64(1) << LEVEL_SHIFT) - np.uint64(1)
_LEVEL_SLACK = 3
_TOKENS_PER_MATMUL = 4096


def cluster_key(tokens: np.ndarray) -> int:
    """Return a MinHash of a set's more frequent half, typically shared only by near-duplicates.

    Tokens added by editing one of many copies are rarer than the rest, so don't affect the key.
    """
    min_level = max(int(tokens[len(tokens) // 2] >> LEVEL_SHIFT) - _LEVEL_SLACK, 0)
    frequent_hashes = (
        tokens[np.searchsorted(tokens, np.uint64(min_level) << LEVEL_SHIFT) :]
        & _HASH_MASK
    )
    return xxhash.xxh3_64_intdigest(np.sort(frequent_hashes)[:_KEY_TOKENS]) >> 1


class ShingleCluster(NamedTuple):
    """Sets stored as deltas from an ``anchor``.

    ``member[i]`` adds ``token[i]`` if ``sign[i]`` is +1, and removes it if ``sign[i]`` is -1.
    """

    sizes: np.ndarray
    anchor: np.ndarray
    member: np.ndarray
    token: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> ShingleCluster:
        """Delta-encode sorted sets, using the one most similar to the others as the anchor."""
        sizes = np.array([len(tokens) for tokens in sets])
        member_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))
        all_tokens = np.concatenate(sets)
        _, token_ids, token_counts = np.unique(
            all_tokens, return_inverse=True, return_counts=True
        )
        anchor = sets[
            np.argmax(np.bincount(member_ids, 2 * token_counts[token_ids] - len(sets)))
        ]
        in_anchor = _isin_sorted(anchor, all_tokens)
        is_removed = np.ones((len(sets), len(anchor)), bool)
        is_removed[
            member_ids[in_anchor], np.searchsorted(anchor, all_tokens[in_anchor])
        ] = False
        removal_member_ids, removal_positions = np.nonzero(is_removed)
        return cls(
            sizes,
            anchor,
            np.concatenate([member_ids[~in_anchor], removal_member_ids]),
            np.concatenate([all_tokens[~in_anchor], anchor[removal_positions]]),
            np.repeat([1, -1], [np.count_nonzero(~in_anchor), len(removal_positions)]),
        )

    @classmethod
    def unpack(cls, buffers: Sequence[bytes]) -> ShingleCluster:
        """Deserialize a cluster from the output of ``pack``."""
        dtypes = (np.int64, np.uint64, np.int64, np.uint64, np.int64)
        return cls(*map(np.frombuffer, buffers, dtypes))

    def pack(self) -> list[bytes]:
        """Serialize the cluster as one binary value per field."""
        return [field.tobytes() for field in self]

    def overlaps(self, other: ShingleCluster) -> np.ndarray:
        """Return the intersection size of each member with each member of ``other``."""
        base_overlap = np.count_nonzero(_isin_sorted(other.anchor, self.anchor))
        anchor_overlaps = base_overlap + other._changes_within(self.anchor)
        overlaps = anchor_overlaps + self._changes_within(other.anchor)[:, None]
        changed_in_both = np.intersect1d(self.token, other.token)
        for start in range(0, len(changed_in_both), _TOKENS_PER_MATMUL):
            tokens = changed_in_both[start : start + _TOKENS_PER_MATMUL]
            overlaps += (self._changes_of(tokens) @ other._changes_of(tokens).T).astype(
                np.int64
            )
        return overlaps

    def _changes_within(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's additions minus removals among ``tokens``."""
        deltas = self.sign * _isin_sorted(tokens, self.token)
        return np.bincount(self.member, deltas, len(self.sizes)).astype(np.int64)

    def _changes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return a member-by-token matrix of deltas: +1 if added, -1 if removed, otherwise 0."""
        signs = np.zeros((len(self.sizes), len(tokens)), np.float32)
        mask = _isin_sorted(tokens, self.token)
        signs[self.member[mask], np.searchsorted(tokens, self.token[mask])] = self.sign[
            mask
        ]
        return signs


def _isin_sorted(sorted_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )
