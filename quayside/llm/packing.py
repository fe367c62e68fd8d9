"""Packing documents into training sequences with best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). Only documents
longer than the context window are split, into full windows and one remainder. Pieces are then
assigned, longest first, to the open sequence with the smallest remaining capacity that fits.

Best fit is sequential, so pieces are hash-partitioned into shards that are packed independently.
Each shard has the corpus's length distribution, and leaves only about one sequence partly filled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quayside.llm.batches import (
    Batches,
    to_binary_array,
    get_string_buffers,
    iter_chunks,
    batch_to_columns,
    document_id,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sanitize_text,
)
from quayside.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    TokenizerFile,
    split_pretokens,
)

WINDOW = 2048
SHARD_BYTES = 16 * 1024 * 1024

_MAX_CACHED_PRETOKENS = 300_000
_MAX_CACHED_PRETOKEN_LENGTH = 32
_BYTES_PER_ROW = 64
_SEQUENCE_BITS = 32


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Pack documents with ``tokenize_and_split_documents``, then ``assign_pieces_to_sequences``."""
    pieces_df = tokenize_and_split_documents(docs_df, tokenizer_path, eos_id, window)
    return assign_pieces_to_sequences(pieces_df, count_shards(docs_df), window)


def tokenize_and_split_documents(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into full windows and a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each piece; the ids
    are little-endian unsigned 32-bit integers. Null or empty text produces only ``eos_id``. Every
    row is treated as a document, including duplicates and rows without an id. Other columns are
    ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    tokenizer = TokenizerFile.read(tokenizer_path)
    # Each Python worker reuses its copy of a broadcast value, so the cache persists across tasks.
    cache = docs_df.sparkSession.sparkContext.broadcast({})

    def tokenize_and_split(batches: Batches) -> Iterator[dict]:
        encoder = tokenizer.encoder()
        for chunk in iter_chunks(batches):
            ids, offsets = _encode(chunk["text"], encoder, cache.value)
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // window)
            doc_index = offsets_to_segment_ids(lengths_to_offsets(n_pieces))
            start = concat_ranges(0, n_pieces) * window
            length = np.minimum(doc_tokens[doc_index] - start, window)
            yield {
                "doc_id": chunk["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_index],
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(
        docs_df.select(document_id(), sanitize_text()), tokenize_and_split, schema
    )


def count_shards(docs_df: DataFrame, shard_bytes: int = SHARD_BYTES) -> int:
    """Return the number of shards needed for about ``shard_bytes`` of documents per shard."""
    total_bytes = docs_df.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def assign_pieces_to_sequences(
    pieces_df: DataFrame, n_shards: int, window: int = WINDOW
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; other columns are passed
    through. Pieces of equal length are ordered by id and start, so the result doesn't depend
    on partitioning or retries. Sequence ids are unique but not consecutive.

    Pieces are hash-partitioned on all atomic columns to avoid skew from null or duplicate ids.
    Spark sorts each shard, and only one batch of it is held in Python at a time.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    atomic_cols = (
        field.name
        for field in pieces_df.schema
        if isinstance(field.dataType, AtomicType)
    )
    row_hash = F.xxhash64(*atomic_cols)
    sharded_df = pieces_df.withColumn("sequence_id", F.pmod(row_hash, F.lit(n_shards)))
    sharded_df = sharded_df.repartitionById(n_shards, F.col("sequence_id").cast("int"))
    sharded_df = sharded_df.sortWithinPartitions(
        F.desc("length"), "doc_id", "start", row_hash
    )

    def pack_shard(batches: Batches) -> Iterator[dict]:
        packer = BestFitPacker(window)
        for batch in batches:
            sequence_indices, offsets = packer.place(batch["length"].to_pylist())
            shard_base_id = batch["sequence_id"].to_numpy() << _SEQUENCE_BITS
            yield {
                **batch_to_columns(batch),
                "sequence_id": shard_base_id + sequence_indices,
                "offset": offsets,
            }

    schema = sharded_df.withColumn("offset", F.lit(None).cast("bigint")).schema
    return map_batches(sharded_df, pack_shard, schema.toNullable())


def build_padded_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, ready for a data loader.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ``doc_ids`` and ``offsets``, and ``ids``.
    ``ids`` is padded to ``window`` tokens, unless ``n_tokens`` is already a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(
            ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
    )


class BestFitPacker:
    """Best-fit packer for sequences of up to ``window`` tokens, which stay open across calls."""

    def __init__(self, window: int):
        self._window = window
        self._open = _CapacitySegmentTree(window)
        self._n_sequences = 0

    def place(self, lengths: list[int]) -> tuple[list[int], list[int]]:
        """Pack the lengths in order by best fit, and return their sequence indices and offsets."""
        window = self._window
        sequence_indices = []
        offsets = []
        for length in lengths:
            if not 0 < length <= window:
                raise ValueError(
                    f"a piece of {length} tokens doesn't fit a window of {window}"
                )
            if (best_fit := self._open.take_tightest(length)) is None:
                best_fit = self._n_sequences, window
                self._n_sequences += 1
            sequence_index, capacity = best_fit
            sequence_indices.append(sequence_index)
            offsets.append(window - capacity)
            if capacity > length:
                self._open.add(sequence_index, capacity - length)
        return sequence_indices, offsets


class _CapacitySegmentTree:
    """A segment tree of open sequences' remaining capacities. Each node holds its subtree's max."""

    def __init__(self, window: int):
        self._n_leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._numbers: dict[int, list[int]] = {}

    def add(self, sequence_index: int, capacity: int) -> None:
        self._numbers.setdefault(capacity, []).append(sequence_index)
        self._set_leaf(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._n_leaves
        sequence_index = self._numbers[capacity].pop()
        if not self._numbers[capacity]:
            self._set_leaf(capacity, 0)
        return sequence_index, capacity

    def _set_leaf(self, capacity: int, value: int) -> None:
        node = self._n_leaves + capacity
        while node and self._tree[node] != value:
            self._tree[node] = value
            node, value = node // 2, max(value, self._tree[node ^ 1])


def _encode(
    texts: pa.Array, encoder: Encoder, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated token ids and each text's offset. ``cache`` maps pre-tokens to ids."""
    pretokens = split_pretokens(texts)
    vocabulary = pretokens.vocabulary.to_numpy(zero_copy_only=False)
    ids = np.fromiter(map(cache.get, vocabulary), object, len(vocabulary))
    is_uncached = np.equal(ids, None)
    ids[is_uncached] = np.fromiter(
        encoder.encode_pretokens(vocabulary[is_uncached].tolist()), object
    )

    # Frequent pre-tokens tend to appear early, so evict the newer half when the cache is full.
    if len(cache) > _MAX_CACHED_PRETOKENS:
        for _ in range(len(cache) // 2):
            cache.popitem()
    is_uncached &= (
        pc.binary_length(pretokens.vocabulary).to_numpy() <= _MAX_CACHED_PRETOKEN_LENGTH
    )
    cache.update(zip(vocabulary[is_uncached], ids[is_uncached]))

    data, offsets = get_string_buffers(
        pa.array(ids, pa.large_binary()).take(pretokens.codes)
    )
    return (
        data.view(TOKEN_ID_DTYPE),
        offsets[pretokens.offsets] // TOKEN_ID_DTYPE.itemsize,
    )
