"""Exact token counts, computed by tokenizing the corpus vocabulary instead of every text.

Each distinct pre-token is tokenized once, and only its token count is kept. These counts are joined
to per-document pre-token frequencies and summed, so a document's token ids are never materialized.

Word frequencies follow Zipf's law, so the join is split to handle skew. Frequent pre-tokens, which
would be hot keys, are broadcast up to a size limit. Only the remaining frequencies are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import (
    Batches,
    iter_chunks,
    batch_to_columns,
    document_id,
    map_batches,
    sanitize_text,
)
from quayside.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile, split_pretokens
from quayside.workspace import scratch_table

BROADCAST_BYTES = 4 * 1024 * 1024

_CHUNK_BYTES = 4 * 1024 * 1024
_BYTES_PER_ENTRY = 12
_LEVELS_PER_DOUBLING = 4


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding special tokens) per row.

    Null or empty text has zero bytes and tokens, and long texts are not truncated. Duplicate rows
    and rows with a null or duplicate id are preserved. Other columns are ignored, and empty input
    returns no rows. ``broadcast_bytes`` affects only shuffle volume, never the counts.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    texts_df = docs.select(document_id(), sanitize_text())
    with scratch_table(_find_repeated_pretokens(texts_df)) as levels_df:
        lookup_table = _add_token_counts(
            _select_most_frequent_pretokens(levels_df, broadcast_bytes), tokenizer
        ).toArrow()

    # The checksum distinguishes different texts that share a doc_id.
    keyed_df = texts_df.withColumn("checksum", F.hash("text"))
    terms_df = _join_frequent_pretokens(keyed_df, lookup_table.combine_chunks())
    partition_key = F.coalesce(
        "pretoken", F.col("doc_id").cast("string").cast("binary")
    )
    terms_df = _add_token_counts(
        terms_df.repartition(partition_key).sortWithinPartitions("pretoken"), tokenizer
    )

    totals_df = terms_df.groupBy("doc_id", "checksum").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("times") * F.coalesce("n_pieces", F.lit(1))).alias("n_tokens"),
        F.count("n_bytes").cast("int").alias("copies"),
    )
    exploded_df = totals_df.select(
        "*", F.explode(F.array_repeat(F.lit(True), "copies"))
    )
    return exploded_df.select(
        "doc_id", "n_bytes", F.expr("n_tokens div copies").alias("n_tokens")
    )


def _find_repeated_pretokens(texts_df: DataFrame) -> DataFrame:
    """Return the pre-tokens that repeat within a chunk, with their log-frequency ``level``."""

    def count_repeated(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            pretokens = split_pretokens(chunk["text"])
            counts = np.bincount(pretokens.codes)
            yield {
                "pretoken": pretokens.vocabulary.filter(counts > 1),
                "times": counts[counts > 1],
            }

    counts_df = map_batches(
        texts_df.select("text"), count_repeated, "pretoken binary, times bigint"
    )
    level = F.floor(F.log2(F.sum("times")) * _LEVELS_PER_DOUBLING)
    return counts_df.groupBy("pretoken").agg(level.alias("level"))


def _select_most_frequent_pretokens(levels_df: DataFrame, max_bytes: int) -> DataFrame:
    """Select the pre-tokens in the highest frequency levels that fit entirely in ``max_bytes``."""
    level_sizes = (
        levels_df.groupBy("level")
        .agg(F.sum(F.length("pretoken") + _BYTES_PER_ENTRY))
        .collect()
    )
    for level, size in sorted(level_sizes, reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return levels_df.filter(F.col("level") > level).select("pretoken")
    return levels_df.select("pretoken")


def _join_frequent_pretokens(texts_df: DataFrame, lookup_table: pa.Table) -> DataFrame:
    """Join per-document pre-token frequencies to the token counts of the frequent pre-tokens.

    Each document produces one row with a null ``pretoken``, where ``times`` is the token subtotal
    of its matched pre-tokens, plus one row for each unmatched pre-token.
    """

    def join_batches(batches: Batches) -> Iterator[dict]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            pretokens = split_pretokens(chunk["text"])
            row_idx, codes, counts = pretokens.frequencies()
            lookup_idx = pc.index_in(
                pretokens.vocabulary, lookup_table["pretoken"].cast(pa.large_binary())
            )
            n_pieces = (
                lookup_table["n_pieces"]
                .take(lookup_idx)
                .fill_null(-1)
                .to_numpy()[codes]
            )
            is_rare = n_pieces < 0
            keys = chunk.select(["doc_id", "checksum"])
            yield {
                **batch_to_columns(keys),
                "n_bytes": pc.binary_length(chunk["text"]),
                "pretoken": pa.nulls(len(chunk)),
                "times": np.bincount(row_idx, counts * n_pieces.clip(0)).astype(
                    np.int64
                ),
            }
            yield {
                **batch_to_columns(keys.take(row_idx[is_rare])),
                "n_bytes": pa.nulls(is_rare.sum()),
                "pretoken": pretokens.vocabulary.take(codes[is_rare]),
                "times": counts[is_rare],
            }

    schema = (
        "doc_id bigint, checksum int, n_bytes bigint, pretoken binary, times bigint"
    )
    return map_batches(texts_df, join_batches, schema)


def _add_token_counts(df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Add ``n_pieces``, the token count, encoding each distinct ``pretoken`` once per batch."""

    def count_pieces(batches: Batches) -> Iterator[dict]:
        encoder = tokenizer.encoder()
        for batch in batches:
            dict_array = pc.dictionary_encode(batch["pretoken"])
            vocabulary = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
            byte_lengths = np.fromiter(
                map(len, encoder.encode_pretokens(vocabulary)), np.int64
            )
            n_pieces = pa.array(byte_lengths // TOKEN_ID_DTYPE.itemsize).take(
                dict_array.indices
            )
            yield {**batch_to_columns(batch), "n_pieces": n_pieces}

    schema = df.withColumn("n_pieces", F.lit(None).cast("bigint")).schema
    return map_batches(df, count_pieces, schema)
