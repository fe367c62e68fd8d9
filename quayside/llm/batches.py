"""Utilities for processing Arrow batches of text within a Spark task using bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_BYTES = 8_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_CELLS_PER_SLICE = 8192
_ARRAYS_PER_GROUP = 1024

Batches = Iterable[pa.RecordBatch]


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield dicts of the ``schema`` columns."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def apply_text_udf(
    func: Callable[[pa.Array], Iterable], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to each chunk of ``sanitize_text(column)``."""
    _limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            pa.record_batch([texts], ["text"]) for texts in batches
        ):
            yield pa.array(func(chunk["text"]), arrow_type)

    return F.arrow_udf(process_batches, data_type)(sanitize_text(column))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset; default document batches use hundreds of MB off-heap."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns as a dict keyed by name."""
    return dict(zip(batch.schema.names, batch.columns))


def iter_chunks(
    batches: Batches, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``max_bytes`` of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the last axis. Empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[..., non_empty] = np.add.reduceat(
            values, offsets[non_empty], axis=-1, dtype=dtype
        )
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array with one binary value per segment of ``values``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sum_over_chunks(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Accumulate the chunks of ``texts`` into a fixed-shape array per task, then sum the arrays.

    The per-task arrays are sliced and summed with a two-level tree aggregation, so no task reads
    more than about a thousand slices and only the final array is collected to the driver.
    """
    schema = "part int, first int, cells binary"
    size = math.prod(shape)

    def aggregate_partition(batches: Batches) -> Iterator[dict]:
        partial_sums = np.zeros(size, dtype)
        for chunk in iter_chunks(batches):
            accumulate(partial_sums.reshape(shape), chunk)
        group_id = TaskContext.get().partitionId() // _ARRAYS_PER_GROUP
        for start in range(0, size, _CELLS_PER_SLICE):
            if (values := partial_sums[start : start + _CELLS_PER_SLICE]).any():
                yield {
                    "part": [group_id],
                    "first": [start],
                    "cells": [values.tobytes()],
                }

    def merge_slices(slices: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(blob.as_buffer(), dtype) for blob in slices["cells"])
        return slices.slice(0, 1).set_column(2, slices.field(2), [[values.tobytes()]])

    slices = map_batches(texts, aggregate_partition, schema)
    for keys in (["part", "first"], ["first"]):
        slices = slices.groupBy(*keys).applyInArrow(merge_slices, schema)
    total = np.zeros(size, dtype)
    for row in slices.collect():
        total[row.first : row.first + _CELLS_PER_SLICE] = np.frombuffer(
            row.cells, dtype
        )
    return total.reshape(shape)
