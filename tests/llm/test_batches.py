"""Tests for the batching helpers that limit per-task memory usage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm.batches import BATCH_BYTES, iter_chunks, map_batches, sum_over_chunks


def test_iter_chunks_preserves_rows_and_isolates_oversized_text():
    texts = ["aaaa", "bbb", "", "c" * 50, "dd"]
    chunks = iter_chunks([pa.record_batch([texts], ["text"])], max_bytes=10)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_map_batches_limits_batch_bytes(spark):
    texts_df = spark.range(300, numPartitions=1).select(F.repeat(F.lit("x"), 100_000))
    sizes_df = map_batches(
        texts_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n bigint"
    )
    assert max(size for (size,) in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_sum_over_chunks_aggregates_across_partitions(spark):
    def accumulate_counts(totals, chunk):
        np.add.at(totals, (1, chunk["id"].to_numpy() % 7000), 1)

    df = spark.range(21_000, numPartitions=5).withColumn("text", F.lit("x"))
    assert sum_over_chunks(df, accumulate_counts, (3, 7000)).tolist() == [
        [n] * 7000 for n in (0, 3, 0)
    ]
