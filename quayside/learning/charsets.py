"""Detect a file's encoding from the frequencies of its non-ASCII bytes (above 0x7F)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.learning.classifier import ClassificationResult, fit_and_predict
from quayside.operators.frames import with_columns_once

CHARSETS = ("windows-1251", "utf-8", "koi8-r", "ibm866")

# Normalize each file's counts to this total so one large mislabeled file can't dominate training.
# The counts are rounded to integers so their sums don't depend on task order.
_WEIGHT_PER_FILE = 1000


def predict_charsets(files: DataFrame, labels: DataFrame) -> ClassificationResult:
    """Train on (``file_id``, ``charset_name``) labels and predict each non-ASCII file's charset."""
    histograms = with_columns_once(
        files, profile=_high_byte_features(F.col("file_bytes"))
    )
    examples = histograms.filter(F.array_max("profile") > 0).select(
        "file_id", array_to_vector("profile").alias("features")
    )
    return fit_and_predict(
        examples, labels.select("file_id", "charset_name"), CHARSETS, NaiveBayes()
    )


def _high_byte_features(file_bytes: Column) -> Column:
    @F.arrow_udf("array<double>")
    def compute_histograms(contents: pa.Array) -> pa.Array:
        counts = np.zeros((len(contents), 128))
        for row, content in zip(counts, contents):
            row += np.bincount(
                np.frombuffer(content.as_buffer(), np.uint8), minlength=256
            )[128:]
        scaled = np.rint(
            _WEIGHT_PER_FILE * counts / counts.sum(axis=1, keepdims=True).clip(min=1)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(contents) + 1) * 128, scaled.ravel()
        )

    return compute_histograms(file_bytes)
