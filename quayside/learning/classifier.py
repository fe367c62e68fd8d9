"""Train a classifier on manually labeled data and evaluate it on a holdout set."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.learning.bayes import NaiveBayesTableEstimator
from quayside.workspace import checkpoint

log = logging.getLogger(__name__)

# One in every HOLDOUT_MODULUS files is held out, along with all of its labels.
HOLDOUT_MODULUS = 5


class ClassificationResult(NamedTuple):
    """All examples with ``held_out`` and ``predicted`` columns, plus holdout metrics."""

    predictions: DataFrame
    n_held_out: int
    n_correct: int

    @property
    def accuracy(self) -> float:
        """The fraction of held-out labels predicted correctly, or NaN if none are held out."""
        return self.n_correct / self.n_held_out if self.n_held_out else math.nan


def held_out() -> Column:
    """Return whether the row's file belongs to the holdout set."""
    return F.col("file_id") % HOLDOUT_MODULUS == 0


def fit_and_predict(
    examples: DataFrame,
    labels: DataFrame,
    classes: Sequence[str],
    estimator: Estimator | NaiveBayesTableEstimator,
) -> ClassificationResult:
    """Fit ``estimator`` to the examples' ``features`` and predict a class for every example.

    ``labels`` holds the join keys followed by a class name column. Unknown classes are ignored,
    labels are deduplicated, and conflicting labels are all kept. If there are no training labels,
    the first class is predicted.
    """
    *join_keys, label_col = labels.columns
    labels = labels.filter(F.col(label_col).isin(*classes)).distinct()
    examples = checkpoint(examples.withColumn("held_out", held_out()))
    train_df = checkpoint(examples.filter(~F.col("held_out")).join(labels, join_keys))

    train_classes = sorted(
        row[label_col] for row in train_df.select(label_col).distinct().collect()
    )
    if len(train_classes) > 1:
        label_index = F.array_position(F.lit(train_classes), F.col(label_col)) - 1
        scored = estimator.fit(train_df.withColumn("label", label_index)).transform(
            examples
        )
        predicted = F.lit(train_classes)[F.col("prediction").cast("int")]
    else:
        scored = examples
        predicted = F.lit((train_classes or classes)[0])
    output_cols = examples.drop("features").columns
    predictions = scored.select(*output_cols, predicted.alias("predicted"))

    holdout_df = predictions.filter("held_out").join(labels, join_keys)
    is_correct = F.col("predicted") == F.col(label_col)
    n_labels, n_correct = holdout_df.agg(F.count("*"), F.count_if(is_correct)).first()
    result = ClassificationResult(predictions, n_labels, n_correct)
    log.info(
        "%s: accuracy %.3f on %d held-out labels", label_col, result.accuracy, n_labels
    )
    return result
