"""Multinomial naive Bayes over an unbounded vocabulary of named features."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.lookup import LookupTable
from quayside.workspace import checkpoint


class NaiveBayesTableModel(NamedTuple):
    """Class log priors and a lookup table of per-class feature log likelihoods."""

    priors: list[float]
    likelihoods: LookupTable

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``prediction``. Features unseen in training are ignored."""
        passthrough_columns = df.drop("features").columns
        features_df = df.select(*passthrough_columns, F.inline_outer("features"))
        scores = F.array(
            *(
                F.round(
                    prior + F.zeroifnull(F.sum(F.col("weight") * F.col("logs")[label])),
                    6,
                )
                for label, prior in enumerate(self.priors)
            )
        )
        prediction = F.array_position(scores, F.array_max(scores)) - 1
        joined_df = self.likelihoods.attach(
            features_df, F.struct(*passthrough_columns), "left"
        )
        return checkpoint(
            joined_df.groupBy(*passthrough_columns).agg(prediction.alias("prediction"))
        )


class NaiveBayesTableEstimator(NamedTuple):
    """Train on a zero-based ``label`` and ``features`` structs of ``trait`` and ``weight``.

    The model is stored as a table, so the vocabulary doesn't have to fit on one machine.
    """

    smoothing: float = 0.01

    def fit(self, training_df: DataFrame) -> NaiveBayesTableModel:
        """Fit the model by summing each feature's weights per class."""
        class_counts = [
            count for _, count in sorted(training_df.groupBy("label").count().collect())
        ]
        labels = range(len(class_counts))
        weight_sums = (
            F.sum(F.col("weight") * (F.col("label") == label).cast("int"))
            for label in labels
        )
        by_feature = training_df.select("label", F.inline("features")).groupBy("trait")
        counts_df = checkpoint(
            by_feature.agg(
                F.array(*(s + self.smoothing for s in weight_sums)).alias("n")
            )
        )
        totals = counts_df.agg(*(F.sum(F.col("n")[label]) for label in labels)).first()
        log_likelihoods = F.array(
            *(F.log(F.col("n")[label] / totals[label]) for label in labels)
        )
        log_priors = [math.log(count / sum(class_counts)) for count in class_counts]
        return NaiveBayesTableModel(
            log_priors,
            LookupTable(
                counts_df.select("trait", log_likelihoods.alias("logs")), ["trait"]
            ),
        )
