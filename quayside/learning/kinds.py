"""Infer a column's semantic type from its name and the format of its values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.arrays import let
from quayside.functions.encoding import fold_case
from quayside.functions.shapes import shape
from quayside.learning.bayes import NaiveBayesTableEstimator
from quayside.learning.classifier import ClassificationResult, fit_and_predict
from quayside.operators.files import (
    data_records,
    header_names,
    map_columns,
    get_valid_files,
)

COLUMN_KINDS = (
    "identifier",
    "account",
    "amount",
    "rate",
    "quantity",
    "date",
    "flag",
    "code",
    "name",
    "free_text",
)
# Weight of each word in a column name and of each value feature group, regardless of row count.
_FEATURE_WEIGHT = 3.0
# Exact length is informative up to this limit: account numbers have 20 digits, long IDs fewer.
_MAX_FIXED_FORMAT_WIDTH = 24


def predict_column_kinds(files: DataFrame, labels: DataFrame) -> ClassificationResult:
    """Train on (``file_id``, ``column_no``, ``kind``) labels and classify valid files' columns."""
    examples = extract_column_features(files).withColumnRenamed("traits", "features")
    return fit_and_predict(
        examples,
        labels.select("file_id", "column_no", "kind"),
        COLUMN_KINDS,
        NaiveBayesTableEstimator(),
    )


def extract_column_features(files: DataFrame) -> DataFrame:
    """Return one row per column of each valid file, with weighted name and value features."""
    value_features = map_columns(
        data_records(), F.col("header"), _column_value_features
    )
    columns = F.arrays_zip(header_names().alias("name"), value_features.alias("look"))
    words = F.regexp_extract_all(fold_case(F.col("column.name")), F.lit(r"\p{L}+"), 0)
    name_features = F.transform(
        words, lambda word: _weighted_feature(word, F.lit(_FEATURE_WEIGHT))
    )
    return (
        get_valid_files(files)
        .select("file_id", F.posexplode(columns).alias("column_no", "column"))
        .select(
            "file_id",
            "column_no",
            F.col("column.name").alias("column_name"),
            F.concat(name_features, "column.look").alias("traits"),
        )
    )


def _column_value_features(values: Column) -> Column:
    """Return features weighted by frequency among distinct values, plus a duplication feature."""

    def build_features(distinct_values: Column) -> Column:
        features = F.flatten(
            F.transform(
                distinct_values, lambda value: let(F.trim(value), _value_features)
            )
        )
        weighted = let(
            F.sort_array(features),
            lambda arr: _weighted_feature_counts(
                arr, _FEATURE_WEIGHT / F.size(distinct_values)
            ),
        )
        duplication_feature = _feature_key(
            "repeats", F.floor(F.log2(F.size(values) / F.size(distinct_values)))
        )
        return F.array_append(
            weighted, _weighted_feature(duplication_feature, F.lit(1.0))
        )

    return F.when(
        F.size(values) > 0, let(F.array_distinct(values), build_features)
    ).otherwise(F.array())


def _weighted_feature_counts(features: Column, unit_weight: Column) -> Column:
    """Deduplicate sorted ``features``, weighting each by its count times ``unit_weight``."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            return _weighted_feature(
                features[end - 1],
                (end - F.zeroifnull(F.get(run_ends, index - 1))) * unit_weight,
            )

        return F.transform(run_ends, encode_run)

    positions = F.sequence(F.lit(1), F.size(features))
    return let(
        F.filter(
            positions, lambda end: ~features[end - 1].eqNullSafe(F.get(features, end))
        ),
        encode_runs,
    )


def _weighted_feature(feature: Column, weight: Column) -> Column:
    return F.struct(feature.alias("trait"), weight.alias("weight"))


def _value_features(value: Column) -> Column:
    length = F.length(value)
    n_decimals = F.length(F.regexp_extract(value, r"\d[.,](\d+)\z", 1))
    return let(
        shape(value),
        lambda value_shape: F.array(
            _feature_key("shape", value_shape),
            _feature_key("decimals", n_decimals),
            _feature_key("length", F.floor(2 * F.log2(length + 1))),
            _feature_key(
                "format",
                value_shape,
                F.least(length, F.lit(_MAX_FIXED_FORMAT_WIDTH)),
                value.like("0%"),
            ),
        ),
    )


def _feature_key(name: str, *parts: Column) -> Column:
    return F.concat_ws(":", F.lit(name), *parts)
