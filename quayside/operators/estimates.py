"""Approximate statistics and sampling, with state size independent of the row count."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.values import NUMERIC_TYPES, try_parse_as
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    get_delivery_rows,
    explode_columns,
    lag_delivery,
    get_valid_deliveries,
    get_typed_valid_deliveries,
)
from quayside.operators.files import (
    explode_data_rows,
    explode_values,
    decode_files,
    row_values,
)
from quayside.operators.frames import with_columns_once, create_report_df
from quayside.operators.snapshots import cell_columns, normalize_nulls

_COLUMN_KEY = [*DELIVERY_KEY, "column_no"]
# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%, and is exact for small sets.
_HLL_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / 2000.
_QUANTILE_ACCURACY = 2000
# This many evenly spaced quantiles approximate a distribution to within 1 / 160.
_DRIFT_QUANTILE_COUNT = 80


def compute_approx_distinct_counts(files_df: DataFrame) -> DataFrame:
    """Estimate the distinct count for each column of each table across all extract dates."""
    sketches_df = (
        _extract_all_values(files_df)
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.hll_sketch_agg("value", _HLL_BITS).alias("sketch"),
        )
    )
    return (
        explode_columns(get_valid_deliveries(files_df))
        .join(sketches_df, _COLUMN_KEY, "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
        .fillna(0)
    )


def compute_column_quantiles(
    files_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the finite values in each valid delivery's numeric columns."""
    quantiles_df = _compute_quantiles(
        files_df,
        get_typed_valid_deliveries(files_df),
        [pct / 100 for pct in percentiles],
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return quantiles_df.select(
        "*", F.explode(percentile_map).alias("pct", "approx_value")
    ).select(
        *DELIVERY_KEY, "column_no", "pct", "column_name", "n_values", "approx_value"
    )


def compute_distribution_drift(files_df: DataFrame) -> DataFrame:
    """Measure each numeric column's distribution drift since the previous valid delivery.

    ``shift`` is the Kolmogorov-Smirnov distance between the two quantile arrays, which is within
    0.014 of the exact distance between the columns.
    """
    deliveries_df = get_typed_valid_deliveries(files_df).withColumn(
        "previous_date", lag_delivery("extract_date")
    )
    midpoints = [
        (i + 0.5) / _DRIFT_QUANTILE_COUNT for i in range(_DRIFT_QUANTILE_COUNT)
    ]
    history_window = Window.partitionBy("table_name", "column_name").orderBy(
        "extract_date"
    )
    previous_stats = F.lag(F.struct("extract_date", "n_values", "quantiles")).over(
        history_window
    )
    return (
        _compute_quantiles(files_df, deliveries_df, midpoints, "previous_date")
        .withColumn("before", previous_stats)
        .filter(F.col("before.extract_date") == F.col("previous_date"))
        .select(
            *DELIVERY_KEY,
            "column_name",
            "previous_date",
            F.col("before.n_values").alias("n_before"),
            F.col("n_values").alias("n_after"),
            _ks_distance(F.col("before.quantiles"), F.col("quantiles")).alias("shift"),
        )
    )


def _extract_all_values(files_df: DataFrame) -> DataFrame:
    """Extract the values from every file without validating or shuffling the files.

    Dropping the sketches of invalid deliveries afterwards is much cheaper than joining the file
    contents to the validation results first.
    """
    return explode_values(explode_data_rows(decode_files(files_df)), *DELIVERY_KEY)


def _compute_quantiles(
    files_df: DataFrame,
    deliveries_df: DataFrame,
    probabilities: Sequence[float],
    *passthrough_cols: str,
) -> DataFrame:
    quantiles_df = (
        with_columns_once(
            _extract_all_values(files_df), value=try_parse_as(F.col("value"), "double")
        )
        .filter(F.abs("value") < float("inf"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", list(probabilities), _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    columns_df = explode_columns(deliveries_df, data_type=F.col("column_types"))
    numeric_df = columns_df.filter(F.col("data_type").isin(*NUMERIC_TYPES))
    return numeric_df.select(*_COLUMN_KEY, *passthrough_cols, "column_name").join(
        quantiles_df, _COLUMN_KEY
    )


def _ks_distance(left: Column, right: Column) -> Column:
    """Return the maximum gap between the empirical CDFs of two sorted arrays of equal length."""

    def max_rank_gap(sample: Column, reference: Column) -> Column:
        # The rank difference exceeds ``gap`` if sample[i] is less than reference[i - gap].
        return F.aggregate(
            F.sequence(F.lit(0), F.size(sample) - 1),
            F.lit(0),
            lambda gap, i: gap + (sample[i] < reference[i - gap]).cast("int"),
        )

    return F.greatest(max_rank_gap(left, right), max_rank_gap(right, left)) / F.size(
        left
    )


def compute_frequent_values(
    df: DataFrame, min_support: float = 0.02, max_error: float = 0.005
) -> DataFrame:
    """Find each column's values that occur in at least ``min_support`` of a snapshot's rows.

    Each batch emits only values found in more than ``max_error`` of its rows, which keeps the
    shuffle small regardless of cardinality. Counts are underestimated by at most ``max_error`` of
    the snapshot's rows: no value above ``min_support`` is missed, and none below
    ``min_support - max_error`` is returned.
    """
    row_counts = df.groupBy("extract_date").count().collect()
    row_counts_df = create_report_df(
        df.sparkSession, row_counts, "extract_date date, n_rows bigint"
    )
    return (
        _count_values_per_batch(normalize_nulls(df), max_error)
        .join(F.broadcast(row_counts_df), "extract_date")
        .groupBy("extract_date", "column_name", "cell_text", "n_rows")
        .agg(F.sum("count").alias("approx_count"))
        .filter(F.col("approx_count") >= (min_support - max_error) * F.col("n_rows"))
    )


def _count_values_per_batch(df: DataFrame, min_support: float) -> DataFrame:
    """Count values per Arrow batch and date, keeping those with support above ``min_support``."""
    data_cols = cell_columns(df)
    schema = "extract_date date, column_name string, cell_text string, count bigint"
    output_cols = StructType.fromDDL(schema).names

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for date in batch["extract_date"].unique():
                date_batch = batch.filter(compute.equal(batch["extract_date"], date))
                threshold = min_support * len(date_batch)
                for name in data_cols:
                    counts = date_batch[name].drop_null().value_counts()
                    frequent = counts.filter(
                        compute.greater(counts.field("counts"), threshold)
                    )
                    keys = [
                        pa.repeat(date, len(frequent)),
                        pa.repeat(name, len(frequent)),
                    ]
                    yield pa.record_batch([*keys, *frequent.flatten()], output_cols)

    return df.select("extract_date", *data_cols).mapInArrow(count_values, schema)


def sample_delivery_rows(
    files_df: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample each valid delivery uniformly and deterministically by taking its lowest-hash rows.

    Spark applies the limit in each task before the shuffle, so large deliveries don't cause skew.
    """
    deliveries_df = get_valid_deliveries(files_df).select(
        *DELIVERY_KEY, "sep", F.size("header").alias("width")
    )
    sample_window = Window.partitionBy(*DELIVERY_KEY).orderBy(
        "lot", "file_id", "record_no"
    )
    return (
        get_delivery_rows(files_df, deliveries_df)
        .withColumn("lot", F.xxhash64(F.lit(seed), "file_id", "record_no"))
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= sample_size)
        .select("file_id", "record_no", "table_name", row_values().alias("cells"))
    )
