"""Column-level delivery reports: inferred types, data quality issues and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import values
from quayside.functions.arrays import padded
from quayside.functions.delimited import split_cells
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    N_VALUES,
    TYPE_INFERENCE_METRICS,
    ColumnMetric,
    count_where,
    get_delivery_rows,
    explode_columns,
    check_deliveries,
    get_valid_deliveries,
    type_from_metrics,
    compute_delivery_metrics,
)
from quayside.operators.files import (
    check_files,
    data_records,
    explode_values,
    decode_files,
)
from quayside.operators.lookup import LookupTable

_COLUMN_KEY = (*DELIVERY_KEY, "column_no")
_LOSSY_CONVERSION_METRICS = (
    *TYPE_INFERENCE_METRICS,
    count_where("n_zero_padded", values.has_leading_zero),
    count_where("n_inexact", values.is_inexact_as_double),
)
_TYPE_COUNT_METRICS = (
    N_VALUES,
    count_where("n_numbers", values.is_number),
    count_where("n_booleans", values.is_boolean),
)


def compute_column_metrics(
    files_df: DataFrame, metrics: tuple[ColumnMetric, ...]
) -> DataFrame:
    """Return one row per column of each valid delivery, with its metrics in ``tally``."""
    valid_df = compute_delivery_metrics(
        check_files(decode_files(files_df)), metrics
    ).filter(F.isnull("fault"))
    return explode_columns(valid_df, tally=F.col("tallies"))


def column_types(files_df: DataFrame) -> DataFrame:
    """Return the inferred type and null count for each column of each valid delivery."""
    return compute_column_metrics(files_df, TYPE_INFERENCE_METRICS).select(
        *_COLUMN_KEY,
        "column_name",
        type_from_metrics(F.col("tally")).alias("data_type"),
        "n_rows",
        (F.col("n_rows") - F.col("tally.n_values")).alias("n_null"),
    )


def extract_typed_cells(files_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Cast each cell of the given valid, typed deliveries into the value column for its type."""
    cells_df = get_delivery_rows(
        files_df, deliveries_df.select(*DELIVERY_KEY, "sep", "column_types")
    ).select(
        "file_id",
        "record_no",
        F.posexplode(F.arrays_zip("column_types", "cells")).alias("column_no", "cell"),
    )
    data_type = F.col("cell.column_types")
    cell = F.col("cell.cells")
    return cells_df.select(
        "file_id",
        "record_no",
        "column_no",
        data_type.alias("data_type"),
        *(
            F.when(
                data_type == type_name, values.cast_validated(cell, type_name)
            ).alias(f"{type_name}_value")
            for type_name in ("bigint", "double", "boolean", "string")
        ),
    )


def detect_lossy_conversions(files_df: DataFrame) -> DataFrame:
    """Find numeric columns that lose leading zeros or precision, or widen integers to doubles."""
    is_double = F.col("data_type") == "double"
    return (
        compute_column_metrics(files_df, _LOSSY_CONVERSION_METRICS)
        .withColumn("data_type", type_from_metrics(F.col("tally")))
        .filter(F.col("data_type").isin(*values.NUMERIC_TYPES))
        .select(
            *_COLUMN_KEY,
            "column_name",
            "data_type",
            "tally.n_zero_padded",
            F.when(is_double, F.col("tally.n_inexact")).otherwise(0).alias("n_rounded"),
            (is_double & (F.col("tally.forms") == values.INTEGER)).alias("widened"),
        )
        .filter(
            (F.col("n_zero_padded") > 0) | (F.col("n_rounded") > 0) | F.col("widened")
        )
    )


def detect_type_outliers(files_df: DataFrame) -> DataFrame:
    """Find values that don't match the majority type of a mostly numeric or mostly boolean column.

    The first pass only computes counts; the second reads only deliveries with such a column.
    """

    def get_majority_type_if_mixed(name: Column, metrics: Column) -> Column:
        majority_count = F.greatest(metrics["n_numbers"], metrics["n_booleans"])
        majority_type = F.when(
            majority_count == metrics["n_numbers"], "number"
        ).otherwise("boolean")
        return F.when(
            (2 * majority_count > metrics["n_values"])
            & (majority_count < metrics["n_values"]),
            F.struct(
                name.alias("column_name"),
                majority_type.alias("usual_form"),
                majority_count.alias("n_usual"),
            ),
        )

    mixed_type_df = (
        compute_delivery_metrics(
            check_files(decode_files(files_df)), _TYPE_COUNT_METRICS
        )
        .filter(F.isnull("fault"))
        .withColumn(
            "blocked", F.zip_with("column_names", "tallies", get_majority_type_if_mixed)
        )
        .filter(F.exists("blocked", F.isnotnull))
        .select(*DELIVERY_KEY, "sep", "blocked")
    )
    value = F.col("value")
    expected_type = F.col("column.usual_form")
    return (
        explode_values(
            get_delivery_rows(files_df, mixed_type_df),
            *DELIVERY_KEY,
            column=F.col("blocked"),
        )
        .filter(
            ((expected_type == "number") & ~values.is_number(value))
            | ((expected_type == "boolean") & ~values.is_boolean(value))
        )
        .groupBy(
            *_COLUMN_KEY, value.alias("cell_text"), "column.column_name", expected_type
        )
        .agg(F.count("*").alias("n_cells"), F.max("column.n_usual").alias("n_usual"))
    )


def detect_repeated_headers(files_df: DataFrame) -> DataFrame:
    """Find valid deliveries with repeated header rows and infer types with and without them."""

    def is_header(record: Column) -> Column:
        is_candidate = record.contains(F.substring_index(F.col("header")[0], '"', 1))
        return is_candidate & (split_cells(record, F.col("sep")) == F.col("header"))

    n_repeated_headers = F.sum(F.size(F.filter(data_records(), is_header)))
    affected_df = (
        check_deliveries(
            check_files(decode_files(files_df)), n_stray=n_repeated_headers
        )
        .filter(F.isnull("fault") & (F.col("n_stray") > 0))
        .select(*DELIVERY_KEY, "sep", "header")
    )
    rows_df = get_delivery_rows(files_df, affected_df).select(
        *DELIVERY_KEY,
        (F.col("cells") != F.col("header")).alias("is_data"),
        padded(F.col("cells"), F.size("header")).alias("cells"),
    )
    value = values.text_value(F.col("cell"))
    is_data = F.col("is_data")
    cell_types_df = rows_df.select(
        *DELIVERY_KEY, is_data, F.posexplode_outer("cells").alias("column_no", "cell")
    )
    cell_types_df = cell_types_df.groupBy(
        *_COLUMN_KEY, is_data, values.value_type_flag(value).alias("form")
    ).count()

    def count_cells(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def infer_type(condition: Column) -> Column:
        type_mask = F.bit_or(F.when(condition, F.col("form")))
        return values.infer_column_type(
            type_mask,
            count_cells(condition),
            count_cells(condition & (F.col("form") == 0)),
        )

    sorted_types = F.sort_array(
        F.collect_list(F.struct("column_no", "with", "without"))
    )
    return (
        cell_types_df.groupBy(*_COLUMN_KEY)
        .agg(
            count_cells(~is_data).alias("n_stray"),
            count_cells(is_data).alias("n_other"),
            infer_type(F.lit(True)).alias("with"),
            infer_type(is_data).alias("without"),
        )
        .groupBy(*DELIVERY_KEY, "n_stray", "n_other")
        .agg(
            sorted_types["with"].alias("types_with"),
            sorted_types["without"].alias("types_without"),
        )
    )


def compute_column_profiles(files_df: DataFrame) -> DataFrame:
    """Profile valid deliveries' columns: type, nulls, cardinality, max length, mode and range."""
    deliveries_df = get_valid_deliveries(files_df).select(
        *DELIVERY_KEY, "sep", "n_rows", "column_names"
    )
    delivery_lookup = LookupTable(deliveries_df, DELIVERY_KEY)
    value = F.col("value")
    count = F.col("count")
    number = F.col("number")
    stats_df = (
        explode_values(get_delivery_rows(files_df, delivery_lookup), *DELIVERY_KEY)
        .groupBy(*_COLUMN_KEY, value)
        .count()
        .withColumns(
            {
                "number": values.try_parse_as(value, "double"),
                "form": values.value_type_flag(value),
            }
        )
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.bit_or("form").alias("forms"),
            F.sum(count).alias("n_values"),
            F.count("*").alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
            F.min(F.struct(-count, value))["value"].alias("top_value"),
            F.max(count).alias("top_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
        )
    )
    n_null = F.col("n_rows") - F.col("n_values")
    is_numeric = F.col("data_type").isin(*values.NUMERIC_TYPES)
    return (
        explode_columns(delivery_lookup.frame)
        .join(stats_df, list(_COLUMN_KEY), "left")
        .fillna(0, ["forms", "n_values", "n_distinct"])
        .withColumn(
            "data_type",
            values.infer_column_type(F.col("forms"), F.col("n_rows"), n_null),
        )
        .select(
            *_COLUMN_KEY,
            "column_name",
            "data_type",
            "n_rows",
            n_null.alias("n_null"),
            "n_distinct",
            "max_length",
            "top_value",
            "top_count",
            F.when(is_numeric, F.col("min_number")).alias("min_number"),
            F.when(is_numeric, F.col("max_number")).alias("max_number"),
        )
    )
