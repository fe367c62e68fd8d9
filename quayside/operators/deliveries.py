"""Validation and type inference for deliveries (all files for one table and extract date).

A delivery can have any number of files, so its rows are never gathered in one partition. Each
file is aggregated map-side, and only the partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.arrays import let
from quayside.functions.caching import built_once
from quayside.functions.delimited import PARSE_ERRORS
from quayside.functions.values import INTEGER, TEXT, common_form, infer_column_type
from quayside.operators.files import (
    check_files,
    explode_data_rows,
    file_row_count,
    header_names,
    is_chunked,
    map_columns,
    decode_files,
)
from quayside.operators.frames import with_columns_once
from quayside.operators.lookup import LookupTable
from quayside.operators.thinning import prune_rows_for_inference

DELIVERY_KEY = ("table_name", "extract_date")

# Number of rows split into cells at a time, to bound memory use per task.
_ROWS_PER_SLICE = 2048
_LARGE_TABLES_LIMIT = 100_000
# Aggregate functions that merge partial file-level totals.
_FILE_AGGREGATES = {
    "n_files": F.sum,
    "n_bytes": F.sum,
    "n_rows": F.sum,
    "n_faulty_files": F.sum,
    "first_fault": F.min,
    "least_layout": F.min,
    "greatest_layout": F.max,
}


class ColumnMetric(NamedTuple):
    """A named metric computed for each column of a delivery.

    ``measure`` computes a partial result from an array of some of the column's non-null text
    values, and the aggregate function ``merge`` combines the partial results.
    """

    name: str
    measure: Callable[[Column], Column]
    merge: Callable[[str], Column] = F.sum


def count_where(name: str, condition: Callable[[Column], Column]) -> ColumnMetric:
    """Build a metric that counts a column's non-null text values matching ``condition``."""
    return ColumnMetric(name, lambda values: F.size(F.filter(values, condition)))


N_VALUES = ColumnMetric("n_values", F.size)
TYPE_INFERENCE_METRICS = (ColumnMetric("forms", common_form, F.bit_or), N_VALUES)
# Extra bit in the type mask, set when there are nulls and any remaining values are integers.
_HAS_NULL_FLAG = TEXT << 1


def _type_mask_with_null_flag(values: Column) -> Column:
    has_null = F.size(values) < F.size("rows")
    return let(
        common_form(values),
        lambda mask: mask + _HAS_NULL_FLAG * (has_null & (mask <= INTEGER)).cast("int"),
    )


_PRUNED_TYPE_METRICS = (ColumnMetric("forms", _type_mask_with_null_flag, F.bit_or),)


def get_latest_files(
    files_df: DataFrame, tables_df: DataFrame | None = None
) -> DataFrame:
    """Return the files of each table's latest delivery, whether or not it is valid.

    If given, ``tables_df`` (one row per ``table_name``) filters the files and adds its columns.
    """
    latest_df = files_df.groupBy("table_name").agg(
        F.max("extract_date").alias("extract_date")
    )
    if tables_df is not None:
        latest_df = latest_df.join(tables_df, "table_name")
    return LookupTable(latest_df, DELIVERY_KEY).attach(files_df, "file_id")


class LatestDeliveries:
    """Selects each table's latest delivery for jobs that aggregate files by delivery.

    ``candidates`` holds their files, selected without shuffling any. If there are too many tables
    to broadcast, it also includes small tables' older files, whose results :meth:`keep` drops.
    """

    def __init__(self, files_df: DataFrame):
        latest_df = files_df.groupBy("table_name").agg(
            F.max("extract_date").alias("extract_date"), F.count("*").alias("n_files")
        )
        self._newest = LookupTable(latest_df, DELIVERY_KEY, n_files=F.sum("n_files"))
        if self._newest.fits_in_memory:
            self.candidates = self._newest.attach(files_df, "file_id", columns=[])
            return
        # At most _LARGE_TABLES_LIMIT tables can meet this threshold, which bounds the broadcast.
        is_large = (
            F.col("n_files") * _LARGE_TABLES_LIMIT >= self._newest.totals["n_files"]
        )
        large_tables_df = self._newest.frame.filter(is_large).toDF(
            "large_table", "newest_date", "n_files"
        )
        is_superseded = F.expr(
            "table_name = large_table AND extract_date < newest_date"
        )
        self.candidates = files_df.join(
            F.broadcast(large_tables_df), is_superseded, "left_anti"
        )

    def keep(self, metrics_df: DataFrame) -> DataFrame:
        """Filter metrics computed from ``candidates`` to each table's latest delivery."""
        if self._newest.fits_in_memory:
            return metrics_df
        return metrics_df.join(self._newest.frame, list(DELIVERY_KEY), "left_semi")


def check_deliveries(
    checked_df: DataFrame, by: Sequence[str] = DELIVERY_KEY, **extra_aggs: Column
) -> DataFrame:
    """Aggregate checked files into one validation result per delivery, with any ``extra_aggs``.

    ``fault`` is the highest-precedence error, and ``first_file_id`` is the first file that has it.
    ``n_files``, ``n_faulty_files``, ``n_bytes`` and ``n_rows`` are totals. ``sep``, ``header`` and
    ``column_names`` are only meaningful when ``fault`` is null.
    """
    if "n_rows" not in checked_df.columns:
        checked_df = checked_df.withColumn("n_rows", file_row_count())
    extra_exprs = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    totals_df = checked_df.withColumns(_file_total_columns(is_chunked(checked_df)))
    return _with_validation_result(
        totals_df.groupBy(*by).agg(*_merge_file_totals(), *extra_exprs)
    )


def compute_delivery_metrics(
    checked_df: DataFrame,
    tallies: tuple[ColumnMetric, ...],
    by: Sequence[str] = DELIVERY_KEY,
) -> DataFrame:
    """Validate deliveries and compute column metrics in a single scan.

    Returns the output of :func:`check_deliveries` plus ``tallies``, with one struct per column.
    """
    return _aggregate_slices(_slice_files(checked_df, by), tallies, by)


def infer_delivery_types(
    checked_df: DataFrame, by: Sequence[str] = DELIVERY_KEY
) -> DataFrame:
    """Validate deliveries and infer their ``column_types`` from all rows in a single scan.

    ``evidence`` holds a type bitmask per column. To get a common type across deliveries, pass the
    bitwise OR of their masks to :func:`type_from_evidence`. Values aren't counted here; use
    :func:`compute_delivery_metrics` for counts.
    """
    metrics_df = _aggregate_slices(
        with_columns_once(_slice_files(checked_df, by), rows=_type_inference_rows()),
        _PRUNED_TYPE_METRICS,
        by,
    )
    type_masks_df = metrics_df.withColumn("evidence", F.col("tallies.forms")).drop(
        "tallies"
    )
    return type_masks_df.withColumn("column_types", evident_types())


def type_from_evidence(type_mask: Column, n_rows: Column) -> Column:
    """Infer a column's type from its ``evidence`` bitmask."""
    return infer_column_type(
        type_mask % _HAS_NULL_FLAG, n_rows, type_mask.bitwiseAND(_HAS_NULL_FLAG)
    )


@built_once
def evident_types() -> Column:
    """Infer all column types of a delivery from its ``evidence`` and ``n_rows``."""
    return F.transform(
        "evidence", lambda mask: type_from_evidence(mask, F.col("n_rows"))
    )


def type_from_metrics(metrics: Column) -> Column:
    """Infer a column's type from its element of the delivery's ``tallies`` array."""
    n_rows = F.col("n_rows")
    return infer_column_type(metrics["forms"], n_rows, n_rows - metrics["n_values"])


def get_valid_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, without splitting records into cells."""
    return check_deliveries(check_files(decode_files(files_df))).filter(
        F.isnull("fault")
    )


def get_typed_valid_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the deliveries that pass validation, with their inferred ``column_types``."""
    return infer_delivery_types(check_files(decode_files(files_df))).filter(
        F.isnull("fault")
    )


def get_delivery_rows(
    files_df: DataFrame, deliveries: DataFrame | LookupTable
) -> DataFrame:
    """Return the data rows of the given deliveries, joined with the delivery-level columns.

    Files are joined before they are exploded into rows, so the join shuffles no data rows.
    """
    if not isinstance(deliveries, LookupTable):
        deliveries = LookupTable(deliveries, DELIVERY_KEY)
    return explode_data_rows(decode_files(deliveries.attach(files_df, "file_id")))


def explode_columns(deliveries_df: DataFrame, **column_arrays: Column) -> DataFrame:
    """Return one row per column with ``column_no``, ``column_name`` and its entry in each array."""
    columns = F.posexplode_outer("column_names").alias("column_no", "column_name")
    elements = {
        name: array[F.col("column_no")] for name, array in column_arrays.items()
    }
    return deliveries_df.select("*", columns).withColumns(elements)


def table_history_window() -> WindowSpec:
    """Return a window over each table's deliveries (at most one per day), ordered by date."""
    return Window.partitionBy("table_name").orderBy("extract_date")


def lag_delivery(col_name: str) -> Column:
    """Return a column's value from the same table's previous delivery."""
    return F.lag(col_name).over(table_history_window())


def lead_delivery(col_name: str) -> Column:
    """Return a column's value from the same table's next delivery."""
    return F.lead(col_name).over(table_history_window())


def _slice_files(checked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    file_totals = _file_total_columns(is_chunked(checked_df))
    totals_df = checked_df.withColumns({"n_rows": file_row_count(), **file_totals})
    return totals_df.select(
        *by,
        "sep",
        "header",
        F.struct(*_FILE_AGGREGATES).alias("file"),
        _explode_slices(),
    )


def _aggregate_slices(
    slices_df: DataFrame, tallies: tuple[ColumnMetric, ...], by: Sequence[str]
) -> DataFrame:
    slice_metrics_df = slices_df.select(
        *by, "file", "slice_no", _explode_metrics(tallies)
    )
    # Keep file totals on the first row only, to count them once. An invalid file has just that row.
    is_first_row = F.zeroifnull(F.col("slice_no") + F.col("column_no")) == 0
    column_metrics_df = (
        slice_metrics_df.withColumn("file", F.when(is_first_row, F.col("file")))
        .select(*by, "column_no", "file.*", "figures.*")
        .groupBy(*by, "column_no")
        .agg(
            *_merge_file_totals(),
            *(merge(name).alias(name) for name, _, merge in tallies),
        )
    )
    metrics = F.struct("column_no", *(metric.name for metric in tallies))
    sorted_metrics = F.sort_array(
        F.collect_list(F.when(F.isnotnull("column_no"), metrics))
    )
    return _with_validation_result(
        column_metrics_df.groupBy(*by).agg(
            *_merge_file_totals(), sorted_metrics.alias("tallies")
        )
    )


@built_once
def _type_inference_rows() -> Column:
    return prune_rows_for_inference(F.col("rows"), F.col("header"))


@built_once
def _explode_slices() -> Column:
    last_index = F.size("records") - 1

    def slice_rows(start_index: Column) -> Column:
        # Inside a lambda, F.slice would copy the whole array each time.
        indices = F.sequence(
            start_index, F.least(start_index + _ROWS_PER_SLICE - 1, last_index)
        )
        return F.transform(
            F.array_remove(indices, 0), lambda index: F.col("records")[index]
        )

    slices = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(_ROWS_PER_SLICE)), slice_rows
    )
    return F.posexplode_outer(F.when(F.isnull("fault"), slices)).alias(
        "slice_no", "rows"
    )


@built_once
def _explode_metrics(tallies: tuple[ColumnMetric, ...]) -> Column:
    partial_metrics = map_columns(
        F.col("rows"),
        F.col("header"),
        lambda values: F.struct(
            *(metric.measure(values).alias(metric.name) for metric in tallies)
        ),
    )
    return F.posexplode_outer(partial_metrics).alias("column_no", "figures")


@built_once
def _file_total_columns(in_pieces: bool) -> dict[str, Column]:
    has_error = F.isnotnull("fault")
    precedence = F.array_position(F.lit(list(PARSE_ERRORS)), F.col("fault")).alias(
        "precedence"
    )
    layout = F.struct("sep", "header")
    counts = {"n_files": F.lit(1), "n_faulty_files": has_error.cast("int")}
    if in_pieces:
        is_first_chunk = (F.zeroifnull("pieces_before") == 0).cast("int")
        counts = {
            "n_files": is_first_chunk,
            "n_faulty_files": (has_error & (F.zeroifnull("faulty_before") == 0)).cast(
                "int"
            ),
            "n_bytes": is_first_chunk * F.coalesce("file_size", "n_bytes"),
        }
    return counts | {
        "first_fault": F.when(has_error, F.struct(precedence, "file_id", "fault")),
        "least_layout": layout,
        "greatest_layout": layout,
    }


@built_once
def _merge_file_totals() -> tuple[Column, ...]:
    return tuple(merge(name).alias(name) for name, merge in _FILE_AGGREGATES.items())


def _with_validation_result(totals_df: DataFrame) -> DataFrame:
    layout_mismatch = F.when(
        F.col("least_layout") != F.col("greatest_layout"), "mismatch"
    )
    return (
        totals_df.select(
            "*",
            F.coalesce("first_fault.fault", layout_mismatch).alias("fault"),
            F.col("first_fault.file_id").alias("first_file_id"),
            "least_layout.*",
        )
        .withColumn("column_names", header_names())
        .drop("first_fault", "least_layout", "greatest_layout")
    )
