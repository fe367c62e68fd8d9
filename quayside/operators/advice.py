"""Load configuration recommendations: delimiter overrides and column types to declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import values
from quayside.functions.declared import is_decimal, parse_date
from quayside.functions.delimited import infer_best_delimiter
from quayside.operators.column_reports import compute_column_metrics
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    TYPE_INFERENCE_METRICS,
    ColumnMetric,
    check_deliveries,
    type_from_metrics,
)
from quayside.operators.files import check_files, decode_files
from quayside.operators.frames import with_columns_once
from quayside.operators.lookup import LookupTable

_MAX_DECIMAL_PRECISION = 38
# A double preserves 15 significant digits and supports exponents up to about 300.
_EXCEEDS_DOUBLE_PATTERN = (
    r"\A[\s+\-0.]*+(?:\d\.?){15}[0.]*+[1-9]|[eE][+-]?0*+(?:[3-9]\d\d|\d{4})|\d{300}"
)


def _max_match_length_metric(name: str, pattern: str) -> ColumnMetric:
    def compute_max_length(cells: Column) -> Column:
        return F.array_max(
            F.transform(cells, lambda c: F.length(F.regexp_extract(c, pattern, 1)))
        )

    return ColumnMetric(name, compute_max_length, F.max)


def _any_match_metric(name: str, pattern: str) -> ColumnMetric:
    return ColumnMetric(
        name, lambda cells: F.exists(cells, lambda cell: cell.rlike(pattern)), F.bool_or
    )


_TYPE_SUGGESTION_METRICS = (
    *TYPE_INFERENCE_METRICS,
    _any_match_metric("zero_padded", r"\A\s*[+-]?0\d"),
    _any_match_metric("beyond_double", _EXCEEDS_DOUBLE_PATTERN),
    ColumnMetric("decimals", lambda cells: F.forall(cells, is_decimal), F.bool_and),
    ColumnMetric(
        "dates",
        lambda cells: F.forall(cells, lambda c: parse_date(c).isNotNull()),
        F.bool_and,
    ),
    _max_match_length_metric("digits", r"\A\s*[+-]?(\d+)"),
    _max_match_length_metric("scale", r"\A\s*[+-]?\d+[.,](\d+)"),
)


def recommend_types(files_df: DataFrame) -> DataFrame:
    """Recommend a type that fits all values in each column of each valid delivery.

    Unlike type inference, this keeps nullable integers as integers and recognizes decimal commas
    and dates. A column stays a string if it has no values, or if casting any value would lose a
    leading zero or precision.
    """
    metrics = F.col("tally")
    type_flags = metrics["forms"]
    precision = metrics["digits"] + metrics["scale"]
    inferred_type = type_from_metrics(metrics)
    loses_precision = F.when(
        metrics["decimals"], precision > _MAX_DECIMAL_PRECISION
    ).otherwise(metrics["beyond_double"])
    decimal_type = F.format_string("decimal(%d,%d)", precision, metrics["scale"])
    suggested_type = (
        F.when(type_flags == 0, "string")
        .when(metrics["dates"], "date")
        .when(metrics["zero_padded"] | loses_precision, "string")
        .when(type_flags == values.INTEGER, "bigint")
        .when(metrics["decimals"] & (metrics["scale"] > 0), decimal_type)
        .otherwise(inferred_type)
    )
    return compute_column_metrics(files_df, _TYPE_SUGGESTION_METRICS).select(
        *DELIVERY_KEY,
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        suggested_type.alias("suggested_type"),
    )


def recommend_delimiters(files_df: DataFrame) -> DataFrame:
    """Return deliveries with a misdetected delimiter, and the ``sep`` that makes each one valid.

    A delimiter that fits any file better than the detected one is tried on the whole delivery.
    If several pass validation, the one that produces the most columns is chosen.
    """
    candidates_df = (
        with_columns_once(
            decode_files(files_df), tried=infer_best_delimiter(F.col("text"))["sep"]
        )
        .filter(F.col("tried") != F.col("sep"))
        .select(*DELIVERY_KEY, "tried", F.col("tried").alias("sep"))
        .distinct()
    )
    reparsed_df = check_files(
        decode_files(
            LookupTable(candidates_df, DELIVERY_KEY).attach(files_df, "file_id")
        )
    )
    parse_result = F.struct(F.size("header").alias("n_columns"), "sep", "n_rows")
    return (
        check_deliveries(reparsed_df, by=[*DELIVERY_KEY, "tried"])
        .filter(F.isnull("fault"))
        .groupBy(*DELIVERY_KEY)
        .agg(F.max(parse_result).alias("best"))
        .select(*DELIVERY_KEY, "best.sep", "best.n_columns", "best.n_rows")
    )
