"""Null normalization, type inference and schema enforcement for snapshots of string columns."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.arrays import matching_condition_names
from quayside.functions.declared import parse_declared_type
from quayside.functions.values import infer_column_type, read_column, value_type_flag
from quayside.operators.frames import with_columns_once

# Row lineage metadata. All other columns are data columns.
LINEAGE_COLUMNS = ("row_id", "extract_date", "received_at")


def cell_columns(df: DataFrame) -> list[str]:
    """Return the data column names, excluding lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]


def get_snapshot_dates(df: DataFrame) -> list[datetime.date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        row.extract_date for row in df.select("extract_date").distinct().collect()
    )


def get_snapshot(df: DataFrame, extract_date: datetime.date | None) -> DataFrame:
    """Return the rows for the given extract date."""
    return df.filter(F.col("extract_date") == F.lit(extract_date))


def get_first_and_last_snapshots(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest and latest snapshots."""
    first_date, last_date = df.agg(F.min("extract_date"), F.max("extract_date")).first()
    return get_snapshot(df, first_date), get_snapshot(df, last_date)


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace null tokens with nulls in every data column, leaving other values unchanged."""
    return df.withColumns({name: read_column(name) for name in cell_columns(df)})


def explode_cells(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per cell, with ``id_columns``, ``column_name`` and a string ``value``."""
    cells = df.unpivot(list(id_columns), cell_columns(df), "column_name", "value")
    return cells.withColumn("value", read_column("value"))


def infer_types(df: DataFrame, *group_by: str) -> DataFrame:
    """Compute each data column's ``data_type``, ``n_rows`` and ``n_null`` from all rows per group.

    Uses a single aggregation with a few numbers of state per column, so ``df`` may be streaming.
    """
    column_stats = (
        explode_cells(df, *group_by)
        .groupBy(*group_by, "column_name")
        .agg(
            F.bit_or(value_type_flag(F.col("value"))).alias("forms"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("value")).alias("n_null"),
        )
    )
    data_type = infer_column_type(F.col("forms"), F.col("n_rows"), F.col("n_null"))
    return column_stats.select(
        *group_by, "column_name", data_type.alias("data_type"), "n_rows", "n_null"
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Select only the data columns, each cast to its inferred type."""
    types = {row.column_name: row.data_type for row in infer_types(df).collect()}
    return df.select(
        *(read_column(name, types.get(name, "string")) for name in cell_columns(df))
    )


def parse_integer_key(key_columns: Sequence[str]) -> dict[str, Column]:
    """Parse the key columns as bigints, ignoring padding and leading zeros."""
    return {name: read_column(name, "bigint") for name in key_columns}


def get_valid_key_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return rows with a valid key, parsed as bigints, and normalize nulls in other data columns."""
    value_columns = {
        name: read_column(name) for name in cell_columns(df) if name not in key_columns
    }
    return with_columns_once(
        df.withColumns(value_columns), **parse_integer_key(key_columns)
    ).dropna(subset=list(key_columns))


def get_invalid_key_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the raw rows rejected by :func:`get_valid_key_rows`, with ``bad_columns`` added."""
    null_checks = {
        name: value.isNull() for name, value in parse_integer_key(key_columns).items()
    }
    rejected = df.filter(reduce(operator.or_, null_checks.values()))
    return rejected.withColumn("bad_columns", matching_condition_names(null_checks))


def apply_declared_schema(df: DataFrame, schema: str) -> DataFrame:
    """Add a ``typed`` struct with the declared schema and a ``bad_columns`` array.

    Values that fail to parse become null, and their columns are listed in ``bad_columns``.
    """
    fields = StructType.fromDDL(schema)
    typed_columns = (
        parse_declared_type(F.col(f.name), f.dataType).alias(f.name) for f in fields
    )
    parse_failures = {
        name: F.col("typed")[name].isNull() & read_column(name).isNotNull()
        for name in fields.names
    }
    return with_columns_once(df, typed=F.struct(*typed_columns)).withColumn(
        "bad_columns", matching_condition_names(parse_failures)
    )
