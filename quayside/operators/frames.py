"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.functions.values import try_parse_as, whole


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    Catalyst inlines a projected expression into the filters and lambdas that use it, which would
    reparse a file for each of its records. It doesn't inline the output of a generator, and
    still pushes down filters on the other columns.
    """
    replaces_existing = not columns.keys().isdisjoint(df.columns)
    passthrough_columns = (
        [name for name in df.columns if name not in columns]
        if replaces_existing
        else ["*"]
    )
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_columns, F.inline(F.array(values)))


def use_all_cores(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition ``df`` only if it has too few partitions to use the available cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *partition_columns)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, possibly empty, report DataFrame without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union any number of DataFrames, selecting the columns of ``schema`` from each."""
    empty_df = create_report_df(spark, [], schema)
    return reduce(
        DataFrame.union, (df.select(*empty_df.columns) for df in dfs), empty_df
    )


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``c0, c1, ...``, since header names may contain dots or backticks."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Conform a table with an inferred schema to the fixed schema that its consumers expect.

    Columns are matched by exact name, and missing columns are null. Strings are parsed as the
    target type, and numbers either keep their value or become null.
    """
    names = df.columns
    source_types = [dtype for _, dtype in df.dtypes]

    def cast_column(name: str, target_type: str) -> Column:
        if name not in names:
            return F.lit(None).cast(target_type)
        column = F.col(f"c{names.index(name)}")
        source_type = source_types[names.index(name)]
        if source_type == target_type:
            return column
        if source_type == "string":
            return try_parse_as(column, target_type)
        if (source_type, target_type) == ("double", "bigint"):
            return whole(column)
        return try_parse_as(column.cast("string"), target_type)

    return rename_by_position(df).select(
        *(
            cast_column(field.name, field.dataType.simpleString()).alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )
