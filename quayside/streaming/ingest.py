"""Streaming jobs that parse incoming files into rows.

Each job has a single file sink, partitioned by row ``kind``. Its tables are therefore committed
together in each micro-batch and stay consistent if the job stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.functions.delimited import RECORD_ERRORS
from quayside.functions.values import try_parse_as
from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.files import (
    check_files,
    column_positions,
    explode_records,
    file_row_count,
    header_names,
    decode_files,
    record_fault,
)
from quayside.operators.frames import with_columns_once
from quayside.streaming.job import StreamJob

_LINEAGE_SCHEMA = (
    "table_name string, extract_date date, file_id bigint, record_no bigint"
)


class _MultiOutputStream(StreamJob):
    """Base class for jobs that append several outputs to one folder, partitioned by ``kind``."""

    stored_schema: str

    def _append(self, rows: DataFrame, kind: Column) -> DataStreamWriter:
        output = rows.select(
            *StructType.fromDDL(self.stored_schema).names, kind.alias("kind")
        )
        writer = output.writeStream.format("parquet").partitionBy("kind")
        return writer.option("path", f"{self.path}/tables")

    def _stored(self, *kinds: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self.stored_schema}, kind string")
        return reader.parquet(f"{self.path}/tables").filter(F.col("kind").isin(*kinds))


class TypedFileStream(_MultiOutputStream):
    """Appends the rows of one extract's valid files to a table with a declared ``schema``.

    Each file is validated independently, and its columns are resolved by name from its header.
    """

    def __init__(self, spark: SparkSession, path: str, table_name: str, schema: str):
        super().__init__(spark, path)
        self.table_name = table_name
        self.schema = StructType.fromDDL(schema)
        self.stored_schema = f"{_LINEAGE_SCHEMA}, fault string, {schema}"

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Append each file's rows, or a single row with the rejection reason if it is invalid."""
        is_valid = F.isnull("fault")
        positions = column_positions(header_names(), self.schema.names)
        checked = check_files(
            decode_files(files.filter(F.col("table_name") == self.table_name))
        )
        checked = with_columns_once(
            checked, places=positions, records=F.when(is_valid, F.col("records"))
        )
        parsed_columns = {
            field.name: try_parse_as(
                F.get("cells", F.col("places")[i]), field.dataType.simpleString()
            )
            for i, field in enumerate(self.schema)
        }
        rows = explode_records(checked, is_sound=True).filter(
            ~is_valid | (F.col("record_no") > 0)
        )
        return self._append(
            rows.withColumns(parsed_columns),
            F.when(is_valid, "row").otherwise("refused"),
        )

    def rows(self) -> DataFrame:
        """Return the typed rows."""
        rows = self._stored("row")
        return rows.select("file_id", "record_no", "extract_date", *self.schema.names)

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their validation errors."""
        return self._stored("refused").select("file_id", "extract_date", "fault")


class IngestStream(_MultiOutputStream):
    """Parses incoming files into a raw row table, a quarantine table and a file manifest."""

    stored_schema = (
        f"{_LINEAGE_SCHEMA}, fault string, cells array<string>, record_text string, sep string,"
        " n_bytes bigint, n_rows bigint"
    )

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Store or quarantine each data row, and append each header as a manifest entry."""
        checked = check_files(decode_files(files)).withColumn(
            "n_rows", file_row_count()
        )
        is_header = F.col("record_no") == 0
        error = F.when(is_header, F.col("fault")).otherwise(record_fault())
        kind = (
            F.when(is_header, "file")
            .when(F.isnull("fault"), "stored")
            .otherwise("quarantined")
        )
        records = with_columns_once(explode_records(checked), fault=error).withColumns(
            {
                "cells": F.when(kind != "quarantined", F.col("cells")),
                "record_text": F.when(kind == "quarantined", F.col("record_text")),
            }
        )
        return self._append(records, kind)

    def stored_rows(self) -> DataFrame:
        """Return the data rows that passed row-level validation, as arrays of cells."""
        return self._stored("stored").select(
            *DELIVERY_KEY, "file_id", "record_no", "cells"
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid data rows with their original text."""
        invalid_rows = self._stored("quarantined")
        return invalid_rows.select(
            *DELIVERY_KEY, "file_id", "record_no", "fault", "record_text"
        )

    def files(self) -> DataFrame:
        """Return one row per processed file, with its validation error, layout and size."""
        entries = self._stored("file").withColumnRenamed("cells", "header")
        return entries.select(
            *DELIVERY_KEY, "file_id", "fault", "sep", "header", "n_bytes", "n_rows"
        )

    def counts(self) -> DataFrame:
        """Count each delivery's files, stored rows, and quarantined rows by error type."""
        kind = F.col("kind")
        error_counts = (
            F.count_if((kind == "quarantined") & (F.col("fault") == error)).alias(
                f"n_{error}"
            )
            for error in RECORD_ERRORS
        )
        return (
            self._stored("file", "stored", "quarantined")
            .groupBy(*DELIVERY_KEY)
            .agg(
                F.count_if(kind == "file").alias("n_files"),
                F.count_if(kind == "stored").alias("n_stored"),
                *error_counts,
            )
        )
