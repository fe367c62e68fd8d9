"""File-level reports for the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import file_reports, trailers
from quayside.sources.tables import landing_files, read_table


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter and line ending from its first line."""
    return file_reports.report_delimiters(read_table(spark, data_dir, "landing_files"))


def name_header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unique column name for each header cell, including empty and duplicate cells."""
    return file_reports.extract_header_columns(landing_files(spark, data_dir))


def parse_quoted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid file into rows of untyped cells, each with its file and row number."""
    return file_reports.parse_data_rows(landing_files(spark, data_dir))


def check_record_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each file that a load would drop, pad or reject."""
    return file_reports.count_record_shapes(landing_files(spark, data_dir))


def count_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's null tokens and the null-like values that remain strings."""
    return file_reports.count_null_token_spellings(landing_files(spark, data_dir))


def find_mismatched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose delimiter or header differs from the rest of their delivery."""
    return file_reports.detect_mismatched_files(landing_files(spark, data_dir))


def find_misread_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose delimiter is misdetected from the first line and suggest an override."""
    return file_reports.detect_misread_delimiters(landing_files(spark, data_dir))


def find_utf8_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UTF-8 files that would be garbled or fail to decode when read as Windows-1251."""
    return file_reports.utf8_files(read_table(spark, data_dir, "landing_files"))


def check_trailer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with a trailer record and validate the declared row count."""
    return trailers.extract_trailer_counts(landing_files(spark, data_dir))
