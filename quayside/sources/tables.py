"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.frames import use_all_cores

DEALS = "deal_info"
PRODUCTS = "product_info"
DEAL_KEY = ("deal_id", "line_no")

_LINEAGE_SCHEMA = "row_id bigint, extract_date date, received_at timestamp"
SCHEMAS = {
    "landing_files": (
        "file_id bigint, table_name string, extract_date date, arrived_at timestamp,"
        " file_bytes binary"
    ),
    "batch_tables": "table_name string, sep string",
    "deal_rows": (
        f"{_LINEAGE_SCHEMA}, deal_id string, line_no string, product_id string, account_no string,"
        " branch_code string, amount string, rate string, term_months string, deal_date string,"
        " is_open string, note string, reserve string"
    ),
    "product_rows": (
        f"{_LINEAGE_SCHEMA}, product_id string, product_name string, product_type string, price string,"
        " valid_from string, is_active string"
    ),
    "bulk_lines": "bulk_id bigint, line_seq bigint, line_bytes binary",
    "charset_labels": "file_id bigint, charset_name string",
    "column_labels": "file_id bigint, column_no int, kind string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for a CPU-intensive job, partitioned to use every core even if it is small."""
    df = read_table(spark, data_dir, name)
    return use_all_cores(df, df.columns[0])


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table (one row per file), partitioned for parsing."""
    return read_for_parsing(spark, data_dir, "landing_files")


def bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the bulk files, renaming ``bulk_id`` to ``file_id``."""
    return read_table(spark, data_dir, "bulk_lines").withColumnRenamed(
        "bulk_id", "file_id"
    )
