"""Delivery-level reports for validation, change detection and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import advice, delivery_reports, relatives
from quayside.operators.deliveries import get_latest_files
from quayside.sources.tables import landing_files, read_table


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and report which deliveries would fail, with the reason and file."""
    return delivery_reports.build_validation_report(landing_files(spark, data_dir))


def flag_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid deliveries with under half or over twice the table's typical row count."""
    return delivery_reports.detect_volume_anomalies(landing_files(spark, data_dir))


def report_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured tables are stale due to missing or repeatedly failing extracts."""
    tables = read_table(spark, data_dir, "batch_tables")
    return delivery_reports.compute_table_freshness(
        landing_files(spark, data_dir), tables
    )


def report_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries where some or all files missed the midnight load cutoff."""
    return delivery_reports.detect_late_deliveries(
        read_table(spark, data_dir, "landing_files")
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, dropped and reordered columns and type changes between consecutive loads."""
    return delivery_reports.compute_schema_drift(landing_files(spark, data_dir))


def match_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish renamed from dropped columns by value so downstream consumers can remap them."""
    return delivery_reports.detect_renamed_columns(landing_files(spark, data_dir))


def find_unchanged_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed rows per delivery and identify no-op reloads."""
    return delivery_reports.compute_row_changes(landing_files(spark, data_dir))


def find_near_duplicate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with nearly identical latest deliveries, indicating an extract staged twice."""
    return relatives.find_near_duplicate_tables(
        get_latest_files(landing_files(spark, data_dir))
    )


def group_layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tables by shared layouts to find candidates for a common staging table."""
    return relatives.cluster_tables_by_layout(landing_files(spark, data_dir))


def suggest_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose latest delivery needs a delimiter override in the batch configuration."""
    return advice.recommend_delimiters(get_latest_files(landing_files(spark, data_dir)))
