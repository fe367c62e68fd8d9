"""Column profiling and type inference reports for extracts with no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import advice, column_reports, estimates, links
from quayside.operators.deliveries import (
    LatestDeliveries,
    get_latest_files,
    get_typed_valid_deliveries,
)
from quayside.sources.tables import landing_files


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each valid delivery from all of its rows."""
    return column_reports.column_types(landing_files(spark, data_dir))


def convert_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each table's latest delivery to its inferred types, returning one row per cell."""
    latest = LatestDeliveries(landing_files(spark, data_dir))
    deliveries = latest.keep(get_typed_valid_deliveries(latest.candidates))
    return column_reports.extract_typed_cells(latest.candidates, deliveries)


def audit_lossy_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where an inferred type drops leading zeros, alters long IDs or widens integers."""
    return column_reports.detect_lossy_conversions(landing_files(spark, data_dir))


def find_type_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that force a mostly numeric or boolean column to be staged as strings."""
    return column_reports.detect_type_outliers(landing_files(spark, data_dir))


def find_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated header rows in concatenated extracts and the inferred types they affect."""
    return column_reports.detect_repeated_headers(landing_files(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column profiles for each table's latest delivery."""
    files = get_latest_files(landing_files(spark, data_dir))
    return column_reports.compute_column_profiles(files).drop("extract_date")


def estimate_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality across deliveries to distinguish keys from categorical codes."""
    return estimates.compute_approx_distinct_counts(landing_files(spark, data_dir))


def estimate_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of numeric columns in the latest deliveries for range checks."""
    latest = LatestDeliveries(landing_files(spark, data_dir))
    return latest.keep(estimates.compute_column_quantiles(latest.candidates)).drop(
        "extract_date"
    )


def estimate_value_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift between loads to detect unit changes."""
    return estimates.compute_distribution_drift(landing_files(spark, data_dir))


def sample_preview_rows(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return a small, uniform, deterministic sample of each table's latest delivery."""
    return estimates.sample_delivery_rows(
        get_latest_files(landing_files(spark, data_dir)), size
    )


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a type to declare for each column of the latest deliveries."""
    latest = LatestDeliveries(landing_files(spark, data_dir))
    return latest.keep(advice.recommend_types(latest.candidates))


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign key relationships from column values in the latest deliveries."""
    return links.infer_foreign_keys(landing_files(spark, data_dir))
