"""Jobs that batch load, bulk load, archive and convert extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import file_reports
from quayside.operators.bulk import BulkFiles, paginate
from quayside.operators.deliveries import DELIVERY_KEY, get_valid_deliveries
from quayside.operators.files import file_records
from quayside.operators.frames import conform_to_schema, create_report_df
from quayside.operators.snapshots import cell_columns, normalize_nulls
from quayside.plans.loads import DEAL_SCHEMA
from quayside.plans.places import Output, create_catalog_stage, resolve_output_folder
from quayside.sinks.archive import DatedArchive
from quayside.sinks.catalog import CatalogStage
from quayside.sinks.extracts import write_extracts
from quayside.sinks.packed import PackedStore
from quayside.sources.folder import read_files
from quayside.sources.tables import DEALS, bulk_lines, landing_files, read_table
from quayside.wide_batch import load_wide_batch

log = logging.getLogger(__name__)


def _log_rejected(stage: CatalogStage, table: str, rejected_df: DataFrame) -> None:
    stage.ensure_schema()
    n_rejected = stage.replace(table, rejected_df)
    if n_rejected:
        log.warning(
            "%d refused; %s.%s gives their faults", n_rejected, stage.schema, table
        )


def load_listed_tables(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load the latest extract of each table in the batch list, isolating failures per table.

    Read a typed table with ``PackedStore(spark, "<output>/listed_tables").read(name)``.
    """
    store = PackedStore(
        spark, resolve_output_folder(spark, output, "listed_tables"), key=["table_name"]
    )
    batch_tables = read_table(spark, data_dir, "batch_tables")
    batch = load_wide_batch(store, landing_files(spark, data_dir), batch_tables)
    if batch.failed:
        log.error("the batch failed: %d tables did not load", batch.n_unloaded)
    return batch.report


def compact_landing_files(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Compact all valid deliveries into a few large files and return counts per delivery.

    Read a delivery back with ``PackedStore(spark, "<output>/landing_archive").read(name, day)``.
    """
    files = landing_files(spark, data_dir)
    store = PackedStore(spark, resolve_output_folder(spark, output, "landing_archive"))
    entries, rows = store.replace(files, get_valid_deliveries(files))
    archive_stats = rows.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.size(F.array_compact("cells"))).alias("n_values"),
        F.sum(F.length(F.array_join("cells", ""))).alias("n_chars"),
    )
    n_columns = F.size("column_names").alias("n_columns")
    source_stats = entries.select(*DELIVERY_KEY, "n_files", "n_bytes", n_columns)
    return source_stats.join(archive_stats, list(DELIVERY_KEY), "left").fillna(0)


def backfill_deal_archive(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Backfill a date-partitioned archive from all deal extracts, merging their schemas.

    Skipped days are listed in ``stage.deal_archive_skipped``.
    """
    archive = DatedArchive(spark, resolve_output_folder(spark, output, "deal_archive"))
    skipped_df = archive.load(
        landing_files(spark, data_dir).filter(F.col("table_name") == DEALS)
    )
    _log_rejected(
        create_catalog_stage(spark, output), "deal_archive_skipped", skipped_df
    )
    # Expose amounts as strings: one non-numeric value on any day makes the whole column a string.
    deal_columns = DEAL_SCHEMA.replace("amount double", "amount string")
    schema = f"file_id bigint, record_no bigint, extract_date date, {deal_columns}, channel string"
    rows = archive.read()
    return (
        create_report_df(spark, [], schema)
        if rows is None
        else conform_to_schema(rows, schema)
    )


def load_bulk_deal_files(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load large single-file deal extracts into ``stage.bulk_deals``.

    A file with any validation error is rejected in full and listed in ``stage.bulk_deals_refused``.
    """
    rows, rejected_df = BulkFiles(paginate(bulk_lines(spark, data_dir))).load(
        DEAL_SCHEMA
    )
    stage = create_catalog_stage(spark, output)
    _log_rejected(
        stage, "bulk_deals_refused", rejected_df.withColumnRenamed("file_id", "bulk_id")
    )
    stage.replace("bulk_deals", rows.withColumnRenamed("file_id", "bulk_id"))
    return stage.read("bulk_deals")


def index_bulk_split_points(
    spark: SparkSession, data_dir: str, rows_per_chunk: int = 250
) -> DataFrame:
    """Find the lines at which each bulk file can be split on a record boundary."""
    chunks = BulkFiles(paginate(bulk_lines(spark, data_dir))).split_points(
        rows_per_chunk
    )
    return chunks.withColumnRenamed("file_id", "bulk_id")


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Load leniently: faulty records go to ``stage.quarantine``, other rows to ``stage.raw_rows``.

    Returns the quarantine.
    """
    is_invalid = F.isnotnull("fault")
    id_cols = ["file_id", "record_no", "table_name"]
    records = file_reports.validate_records(landing_files(spark, data_dir)).select(
        *id_cols,
        "fault",
        F.when(is_invalid, F.col("record_text")).alias("record_text"),
        F.when(~is_invalid, F.col("cells")).alias("cells"),
    )
    stage = create_catalog_stage(spark, output)
    stage.ensure_schema()
    stage.replace_together(
        records,
        F.when(is_invalid, "quarantine").otherwise("raw_rows"),
        {
            "quarantine": [*id_cols, "fault", "record_text"],
            "raw_rows": [*id_cols, "cells"],
        },
    )
    return stage.read("quarantine")


def transcode_to_utf8(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Store each decodable file's text in ``stage.utf8_files``, and list sizes and bad bytes.

    The other files are listed, without their text, in ``stage.undecodable_files``.
    """
    transcoded_df = file_reports.convert_files_to_utf8(landing_files(spark, data_dir))
    meta_cols = transcoded_df.drop("text").columns
    stage = create_catalog_stage(spark, output)
    stage.ensure_schema()
    stage.replace_together(
        transcoded_df,
        F.when(F.isnull("text"), "undecodable_files").otherwise("utf8_files"),
        {"utf8_files": transcoded_df.columns, "undecodable_files": meta_cols},
    )
    return (
        stage.read("utf8_files")
        .select(*meta_cols)
        .union(stage.read("undecodable_files"))
    )


def export_deal_extracts(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Write each deal snapshot as Windows-1251 files for legacy systems, and read them back."""
    rows = normalize_nulls(read_table(spark, data_dir, "deal_rows"))
    folder = resolve_output_folder(spark, output, "deal_extracts")
    n_replaced = write_extracts(rows, cell_columns(rows), folder)
    level = logging.WARNING if n_replaced else logging.INFO
    log.log(level, "%d characters beyond Windows-1251 became '?'", n_replaced)

    files = read_files(spark, folder)
    if files is None:
        return create_report_df(spark, [], "extract_date date, record_text string")
    day = F.regexp_extract("file_id", "extract_date=([^/]+)/[^/]+$", 1).cast("date")
    records = F.posexplode(file_records()).alias("record_no", "record_text")
    return (
        files.select(day.alias("extract_date"), records)
        .filter("record_no > 0")
        .drop("record_no")
    )
