"""Streaming jobs that process all available input in a data folder and then stop.

Each table is streamed in place, regardless of its file count. When rerun with the same ``output``,
a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.frames import conform_to_schema
from quayside.plans.places import Output, resolve_output_folder
from quayside.sources.tables import DEAL_KEY, DEALS, SCHEMAS, table_path
from quayside.streaming.inbox import ExtractInbox, read_parquet_stream
from quayside.streaming.ingest import IngestStream, TypedFileStream
from quayside.streaming.job import StreamJob
from quayside.streaming.keyed import (
    DealProductJoinStream,
    FileDeduplicationStream,
    UpsertStream,
)
from quayside.streaming.live import LatestDeliveryStream
from quayside.streaming.monitors import (
    ArrivalBurstsStream,
    ColumnTypesStream,
    HourlyArrivalsStream,
)

STREAMED_DEAL_SCHEMA = (
    "deal_id bigint, line_no bigint, product_id bigint, amount double, term_months bigint,"
    " note string"
)
NEWEST_DEAL_SCHEMA = (
    "deal_id bigint, line_no bigint, row_id bigint, extract_date date, product_id bigint,"
    " amount double, is_open boolean"
)


def _run_stream_job(job: StreamJob, data_dir: str, *tables: str) -> None:
    job.catch_up(
        *(
            read_parquet_stream(job.spark, table_path(data_dir, t), SCHEMAS[t])
            for t in tables
        )
    )


def stream_deal_files(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Append each valid incoming deal file to a typed table exactly once, even across a restart."""
    job = TypedFileStream(
        spark,
        resolve_output_folder(spark, output, "deals"),
        DEALS,
        STREAMED_DEAL_SCHEMA,
    )
    inbox = ExtractInbox(spark, f"{job.path}/inbox", DEALS)
    _run_stream_job(inbox, data_dir, "landing_files")
    job.stop_after_a_batch(inbox.stream())
    job.catch_up(inbox.stream())
    return job.rows()


def stream_ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Route incoming records to a row store or quarantine, and return both counts per delivery."""
    job = IngestStream(spark, resolve_output_folder(spark, output, "ingest"))
    _run_stream_job(job, data_dir, "landing_files")
    return job.counts()


def stream_latest_valid_delivery(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Publish each table's latest valid delivery, handling late and out-of-order files."""
    job = LatestDeliveryStream(
        spark, resolve_output_folder(spark, output, "live_tables")
    )
    _run_stream_job(job, data_dir, "landing_files")
    return job.shown_deliveries()


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Count incoming files, bytes and rows by hour and ``fault``."""
    job = HourlyArrivalsStream(
        spark, resolve_output_folder(spark, output, "hourly_arrivals")
    )
    _run_stream_job(job, data_dir, "landing_files")
    return job.latest()


def stream_arrival_bursts(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Sessionize each table's file arrivals so that its load can start after an inactivity gap."""
    job = ArrivalBurstsStream(
        spark, resolve_output_folder(spark, output, "arrival_bursts")
    )
    _run_stream_job(job, data_dir, "landing_files")
    return job.bursts()


def stream_drop_resent_files(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Deduplicate incoming files so that a sender's retry doesn't duplicate a delivery's rows."""
    job = FileDeduplicationStream(
        spark, resolve_output_folder(spark, output, "first_copies")
    )
    _run_stream_job(job, data_dir, "landing_files")
    return job.files().select(
        "table_name", "extract_date", "content_sha256", "n_bytes", "file_id"
    )


def stream_column_types(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Infer deal column types incrementally, updating them as new rows arrive."""
    job = ColumnTypesStream(spark, resolve_output_folder(spark, output, "column_types"))
    _run_stream_job(job, data_dir, "deal_rows")
    return job.latest()


def stream_upsert_deals(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Upsert the latest version of each deal line. Late rows never overwrite newer versions."""
    job = UpsertStream(
        spark, resolve_output_folder(spark, output, "newest_deals"), DEAL_KEY
    )
    _run_stream_job(job, data_dir, "deal_rows")
    return conform_to_schema(job.table(), NEWEST_DEAL_SCHEMA)


def stream_join_deals_products(
    spark: SparkSession, data_dir: str, output: Output = None
) -> DataFrame:
    """Join deal rows to the same day's product rows, regardless of arrival order."""
    job = DealProductJoinStream(
        spark, resolve_output_folder(spark, output, "deal_products")
    )
    _run_stream_job(job, data_dir, "deal_rows", "product_rows")
    return job.pairs()
