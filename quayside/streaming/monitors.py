"""Streaming jobs that monitor incoming data: hourly totals, column types and file arrival bursts."""

from __future__ import annotations

import datetime
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.functions.times import to_microseconds, period_start
from quayside.operators.files import check_files, file_row_count, decode_files
from quayside.operators.snapshots import infer_types
from quayside.session import setting
from quayside.sinks.merged import MergeOnReadTable
from quayside.sinks.versions import VersionedFolder
from quayside.streaming.job import StreamJob

_STATE_PARTITIONS = 4


class _RunningTotalsStream(StreamJob):
    """A complete-mode streaming aggregation whose state grows with time, not with data volume."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._published = VersionedFolder(spark, f"{path}/published")

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream into running totals."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Publish the totals after each micro-batch, using the batch ID as the version."""
        writer = self.aggregate(stream).writeStream.outputMode("complete")
        return writer.foreachBatch(self._publish)

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start with few state partitions, since state is small and every batch commits them all."""
        with setting(self.spark, "spark.sql.shuffle.partitions", _STATE_PARTITIONS):
            return super().start(*streams, **trigger)

    def latest(self) -> DataFrame | None:
        """Return the totals as of the latest micro-batch."""
        return self._published.read_latest()

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        self._published.write(totals, batch_id)


class HourlyArrivalsStream(_RunningTotalsStream):
    """Counts files, bytes and rows by UTC arrival hour and validation result."""

    def aggregate(self, files: DataFrame) -> DataFrame:
        """Validate each file independently and add it to the totals for its arrival hour."""
        hour = period_start(F.col("arrived_at"), datetime.timedelta(hours=1))
        return (
            check_files(decode_files(files))
            .groupBy(
                hour.alias("hour_start"),
                F.coalesce("fault", F.lit("sound")).alias("verdict"),
            )
            .agg(
                F.count("*").alias("n_files"),
                F.sum("n_bytes").alias("n_bytes"),
                F.sum(file_row_count()).alias("n_rows"),
            )
        )


class ColumnTypesStream(_RunningTotalsStream):
    """Incrementally infers snapshot column types. The state is three numbers per day and column."""

    def aggregate(self, rows: DataFrame) -> DataFrame:
        """Infer column types with the same aggregation used for a complete snapshot."""
        return infer_types(rows, "extract_date")


class ArrivalBurstsStream(StreamJob):
    """Sessionizes each table's file arrivals into bursts with gaps of at most ``max_gap``.

    A table is ready to load once its last burst ended more than ``max_gap`` ago.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: datetime.timedelta = datetime.timedelta(minutes=30),
    ):
        super().__init__(spark, path)
        self._bursts = MergeOnReadTable(
            spark, f"{path}/bursts", lambda rows: merge_bursts(rows, max_gap)
        )

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Treat each file as a single-file burst and merge it into the table."""
        single_file_bursts = files.select(
            "table_name",
            F.col("arrived_at").alias("first_arrival"),
            F.col("arrived_at").alias("last_arrival"),
            F.lit(1).alias("n_files"),
            F.length("file_bytes").alias("n_bytes"),
            F.col("extract_date").alias("newest_date"),
        )
        return single_file_bursts.writeStream.foreachBatch(self._bursts.add)

    def bursts(self) -> DataFrame | None:
        """Return the bursts as of the latest micro-batch."""
        return self._bursts.read()


def merge_bursts(bursts: DataFrame, max_gap: datetime.timedelta) -> DataFrame:
    """Merge each table's bursts that are at most ``max_gap`` apart.

    Bursts that start in the same time bucket of that length always merge, so they are
    pre-aggregated. Unlike a session window, this sorts only one row per bucket, regardless of how
    many files arrive for a table.
    """
    aggregates = (
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("n_files").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("newest_date").alias("newest_date"),
    )
    window = Window.partitionBy("table_name").orderBy("first_arrival")
    previous_end = F.max("last_arrival").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_arrival") - F.unix_micros(previous_end)
    return (
        bursts.groupBy("table_name", period_start(F.col("first_arrival"), max_gap))
        .agg(*aggregates)
        .withColumn("starts", gap_micros > to_microseconds(max_gap))
        .withColumn("burst_no", F.count_if("starts").over(window))
        .groupBy("table_name", "burst_no")
        .agg(*aggregates)
        .drop("burst_no")
    )
