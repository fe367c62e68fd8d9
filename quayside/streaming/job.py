"""Base class for streaming jobs, providing a root folder and query lifecycle methods."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 0.05


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    When restarted on the same path, it resumes from the checkpoint with no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Transform the input streams and return a writer for the job's sink."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def stop_after_a_batch(self, *streams: DataFrame) -> None:
        """Start the job and stop it once a micro-batch completes, even if another is running."""
        query = self.start(*streams, availableNow=True)
        while query.lastProgress is None and query.isActive:
            query.awaitTermination(_POLL_SECONDS)
        query.stop()
