"""Streaming sources that read from an inbox folder or directly from a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.filesystem import HadoopPath, escape_glob
from quayside.sources.tables import SCHEMAS
from quayside.streaming.job import StreamJob

_MAX_BATCH_BYTES_PER_CORE = 1024**3


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder.

    Each micro-batch is limited to ``batch_bytes``, capped at 1 GiB per core.
    """
    max_bytes = _MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.option(
        "maxBytesPerTrigger", min(batch_bytes or max_bytes, max_bytes)
    )
    return reader.schema(schema).parquet(folder)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a Parquet table, either a single file or a folder that receives new files."""
    # The streaming file source rejects a single file's path but accepts a glob matching only it.
    folder, _, name = path.rpartition("/")
    return read_inbox(spark, f"{escape_glob(folder)}/{{{escape_glob(name)}}}", schema)


class ExtractInbox(StreamJob):
    """Copies one extract's files from the landing table to a dedicated inbox.

    A job reading that inbox never scans the other extracts. It also receives its input in several
    micro-batches, even if the landing table is a single file.
    """

    _WAVES = 2

    def __init__(self, spark: SparkSession, path: str, table_name: str):
        super().__init__(spark, path)
        self.table_name = table_name
        self._folder = f"{path}/files"

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Append each of the extract's files exactly once."""
        bucket = F.pmod(F.hash("file_id"), F.lit(self._WAVES))
        table_files = files.filter(F.col("table_name") == self.table_name).withColumn(
            "wave", bucket
        )
        return (
            table_files.writeStream.format("parquet")
            .partitionBy("wave")
            .option("path", self._folder)
        )

    def stream(self) -> DataFrame:
        """Stream the inbox's existing and future files."""
        batch_bytes = HadoopPath(self.spark, self._folder).size() // self._WAVES
        schema = f"{SCHEMAS['landing_files']}, wave int"
        return read_inbox(self.spark, self._folder, schema, batch_bytes).drop("wave")
