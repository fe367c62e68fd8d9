"""Staging tables that track their latest valid delivery as files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.filesystem import escape_glob
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    evident_types,
    infer_delivery_types,
)
from quayside.operators.files import check_files, decode_files, typed_columns
from quayside.operators.lookup import LookupTable
from quayside.sinks.merged import MergeOnReadTable
from quayside.sinks.packed import PACK_SIZE, pack_rows
from quayside.sinks.versions import VersionedFolder
from quayside.streaming.job import StreamJob
from quayside.workspace import checkpoint


class LatestDeliveryStream(StreamJob):
    """Serves each table's latest valid delivery, based on the files received so far.

    Each micro-batch writes its rows to packs, then indexes each delivery's validity, type inference
    evidence and pack locations. That single commit advances a table, or rolls it back after an
    invalid late file, without copying or revalidating any rows.
    """

    def __init__(self, spark: SparkSession, path: str, pack_size: int = PACK_SIZE):
        super().__init__(spark, path)
        self._pack_size = pack_size
        self._rows = VersionedFolder(spark, f"{path}/rows")
        self._index = MergeOnReadTable(spark, f"{path}/index", _merge_entries)

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Store and index each micro-batch."""
        return files.writeStream.foreachBatch(self.add)

    def add(self, files: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Invalid deliveries stay invalid, so their rows are dropped."""
        deliveries = checkpoint(infer_delivery_types(check_files(decode_files(files))))
        is_valid = F.isnull("fault")
        valid_deliveries = LookupTable(
            deliveries.filter(is_valid), DELIVERY_KEY, n_bytes=F.sum("n_bytes")
        )
        folder = self._rows.write(
            pack_rows(files, valid_deliveries, self._pack_size), batch_id
        )

        locations = (
            self._rows.read(folder)
            .select(*DELIVERY_KEY, "_metadata.file_name")
            .distinct()
        )
        pack_path = F.concat_ws("/", F.lit(folder.rpartition("/")[2]), "file_name")
        packs = locations.groupBy(*DELIVERY_KEY).agg(
            F.collect_list(pack_path).alias("packs")
        )
        layout = F.when(is_valid, F.struct("sep", "header", "column_names")).alias(
            "layout"
        )
        entries = deliveries.select(
            *DELIVERY_KEY, "n_files", "n_rows", layout, "evidence"
        )
        self._index.add(entries.join(packs, list(DELIVERY_KEY), "left"), batch_id)

    def shown_deliveries(self) -> DataFrame:
        """Return the latest valid delivery for each table that has one."""
        n_columns = F.size("layout.header").alias("n_columns")
        return self._shown().select(*DELIVERY_KEY, "n_files", "n_rows", n_columns)

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its own column names and types, scanning only the relevant packs."""
        entries = self._shown().filter(F.col("table_name") == table_name)
        entry = entries.withColumn("types", evident_types()).first()
        if entry is None:
            raise KeyError(f"{table_name} has no sound delivery")
        reader = self.spark.read.schema(
            "table_name string, extract_date date, cells array<string>"
        )
        rows = reader.parquet(
            *(escape_glob(f"{self._rows.path}/{pack}") for pack in entry.packs)
        )
        in_delivery = (F.col("table_name") == table_name) & (
            F.col("extract_date") == entry.extract_date
        )
        return rows.filter(in_delivery).select(
            *typed_columns(entry.layout.column_names, entry.types)
        )

    def _shown(self) -> DataFrame:
        index = self._index.read()
        if index is None:
            raise KeyError("no file has arrived yet")
        entry = F.struct(*index.drop("table_name").columns)
        by_table = index.filter(F.isnotnull("layout")).groupBy("table_name")
        latest_entries = by_table.agg(F.max_by(entry, "extract_date").alias("entry"))
        return latest_entries.select("table_name", "entry.*")


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries per delivery. ``layout`` is null unless all are valid and their layouts match."""

    def merge_bitmasks(acc: Column, masks: Column) -> Column:
        return F.zip_with(
            acc, masks, lambda a, b: F.zeroifnull(a).bitwiseOR(F.zeroifnull(b))
        )

    layouts_match = F.bool_and(F.isnotnull("layout")) & (
        F.min("layout") == F.max("layout")
    )
    empty_masks = F.array().cast("array<int>")
    return entries.groupBy(*DELIVERY_KEY).agg(
        F.sum("n_files").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.when(layouts_match, F.min("layout")).alias("layout"),
        F.aggregate(F.collect_list("evidence"), empty_masks, merge_bitmasks).alias(
            "evidence"
        ),
        F.flatten(F.collect_list("packs")).alias("packs"),
    )
