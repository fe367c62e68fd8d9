"""Streaming jobs that keep state for every key: deduplication, upserts and joins.

A micro-batch reads only state committed by earlier batches and writes under its own batch ID. If
replayed after a restart, it recomputes the same rows and supersedes its previous attempt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.functions.values import read_column
from quayside.operators.changes import get_latest_per_key
from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.lookup import LookupTable
from quayside.operators.snapshots import (
    LINEAGE_COLUMNS,
    get_valid_key_rows,
    get_invalid_key_rows,
    get_snapshot_dates,
)
from quayside.sinks.daily import DailyLog
from quayside.sinks.merged import MergeOnReadTable
from quayside.sinks.versions import VersionedFolder
from quayside.streaming.job import StreamJob
from quayside.workspace import checkpoint_with_totals


class FileDeduplicationStream(StreamJob):
    """Deduplicates files by table, extract date and content."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._passed = VersionedFolder(spark, f"{path}/files")
        self._digests = DailyLog(spark, f"{path}/digests")

    def writer(self, files: DataFrame) -> DataStreamWriter:
        """Append the files whose content is new."""
        return files.writeStream.foreachBatch(self.pass_on)

    def pass_on(self, files: DataFrame, batch_id: int) -> None:
        """Deduplicate one micro-batch, comparing digests to avoid shuffling file contents."""
        digest = F.sha2("file_bytes", 256).alias("content_sha256")
        unique_files = files.groupBy(*DELIVERY_KEY, digest).agg(
            F.min("file_id").alias("file_id")
        )
        dedup_key = [*DELIVERY_KEY, "content_sha256"]
        dates = get_snapshot_dates(files)
        if (seen_digests := self._digests.read(dates, batch_id - 1)) is not None:
            unique_files = unique_files.join(seen_digests, dedup_key, "left_anti")
        lookup = LookupTable(
            unique_files.select("file_id", "content_sha256"), ["file_id"]
        )
        file_size = F.length("file_bytes").cast("bigint")
        new_files = lookup.attach(files, None).withColumn("n_bytes", file_size)
        stored_files = self._passed.read(self._passed.write(new_files, batch_id))
        self._digests.append(stored_files.select(*dedup_key), dates, batch_id)

    def files(self) -> DataFrame | None:
        """Return the deduplicated files, with ``content_sha256`` and ``n_bytes``."""
        return self._passed.read_parts()


class UpsertStream(StreamJob):
    """Keeps the latest row for each integer key, regardless of arrival order."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = key
        self._table = MergeOnReadTable(
            spark, f"{path}/table", lambda rows: get_latest_per_key(rows, key)
        )
        self._rejects = VersionedFolder(spark, f"{path}/rejects")

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        """Upsert each micro-batch."""
        return rows.writeStream.foreachBatch(self.upsert)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, writing rows with invalid keys to the rejects table."""
        self._table.add(get_valid_key_rows(rows, self.key), batch_id)
        self._rejects.write(get_invalid_key_rows(rows, self.key), batch_id)

    def table(self) -> DataFrame | None:
        """Return the latest row per key, with its non-key values as strings."""
        return self._table.read()

    def rejects(self) -> DataFrame | None:
        """Return the rows without a valid key."""
        return self._rejects.read_parts()


class DealProductJoinStream(StreamJob):
    """Joins deal rows to product rows on extract date and product ID, once both have arrived.

    Spark's stream-stream join would keep every row in executor state indefinitely and send all of
    a popular product's deals to one task. This job buffers rows in tables instead, and its join
    distributes hot keys across tasks.
    """

    _MATCH = ("extract_date", "product_id")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._deals = DailyLog(spark, f"{path}/deals")
        self._products = DailyLog(spark, f"{path}/products")
        self._pairs = VersionedFolder(spark, f"{path}/pairs")

    def writer(self, deals: DataFrame, products: DataFrame) -> DataStreamWriter:
        """Union the two streams and append the new matches from each micro-batch."""
        common_columns = (*LINEAGE_COLUMNS, "product_id")
        deal_side = get_valid_key_rows(deals, ["product_id"]).select(
            *common_columns,
            F.lit(True).alias("is_deal"),
            read_column("amount", "double"),
        )
        product_side = get_valid_key_rows(products, ["product_id"]).select(
            *common_columns, F.lit(False).alias("is_deal"), "product_type"
        )
        combined = deal_side.unionByName(product_side, allowMissingColumns=True)
        return combined.writeStream.foreachBatch(self.pair)

    def pair(self, batch: DataFrame, batch_id: int) -> None:
        """Join the batch's deals to all products, and the earlier deals to the batch's products."""
        is_deal = F.col("is_deal")
        batch, dates = checkpoint_with_totals(
            batch,
            deals=F.collect_set(F.when(is_deal, F.col("extract_date"))),
            products=F.collect_set(F.when(~is_deal, F.col("extract_date"))),
        )
        product = F.struct("row_id", "received_at", "product_type").alias("product")
        deals = batch.filter(is_deal).select(
            *self._MATCH, "row_id", "received_at", "amount"
        )
        products = batch.filter(~is_deal).select(*self._MATCH, product)
        self._deals.append(deals, dates["deals"], batch_id)
        self._products.append(products, dates["products"], batch_id)

        all_products = self._products.read(dates["deals"], batch_id)
        joined = self._join(
            deals, products.limit(0) if all_products is None else all_products
        )
        if (
            previous_deals := self._deals.read(dates["products"], batch_id - 1)
        ) is not None:
            joined = joined.union(self._join(previous_deals, products))
        self._pairs.write(joined, batch_id)

    def pairs(self) -> DataFrame | None:
        """Return all deal-product pairs joined so far."""
        return self._pairs.read_parts()

    def _join(self, deals: DataFrame, products: DataFrame) -> DataFrame:
        return (
            LookupTable(products, self._MATCH)
            .attach(deals, "row_id")
            .select(
                F.col("row_id").alias("deal_row_id"),
                F.col("product.row_id").alias("product_row_id"),
                *self._MATCH,
                "product.product_type",
                "amount",
                F.greatest("received_at", "product.received_at").alias("ready_at"),
            )
        )
