"""Storage that packs many extracts with different schemas into shared Parquet files."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.operators.deliveries import DELIVERY_KEY
from quayside.operators.files import (
    explode_data_rows,
    decode_files,
    row_values,
    typed_columns,
)
from quayside.operators.lookup import LookupTable
from quayside.sinks.versions import IndexedRows

PACK_SIZE = 256 * 1024 * 1024
_MIN_PACK_SIZE = 128 * 1024
# Split deliveries into this many buckets per pack to limit skew when large deliveries collide.
_BUCKETS_PER_PACK = 8
_INDEX_COLUMNS = (
    *DELIVERY_KEY,
    "sep",
    "n_files",
    "n_bytes",
    "n_rows",
    "column_names",
    "column_types",
)


class PackedStore(IndexedRows):
    """Stores deliveries as rows of strings, with an index of their schemas and file locations.

    One job, folder and catalog entry per extract does not scale to a million small extracts.
    Instead, a single job writes them all to *packs*, files built from about ``pack_size`` source
    bytes. Small deliveries share a pack, and a large one spans many. A delivery replaces any
    existing data with the same ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = DELIVERY_KEY,
        pack_size: int = PACK_SIZE,
    ):
        super().__init__(spark, path)
        self._key = list(key)
        self._pack_size = pack_size

    def replace(
        self, files: DataFrame, deliveries: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Store the given valid ``deliveries`` from ``files``; return them and their stored rows.

        Deliveries without ``column_types`` are read back as strings.
        """
        if "column_types" not in deliveries.columns:
            string_types = F.array_repeat(F.lit("string"), F.size("column_names"))
            deliveries = deliveries.withColumn("column_types", string_types)
        lookup = LookupTable(
            deliveries.select(*_INDEX_COLUMNS), DELIVERY_KEY, n_bytes=F.sum("n_bytes")
        )
        rows = pack_rows(files, lookup, self._pack_size)
        return lookup.frame, self.replace_rows(rows, lookup.frame)

    def replace_rows(self, rows: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Store deliveries whose ``rows`` already have ``cells``, writing one pack per partition.

        ``deliveries`` must have ``column_names`` and ``column_types``. Returns the stored rows.
        """
        folder = self._rows.write(rows)
        stored_rows = self._rows.read(folder)
        locations = stored_rows.select(*DELIVERY_KEY, "_metadata.file_name").distinct()
        packs = locations.groupBy(*DELIVERY_KEY).agg(
            F.collect_list("file_name").alias("packs")
        )
        index = deliveries.join(packs, list(DELIVERY_KEY), "left").withColumn(
            "folder", F.lit(folder)
        )
        previous_index = self._index.read_latest()
        if previous_index is not None:
            index = index.unionByName(
                previous_index.join(deliveries, self._key, "left_anti")
            )
        self._index.write(index.hint("rebalance").sortWithinPartitions(*DELIVERY_KEY))
        return stored_rows

    def index(self) -> DataFrame:
        """Return one row per stored delivery, with its totals and column metadata."""
        index = self._index.read_latest()
        if index is None:
            raise KeyError("nothing has been stored yet")
        return index

    def read(
        self, table_name: str, extract_date: datetime.date | None = None
    ) -> DataFrame:
        """Read a delivery (the latest by default) with its own column names and types."""
        entry = self._entry(table_name, extract_date)
        return self._rows_of(entry).select(
            *typed_columns(entry.column_names, entry.column_types)
        )

    def read_rows(
        self, table_name: str, extract_date: datetime.date | None = None
    ) -> DataFrame:
        """Read a delivery as ``file_id``, ``record_no`` and ``cells``."""
        return self._rows_of(self._entry(table_name, extract_date)).drop(*DELIVERY_KEY)

    def _entry(self, table_name: str, extract_date: datetime.date | None) -> Row:
        entries = self.index().filter(F.col("table_name") == table_name)
        if extract_date is not None:
            entries = entries.filter(F.col("extract_date") == extract_date)
        entry = entries.orderBy(F.desc("extract_date")).first()
        if entry is None:
            raise KeyError(f"no stored delivery of {table_name}")
        return entry

    def _rows_of(self, entry: Row) -> DataFrame:
        """Read a delivery's rows, scanning only the packs that contain them."""
        if not entry.packs:
            return self._rows.read(entry.folder).limit(0)
        rows = self._rows.read(entry.folder, pattern=f"{{{','.join(entry.packs)}}}")
        table_rows = rows.filter(F.col("table_name") == entry.table_name)
        return table_rows.filter(F.col("extract_date") == entry.extract_date)


def pack_rows(
    files: DataFrame, deliveries: LookupTable, pack_size: int = PACK_SIZE
) -> DataFrame:
    """Return the rows of the given valid deliveries, with one partition per pack.

    ``deliveries`` must have an ``n_bytes`` total. Files are shuffled once and sorted before being
    exploded into rows. If ``deliveries`` is too large to broadcast, the join provides that shuffle
    and its output partitions become the packs.
    """
    joined = deliveries.attach(
        files, "file_id", columns=["sep", "n_bytes", "column_names"]
    )
    if deliveries.fits_in_memory:
        total_bytes = deliveries.totals["n_bytes"] or 1
        bytes_per_core = math.ceil(
            total_bytes / files.sparkSession.sparkContext.defaultParallelism
        )
        target_size = min(pack_size, max(bytes_per_core, _MIN_PACK_SIZE))
        salt = F.pmod(
            F.xxhash64("file_id"),
            F.ceil(_BUCKETS_PER_PACK * F.col("n_bytes") / target_size),
        )
        n_packs = math.ceil(total_bytes / target_size)
        pack_id = F.pmod(F.hash(*DELIVERY_KEY) + salt, F.lit(n_packs)).cast("int")
        joined = joined.withColumn("pack", pack_id).repartitionById(n_packs, "pack")
    sorted_files = joined.withColumn(
        "width", F.size("column_names")
    ).sortWithinPartitions(*DELIVERY_KEY)
    cells = row_values().alias("cells")
    return explode_data_rows(decode_files(sorted_files)).select(
        *DELIVERY_KEY, "file_id", "record_no", cells
    )
