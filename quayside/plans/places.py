"""Landing folders and output table locations for jobs."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quayside.errors import FaultyExtract
from quayside.filesystem import HadoopPath
from quayside.loader import Scan, scan_extract
from quayside.session import run_concurrently
from quayside.sinks.catalog import CatalogStage
from quayside.sinks.landing import unpack_files
from quayside.sources.tables import read_table
from quayside.workspace import new_folder_path

log = logging.getLogger(__name__)

# A job's output folder, or None to use a new one.
Output = str | None


def resolve_output_folder(spark: SparkSession, output: Output, name: str) -> str:
    """Return ``<output>/<name>``, or a new shared workspace path if no output is given."""
    folder = f"{output.rstrip('/')}/{name}" if output else new_folder_path(spark, name)
    log.info("writing to %s", folder)
    return folder


def create_catalog_stage(spark: SparkSession, output: Output = None) -> CatalogStage:
    """Return a ``CatalogStage`` for the ``stage`` schema, located in the output folder."""
    return CatalogStage(spark, resolve_output_folder(spark, output, "stage"))


class RestoredLanding:
    """Daily landing folders for the given tables, restored from the landing table.

    Only each table's latest delivery is restored, unless ``with_history`` is set. Historical files
    are immutable, so their deliveries are validated concurrently and the results are cached.
    Use as a context manager; the folders are deleted on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[str],
        with_history: bool = False,
    ):
        self._spark = spark
        self._root = new_folder_path(spark, "landing")
        self._tables = tables
        name_col = F.col("table_name")
        date_col = F.col("extract_date")
        files = read_table(spark, data_dir, "landing_files").filter(
            name_col.isin(*tables)
        )
        self._deliveries = sorted(
            map(tuple, files.select(name_col, date_col).distinct().collect())
        )
        if not with_history:
            for table in tables:
                files = files.filter(
                    (name_col != table) | (date_col == self.newest(table))
                )
        unpack_files(files, self._root)

        to_scan = self._deliveries if with_history else []
        futures = run_concurrently(
            spark, (self._fresh_scan(*delivery) for delivery in to_scan)
        )
        self._scanned = dict(zip(to_scan, futures))

    def __enter__(self) -> RestoredLanding:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        HadoopPath(self._spark, self._root).delete()

    def days(self) -> list[datetime.date]:
        """Return the sorted, distinct delivery dates across all tables."""
        return sorted({day for _, day in self._deliveries})

    def sound_days(self, table: str) -> list[datetime.date]:
        """Return the sorted dates in a table's history whose deliveries were not rejected."""
        rejected = (
            key for key, future in self._scanned.items() if _was_rejected(future)
        )
        return [
            day
            for name, day in sorted(self._scanned.keys() - rejected)
            if name == table
        ]

    def newest(
        self, table: str, as_of: datetime.date = datetime.date.max
    ) -> datetime.date | None:
        """Return the table's latest delivery date on or before ``as_of``."""
        days = (day for name, day in self._deliveries if name == table and day <= as_of)
        return max(days, default=None)

    def scans(self, as_of: datetime.date = datetime.date.max) -> dict[str, Scan]:
        """Return a scan of each table's latest extract on or before ``as_of``."""
        return {
            name: self._scan(name, self.newest(name, as_of) or as_of)
            for name in self._tables
        }

    def delivered_on(self, day: datetime.date) -> dict[str, Scan]:
        """Like :meth:`scans`, but only for tables with a delivery dated ``day``."""
        return {
            name: self._scan(name, day)
            for name, date in self._deliveries
            if date == day
        }

    def _scan(self, table: str, day: datetime.date) -> Scan:
        future = self._scanned.get((table, day))
        is_reusable = future is not None and (
            future.exception() is None or _was_rejected(future)
        )
        return future.result if is_reusable else self._fresh_scan(table, day)

    def _fresh_scan(self, table: str, day: datetime.date) -> Scan:
        return partial(scan_extract, self._spark, f"{self._root}/{day}", table)


def _was_rejected(future: Future) -> bool:
    return isinstance(future.exception(), FaultyExtract)
