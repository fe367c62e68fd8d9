"""Streaming state, partitioned by date so that each batch reads only the partitions it needs."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.filesystem import HadoopPath, escape_glob
from quayside.sinks.versions import VersionedFolder

_MANIFEST = "_DAYS"

# Maps each day to its parts as (compaction level, folder name), ordered oldest to newest.
Manifest = dict[str, list[tuple[int, str]]]


class DailyLog:
    """An append-only log of micro-batches, stored as Parquet partitioned by ``extract_date``.

    Each batch commits a manifest of every day's parts, which avoids listing other batches' folders.
    Tiered compaction merges a day's ``fan_in`` same-level parts into one at the next level. This
    keeps the number of parts per day small and write amplification logarithmic.
    """

    def __init__(self, spark: SparkSession, path: str, fan_in: int = 8):
        self._spark = spark
        self._batches = VersionedFolder(spark, path)
        self._fan_in = fan_in

    def append(
        self, rows: DataFrame, days: Iterable[datetime.date], batch_id: int
    ) -> None:
        """Append a batch covering ``days``. Batch IDs start at 0; the last batch may be replayed."""
        manifest = self._manifest(self._batches.latest(batch_id - 1))
        levels = dict.fromkeys(map(str, days), 0)
        merge_paths = []
        for day in levels:
            parts = manifest.get(day, [])
            while sum(level == levels[day] for level, _ in parts) == self._fan_in - 1:
                merge_paths += [
                    self._path(parts.pop()[1], day) for _ in range(self._fan_in - 1)
                ]
                levels[day] += 1
        if merge_paths:
            rows = rows.union(
                self._spark.read.schema(rows.schema).parquet(*merge_paths)
            )

        with self._batches.new_version(rows.schema, batch_id) as folder:
            rows.withColumn("day", F.col("extract_date")).write.partitionBy(
                "day"
            ).parquet(folder)
            for name in HadoopPath(self._spark, folder).child_names("day="):
                day = name.removeprefix("day=")
                manifest.setdefault(day, []).append(
                    (levels[day], folder.rpartition("/")[2])
                )
            HadoopPath(self._spark, f"{folder}/{_MANIFEST}").write_text(
                json.dumps(manifest)
            )

    def read(self, days: Iterable[datetime.date], batch_id: int) -> DataFrame | None:
        """Return the rows for ``days`` up to and including ``batch_id``, or None if none exist."""
        folder = self._batches.latest(batch_id)
        manifest = self._manifest(folder)
        paths = [
            self._path(name, day)
            for day in days
            for _, name in manifest.get(str(day), [])
        ]
        if not paths:
            return None
        return self._spark.read.schema(self._batches.schema(folder)).parquet(*paths)

    def _manifest(self, folder: str | None) -> Manifest:
        if folder is None:
            return {}
        return json.loads(HadoopPath(self._spark, f"{folder}/{_MANIFEST}").read_text())

    def _path(self, name: str, day: datetime.date | str) -> str:
        return escape_glob(f"{self._batches.path}/{name}/day={day}")
