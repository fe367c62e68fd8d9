"""A keyed table maintained by merging full daily snapshots."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import LoadError
from quayside.operators.changes import merge_snapshot
from quayside.operators.snapshots import get_invalid_key_rows
from quayside.sinks.versions import VersionedFolder


class KeyedTable:
    """One row per integer key with its last insert and update dates, plus a table of rejected rows.

    Both are versioned by snapshot date, so merging a day again replaces only that day's version.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._key = key
        self._table = VersionedFolder(spark, f"{path}/table")
        self._rejects = VersionedFolder(spark, f"{path}/rejects")

    def merge(self, snapshot: DataFrame, day: datetime.date) -> None:
        """Insert, update and delete so that the table matches the snapshot of ``day``."""
        if day < (self.last_day() or day):
            raise LoadError(f"the snapshot of {day} is older than the table")
        self._rejects.write(get_invalid_key_rows(snapshot, self._key), day.toordinal())
        self._table.write(
            merge_snapshot(self.read(), snapshot, self._key), day.toordinal()
        )

    def last_day(self) -> datetime.date | None:
        """Return the date of the last merged snapshot."""
        version = self._table.latest_number()
        return None if version is None else datetime.date.fromordinal(version)

    def read(self) -> DataFrame | None:
        """Return the table with its cells as strings, or None before the first merge."""
        return self._table.read_latest()

    def rejects(self) -> DataFrame | None:
        """Return the rows rejected for a missing or invalid key, across all snapshots."""
        return self._rejects.read_parts()
