"""A keyed merge-on-read Parquet table that avoids a full rewrite for each batch of changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.versions import VersionedFolder


class MergeOnReadTable:
    """A table whose rows are combined by ``merge``, which must be commutative and associative.

    Each batch stores only its own merged rows, and the parts are merged at read time. Compaction
    runs every ``compact_every`` batches, so a read never scans more than that many parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
    ):
        self._parts = VersionedFolder(spark, path)
        self._merge = merge
        self._compact_every = compact_every

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch IDs start at 0; the last batch may be replayed."""
        if batch_id > 0 and batch_id % self._compact_every == 0:
            base_batch_id = batch_id - self._compact_every
            rows = rows.unionByName(
                self._parts.read_parts(base_batch_id, before=batch_id)
            )
        self._parts.write(self._merge(rows), batch_id)

    def read(self) -> DataFrame | None:
        """Return the table as of the latest batch, or None if no batch has been written."""
        last_id = self._parts.latest_number()
        if last_id is None:
            return None
        return self._merge(
            self._parts.read_parts(since=last_id - last_id % self._compact_every)
        )
