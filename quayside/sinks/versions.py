"""Atomic, versioned Parquet writes that never overwrite existing data."""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.filesystem import HadoopPath, escape_glob

_COMMIT_MARKER = "_COMMITTED"
_ATTEMPT_NAME = re.compile(r"(\d+)-(\d+)-[0-9a-f]+")


class VersionedFolder:
    """Stores a table as numbered versions, or as numbered parts such as days or micro-batches.

    Spark's overwrite mode deletes before it writes, so a failure loses the table. Instead, each
    write goes to a new subfolder and becomes visible only once it has a commit marker. Rewriting a
    version supersedes the earlier write, so retries are idempotent. Use one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = HadoopPath(spark, path).qualified()
        self._made_here: list[str] = []

    @contextmanager
    def new_version(
        self, schema: StructType, version: int | None = None
    ) -> Iterator[str]:
        """Yield a new folder to write to. It is committed on success and deleted on failure."""
        attempts = self._attempts(version)
        if version is None:
            version = attempts[-1][0] + 1 if attempts else 0
        attempt = max(
            (attempt_no + 1 for v, attempt_no, _ in attempts if v == version), default=0
        )
        folder = f"{self.path}/{version:06d}-{attempt:02d}-{uuid.uuid4().hex[:12]}"
        self._made_here.append(folder)
        try:
            yield folder
            HadoopPath(self.spark, f"{folder}/{_COMMIT_MARKER}").write_text(
                schema.json()
            )
        except Exception:
            self._discard(folder)
            raise

    def free(self, keep: str | None) -> None:
        """Delete every folder created by this instance, committed or not, except ``keep``."""
        for folder in [folder for folder in self._made_here if folder != keep]:
            self._discard(folder)

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write ``rows`` as ``version`` (the next one by default) and return the output folder."""
        with self.new_version(rows.schema, version) as folder:
            rows.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def latest_number(self) -> int | None:
        """Return the highest committed version number, if any."""
        return self._latest()[0]

    def latest(self, version: int | None = None) -> str | None:
        """Return the committed folder for ``version`` (the latest by default), if any."""
        return self._latest(version)[1]

    def superseded(self) -> list[str]:
        """List the folders before the latest version, retained as queries may still read them."""
        folders = [folder for _, _, folder in self._attempts()]
        latest = self.latest()
        return folders[: folders.index(latest)] if latest else []

    def read(self, *folders: str, pattern: str = "") -> DataFrame:
        """Read committed folders that share a schema, optionally filtering files by a glob."""
        reader = self.spark.read.schema(self.schema(folders[-1]))
        return reader.parquet(
            *(f"{escape_glob(folder)}/{pattern}" for folder in folders)
        )

    def schema(self, folder: str) -> StructType:
        """Return the schema recorded in a folder's commit marker."""
        schema_json = HadoopPath(self.spark, f"{folder}/{_COMMIT_MARKER}").read_text()
        return StructType.fromJson(json.loads(schema_json))

    def read_latest(self) -> DataFrame | None:
        """Read the latest version, or return None if nothing has been committed."""
        folder = self.latest()
        return self.read(folder) if folder else None

    def read_parts(self, since: int = 0, before: float = math.inf) -> DataFrame | None:
        """Read the committed parts in ``[since, before)``, or return None if there are none."""
        parts = {
            version: folder
            for version, _, folder in self._attempts()
            if since <= version < before and self._is_committed(folder)
        }
        return self.read(*parts.values()) if parts else None

    def _discard(self, folder: str) -> None:
        self._made_here.remove(folder)
        HadoopPath(self.spark, folder).delete()

    def _latest(
        self, target_version: int | None = None
    ) -> tuple[int, str] | tuple[None, None]:
        for version, _, folder in reversed(self._attempts(target_version)):
            if self._is_committed(folder):
                return version, folder
        return None, None

    def _attempts(self, version: int | None = None) -> list[tuple[int, int, str]]:
        prefix = "" if version is None else f"{version:06d}-"
        names = HadoopPath(self.spark, self.path).child_names(prefix)
        matches = map(_ATTEMPT_NAME.fullmatch, names)
        return sorted(
            (int(m[1]), int(m[2]), f"{self.path}/{m[0]}") for m in matches if m
        )

    def _is_committed(self, folder: str) -> bool:
        return HadoopPath(self.spark, f"{folder}/{_COMMIT_MARKER}").exists()


class IndexedRows:
    """Stores rows from multiple writes, with an index that tracks which are current.

    The index maps each key to a ``folder``. A new index version atomically replaces any number of
    keys without rewriting the rows of other keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._rows = VersionedFolder(spark, f"{path}/rows")
        self._index = VersionedFolder(spark, f"{path}/index")

    def superseded(self) -> list[str]:
        """List the folders the current index no longer needs, for a retention job to delete."""
        index = self._index.read_latest()
        if index is None:
            return []
        in_use = {entry.folder for entry in index.select("folder").distinct().collect()}
        return sorted({*self._rows.superseded(), *self._index.superseded()} - in_use)
