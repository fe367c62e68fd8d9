"""Staging tables in the Spark catalog."""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.errors import RowCountMismatch
from quayside.filesystem import HadoopPath, escape_glob
from quayside.sinks.stage import STAGE_SCHEMA
from quayside.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)

_MAX_STEM_LENGTH = 64


class CatalogStage:
    """A catalog schema whose tables are Parquet folders under ``location``.

    Each load writes a new version and publishes it through a view. Switching the view is an
    atomic catalog update, so readers see either the old or the new version. It also avoids moving
    files, which requires a copy on object stores.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str = STAGE_SCHEMA):
        self.spark = spark
        self.schema = schema
        self.location = HadoopPath(spark, location).qualified()
        self._versions: dict[str, VersionedFolder] = {}
        self._published: dict[str, str] = {}

    def ensure_schema(self) -> None:
        """Create the schema if it does not exist, leaving existing tables unchanged."""
        location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.schema)} LOCATION '{location}'"
        )

    def replace(self, table: str, rows: DataFrame, n_rows: int | None = None) -> int:
        """Overwrite a table's data and schema. The table is left unchanged on failure."""
        observation = Observation()
        with self.versions(table).new_version(rows.schema) as folder:
            rows.observe(observation, F.count("*").alias("n_rows")).write.parquet(
                folder
            )
            if n_rows is not None and observation.get["n_rows"] != n_rows:
                raise RowCountMismatch(table, n_rows, observation.get["n_rows"])
        self._publish(table, folder, ["*"])
        self._published[table] = folder
        return observation.get["n_rows"]

    def replace_together(
        self, rows: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Overwrite several tables in one pass, routing each row to its ``destination`` table.

        ``tables`` maps names to SQL select expressions. Views switch only after all data is written.
        """
        with self.versions("+".join(tables)).new_version(rows.schema) as folder:
            routed_df = rows.withColumn("destination", destination)
            routed_df.write.partitionBy("destination").parquet(folder)
            partition_paths = {
                table: f"{folder}/destination={table}" for table in tables
            }
            for path in partition_paths.values():
                if not HadoopPath(self.spark, path).exists():
                    rows.limit(0).write.parquet(path)
        for table, columns in tables.items():
            with self.versions(table).new_version(rows.schema) as version_folder:
                HadoopPath(self.spark, f"{version_folder}/_ROWS_AT").write_text(
                    partition_paths[table]
                )
            self._publish(table, partition_paths[table], columns)
            self._published[table] = version_folder

    def free(self, table: str) -> None:
        """Delete the table's superseded and uncommitted versions, which must no longer be in use.

        Only versions written by this instance are deleted, and never the published version.
        Use ``versions(table).superseded()`` to list versions left by earlier runs.
        """
        self.versions(table).free(keep=self._published.get(table))

    def holds(self, table: str) -> bool:
        """Return whether the table has been loaded into this location."""
        return self.versions(table).latest() is not None

    def read(self, table: str) -> DataFrame:
        """Read the table's current version. Later loads don't affect the returned DataFrame."""
        return self.spark.table(self._name(table))

    def versions(self, table: str) -> VersionedFolder:
        """Return the table's versioned folder."""
        if table not in self._versions:
            path = f"{self.location}/{catalog_name(table)}.versions"
            self._versions[table] = VersionedFolder(self.spark, path)
        return self._versions[table]

    def _publish(self, table: str, folder: str, columns: Sequence[str]) -> None:
        name, command = self._name(table), "CREATE"
        views = self.spark.sql(
            f"SHOW VIEWS IN {_quote_identifier(self.schema)} LIKE '{catalog_name(table)}'"
        )
        if any(not view.isTemporary for view in views.collect()):
            command = "ALTER"
        elif self.spark.catalog.tableExists(name):
            backup_name = self._name(
                f"{catalog_name(table)}_replaced_{uuid.uuid4().hex[:8]}"
            )
            self.spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
            log.warning(
                "%s was an ordinary table, and is kept as %s", name, backup_name
            )
        source = f"parquet.{_quote_identifier(escape_glob(folder))}"
        self.spark.sql(
            f"{command} VIEW {name} AS SELECT {', '.join(columns)} FROM {source}"
        )

    def _name(self, table: str) -> str:
        return (
            f"{_quote_identifier(self.schema)}.{_quote_identifier(catalog_name(table))}"
        )


def catalog_name(table: str) -> str:
    """Return a catalog-safe identifier for a table name.

    Catalog names are case-insensitive and allow a limited character set. Anything other than a
    plain lowercase name is sanitized and suffixed with a hash of the original to avoid collisions.
    """
    if re.fullmatch("[a-z0-9][a-z0-9_]*", table):
        return table
    stem = (
        "_".join(re.findall("[a-z0-9]+", table.lower()))[:_MAX_STEM_LENGTH] or "table"
    )
    return f"{stem}_{hashlib.sha256(table.encode()).hexdigest()[:12]}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
