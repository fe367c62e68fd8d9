"""The interface that a staging load's target must implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

STAGE_SCHEMA = "stage"


class Stage(Protocol):
    """A schema of staging tables, in the Spark catalog or in a database."""

    spark: SparkSession

    def ensure_schema(self) -> None:
        """Create the schema if it does not exist, leaving existing tables unchanged."""

    def replace(self, table: str, rows: DataFrame, n_rows: int | None = None) -> int:
        """Replace a table's data and schema. On any error the table is left unchanged.

        Returns the number of rows written. If ``n_rows`` is given, a count mismatch is an error.
        """

    def holds(self, table: str) -> bool:
        """Return whether the table has been loaded."""

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents."""
