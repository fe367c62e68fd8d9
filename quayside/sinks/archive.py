"""A typed, date-partitioned archive of one table's deliveries."""

from __future__ import annotations

import datetime
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import LoadError
from quayside.functions.values import cast_validated
from quayside.operators.deliveries import (
    DELIVERY_KEY,
    get_delivery_rows,
    type_from_evidence,
    explode_columns,
    infer_delivery_types,
)
from quayside.operators.files import check_files, column_positions, decode_files
from quayside.sinks.versions import IndexedRows
from quayside.workspace import checkpoint

_LINEAGE_COLUMNS = ("file_id", "record_no", "extract_date")
_EVIDENCE_COLUMNS = ("extract_date", "n_rows", "column_names", "evidence")


class DatedArchive(IndexedRows):
    """A date-partitioned table whose schema is the union of all days' columns.

    Columns match by exact name, and types are inferred across all days. An index with one row
    per day stores the data location and type inference evidence, so that a partition can be
    replaced without reading the others.
    """

    def load(
        self, files: DataFrame, days: Sequence[datetime.date] | None = None
    ) -> DataFrame:
        """Add or replace the partitions for ``days`` (default: all) from one table's ``files``.

        If this changes the archive's schema, all days are reloaded from ``files``.
        Returns the skipped deliveries with their ``fault``.
        """
        selected_files = (
            files if days is None else files.filter(F.col("extract_date").isin(*days))
        )
        deliveries = checkpoint(
            infer_delivery_types(check_files(decode_files(selected_files)))
        )
        valid_df = deliveries.filter(F.isnull("fault"))
        evidence = valid_df.select(*_EVIDENCE_COLUMNS)

        index = self._index.read_latest()
        retained_df = None
        if index is not None:
            retained_df = index.join(valid_df, "extract_date", "left_anti")
            evidence = evidence.union(retained_df.select(*_EVIDENCE_COLUMNS))
        schema = _infer_merged_schema(evidence)
        if (
            retained_df is not None
            and not retained_df.isEmpty()
            and schema != _infer_merged_schema(index)
        ):
            if days is None:
                raise LoadError(
                    "the archive's types change, but some of its days are not in files"
                )
            return self.load(files)

        rows = _build_typed_rows(selected_files, valid_df, schema)
        folder = self._rows.write(rows, partition_by=["extract_date"])
        entries = valid_df.select(
            *_EVIDENCE_COLUMNS,
            F.lit(folder).alias("folder"),
            F.lit(list(schema)).cast("array<string>").alias("archive_names"),
        )
        self._index.write(
            entries if retained_df is None else entries.unionByName(retained_df)
        )
        return deliveries.filter(F.isnotnull("fault")).select(
            *DELIVERY_KEY, "fault", "first_file_id"
        )

    def read(self, day: datetime.date | None = None) -> DataFrame | None:
        """Read one or all days as ``file_id``, ``record_no``, ``extract_date`` and data columns.

        Returns None if the archive has no matching partition.
        """
        index = self._index.read_latest()
        if index is None:
            return None
        days_by_folder, names = defaultdict(list), []
        for entry in index.select("extract_date", "folder", "archive_names").collect():
            if day in (None, entry.extract_date):
                days_by_folder[entry.folder].append(entry.extract_date)
                names = entry.archive_names
        parts = [
            self._rows.read(folder).filter(F.col("extract_date").isin(*days))
            for folder, days in days_by_folder.items()
        ]
        if not parts:
            return None
        aliased_cols = (
            F.col(f"c{position}").alias(name) for position, name in enumerate(names)
        )
        return reduce(DataFrame.union, parts).select(*_LINEAGE_COLUMNS, *aliased_cols)


def _infer_merged_schema(evidence: DataFrame) -> dict[str, str]:
    """Infer each column's type across all days, ordering columns by first appearance."""
    n_rows = F.lit(evidence.agg(F.sum("n_rows")).first()[0])
    data_type = type_from_evidence(F.bit_or("bits"), n_rows)
    columns = (
        explode_columns(evidence, bits=F.col("evidence"))
        .groupBy("column_name")
        .agg(
            F.min(F.struct("extract_date", "column_no")).alias("first_seen"),
            data_type.alias("type"),
        )
    )
    return {
        c.column_name: c.type
        for c in sorted(columns.collect(), key=lambda c: c.first_seen)
    }


def _build_typed_rows(
    files: DataFrame, deliveries: DataFrame, schema: dict[str, str]
) -> DataFrame:
    """Cast rows to ``schema``, naming columns by position since names may differ only in case."""
    indices = column_positions(F.col("column_names"), list(schema))
    rows = get_delivery_rows(
        files, deliveries.select(*DELIVERY_KEY, "sep", indices.alias("places"))
    )
    typed_cols = (
        cast_validated(F.get("cells", F.col("places")[position]), data_type).alias(
            f"c{position}"
        )
        for position, data_type in enumerate(schema.values())
    )
    return rows.select(*_LINEAGE_COLUMNS, *typed_cols)
